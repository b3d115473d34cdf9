"""Nutrition analysis job: build profiles, chart tables, rankings and outliers from menu CSV files.

Single-column reports share one set of value counts. Means, standard deviations, ranges and
correlations share one set of moments. Only the reports that list items rescan the menu.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from threshery.functions.columns import any_of
from threshery.functions.numeric import count_rows, non_finite_to_null
from threshery.operators import correlation, distribution, profile
from threshery.operators.boxes import BoxPlot
from threshery.operators.moments import extract_column_moments, pair_moments
from threshery.operators.outliers import with_fences
from threshery.operators.quantiles import QUARTILES, exact_quantiles
from threshery.operators.reshaping import get_columns_by_kind
from threshery.operators.tallies import GroupedCounts
from threshery.operators.zscores import ColumnScale, exceeds_threshold
from threshery.plans.menu import nutrition
from threshery.plans.menu.nutrition import NUTRIENTS, RATIOS
from threshery.plans.menu.reading import read_menu
from threshery.plans.outputs import (
    Report,
    read_report,
    build_report_steps,
    build_section_steps,
)
from threshery.runtime.concurrency import run_concurrently
from threshery.runtime.files import join_path
from threshery.runtime.scratch import checkpoint
from threshery.sources.tables import replace_table

MENU_TABLE = "menu"

ITEM_REPORTS: dict[str, Report] = {
    "preview": nutrition.preview,
    "duplicate_marks": nutrition.duplicate_marks,
    "nutrient_ratios": nutrition.nutrient_ratios,
    "top_protein_density": nutrition.top_protein_density,
}

_SCATTER_COLUMNS = ["total_fat", "calories"]
_TOP_N = 5


def run_nutrition_analysis(
    spark: SparkSession, source: str, output_dir: str
) -> DataFrame:
    """Analyze a directory of menu CSV files and return the items with a nutrient outlier.

    The parsed menu is written once. Category reports are skipped if there is no category column.
    """
    column_types = {"item": StringType(), **dict.fromkeys(NUTRIENTS, DoubleType())}
    records = read_menu(spark, source, output_dir, column_types).withColumnRenamed(
        "line_id", "row_id"
    )
    menu = replace_table(records.drop("file_name"), join_path(output_dir, MENU_TABLE))
    steps = [
        partial(_write_summary_reports, menu, output_dir),
        *build_section_steps(
            menu,
            [_build_category_reports] if "category" in menu.columns else [],
            output_dir,
        ),
        *build_report_steps(menu, ITEM_REPORTS, output_dir),
    ]
    run_concurrently(spark, steps)
    return read_report(spark, output_dir, "outliers")


def _write_summary_reports(menu: DataFrame, output_dir: str) -> None:
    data = nutrition.select_data_columns(menu)
    numeric_columns = get_columns_by_kind(data, "number")

    def compute_counts_and_quartiles() -> tuple[GroupedCounts, DataFrame]:
        tallies = GroupedCounts.of(
            data, [_SCATTER_COLUMNS, *[[name] for name in data.columns]]
        )
        return tallies, checkpoint(
            exact_quantiles(
                tallies.by_each(numeric_columns), numeric_columns, QUARTILES
            )
        )

    def compute_pair_moments() -> DataFrame:
        return checkpoint(
            pair_moments(nutrition.with_ratios(data), [*numeric_columns, *RATIOS])
        )

    (tallies, quartiles), pairs = run_concurrently(
        menu.sparkSession, [compute_counts_and_quartiles, compute_pair_moments]
    )
    moments = extract_column_moments(pairs).where(
        F.col("column_name").isin(numeric_columns)
    )
    shared_stats = {"tallies": tallies, "moments": moments, "quartiles": quartiles}
    sections = [
        partial(section, **shared_stats)
        for section in (
            _build_profile_reports,
            _build_chart_reports,
            _build_extreme_item_reports,
        )
    ]
    steps = build_section_steps(menu, sections, output_dir)
    run_concurrently(
        menu.sparkSession,
        [*steps, *build_section_steps(pairs, [_build_correlation_reports], output_dir)],
    )


def _build_profile_reports(
    menu: DataFrame, tallies: GroupedCounts, moments: DataFrame, quartiles: DataFrame
) -> dict[str, DataFrame]:
    data = nutrition.select_data_columns(menu)
    value_counts = tallies.by_each(data.columns)
    sugar_counts = tallies.by("sugars")
    missing_count = sugar_counts.agg(count_rows(sugar_counts)).scalar() - F.col(
        "non_missing"
    )
    null_counts = profile.null_counts(value_counts, data.columns).withColumn(
        "missing", missing_count
    )
    return {
        "column_profile": profile.column_info(data, null_counts),
        "text_columns": profile.describe_text(value_counts),
        "numeric_columns": profile.format_description(
            profile.add_quartiles(moments, quartiles)
        ),
    }


def _build_chart_reports(
    menu: DataFrame, tallies: GroupedCounts, moments: DataFrame, quartiles: DataFrame
) -> dict[str, DataFrame]:
    value_counts = tallies.by_each(
        get_columns_by_kind(nutrition.select_data_columns(menu), "number")
    )
    return {
        "histograms": distribution.histogram(value_counts, ranges=moments),
        "nutrient_boxes": BoxPlot(value_counts, NUTRIENTS, quartiles=quartiles).stats(),
        "calorie_fat_scatter": nutrition.calorie_fat_scatter(
            tallies.by(*_SCATTER_COLUMNS)
        ),
        "pair_grid": nutrition.nutrient_pair_grid(menu, moments),
    }


def _build_extreme_item_reports(
    menu: DataFrame, tallies: GroupedCounts, moments: DataFrame, quartiles: DataFrame
) -> dict[str, DataFrame]:
    """Build the outlier, box plot flier and lowest-sodium reports from a single filtered scan."""
    column_stats = moments.join(with_fences(quartiles), "column_name").withColumn(
        "sd", non_finite_to_null(F.col("population_sd"))
    )
    nutrient_stats = column_stats.where(F.col("column_name").isin(NUTRIENTS)).collect()
    scales = dict.fromkeys(NUTRIENTS, ColumnScale(None, None, None, None, missing=0))
    scales |= {
        row.column_name: ColumnScale(row.mean, row.sd, row.min, row.max, 0)
        for row in nutrient_stats
    }
    predicates = [
        exceeds_threshold(F.abs(scale.z(F.col(name)))) for name, scale in scales.items()
    ]
    predicates += [
        ~F.col(row.column_name).between(row.lower_bound, row.upper_bound)
        for row in nutrient_stats
    ]

    lowest_sodium_rows = (
        tallies.by("sodium").orderBy(F.asc_nulls_last("sodium")).take(_TOP_N)
    )
    predicates += [F.col("sodium").eqNullSafe(row.sodium) for row in lowest_sodium_rows]
    candidates = checkpoint(
        menu.where(any_of(predicates)).select("row_id", "item", *NUTRIENTS)
    )
    return {
        "outliers": nutrition.nutrient_outliers(candidates, scales),
        "nutrient_box_fliers": BoxPlot(
            candidates, NUTRIENTS, quartiles=quartiles
        ).fliers(),
        "lowest_sodium": nutrition.lowest_sodium(candidates, _TOP_N),
    }


def _build_correlation_reports(pairs: DataFrame) -> dict[str, DataFrame]:
    """Build the correlation matrices with and without ratios.

    Each pair is computed independently, so the matrix without ratios is a subset of the full one.
    """
    matrix = correlation.corr_from_moments(pairs)
    has_ratio = matrix.col_x.isin(RATIOS) | matrix.col_y.isin(RATIOS)
    return {
        "correlations": matrix.where(~has_ratio),
        "correlations_with_ratios": matrix,
    }


def _build_category_reports(menu: DataFrame) -> dict[str, DataFrame]:
    means = checkpoint(nutrition.category_means(menu))
    return {
        "category_means": means,
        "sugar_by_category": nutrition.sugar_by_category(means),
    }
