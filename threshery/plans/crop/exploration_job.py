"""Exploration job: build profiles, chart tables, summaries and findings from the clean export.

Reports share scans of the data: one pre-aggregation for all counts, means and ranges, one quantile
computation for all quartiles, and one set of moments each for the correlations and the linear fits.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threshery.operators import audit, correlation, distribution, profile, regression
from threshery.operators.boxes import BoxPlot
from threshery.operators.grouped import yearly_trend
from threshery.operators.outliers import outlier_summary
from threshery.operators.quantiles import QUARTILES, quantiles_by_groupings
from threshery.operators.tallies import GroupedCounts
from threshery.plans.crop import exploration
from threshery.plans.crop.exports import export_ranking
from threshery.plans.crop.rules import (
    BUSINESS_COLUMNS,
    BUSINESS_KEY,
    NAME_COLUMNS,
    NUMERIC_COLUMNS,
    YIELD_PREDICTORS,
)
from threshery.plans.outputs import build_report_steps, save_report, build_section_steps
from threshery.runtime.concurrency import run_concurrently
from threshery.runtime.scratch import checkpoint, stage
from threshery.sources.csv_exports import is_export, read_export
from threshery.sources.csv_records import TRIMMED_DIALECT, scan_csv
from threshery.sources.datasets import HARVEST_COLUMNS, build_schema

FINDINGS_REPORT = "key_findings"

_FILE_ORDER_COLUMNS = ["file_name", "row_counter"]


def run_exploration(spark: SparkSession, export_dir: str, output_dir: str) -> DataFrame:
    """Analyze a clean export (CSV files with headers) and return the key findings."""
    with_file_order = read_clean_export(spark, export_dir)
    clean = with_file_order.select(BUSINESS_COLUMNS)
    build_preview = partial(exploration.head_and_tail, order_by=_FILE_ORDER_COLUMNS)
    steps = [
        partial(_write_descriptive_reports, clean, output_dir),
        *build_section_steps(
            clean, [_build_correlation_reports, _build_regression_reports], output_dir
        ),
        *build_report_steps(
            clean, {"duplicate_count": audit.duplicate_count}, output_dir
        ),
        *build_report_steps(
            with_file_order, {"head_and_tail": build_preview}, output_dir
        ),
    ]
    findings, *_ = run_concurrently(spark, steps)
    return findings


def read_clean_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Parse the export once for all reports, trimming names and reading empty and NA as null.

    External files can be arbitrarily large, so they are read with the splittable CSV reader.
    """
    schema = build_schema(HARVEST_COLUMNS)
    if is_export(spark, export_dir):
        return stage(
            TRIMMED_DIALECT.apply(read_export(spark, export_dir, schema), NAME_COLUMNS)
        )
    records = scan_csv(spark, export_dir, schema, TRIMMED_DIALECT, with_origin=True)
    return stage(records.toDF(*_FILE_ORDER_COLUMNS, *schema.names))


def tally_by_key(clean: DataFrame) -> GroupedCounts:
    """Pre-aggregate the measures used in the rankings by each of crop, year, season and state."""
    measures = ["yield", "production", "area", "annual_rainfall"]
    return GroupedCounts.of(clean, [[key] for key in BUSINESS_KEY], measures)


def summarize(
    tallies: GroupedCounts, season_quantiles: DataFrame, output_dir: str
) -> DataFrame:
    """Write the season, state and crop summaries as CSV; save and return the key findings."""
    by_season = tallies.by("season")
    rankings = exploration.Rankings(
        exploration.seasons_detailed(by_season, season_quantiles),
        exploration.top_states_detailed(tallies.by("state")),
        exploration.top_crops_detailed(tallies.by("crop")),
    )
    steps = [
        partial(export_ranking, ranking, output_dir, name)
        for name, ranking in rankings._asdict().items()
    ]
    exported = exploration.Rankings(*run_concurrently(by_season.sparkSession, steps))
    return save_report(
        exploration.key_findings(by_season, exported), output_dir, FINDINGS_REPORT
    )


def _write_descriptive_reports(clean: DataFrame, output_dir: str) -> DataFrame:
    """Write the reports based on grouped counts, moments and quartiles; return the key findings."""
    columns_by_grouping = {
        (): NUMERIC_COLUMNS,
        ("season",): ["yield"],
        ("crop_year",): ["yield"],
    }
    aggregation_steps = [
        partial(tally_by_key, clean),
        partial(checkpoint, profile.column_moments(clean, NUMERIC_COLUMNS)),
        partial(quantiles_by_groupings, clean, columns_by_grouping, QUARTILES),
    ]
    tallies, moments, (overall, by_season, by_year) = run_concurrently(
        clean.sparkSession, aggregation_steps
    )
    sections = [
        partial(_build_statistics_reports, moments=moments, quartiles=overall),
        partial(_build_column_reports, moments=moments, tallies=tallies),
        partial(_build_histogram_reports, moments=moments),
        partial(
            _build_comparison_reports,
            tallies=tallies,
            by_season=by_season,
            by_year=by_year,
        ),
    ]
    summary_step = partial(summarize, tallies, by_season, output_dir)
    return run_concurrently(
        clean.sparkSession,
        [summary_step, *build_section_steps(clean, sections, output_dir)],
    )[0]


def _build_statistics_reports(
    clean: DataFrame, moments: DataFrame, quartiles: DataFrame
) -> dict[str, DataFrame]:
    statistics = profile.add_quartiles(moments, quartiles)
    wide_stats = profile.pivot_to_wide_row(
        statistics, NUMERIC_COLUMNS, exploration.DETAILED_STATISTICS
    )
    outliers = outlier_summary(clean, "yield", quartiles.where("column_name = 'yield'"))
    return {
        "numeric_summary": statistics,
        "detailed_statistics": wide_stats,
        "yield_outliers": outliers,
    }


def _build_column_reports(
    clean: DataFrame, moments: DataFrame, tallies: GroupedCounts
) -> dict[str, DataFrame]:
    counts = moments.selectExpr("column_name", "count AS non_missing", "missing")
    for name in NAME_COLUMNS:
        counts = counts.unionByName(profile.null_counts(tallies.by(name), [name]))
    column_info = checkpoint(
        profile.column_info(clean, counts.coalesce(1)).orderBy("position")
    )

    distinct_counts = [
        tallies.by(name).agg(F.count("*")).scalar().alias(label)
        for label, name in exploration.DISTINCT_COUNT_COLUMNS.items()
    ]
    year_summary = profile.cardinalities(tallies.by("crop_year"), {}, "crop_year")
    column_count = F.lit(len(clean.columns)).alias("total_columns")
    return {
        "column_types": column_info,
        "missing_values": profile.rank_by_missing_count(column_info, clean.columns),
        "dataset_info": year_summary.select(
            "total_records", column_count, *distinct_counts, *year_summary.columns[2:]
        ),
    }


def _build_histogram_reports(
    clean: DataFrame, moments: DataFrame
) -> dict[str, DataFrame]:
    scales = {"yield_histogram": F.col, "log_yield_histogram": F.log1p}
    values = clean.select(
        [scale("yield").alias(name) for name, scale in scales.items()]
    )
    range_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[scale(bound).alias(bound) for bound in ("min", "max")]
        )
        for name, scale in scales.items()
    ]
    ranges = moments.where("column_name = 'yield'").select(
        F.inline(F.array(range_structs))
    )
    bins = checkpoint(
        distribution.centered_histograms(values, list(scales), ranges=ranges)
    )
    return {
        name: bins.where(F.col("column_name") == name).drop("column_name")
        for name in scales
    }


def _build_comparison_reports(
    clean: DataFrame, tallies: GroupedCounts, by_season: DataFrame, by_year: DataFrame
) -> dict[str, DataFrame]:
    box_plot = BoxPlot(clean, ["yield"], ["season"], by_season)
    return {
        "season_boxes": box_plot.stats(),
        "season_box_fliers": box_plot.fliers(),
        "yearly_trend": yearly_trend(
            tallies.by("crop_year"), "crop_year", "yield", by_year
        ),
        "yield_by_crop": exploration.top_crops(tallies.by("crop")),
        "yield_by_state": exploration.top_states(tallies.by("state")),
    }


def _build_correlation_reports(clean: DataFrame) -> dict[str, DataFrame]:
    matrix = checkpoint(correlation.corr_complete(clean, NUMERIC_COLUMNS))
    yield_correlations = matrix.where("col_y = 'yield'").selectExpr(
        "col_x AS variable", "r"
    )
    return {
        "correlation_matrix": matrix,
        "correlation_heatmap": correlation.heatmap_layout(matrix, NUMERIC_COLUMNS),
        "yield_correlations": correlation.rank_by_abs_correlation(
            yield_correlations, NUMERIC_COLUMNS
        ),
    }


def _build_regression_reports(clean: DataFrame) -> dict[str, DataFrame]:
    fits = checkpoint(regression.line_moments(clean, "yield", YIELD_PREDICTORS))
    ranges = fits.withColumnRenamed("predictor", "column_name")
    density = distribution.scatter_density(
        clean, YIELD_PREDICTORS, "yield", ranges=ranges
    )
    return {
        "linear_fits": fits.select(regression.LINE_COLUMNS),
        "fit_bands": regression.confidence_bands(fits),
        "scatter_density": density,
    }
