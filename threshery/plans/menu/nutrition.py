"""Nutrition reports on a menu table with data columns and a unique ``row_id`` in file order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshery.functions.numeric import ratio, scaled_ratio
from threshery.operators import (
    audit,
    boxes,
    correlation,
    distribution,
    grouped,
    ordering,
    zscores,
)

NUTRIENTS = ["calories", "total_fat", "protein", "carbohydrates", "sodium", "sugars"]
PAIR_PLOT_NUTRIENTS = ["calories", "protein", "total_fat", "carbohydrates"]
RATIOS = ["protein_per_100cal", "fat_protein_ratio"]


def select_data_columns(menu: DataFrame) -> DataFrame:
    """Drop ``row_id``, which is an identifier rather than a measurement."""
    return menu.drop("row_id")


def with_ratios(menu: DataFrame) -> DataFrame:
    """Add protein per 100 calories and the fat-to-protein ratio. Nonzero over zero is infinite."""
    return menu.withColumns(
        {
            "protein_per_100cal": scaled_ratio(F.col("protein"), F.col("calories")),
            "fat_protein_ratio": ratio(F.col("total_fat"), F.col("protein")),
        }
    )


def preview(menu: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in file order."""
    return ordering.first_rows(menu, n, ["row_id"])


def duplicate_marks(menu: DataFrame) -> DataFrame:
    """Flag each row that duplicates an earlier row across all data columns."""
    return audit.mark_duplicates(menu, "row_id").select("row_id", "is_duplicate")


def nutrient_ratios(menu: DataFrame) -> DataFrame:
    """Return each item's protein per 100 calories and fat-to-protein ratio."""
    return with_ratios(menu).select("row_id", "item", *RATIOS)


def category_means(menu: DataFrame) -> DataFrame:
    """Return each numeric column's mean per category; empty if there is no category column."""
    return grouped.group_means(
        _ensure_category_column(select_data_columns(menu)), "category"
    )


def sugar_by_category(menu: DataFrame) -> DataFrame:
    """Return categories by ascending mean sugar; empty if there is no category column."""
    return grouped.sorted_group_mean(
        _ensure_category_column(menu), "category", "sugars"
    )


def top_protein_density(menu: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` items with the most protein per calorie, breaking ties by file order."""
    densities = with_ratios(menu).select("row_id", "item", "protein_per_100cal")
    return ordering.n_largest(densities, "protein_per_100cal", ["row_id"], n)


def lowest_sodium(menu: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` items with the least sodium, breaking ties by file order."""
    return ordering.n_smallest(
        menu.select("row_id", "item", "sodium"), "sodium", ["row_id"], n
    )


def correlations_with_ratios(menu: DataFrame) -> DataFrame:
    """Compute pairwise correlations of all numeric columns and the two ratios."""
    return correlation.corr_pairwise(with_ratios(select_data_columns(menu)))


def nutrient_pair_grid(menu: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """Return pair plot data for calories and the three macronutrients."""
    return distribution.pair_grid(menu, PAIR_PLOT_NUTRIENTS, ranges=ranges)


def calorie_fat_scatter(menu: DataFrame) -> DataFrame:
    """Return a 2D histogram of calories against total fat."""
    return distribution.scatter_density(menu, ["total_fat"], "calories").drop(
        "predictor"
    )


def nutrient_boxes(menu: DataFrame) -> DataFrame:
    """Return each nutrient's box plot quartiles, whiskers and outlier count."""
    return boxes.box_stats(menu, NUTRIENTS).withColumnRenamed("column_name", "nutrient")


def nutrient_box_fliers(menu: DataFrame) -> DataFrame:
    """Return the nutrient values outside the box plot whiskers, with their items."""
    fliers = boxes.box_outliers(menu, NUTRIENTS)
    return fliers.select(
        "row_id", "item", F.col("column_name").alias("nutrient"), "value", "side"
    )


def nutrient_zscores(menu: DataFrame) -> DataFrame:
    """Return each item's nutrient z-scores, flagged as an outlier if any has ``|z| > 3``."""
    zscore_columns = [f"{name}_z" for name in NUTRIENTS]
    return zscores.flag_zscores(menu, NUTRIENTS).select(
        "row_id", "item", *zscore_columns, "is_outlier"
    )


def nutrient_outliers(
    menu: DataFrame, scales: dict[str, zscores.ColumnScale] | None = None
) -> DataFrame:
    """Return the items with a nutrient more than three standard deviations from its mean."""
    outliers = zscores.zscore_outliers(menu, NUTRIENTS, scales=scales)
    return outliers.select("row_id", "item", *NUTRIENTS)


def masked_outliers(menu: DataFrame) -> DataFrame:
    """Return the items removed by iterative three-sigma clipping, and the round of each removal."""
    removed = zscores.sigma_clip(menu, NUTRIENTS)
    return removed.select(
        "row_id", "item", F.col("removed_in_pass").alias("removed_in_round")
    )


def _ensure_category_column(menu: DataFrame) -> DataFrame:
    """Add a null ``category`` if missing, so category reports are planned as empty with no scan."""
    if "category" in menu.columns:
        return menu
    return menu.withColumn("category", F.lit(None).cast("string"))
