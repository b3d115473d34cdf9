"""Menu recommendations: food clusters, high-protein picks and lower-sodium substitutes."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threshery.operators.cleaning import filter_complete_rows
from threshery.operators.clustering import kmeans
from threshery.operators.neighbours import find_nearest_neighbours
from threshery.operators.ordering import top_per_group
from threshery.operators.zscores import exceeds_threshold, with_zscores
from threshery.plans.menu.meals import balanced_meals
from threshery.plans.menu.nutrition import NUTRIENTS, with_ratios
from threshery.plans.outputs import build_report_steps, build_section_steps
from threshery.runtime.concurrency import run_concurrently
from threshery.sources.tables import read_table

_ZSCORE_COLUMNS = [f"{name}_z" for name in NUTRIENTS]


class FoodClusters(NamedTuple):
    """Each item's ``cluster`` and ``distance``, and each cluster's size and mean nutrients."""

    members: DataFrame
    profiles: DataFrame


def run_recommendations(
    spark: SparkSession, menu_table: str, output_dir: str
) -> DataFrame:
    """Write the cluster, healthy pick, sodium swap and meal reports, and return balanced meals."""

    def build_cluster_reports(items: DataFrame) -> dict[str, DataFrame]:
        members, profiles = food_clusters(items)
        return {"food_clusters": members, "cluster_profiles": profiles}

    menu = read_table(spark, menu_table)
    reports = {
        "balanced_meals": balanced_meals,
        "lower_sodium_swaps": lower_sodium_swaps,
        "healthy_picks": healthy_picks,
    }
    steps = [
        *build_report_steps(menu, reports, output_dir),
        *build_section_steps(menu, [build_cluster_reports], output_dir),
    ]
    meals, *_ = run_concurrently(spark, steps)
    return meals


def food_clusters(menu: DataFrame, k: int = 8) -> FoodClusters:
    """Cluster items with complete nutrient data using k-means on their nutrient z-scores."""
    clustered = kmeans(_standardise_nutrients(menu), _ZSCORE_COLUMNS, k)
    profiles = clustered.groupBy("cluster").agg(
        F.count("*").alias("items"), *[F.avg(name).alias(name) for name in NUTRIENTS]
    )
    return FoodClusters(clustered.select("row_id", "cluster", "distance"), profiles)


def healthy_picks(menu: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` items per category by protein per calorie, excluding sodium outliers."""
    candidates = (
        with_zscores(menu, ["sodium"])
        .dropna(subset=["category", "protein", "sodium"])
        .where((F.col("calories") > 0) & ~exceeds_threshold(F.col("sodium_z")))
    )
    order_by = [F.desc("protein_per_100cal"), "row_id"]
    picks = top_per_group(with_ratios(candidates), ["category"], order_by, n)
    return picks.select(
        "category", "position", "row_id", "item", "protein_per_100cal", "sodium"
    )


def lower_sodium_swaps(menu: DataFrame) -> DataFrame:
    """Match each sodium outlier to the nearest non-outlier in its category by other nutrients."""
    items = _standardise_nutrients(menu.where(F.col("category").isNotNull()))
    is_outlier = exceeds_threshold(F.col("sodium_z"))
    feature_cols = [name for name in _ZSCORE_COLUMNS if name != "sodium_z"]
    swaps = find_nearest_neighbours(
        items.where(is_outlier),
        items.where(~is_outlier),
        "row_id",
        feature_cols,
        ["category"],
        ["sodium"],
    )
    return swaps.select(
        "row_id",
        F.col("neighbour_row_id").alias("swap_row_id"),
        "distance",
        F.try_subtract("sodium", "neighbour_sodium").alias("sodium_saved"),
    )


def _standardise_nutrients(menu: DataFrame) -> DataFrame:
    """Keep rows with all six nutrients and add z-scores, using 0 for a constant nutrient."""
    return with_zscores(filter_complete_rows(menu, NUTRIENTS), NUTRIENTS).fillna(
        0.0, _ZSCORE_COLUMNS
    )
