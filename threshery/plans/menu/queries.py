"""Menu reports and jobs, exposed as named queries over a directory of input tables.

Each query takes a session and the directory. Queries that write output use a new scratch directory;
call the job functions directly to choose the location. Exact queries have equivalents in ``sql/``.
"""

from pyspark.sql import DataFrame, SparkSession

from threshery.operators import distribution, profile, sketches
from threshery.plans.menu import (
    labels,
    meals,
    nutrition,
    nutrition_job,
    reading,
    recommendations,
)
from threshery.plans.outputs import save_report
from threshery.runtime.scratch import create_scratch_folder
from threshery.sources.datasets import MENU_CSV_LINES, MENU_ITEMS

# Minimum support for a frequent item name, as a fraction of the rows with a non-null name.
FREQUENT_ITEM_SUPPORT = 0.002


def _read_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return MENU_ITEMS.read(spark, data_dir)


def _read_data_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return nutrition.select_data_columns(_read_menu_items(spark, data_dir))


# CSV ingestion


def menu_nutrition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full nutrition analysis and return the items with a nutrient outlier."""
    source = MENU_CSV_LINES.path(data_dir)
    output_dir = create_scratch_folder(spark)
    outliers = nutrition_job.run_nutrition_analysis(spark, source, output_dir)
    return outliers.drop("row_id")


def menu_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV lines into typed records with normalized column names."""
    source = MENU_CSV_LINES.path(data_dir)
    output_dir = create_scratch_folder(spark)
    return reading.read_menu(spark, source, output_dir).drop("line_id")


def menu_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV column's raw name, normalized name and inferred type."""
    return reading.describe_files(spark, MENU_CSV_LINES.path(data_dir))


# Profiles


def menu_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five menu rows in file order."""
    return nutrition.preview(_read_menu_items(spark, data_dir))


def menu_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's shape and each column's type and missing value count."""
    return profile.column_info(_read_data_columns(spark, data_dir))


def menu_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric column's count, mean, standard deviation, range and exact quartiles."""
    return profile.describe_numeric(_read_data_columns(spark, data_dir))


def menu_text_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text column's non-null count, distinct count and most frequent value."""
    return profile.describe_text(_read_data_columns(spark, data_dir))


def menu_duplicate_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each row that duplicates an earlier row."""
    return nutrition.duplicate_marks(_read_menu_items(spark, data_dir))


def menu_label_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nutrition labels that violate each consistency check."""
    return labels.summarize_label_consistency(_read_menu_items(spark, data_dir))


def approx_menu_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most common item names and their frequencies in a single pass."""
    return sketches.approx_frequent_values(
        _read_menu_items(spark, data_dir), "item", FREQUENT_ITEM_SUPPORT
    )


# Comparisons


def menu_category_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each numeric column per category."""
    return nutrition.category_means(_read_menu_items(spark, data_dir))


def menu_sugar_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories by ascending mean sugar."""
    return nutrition.sugar_by_category(_read_menu_items(spark, data_dir))


def menu_nutrient_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's protein per 100 calories and fat-to-protein ratio."""
    return nutrition.nutrient_ratios(_read_menu_items(spark, data_dir))


def menu_top_protein_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five items with the most protein per 100 calories."""
    return nutrition.top_protein_density(_read_menu_items(spark, data_dir))


def menu_lowest_sodium(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five items with the least sodium."""
    return nutrition.lowest_sodium(_read_menu_items(spark, data_dir))


def menu_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate all numeric columns and both ratios, using pairwise-complete observations."""
    return nutrition.correlations_with_ratios(_read_menu_items(spark, data_dir))


# Distributions and outliers


def menu_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram of each numeric column."""
    return distribution.histogram(_read_data_columns(spark, data_dir))


def menu_pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return binned counts for a pair plot of calories, protein, fat and carbohydrates."""
    return nutrition.nutrient_pair_grid(_read_menu_items(spark, data_dir))


def menu_calorie_fat_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 2D histogram of calories against total fat, with 30 bins per axis."""
    return nutrition.calorie_fat_scatter(_read_menu_items(spark, data_dir))


def menu_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nutrient's box plot quartiles, whiskers and outlier count."""
    return nutrition.nutrient_boxes(_read_menu_items(spark, data_dir))


def menu_box_fliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nutrient values outside the box plot whiskers, with their items."""
    return nutrition.nutrient_box_fliers(_read_menu_items(spark, data_dir))


def menu_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's nutrient z-scores, flagged as an outlier if any has ``|z| > 3``."""
    return nutrition.nutrient_zscores(_read_menu_items(spark, data_dir))


def menu_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the z-score outliers, with their original nutrient values."""
    return nutrition.nutrient_outliers(_read_menu_items(spark, data_dir))


def menu_masked_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outliers found by up to ten rounds of three-sigma clipping."""
    return nutrition.masked_outliers(_read_menu_items(spark, data_dir))


# Recommendations


def menu_food_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each item to one of eight nutrient clusters and save the cluster profiles."""
    assignments, profiles = recommendations.food_clusters(
        _read_menu_items(spark, data_dir)
    )
    save_report(profiles, create_scratch_folder(spark), "cluster_profiles")
    return assignments


def menu_healthy_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most protein-dense items per category, excluding sodium outliers."""
    return recommendations.healthy_picks(_read_menu_items(spark, data_dir))


def menu_lower_sodium_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a similar non-outlier item from the same category for each sodium outlier."""
    return recommendations.lower_sodium_swaps(_read_menu_items(spark, data_dir))


def menu_balanced_meal_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a side and a drink that make each eligible main dish a balanced meal."""
    return meals.balanced_meals(_read_menu_items(spark, data_dir))
