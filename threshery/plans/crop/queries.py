"""Crop reports and jobs, exposed as named queries over a directory of input tables.

Each query takes a SparkSession and the data directory. Queries that write output use a new scratch
directory; call the job functions directly to choose the output location. Queries with exact
results have SQL equivalents in ``sql/``.
"""

from pyspark.sql import DataFrame, SparkSession

from threshery.operators import (
    audit,
    boxes,
    correlation,
    distribution,
    grouped,
    ordering,
    outliers,
    profile,
    ranks,
    regression,
    robust,
    sketches,
    spelling,
)
from threshery.plans.crop import (
    audits,
    cleaning_job,
    dashboard,
    deliveries,
    end_to_end,
    exploration,
    exploration_job,
    exports,
    factors,
    forecast,
    history,
    loading,
    quality,
    repair_job,
    repairs,
    reviews,
    rules,
)
from threshery.plans.crop.rules import (
    BUSINESS_COLUMNS,
    NUMERIC_COLUMNS,
    YIELD_PREDICTORS,
)
from threshery.runtime.files import join_path
from threshery.runtime.scratch import create_scratch_folder
from threshery.sources.datasets import (
    CROP_CSV_LINES,
    CROP_DELIVERIES,
    CROP_REVIEWS,
    CROP_YIELD_RAW,
)

SCATTER_SAMPLE_SIZE = 1000


def _load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return CROP_YIELD_RAW.read(spark, data_dir)


def _load_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.trim_and_flag(_load_raw(spark, data_dir))


def _load_clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.get_clean_observations(_load_raw(spark, data_dir))


def _load_measured_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.get_measured_observations(_load_raw(spark, data_dir))


def _build_clean_export(spark: SparkSession, data_dir: str) -> exports.ExportSpec:
    return exports.export_clean(
        rules.trim_and_flag(_load_clean_observations(spark, data_dir))
    )


# End-to-end jobs


def crop_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV lines into the typed raw table, quarantining invalid lines."""
    source = CROP_CSV_LINES.path(data_dir)
    output_dir = create_scratch_folder(spark)
    return loading.load_raw_table(spark, source, output_dir).drop("created_at")


def crop_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit, trim, flag, store, validate and export the raw table; return the cleaned table."""
    cleaned_df = cleaning_job.run_cleaning(
        spark, CROP_YIELD_RAW.path(data_dir), create_scratch_folder(spark)
    )
    return cleaned_df.drop("report_id", "created_at")


def crop_eda_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean rows, run the full EDA on the exported files and return key findings."""
    output_dir = create_scratch_folder(spark)
    _build_clean_export(spark, data_dir).write(output_dir)
    export_dir = join_path(output_dir, exports.CLEAN_EXPORT)
    return exploration_job.run_exploration(spark, export_dir, output_dir)


def crop_files_to_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run load, cleaning, export and EDA as one restartable job with row count reconciliation."""
    source = CROP_CSV_LINES.path(data_dir)
    output_dir = create_scratch_folder(spark)
    return end_to_end.run_files_to_findings(spark, source, output_dir)


def crop_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize spellings, deduplicate, and repair yield and rainfall, logging every change."""
    return repair_job.run_repairs(
        spark, CROP_YIELD_RAW.path(data_dir), create_scratch_folder(spark)
    )


def crop_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cube of clean yield, production and area by crop, year, season and state."""
    return dashboard.run_dashboard(
        spark, CROP_YIELD_RAW.path(data_dir), create_scratch_folder(spark)
    )


# Incremental updates


def crop_delivery_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table, then append each delivered report exactly once."""
    source = CROP_DELIVERIES.path(data_dir)
    raw_table = CROP_YIELD_RAW.path(data_dir)
    appended_df = deliveries.run_append(
        spark, source, create_scratch_folder(spark), raw_table
    )
    return appended_df.drop("cleaning_notes", "created_at")


def crop_delivery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one observation per business key, then upsert the delivered revisions."""
    source = CROP_DELIVERIES.path(data_dir)
    raw_table = CROP_YIELD_RAW.path(data_dir)
    current_df = deliveries.run_upsert(
        spark, source, create_scratch_folder(spark), raw_table
    )
    return current_df.drop("reported_at")


def crop_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each observation with its validity period (SCD Type 2)."""
    source = CROP_DELIVERIES.path(data_dir)
    raw_table = CROP_YIELD_RAW.path(data_dir)
    return history.run_history(spark, source, create_scratch_folder(spark), raw_table)


def crop_delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between each crop's delivered and historical yields, e.g. from a unit change."""
    return factors.detect_delivery_drift(
        _load_raw(spark, data_dir), CROP_DELIVERIES.read(spark, data_dir)
    )


def crop_review_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flagged observations, then override flags and yields with manual reviews."""
    source = CROP_REVIEWS.path(data_dir)
    raw_table = CROP_YIELD_RAW.path(data_dir)
    merged_df = reviews.run_merge(
        spark, source, create_scratch_folder(spark), raw_table
    )
    return merged_df.select("raw_id", "yield", "data_quality_flag", "review_id")


def crop_review_flag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each manually entered verdict against the four data quality flags."""
    return reviews.validate_verdicts(CROP_REVIEWS.read(spark, data_dir))


def crop_review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often manual reviews confirm or override the rule-based flags."""
    return reviews.summarize_rule_agreement(
        _load_cleaned(spark, data_dir), CROP_REVIEWS.read(spark, data_dir)
    )


# File ingestion and export


def crop_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV lines the raw load would reject, with reasons, for providers to fix."""
    return loading.quarantine_rejects(
        spark, CROP_CSV_LINES.path(data_dir), create_scratch_folder(spark)
    )


def crop_csv_trimmed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV lines permissively: trim fields, treat NA as null, parse numbers as doubles."""
    source = CROP_CSV_LINES.path(data_dir)
    output_dir = create_scratch_folder(spark)
    return loading.read_csv_permissive(spark, source, output_dir)


def crop_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean observations as CSV, sorted by year, state and crop."""
    return _build_clean_export(spark, data_dir).write_numbered(
        create_scratch_folder(spark)
    )


def crop_flagged_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export flagged observations and their notes as CSV, sorted by flag, then year descending."""
    flagged_df = rules.get_flagged_observations(_load_raw(spark, data_dir))
    return exports.export_flagged(flagged_df).write_numbered(
        create_scratch_folder(spark)
    )


def crop_season_summary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export yield statistics per season as CSV, highest-yielding season first."""
    ranking_df = exploration.seasons_detailed(_load_clean_observations(spark, data_dir))
    return exports.export_ranking(
        ranking_df, create_scratch_folder(spark), "seasonal_summary"
    )


def crop_top_states_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the top 10 states by yield as CSV, with production and area."""
    ranking_df = exploration.top_states_detailed(
        _load_clean_observations(spark, data_dir)
    )
    return exports.export_ranking(
        ranking_df, create_scratch_folder(spark), "top_states"
    )


def crop_top_crops_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ten highest-yielding crops as CSV, with production, area and rainfall."""
    ranking_df = exploration.top_crops_detailed(
        _load_clean_observations(spark, data_dir)
    )
    return exports.export_ranking(ranking_df, create_scratch_folder(spark), "top_crops")


# Raw table audits


def crop_raw_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's row count, distinct name counts and year range."""
    return audits.raw_overview(_load_raw(spark, data_dir))


def crop_season_padding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw season values with their byte lengths to reveal whitespace padding."""
    return audits.season_padding(_load_raw(spark, data_dir))


def crop_raw_yield_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw yield: range, mean, spread, and counts of zero and extreme values."""
    return audits.raw_yield_profile(_load_raw(spark, data_dir))


def crop_raw_yield_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR fences from the positive raw yields and count the rows outside them."""
    return audits.raw_yield_fences(_load_raw(spark, data_dir))


def crop_zero_yield_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent zero yields, to distinguish crop failures from entry errors."""
    return audits.zero_yield_inspection(_load_raw(spark, data_dir))


def crop_state_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each type of data quality issue per state to identify sources of bad data."""
    return quality.state_quality_scorecard(_load_raw(spark, data_dir))


# Cleaned table checks


def crop_flag_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of observations for each data quality flag."""
    return audits.flag_shares(_load_cleaned(spark, data_dir))


def crop_clean_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct name counts and yield statistics of the clean observations."""
    return audits.clean_statistics(_load_clean_observations(spark, data_dir))


def crop_season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per trimmed season to confirm that padded variants were merged."""
    return audits.season_counts(_load_cleaned(spark, data_dir))


def crop_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate business keys, sorted by row count descending."""
    return audits.repeated_keys(_load_cleaned(spark, data_dir))


def crop_consistency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many observations have an area, production and yield that cannot all be true."""
    return audits.consistency_violations(_load_cleaned(spark, data_dir))


def crop_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations, states and crops per year."""
    return audits.year_coverage(_load_cleaned(spark, data_dir))


def crop_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing year ranges per state, crop and season series so reports can be requested."""
    return quality.find_coverage_gaps(_load_cleaned(spark, data_dir))


def crop_cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged rows per crop and compare yield mean and stddev with and without them."""
    return quality.cleaning_impact(_load_cleaned(spark, data_dir))


def crop_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that differ only in case or whitespace after trimming."""
    return spelling.find_spelling_variants(
        _load_cleaned(spark, data_dir), rules.NAME_COLUMNS
    )


# Suggested repairs


def crop_standardised_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's business key with names normalized to their canonical spelling."""
    keys_df = _load_cleaned(spark, data_dir).select("id", *rules.BUSINESS_KEY)
    return spelling.normalize_spellings(keys_df, rules.NAME_COLUMNS)


def crop_yield_unit_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find yields that differ from production / area by a power of ten and suggest corrections."""
    return repairs.find_unit_errors(_load_cleaned(spark, data_dir))


def crop_rainfall_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or inconsistent rainfall and suggest the mode for that state and year."""
    return repairs.suggest_rainfall_repairs(_load_cleaned(spark, data_dir))


# Clean data profiling


def crop_dataset_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape, distinct name counts and year range of the clean data."""
    return exploration.dataset_info(_load_clean_observations(spark, data_dir))


def crop_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and completeness of each business column in the clean data."""
    return profile.column_info(
        _load_clean_observations(spark, data_dir).select(BUSINESS_COLUMNS)
    )


def crop_head_and_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six and last six clean observations in load order."""
    return exploration.head_and_tail(_load_clean_observations(spark, data_dir), ["id"])


def crop_missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in the clean data, highest count first."""
    return profile.missing_summary(
        _load_clean_observations(spark, data_dir).select(BUSINESS_COLUMNS)
    )


def crop_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean observations that duplicate another row across all business columns."""
    return audit.duplicate_count(
        _load_clean_observations(spark, data_dir), BUSINESS_COLUMNS
    )


def crop_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range, exact quartiles, mean and missing count of each numeric column."""
    return profile.six_number_summary(
        _load_clean_observations(spark, data_dir), NUMERIC_COLUMNS
    )


def crop_detailed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seven rounded statistics for each numeric column as a single wide row."""
    return exploration.detailed_statistics(_load_clean_observations(spark, data_dir))


def crop_eda_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dataset info, yield statistics, correlations and three rankings as one nested row."""
    return exploration.eda_summary(_load_clean_observations(spark, data_dir))


# Rankings and trends


def crop_clean_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 crops by mean yield, excluding flagged rows."""
    return audits.top_crops_clean(_load_clean_observations(spark, data_dir))


def crop_state_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 states by mean clean yield, with their total production."""
    return audits.state_productivity(_load_clean_observations(spark, data_dir))


def crop_yield_by_crop_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the top 15 crops by yield with at least 50 observations."""
    return exploration.top_crops(_load_clean_observations(spark, data_dir))


def crop_yield_by_state_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the top 15 states by yield with at least 100 observations."""
    return exploration.top_states(_load_clean_observations(spark, data_dir))


def crop_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median yield per year."""
    return grouped.yearly_trend(
        _load_clean_observations(spark, data_dir), "crop_year", "yield"
    )


def crop_series_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the annual yield trend for each state, crop and season series."""
    measured_df = _load_measured_observations(spark, data_dir)
    trends_df = regression.series_trends(
        measured_df, rules.SERIES_KEY, "crop_year", "yield"
    )
    column_renames = {
        "periods": "years",
        "first_period": "first_year",
        "last_period": "last_year",
    }
    return trends_df.withColumnsRenamed(column_renames)


# Distributions


def crop_yield_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of yield."""
    return distribution.histogram_centered(
        _load_measured_observations(spark, data_dir), "yield"
    )


def crop_log_yield_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of ln(yield + 1), which suits the long-tailed distribution."""
    return distribution.histogram_log(
        _load_measured_observations(spark, data_dir), "yield"
    )


def crop_season_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yield box plot statistics per season: quartiles, whiskers and outliers."""
    return boxes.box_stats_by(
        _load_measured_observations(spark, data_dir), "yield", "season"
    )


def crop_season_box_fliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations outside the whiskers of their season's box plot."""
    outliers_df = boxes.box_outliers(
        _load_measured_observations(spark, data_dir), ["yield"], ["season"]
    )
    return outliers_df.select("id", "season", "yield", "side")


def crop_scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30x30 2D histograms of yield against each of area, rainfall and fertilizer."""
    return distribution.scatter_density(
        _load_measured_observations(spark, data_dir), YIELD_PREDICTORS, "yield"
    )


def crop_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 1,000 observations for scatter plots."""
    points_df = _load_measured_observations(spark, data_dir).select(
        "id", *YIELD_PREDICTORS, "yield"
    )
    return ordering.uniform_sample(points_df, "id", SCATTER_SAMPLE_SIZE)


# Outliers


def crop_yield_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean observation with the global yield quartiles and an outlier flag."""
    flagged_df = outliers.flag_iqr(_load_clean_observations(spark, data_dir), "yield")
    return flagged_df.select("id", "yield", "q1", "q3", "is_outlier")


def crop_yield_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share, range and mean of clean yields outside the IQR fences."""
    return outliers.outlier_summary(_load_clean_observations(spark, data_dir), "yield")


def crop_peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find yields that are outliers within their crop and state group."""
    return quality.find_peer_group_outliers(
        _load_measured_observations(spark, data_dir)
    )


def crop_outlier_method_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how the cleaning rules, IQR fences and z-scores classify raw yields."""
    return quality.outlier_method_agreement(_load_cleaned(spark, data_dir))


# Correlations and models


def crop_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric columns over complete cases."""
    return correlation.corr_complete(
        _load_measured_observations(spark, data_dir), NUMERIC_COLUMNS
    )


def crop_yield_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric columns by the strength of their correlation with yield."""
    return correlation.corr_with_target(
        _load_measured_observations(spark, data_dir), "yield", NUMERIC_COLUMNS
    )


def crop_yield_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric columns by Spearman correlation with yield, which is robust to outliers."""
    correlations_df = ranks.spearman_correlations(
        _load_measured_observations(spark, data_dir), "yield", NUMERIC_COLUMNS
    )
    ranked_df = correlation.rank_by_abs_correlation(
        correlations_df, NUMERIC_COLUMNS, digits=None
    )
    return ranked_df.withColumnRenamed("r", "rho")


def crop_correlation_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upper triangle of the correlation matrix, with similar variables adjacent."""
    return correlation.corr_heatmap(
        _load_measured_observations(spark, data_dir), NUMERIC_COLUMNS
    )


def crop_yield_linear_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a simple linear regression of yield on each of area, rainfall and fertilizer."""
    return regression.linear_fit(
        _load_measured_observations(spark, data_dir), "yield", YIELD_PREDICTORS
    )


def crop_yield_fit_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three yield regressions and their 95% confidence bands on a uniform grid."""
    return regression.linear_fit_band(
        _load_measured_observations(spark, data_dir), "yield", YIELD_PREDICTORS
    )


def crop_yield_multiple_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiple linear regression of yield on area, rainfall and fertilizer."""
    return regression.multiple_regression(
        _load_measured_observations(spark, data_dir), "yield", YIELD_PREDICTORS
    )


def crop_yield_robust_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the three yield regressions with Huber loss to limit the influence of outliers."""
    return robust.huber_fit(
        _load_measured_observations(spark, data_dir), "yield", YIELD_PREDICTORS
    )


def crop_yield_factor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate the additive effects of crop, year, season and state on ln(yield)."""
    return factors.run_factor_effects(
        spark, CROP_YIELD_RAW.path(data_dir), create_scratch_folder(spark)
    )


def crop_yield_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict yields after 2016 from earlier harvests, and save model and baseline errors."""
    predictions_df = forecast.run_forecast(
        spark, CROP_YIELD_RAW.path(data_dir), create_scratch_folder(spark)
    )
    return predictions_df.select("id", "yield", "predicted_yield")


# Single-pass approximations


def approx_crop_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each numeric column in the clean data."""
    quartiles_df = sketches.approx_quantiles(
        _load_clean_observations(spark, data_dir), NUMERIC_COLUMNS, [25, 50, 75]
    )
    return quartiles_df.withColumnRenamed("column_name", "variable")


def approx_crop_yield_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers per crop using IQR fences from approximate quartiles."""
    return sketches.approx_fences(
        _load_measured_observations(spark, data_dir), "yield", ["crop"]
    )


def approx_crop_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of states, crops and series per year."""
    return quality.estimated_year_coverage(_load_cleaned(spark, data_dir))
