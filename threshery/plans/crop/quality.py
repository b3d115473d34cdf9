"""Data quality reports: cleaning impact, issues by state, outliers and coverage gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshery.functions.columns import any_of
from threshery.functions.numeric import Measure
from threshery.operators.audit import find_period_gaps
from threshery.operators.outliers import flag_iqr, flag_iqr_by
from threshery.operators.sketches import approx_distinct_counts, composite_key_hash
from threshery.operators.zscores import flag_zscores
from threshery.plans.crop import rules


def cleaning_impact(cleaned_df: DataFrame) -> DataFrame:
    """Count flagged rows per crop and compare yield mean and stddev with and without them."""
    raw_yield = Measure.of(cleaned_df, "yield")
    clean_yield = raw_yield.where(rules.is_clean())
    return cleaned_df.groupBy("crop").agg(
        F.count("*").alias("records"),
        F.count_if(~rules.is_clean()).alias("flagged_records"),
        raw_yield.mean().alias("raw_avg_yield"),
        raw_yield.population_sd().alias("raw_std_dev"),
        clean_yield.mean().alias("clean_avg_yield"),
        clean_yield.population_sd().alias("clean_std_dev"),
    )


def state_quality_scorecard(raw_df: DataFrame) -> DataFrame:
    """Count padded, incomplete, flagged, duplicate-key and inconsistent rows per state."""
    is_padded = any_of(F.col(name) != F.trim(name) for name in rules.NAME_COLUMNS)
    issue_conditions = {
        "padded_records": F.col("is_padded"),
        "incomplete_records": any_of(
            F.col(name).isNull() for name in rules.BUSINESS_COLUMNS
        ),
        "flagged_records": ~rules.is_clean(),
        "inconsistent_records": any_of(rules.consistency_checks().values()),
    }
    key_counts_df = (
        rules.trim_and_flag(raw_df.withColumn("is_padded", is_padded))
        .groupBy(rules.BUSINESS_KEY)
        .agg(
            F.count("*").alias("records"),
            (F.count("*") - 1).alias("surplus_key_records"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in issue_conditions.items()
            ],
        )
    )
    issue_types = ["padded", "incomplete", "flagged", "surplus_key", "inconsistent"]
    count_columns = [
        "records",
        *[f"{issue_type}_records" for issue_type in issue_types],
    ]
    return key_counts_df.groupBy("state").agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )


def find_peer_group_outliers(measured_df: DataFrame) -> DataFrame:
    """Return yields outside the IQR fences of their crop and state group."""
    outliers_df = flag_iqr_by(measured_df, "yield", ["crop", "state"]).where(
        "is_outlier"
    )
    return outliers_df.select(
        "id", "crop", "state", "yield", "lower_bound", "upper_bound"
    )


def outlier_method_agreement(cleaned_df: DataFrame) -> DataFrame:
    """Count non-null yields by data quality flag, IQR outlier flag and z-score outlier flag."""
    non_null_df = cleaned_df.where(F.col("yield").isNotNull())
    iqr_df = flag_iqr(non_null_df, "yield", fit_where=F.col("yield") > 0)
    iqr_flagged_df = iqr_df.withColumn(
        "iqr_outlier", F.coalesce("is_outlier", F.lit(False))
    )
    flagged_df = flag_zscores(iqr_flagged_df, ["yield"]).withColumnRenamed(
        "is_outlier", "z_outlier"
    )
    grouped_by_flags = flagged_df.groupBy(
        "data_quality_flag", "iqr_outlier", "z_outlier"
    )
    return grouped_by_flags.agg(F.count("*").alias("records"))


def find_coverage_gaps(cleaned_df: DataFrame) -> DataFrame:
    """Return the ranges of missing years in each state, crop and season series."""
    gaps_df = find_period_gaps(cleaned_df, rules.SERIES_KEY, "crop_year")
    return gaps_df.withColumnRenamed("missing_periods", "missing_years")


def estimated_year_coverage(cleaned_df: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct counts of states, crops and series per year."""
    key_hashes = {
        "states_covered": composite_key_hash(["state"]),
        "crops_covered": composite_key_hash(["crop"]),
        "series_covered": composite_key_hash(rules.SERIES_KEY, count_null=True),
    }
    return approx_distinct_counts(cleaned_df, ["crop_year"], key_hashes)
