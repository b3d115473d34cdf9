"""Labelled reports for the cleaning job: raw table audits and cleaned table validations.

Aggregate-only reports also accept pre-aggregated counts that have their conditions as grouping keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshery.functions.numeric import Measure
from threshery.operators import audit, profile
from threshery.operators.grouped import top_k_groups
from threshery.operators.ordering import get_first_matching_rows, top_rows
from threshery.operators.outliers import flag_iqr, iqr_fences, summarize_fences
from threshery.operators.reshaping import project
from threshery.plans.crop import rules

_DISTINCT_COUNT_COLUMNS = {"unique_crops": "crop", "unique_states": "state"}


def raw_overview(raw: DataFrame) -> DataFrame:
    """Report the row count, distinct crop, state and season counts, and year range."""
    dims = {**_DISTINCT_COUNT_COLUMNS, "unique_seasons": "season"}
    return project(
        profile.table_overview(raw, dims, "crop_year"), label="Data Quality Overview"
    )


def season_padding(raw: DataFrame) -> DataFrame:
    """Report each distinct raw season value with its byte length and frequency."""
    return project(audit.audit_padding(raw, "season"), label="Season Name Issues")


def raw_yield_profile(raw: DataFrame) -> DataFrame:
    """Report the range, mean and spread of yield, and the counts of zero and extreme yields."""
    suspect_checks = _reuse_precomputed_conditions(raw, rules.suspect_yield_checks())
    return project(
        profile.measure_profile(raw, "yield", suspect_checks),
        label="Yield Distribution",
    )


def raw_yield_fences(raw: DataFrame) -> DataFrame:
    """Report the IQR fences of positive yields and the outlier count across all yields."""
    has_outlier_flag = "is_outlier" in raw.columns
    fences = (
        summarize_fences(raw)
        if has_outlier_flag
        else iqr_fences(raw, "yield", F.col("yield") > 0)
    )
    return project(fences, label="Outlier Analysis")


def add_yield_audit_columns(raw: DataFrame) -> DataFrame:
    """Add the condition and fence columns needed as keys to pre-aggregate the two reports above."""
    return flag_iqr(raw, "yield", F.col("yield") > 0).withColumns(
        rules.suspect_yield_checks()
    )


def zero_yield_inspection(raw: DataFrame, n: int = 20) -> DataFrame:
    """List the latest zero-yield rows, with context to distinguish crop failures from typos."""
    sort_keys = [F.desc("crop_year"), "state", "crop", "id"]
    zero_yields = get_first_matching_rows(raw, F.col("yield") == 0, sort_keys, n)
    context_columns = [name for name in rules.NUMERIC_COLUMNS if name != "yield"]
    output_columns = ["position", "crop", "state", "season", *context_columns]
    return project(zero_yields, output_columns, label="Zero Yield Analysis")


def flag_shares(cleaned: DataFrame) -> DataFrame:
    """Report the row count and percentage per quality flag, most frequent first."""
    flag_counts = audit.count_with_percentage(cleaned, "data_quality_flag")
    ranked = top_rows(
        flag_counts, [F.desc("record_count"), rules.flag_ordinal()], len(rules.FLAGS)
    )
    return project(ranked, label="Post-Cleaning Summary")


def season_counts(cleaned: DataFrame) -> DataFrame:
    """Count rows per season to verify that trimming merged the whitespace-padded values."""
    return project(
        audit.value_counts(cleaned, "season"), label="Season Standardization"
    )


def repeated_keys(cleaned: DataFrame) -> DataFrame:
    """List duplicate business keys, most frequent first."""
    return project(
        audit.duplicate_keys(cleaned, rules.BUSINESS_KEY), label="Duplicate Check"
    )


def consistency_violations(cleaned: DataFrame) -> DataFrame:
    """How many rows show each contradiction between area, production and yield."""
    counts = audit.count_rule_violations(
        cleaned, _reuse_precomputed_conditions(cleaned, rules.consistency_checks())
    )
    return project(counts, label="Area-Production Consistency")


def year_coverage(cleaned: DataFrame) -> DataFrame:
    """Count rows, distinct states and distinct crops per year."""
    dims = {"states_covered": "state", "crops_covered": "crop"}
    return project(
        audit.period_coverage(cleaned, "crop_year", dims), label="Year Coverage"
    )


def clean_statistics(clean: DataFrame) -> DataFrame:
    """Report the row count, distinct crop and state counts, and yield statistics of clean rows."""
    statistics = profile.clean_profile(clean, "yield", _DISTINCT_COUNT_COLUMNS)
    return project(statistics, label="Clean Data Statistics")


def top_crops_clean(clean: DataFrame, min_count: int = 10, k: int = 15) -> DataFrame:
    """Return the top crops, ranked by rounded mean yield."""
    yield_measure = Measure.of(clean, "yield")
    min_max = {
        "min_yield": _round_to_two_decimals(yield_measure.min()),
        "max_yield": _round_to_two_decimals(yield_measure.max()),
    }
    ranking = _rank_by_rounded_mean(clean, "crop", min_max, k, min_count)
    return project(ranking, label="Top Crops by Yield")


def state_productivity(clean: DataFrame, k: int = 15) -> DataFrame:
    """Return the top states, ranked by rounded mean yield, with their total production."""
    production_agg = {
        "total_production": Measure.of(clean, "production")
        .total()
        .cast("decimal(38,0)")
    }
    ranking = _rank_by_rounded_mean(clean, "state", production_agg, k, min_count=1)
    return project(ranking, label="State Productivity")


def _rank_by_rounded_mean(
    clean: DataFrame,
    key: str,
    extra_aggregates: dict[str, Column],
    k: int,
    min_count: int,
) -> DataFrame:
    aggregates = {
        "avg_yield": _round_to_two_decimals(Measure.of(clean, "yield").exact_mean()),
        **extra_aggregates,
    }
    ranking = top_k_groups(
        clean, key, aggregates, [F.desc("avg_yield"), key], k, min_count
    )
    return ranking.withColumnRenamed("count", "records")


def _reuse_precomputed_conditions(
    df: DataFrame, conditions: dict[str, Column]
) -> dict[str, Column]:
    return {
        name: F.col(name) if name in df.columns else condition
        for name, condition in conditions.items()
    }


def _round_to_two_decimals(value: Column) -> Column:
    return F.round(value, 2).cast("decimal(15,2)")
