"""Crop, year, season and state effects on yield, and drift detection for deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threshery.operators.effects import fit_effects
from threshery.operators.grouped import order_by_score_desc
from threshery.operators.ordering import top_rows
from threshery.operators.ranks import compare_samples
from threshery.operators.reshaping import create_literal_df
from threshery.plans.crop import rules
from threshery.plans.outputs import save_report, save_reports
from threshery.sources.datasets import CROP_YIELD_RAW
from threshery.sources.tables import read_table

MIN_STATE_RECORDS = 50
# Kolmogorov-Smirnov critical coefficient for a 1% false positive rate per crop (alpha = 0.01).
KS_CRITICAL_COEFFICIENT = 1.63


def run_factor_effects(
    spark: SparkSession, raw_table: str, output_dir: str
) -> DataFrame:
    """Decompose ln(yield) into additive crop, year, season and state effects.

    This controls for crop mix, so a state does not rank highly just for growing high-yield crops.
    Also writes reports with the intercept, the share of variance explained and the top ten states.
    """
    measured = rules.get_measured_observations(
        read_table(spark, raw_table, CROP_YIELD_RAW.schema)
    )
    with_log_yield = measured.withColumn("log_yield", F.log("yield"))
    fit = fit_effects(
        with_log_yield, "log_yield", rules.BUSINESS_KEY, means_of=["yield"]
    )
    effects = save_report(fit.levels, output_dir, "factor_effects")

    state_effects = effects.where(
        (F.col("factor") == "state") & (F.col("records") >= MIN_STATE_RECORDS)
    )
    fit_stats = {"intercept": fit.intercept, "explained_share": fit.explained_share}
    reports = {
        "factor_fit": create_literal_df(
            spark, [fit_stats], "intercept double, explained_share double"
        ),
        "best_states": top_rows(
            state_effects, order_by_score_desc("effect", "level"), 10
        ),
    }
    save_reports(reports, output_dir)
    return effects


def detect_delivery_drift(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare delivered and historical positive yields per crop with a two-sample KS test.

    Drift suggests a change of unit or method. Extreme yields are included, and redelivered reports
    are deduplicated.
    """
    history, delivered = (
        rules.trim_names(observations).where("crop IS NOT NULL AND yield > 0")
        for observations in (raw, deliveries)
    )
    deduplicated = delivered.select("report_id", "crop", "yield").distinct()
    comparison = compare_samples(history, deduplicated, "yield", ["crop"]).where(
        "new_records > 0"
    )
    critical_value = f"{KS_CRITICAL_COEFFICIENT}D * sqrt(try_divide(1, old_records) + 1 / new_records)"
    return comparison.selectExpr(
        "crop",
        "old_records AS history_records",
        "new_records AS delivered_records",
        "old_median AS history_median",
        "new_median AS delivered_median",
        "new_median / old_median AS median_ratio",
        "distance",
        f"distance > {critical_value} AS drifted",
    )
