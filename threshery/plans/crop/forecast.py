"""Yield forecasting from historical harvests.

The model is log-linear, with effects for crop, state, season and the crop-state interaction, a
yearly trend, and log-transformed covariates for rainfall and for fertilizer and pesticide per hectare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threshery.operators.additive import fit_additive_model
from threshery.operators.joins import Lookup, attach_stats
from threshery.plans.crop import rules
from threshery.plans.outputs import save_report
from threshery.sources.datasets import CROP_YIELD_RAW
from threshery.sources.tables import read_table

LAST_TRAINING_YEAR = 2016

_COVARIATES = ["crop_year", "log_rainfall", "log_fertilizer_rate", "log_pesticide_rate"]
# Shrinkage per level, as a pseudo-count of rows. Crops differ so much that one row is informative.
_SHRINKAGE_BY_LEVEL = {
    ("crop",): 0.1,
    ("state",): 5.0,
    ("season",): 20.0,
    ("crop", "state"): 2.0,
}


def run_forecast(
    spark: SparkSession,
    raw_table: str,
    output_dir: str,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Forecast yields after ``last_training_year`` and report the model and baseline errors."""
    measured = rules.get_measured_observations(
        read_table(spark, raw_table, CROP_YIELD_RAW.schema)
    )
    train_df = measured.where(F.col("crop_year") <= last_training_year)
    test_df = measured.where(F.col("crop_year") > last_training_year)
    predictions = save_report(forecast_yield(train_df, test_df), output_dir, "forecast")
    save_report(forecast_errors(train_df, predictions), output_dir, "forecast_errors")
    return predictions


def forecast_yield(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Fit on ``train_df`` and return a positive ``predicted_yield`` for each row of ``test_df``."""
    train_features = _with_features(train_df).withColumn("log_yield", F.log("yield"))
    model = fit_additive_model(
        train_features, "log_yield", _COVARIATES, _SHRINKAGE_BY_LEVEL
    )
    return model.predict(_with_features(test_df)).select(
        "id", *rules.BUSINESS_KEY, "yield", F.exp("prediction").alias("predicted_yield")
    )


def forecast_errors(train_df: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error in log yield for the model and a baseline.

    The baseline is each crop's mean log yield in the training data, falling back to the overall
    mean for null or unseen crops.
    """
    crop_stats = train_df.groupBy("crop").agg(
        F.count("*").alias("n"), F.avg(F.log("yield")).alias("crop_mean")
    )
    crop_lookup = Lookup.of(crop_stats, ["crop"])
    overall_mean = crop_lookup.table.agg(
        F.expr("sum(n * crop_mean) / sum(n) AS overall_mean")
    )
    baseline = F.coalesce(
        F.when(F.col("crop").isNotNull(), F.col("crop_mean")), "overall_mean"
    )
    return attach_stats(crop_lookup.join(predictions, "left"), overall_mean).agg(
        F.count("*").alias("rows"),
        F.avg(F.abs(F.log("predicted_yield") - F.log("yield"))).alias("model_error"),
        F.avg(F.abs(baseline - F.log("yield"))).alias("baseline_error"),
    )


def _with_features(measured: DataFrame) -> DataFrame:
    """Add log-transformed features. Non-positive inputs give null, which the model treats as missing."""
    return measured.withColumns(
        {
            "log_rainfall": F.log("annual_rainfall"),
            "log_fertilizer_rate": F.log("fertilizer") - F.log("area"),
            "log_pesticide_rate": F.log("pesticide") - F.log("area"),
        }
    )
