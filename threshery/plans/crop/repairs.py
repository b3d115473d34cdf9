"""Suggest corrections for errors that the cleaning rules miss, without applying them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshery.functions.columns import most_frequent
from threshery.functions.numeric import ratio
from threshery.operators.joins import Lookup

# Tolerance, in log10 units, when comparing a reported yield to production / area (about 40%).
YIELD_TOLERANCE = 0.15
RAINFALL_KEY = ["state", "crop_year"]


def find_unit_errors(cleaned_df: DataFrame) -> DataFrame:
    """Find yields that differ from production / area by a power of ten, e.g. kg instead of tonnes.

    For a low-yielding crop, a unit error stays below the extreme value threshold and passes as clean.
    """
    implied_yield = ratio(F.col("production"), F.col("area"))
    log_ratio = F.log10(ratio(F.col("yield"), implied_yield))
    power = F.rint(log_ratio)
    is_unit_error = (power != 0) & (F.abs(log_ratio - power) <= YIELD_TOLERANCE)
    unit_errors_df = cleaned_df.where(
        "area > 0 AND production > 0 AND yield > 0"
    ).where(is_unit_error)
    return unit_errors_df.select(
        "id",
        "crop",
        "state",
        "yield",
        "data_quality_flag",
        implied_yield.alias("production_per_area"),
        power.cast("int").alias("power_of_ten"),
        (F.col("yield") / F.pow(10.0, power)).alias("suggested_yield"),
    )


def suggest_rainfall_repairs(cleaned_df: DataFrame) -> DataFrame:
    """Return rows whose rainfall is missing, negative or not the mode for their state and year.

    Rows with no match in ``usual_rainfall`` get a null ``suggested_rainfall`` and zero
    ``supporting_records``.
    """
    reported_df = cleaned_df.select("id", *RAINFALL_KEY, "annual_rainfall")
    joined_df = (
        usual_rainfall(cleaned_df)
        .join(reported_df, "left")
        .fillna(0, ["supporting_records"])
    )
    return joined_df.where(
        is_rainfall_invalid() | F.expr("annual_rainfall != suggested_rainfall")
    )


def usual_rainfall(cleaned_df: DataFrame) -> Lookup:
    """Build a lookup of ``suggested_rainfall`` by state and year.

    All harvests in a state and year should have the same rainfall, so the suggestion is the mode,
    with ties broken by the lowest value. ``supporting_records`` is its frequency. Rows with a null
    or empty state, a null year or invalid rainfall are ignored.
    """
    valid_df = cleaned_df.where("state != '' AND crop_year IS NOT NULL").where(
        ~is_rainfall_invalid()
    )
    value_counts_df = valid_df.groupBy(*RAINFALL_KEY, "annual_rainfall").count()
    mode_df = value_counts_df.groupBy(RAINFALL_KEY).agg(
        most_frequent("annual_rainfall", "count").alias("suggested_rainfall"),
        F.max("count").alias("supporting_records"),
    )
    return Lookup.of(mode_df, RAINFALL_KEY)


def is_rainfall_invalid() -> Column:
    """Return a predicate that is true when rainfall is null or negative."""
    return F.col("annual_rainfall").isNull() | (F.col("annual_rainfall") < 0)
