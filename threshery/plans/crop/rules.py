"""Column definitions and data quality rules for harvest observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshery.operators.cleaning import (
    QualityVerdict,
    flag_quality,
    level_ordinal,
    trim_strings,
)
from threshery.sources.datasets import HARVEST_COLUMNS

BUSINESS_COLUMNS = list(HARVEST_COLUMNS)
BUSINESS_KEY = ["crop", "crop_year", "season", "state"]
SERIES_KEY = ["state", "crop", "season"]
NAME_COLUMNS = ["crop", "season", "state"]
NUMERIC_COLUMNS = [name for name in BUSINESS_COLUMNS if name not in NAME_COLUMNS]
YIELD_PREDICTORS = ["area", "annual_rainfall", "fertilizer"]

# Maximum length of each name column in the raw table, in characters.
MAX_NAME_LENGTHS = {"crop": 100, "season": 50, "state": 100}
# Maximum plausible yield, in tonnes per hectare.
MAX_YIELD = 1000

# Quality flags in sort order, each with its cleaning note.
CLEAN = QualityVerdict("clean", "Clean data")
NEGATIVE = QualityVerdict("outlier", "Negative yield - data error")
ZERO = QualityVerdict(
    "zero_yield", "Zero yield - investigate crop failure or data entry error"
)
EXTREME = QualityVerdict("extreme_value", "Extreme yield value - requires validation")
FLAGS = [verdict.flag for verdict in (CLEAN, NEGATIVE, ZERO, EXTREME)]


def trim_names(observations: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from crop, season and state."""
    return trim_strings(observations, NAME_COLUMNS)


def trim_and_flag(observations: DataFrame) -> DataFrame:
    """Trim names and add quality flags. No rows are dropped, and a null yield counts as clean."""
    yield_col = F.col("yield")
    rules = [
        (yield_col < 0, NEGATIVE),
        (yield_col == 0, ZERO),
        (yield_col > MAX_YIELD, EXTREME),
    ]
    return flag_quality(trim_names(observations), rules, CLEAN)


def has_plausible_yield() -> Column:
    """Return whether the yield is positive and at most ``MAX_YIELD``, or null for a null yield."""
    return (F.col("yield") > 0) & (F.col("yield") <= MAX_YIELD)


def is_clean() -> Column:
    """Return whether a row's quality flag is ``clean``."""
    return F.col("data_quality_flag") == CLEAN.flag


def flag_ordinal() -> Column:
    """Return the sort position of a row's quality flag."""
    return level_ordinal(F.col("data_quality_flag"), FLAGS)


def get_clean_observations(raw: DataFrame) -> DataFrame:
    """Return the trimmed rows that would be flagged clean, using predicate pushdown."""
    return trim_names(raw.where(F.col("yield").isNull() | has_plausible_yield()))


def get_flagged_observations(raw: DataFrame) -> DataFrame:
    """Return the rows that fail a quality rule, trimmed and flagged, using predicate pushdown."""
    return trim_and_flag(raw.where(~has_plausible_yield()))


def get_measured_observations(raw: DataFrame) -> DataFrame:
    """Return the clean observations with a non-null yield."""
    return trim_names(raw.where(has_plausible_yield()))


def suspect_yield_checks() -> dict[str, Column]:
    """Return named predicates for the suspect yields counted in the raw table profile."""
    yield_col = F.col("yield")
    return {
        "zero_yield_count": yield_col == 0,
        "extreme_high_yield_count": yield_col > MAX_YIELD,
    }


def consistency_checks() -> dict[str, Column]:
    """The ways in which area, production and yield can contradict one another."""
    area = F.col("area")
    production = F.col("production")
    return {
        "zero_production_with_area": (area > 0) & (production == 0),
        "production_without_area": (area == 0) & (production > 0),
        "zero_yield_with_production": (area > 0)
        & (production > 0)
        & (F.col("yield") == 0),
    }
