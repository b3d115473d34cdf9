"""Apply manual review verdicts to the stored harvest observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from threshery.functions.columns import case_when
from threshery.operators.cleaning import check_domain
from threshery.operators.joins import Lookup
from threshery.operators.merging import get_latest_per_key
from threshery.plans.crop import rules
from threshery.plans.crop.loading import read_raw_table
from threshery.runtime.files import join_path
from threshery.runtime.scratch import checkpoint
from threshery.sources.csv_records import PLAIN_DIALECT, scan_csv
from threshery.sources.datasets import CROP_REVIEWS, HARVEST_COLUMNS, build_schema
from threshery.sources.tables import (
    read_table,
    replace_table,
    table_exists,
    update_table,
)

REVIEWED_TABLE = "reviewed"
UNUSABLE_TABLE = "unusable_reviews"
REVIEWS_TABLE = "reviews"
REVIEWS_QUARANTINE_TABLE = "rejected_review_lines"
REVIEWED_NOTE = "Flag set by hand"

# ``reported_yield`` preserves the original value so that a later review can revert a correction.
REVIEWED_SCHEMA = build_schema(
    {
        "raw_id": LongType(),
        **HARVEST_COLUMNS,
        "data_quality_flag": StringType(),
        "cleaning_notes": StringType(),
        "reported_yield": HARVEST_COLUMNS["yield"],
        "review_id": LongType(),
        "reviewed_at": TimestampType(),
    }
)

_RECENCY_COLUMNS = ["reviewed_at", "review_id"]


def run_merge(
    spark: SparkSession, source: str, output_dir: str, raw_table: str | None = None
) -> DataFrame:
    """Merge reviews into the stored observations, overriding their flags and yields.

    If the output directory has no reviewed table yet, it is initialized from the raw table.
    """
    if not table_exists(spark, join_path(output_dir, REVIEWED_TABLE)):
        store_for_review(read_raw_table(spark, output_dir, raw_table), output_dir)
    return merge_reviews(read_table(spark, source, CROP_REVIEWS.schema), output_dir)


def load_review_sheets(spark: SparkSession, source: str, output_dir: str) -> DataFrame:
    """Load reviews from CSV files with a header row and possibly multiline quoted notes.

    Returns the stored table, including each note's line count. Malformed records are quarantined.
    If a file ends inside a quoted field, its remainder is quarantined as ``open_quote``.
    """
    quarantine_path = join_path(output_dir, REVIEWS_QUARANTINE_TABLE)
    reviews = scan_csv(
        spark, source, CROP_REVIEWS.schema, PLAIN_DIALECT, quarantine_path
    )
    with_line_counts = reviews.withColumn(
        "note_lines", F.array_size(F.split("note", "\n"))
    )
    return replace_table(with_line_counts, join_path(output_dir, REVIEWS_TABLE))


def validate_verdicts(reviews: DataFrame, strict: bool = False) -> DataFrame:
    """Return each verdict's quality flag ordinal. In strict mode, an invalid one fails the job."""
    return check_domain(
        reviews.select("review_id", "verdict"), "verdict", rules.FLAGS, strict
    )


def store_for_review(raw: DataFrame, output_dir: str) -> DataFrame:
    """Write the observations with their quality flags, keyed by the ``raw_id`` that reviews use."""
    flagged = rules.trim_and_flag(raw.drop("created_at")).withColumnRenamed(
        "id", "raw_id"
    )
    table_path = join_path(output_dir, REVIEWED_TABLE)
    return replace_table(
        flagged.withColumn("reported_yield", F.col("yield")),
        table_path,
        REVIEWED_SCHEMA,
    )


def merge_reviews(reviews: DataFrame, output_dir: str) -> DataFrame:
    """Update each stored row's flag and yield from its latest valid review.

    Reviews older than the one already applied are ignored, so the merge is idempotent and can run
    incrementally. Only changed rows are written. The quarantine table is overwritten with the
    unusable reviews and their rejection reasons.
    """
    table_path = join_path(output_dir, REVIEWED_TABLE)
    target = read_table(reviews.sparkSession, table_path, REVIEWED_SCHEMA)
    referenced_ids = Lookup.of(reviews.select("raw_id").distinct(), ["raw_id"])
    referenced_rows = checkpoint(referenced_ids.join(target, "left_semi"))
    replace_table(
        _find_unusable_reviews(reviews, referenced_rows),
        join_path(output_dir, UNUSABLE_TABLE),
    )

    latest_reviews = _get_latest_valid_reviews(reviews).select(
        "raw_id", F.struct("*").alias("new")
    )
    is_newer = F.struct([f"new.{name}" for name in _RECENCY_COLUMNS]) > F.struct(
        _RECENCY_COLUMNS
    )
    update_exprs = {
        "yield": F.coalesce("new.corrected_yield", "reported_yield"),
        "data_quality_flag": F.col("new.verdict"),
        "cleaning_notes": F.lit(REVIEWED_NOTE),
        **{name: F.col(f"new.{name}") for name in _RECENCY_COLUMNS},
    }
    updated_rows = (
        referenced_rows.join(latest_reviews, "raw_id")
        .where(is_newer)
        .withColumns(update_exprs)
    )
    update_table(updated_rows.drop("new"), table_path, ["raw_id"])
    return read_table(reviews.sparkSession, table_path, REVIEWED_SCHEMA)


def summarize_rule_agreement(cleaned: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count the records and review outcomes for each rule-assigned quality flag."""
    verdicts = _get_latest_valid_reviews(reviews).selectExpr(
        "raw_id AS id", "verdict", "corrected_yield"
    )
    is_confirmed = F.col("verdict") == F.col("data_quality_flag")
    with_verdicts = Lookup.of(verdicts, ["id"]).join(cleaned, "left")
    return with_verdicts.groupBy("data_quality_flag").agg(
        F.count("*").alias("records"),
        F.count("verdict").alias("reviewed"),
        F.count_if(is_confirmed).alias("confirmed"),
        F.count_if(~is_confirmed).alias("overruled"),
        F.count("corrected_yield").alias("corrected"),
    )


def _get_latest_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest review with a valid verdict for each ``raw_id``."""
    valid_reviews = reviews.where(F.col("verdict").isin(rules.FLAGS)).drop("note")
    return get_latest_per_key(valid_reviews, ["raw_id"], _RECENCY_COLUMNS)


def _find_unusable_reviews(reviews: DataFrame, referenced_rows: DataFrame) -> DataFrame:
    known_ids = referenced_rows.selectExpr("raw_id", "true AS is_known")
    reason = case_when(
        [
            (F.col("raw_id").isNull(), "missing_raw_id"),
            (F.col("is_known").isNull(), "unknown_raw_id"),
            (F.col("verdict").isNull(), "missing_verdict"),
            (~F.col("verdict").isin(rules.FLAGS), "invalid_verdict"),
        ]
    )
    joined = Lookup.of(known_ids, ["raw_id"]).join(reviews, "left")
    return joined.select(*reviews.columns, reason.alias("reason")).where(
        "reason IS NOT NULL"
    )
