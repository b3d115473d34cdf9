"""Repair job: normalize spellings, deduplicate, repair yield and rainfall, and write audit logs."""

from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from threshery.functions.columns import array_literal, case_when
from threshery.functions.numeric import ratio
from threshery.operators.joins import Lookup
from threshery.operators.spelling import normalize_spellings
from threshery.plans.crop import rules
from threshery.plans.crop.repairs import is_rainfall_invalid, usual_rainfall
from threshery.plans.crop.rules import BUSINESS_COLUMNS, NAME_COLUMNS
from threshery.plans.outputs import save_report
from threshery.plans.progress import require_equal_counts
from threshery.runtime.concurrency import run_concurrently
from threshery.runtime.files import join_path
from threshery.runtime.scratch import checkpoint, stage_with_metrics
from threshery.sources.datasets import CROP_YIELD_RAW
from threshery.sources.tables import read_table, replace_table

REPAIRED_TABLE = "repaired"
CHANGES_TABLE = "repair_changes"
DROPPED_TABLE = "repair_dropped_rows"

# A yield is a unit error if yield / (production / area) is 0.8 to 1.2 times 10^n, for n != 0.
UNIT_ERROR_BOUNDS_TENTHS = (8, 12)

# yield * area has eight decimal places, so scaling it by 10^8 gives an integer.
_PRODUCT_SCALE = 8
_EXACT_INTEGER_TYPE = "decimal(38,0)"


def run_repairs(spark: SparkSession, raw_table: str, output_dir: str) -> DataFrame:
    """Repair a raw table, write it to the output directory and return the stored table.

    Names are normalized to their canonical spelling, then rows are deduplicated, keeping the lowest
    ID. Missing or non-positive yields are recomputed as production / area, and yields with a unit
    error are rescaled. Missing or negative rainfall is imputed with the mode for its state and
    year. Every changed value and dropped row is logged.
    """
    raw_df = read_table(spark, raw_table, CROP_YIELD_RAW.schema).drop("created_at")
    flagged_df = rules.trim_and_flag(raw_df.withColumn("old", F.struct(NAME_COLUMNS)))
    normalized_df, counts_before = _stage_with_flag_counts(
        normalize_spellings(flagged_df, NAME_COLUMNS)
    )
    deduplicated_df = normalized_df.groupBy(BUSINESS_COLUMNS).agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    yield_repaired_df, counts_after = _stage_with_flag_counts(
        rules.trim_and_flag(_repair_yield(deduplicated_df))
    )
    rainfall_lookup = usual_rainfall(yield_repaired_df)
    audit_df = checkpoint(yield_repaired_df.where(_needs_audit_log()))

    def write_output(df: DataFrame, table_name: str) -> DataFrame:
        return replace_table(df, join_path(output_dir, table_name))

    write_tasks = [
        partial(
            write_output,
            _build_dropped_rows_log(normalized_df, audit_df),
            DROPPED_TABLE,
        ),
        partial(
            write_output,
            _build_change_log(normalized_df, audit_df, rainfall_lookup),
            CHANGES_TABLE,
        ),
        partial(
            save_report,
            _build_flag_counts(spark, counts_before, counts_after),
            output_dir,
            "repair_flags",
        ),
    ]
    dropped_df, *_ = run_concurrently(spark, write_tasks)
    require_equal_counts(
        "Kept and dropped rows",
        counts_before.rows,
        counts_after.rows + dropped_df.count(),
    )
    output_columns = ["id", *BUSINESS_COLUMNS, "copies", "data_quality_flag"]
    return write_output(
        _repair_rainfall(yield_repaired_df, rainfall_lookup).select(output_columns),
        REPAIRED_TABLE,
    )


def _stage_with_flag_counts(flagged_df: DataFrame) -> tuple[DataFrame, Row]:
    """Stage the DataFrame, collecting total ``rows`` and per-flag counts during the write."""
    flag_counts = {
        flag: F.count_if(F.col("data_quality_flag") == flag) for flag in rules.FLAGS
    }
    return stage_with_metrics(
        flagged_df.drop("cleaning_notes"), rows=F.count("*"), **flag_counts
    )


def _needs_audit_log() -> Column:
    """Match deduplicated rows with duplicates or a value to repair; the logs need only these."""
    return (
        (F.col("copies") > 1) | F.col("yield_rule").isNotNull() | is_rainfall_invalid()
    )


def _repair_yield(df: DataFrame) -> DataFrame:
    """Repair yields, recording the applied ``yield_rule`` and, for audited rows, ``old_yield``."""
    reported_yield = F.col("yield")
    implied_yield = ratio(F.col("production"), F.col("area"))
    is_derivable = (F.col("area") > 0) & (F.col("production") > 0)
    power = F.when(
        is_derivable & (reported_yield > 0),
        F.rint(F.log10(ratio(reported_yield, implied_yield))).cast("int"),
    )
    rule = case_when(
        [
            (
                is_derivable & F.coalesce(reported_yield <= 0, F.lit(True)),
                "production_per_area",
            ),
            (F.when(F.col("power") != 0, _is_unit_error(F.col("power"))), "unit_slip"),
        ]
    )
    repaired_yield = (
        F.when(F.col("yield_rule") == "production_per_area", implied_yield)
        .when(
            F.col("yield_rule") == "unit_slip",
            _shift_decimal_point(reported_yield, -F.col("power")).cast("double"),
        )
        .otherwise(reported_yield.cast("double"))
    )
    return (
        df.withColumn("power", power)
        .withColumn("yield_rule", rule)
        .withColumns(
            {
                "yield": repaired_yield,
                "old_yield": F.when(_needs_audit_log(), reported_yield),
            }
        )
        .drop("power")
    )


def _repair_rainfall(df: DataFrame, rainfall_lookup: Lookup) -> DataFrame:
    imputed_rainfall = F.when(is_rainfall_invalid(), F.col("suggested_rainfall"))
    repaired_rainfall = imputed_rainfall.otherwise(F.col("annual_rainfall"))
    return rainfall_lookup.join(df, "left").withColumn(
        "annual_rainfall", repaired_rainfall
    )


def _is_unit_error(power: Column) -> Column:
    """Check the unit error bounds with integer arithmetic so exact boundary values are included."""
    shift = power + _PRODUCT_SCALE
    product = (F.col("yield") * 10**6).cast(_EXACT_INTEGER_TYPE) * (
        F.col("area") * 10**2
    ).cast(_EXACT_INTEGER_TYPE)
    product_tenths = _shift_decimal_point(
        product, F.greatest(-shift, F.lit(0)) + 1
    ).cast(_EXACT_INTEGER_TYPE)
    expected = _shift_decimal_point(
        F.col("production"), F.greatest(shift, F.lit(0))
    ).cast(_EXACT_INTEGER_TYPE)
    return product_tenths.between(
        *(expected * bound for bound in UNIT_ERROR_BOUNDS_TENTHS)
    )


def _shift_decimal_point(number: Column, places: Column) -> Column:
    """Return ``number * 10^places`` as an E-notation string, avoiding multiplication rounding."""
    return F.concat(number.cast("string"), F.lit("e"), places.cast("string"))


def _build_dropped_rows_log(normalized_df: DataFrame, audit_df: DataFrame) -> DataFrame:
    pre_repair_df = audit_df.withColumn("yield", F.col("old_yield"))
    survivors_df = pre_repair_df.where("copies > 1").selectExpr(
        *BUSINESS_COLUMNS, "id AS kept_id"
    )
    duplicates_df = Lookup.of(survivors_df, BUSINESS_COLUMNS).join(normalized_df)
    return duplicates_df.where("id != kept_id").select("id", "kept_id")


def _build_change_log(
    normalized_df: DataFrame, audit_df: DataFrame, rainfall_lookup: Lookup
) -> DataFrame:
    def extract_changes(df: DataFrame, rule_by_column: dict[str, Column]) -> DataFrame:
        change_structs = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.col("old")[name].cast("string").alias("old_value"),
                F.col(name).cast("string").alias("new_value"),
                F.when(~F.col(name).eqNullSafe(F.col("old")[name]), rule).alias("rule"),
            )
            for name, rule in rule_by_column.items()
        ]
        return df.select("id", F.inline(F.array(change_structs))).where(
            "rule IS NOT NULL"
        )

    def get_name_rule(name: str) -> Column:
        is_only_trimmed = F.col(name) == F.trim(F.col("old")[name])
        return F.when(is_only_trimmed, "trim").otherwise("usual_spelling")

    old_values = F.struct(F.col("old_yield").alias("yield"), "annual_rainfall")
    repaired_df = _repair_rainfall(
        audit_df.withColumn("old", old_values), rainfall_lookup
    )
    value_rules = {
        "yield": F.col("yield_rule"),
        "annual_rainfall": F.lit("usual_rainfall"),
    }
    return extract_changes(
        normalized_df, {name: get_name_rule(name) for name in NAME_COLUMNS}
    ).union(extract_changes(repaired_df, value_rules))


def _build_flag_counts(
    spark: SparkSession, counts_before: Row, counts_after: Row
) -> DataFrame:
    counts = [
        {
            "data_quality_flag": flag,
            "rows_before": counts_before[flag],
            "rows_after": counts_after[flag],
        }
        for flag in rules.FLAGS
        if counts_before[flag] or counts_after[flag]
    ]
    row_type = (
        "struct<data_quality_flag: string, rows_before: bigint, rows_after: bigint>"
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(array_literal(counts, row_type))
    )
