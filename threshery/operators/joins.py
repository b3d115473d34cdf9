"""Join statistics onto rows without cross joins or unchecked broadcasts."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from threshery.functions.columns import (
    all_of,
    column,
    quote_identifiers,
    quote_identifier,
)
from threshery.runtime.scratch import checkpoint_with_metrics
from threshery.runtime.session import get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.threshery.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_SIZING_SAMPLE_FRACTION = 0.02


def attach_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Add the columns of single-row ``stats`` to every row, or nulls if ``stats`` is empty.

    The row is collected eagerly and added to the plan as literals, so no join is needed.
    """
    stats_rows = stats.take(2)
    if len(stats_rows) > 1:
        raise ValueError("Whole-table statistics must be a single row")
    values = stats_rows[0] if stats_rows else [None] * len(stats.columns)
    literals = [
        F.lit(value).cast(field.dataType).alias(field.name)
        for value, field in zip(values, stats.schema, strict=True)
    ]
    return df.select("*", *literals)


@dataclass(frozen=True, eq=False)
class Lookup:
    """A checkpointed lookup table for null-safe joins onto a large DataFrame.

    The table is broadcast only if its measured size is within the limit. Otherwise the join
    shuffles, and each hot key is salted in proportion to its share of the rows.
    """

    table: DataFrame
    keys: Sequence[str]
    size_in_bytes: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Checkpoint the table eagerly and estimate its size in the same pass."""
        table, metrics = checkpoint_with_metrics(df, size=estimate_size_bytes(df))
        return cls(table, keys, metrics.size)

    @property
    def is_small(self) -> bool:
        """Whether the table is within the broadcast size limit."""
        limit = self.table.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, None)
        return self.size_in_bytes <= int(limit or DEFAULT_BROADCAST_LIMIT)

    def join(
        self, df: DataFrame, how: str = "inner", typical_rows: DataFrame | None = None
    ) -> DataFrame:
        """Join with ``df`` as the left side; ``how`` is inner, left, left_semi or left_anti.

        Hot keys cannot be detected on a streaming DataFrame, so pass a representative batch as
        ``typical_rows``.
        """
        if self.is_small:
            return null_safe_join(df, F.broadcast(self.table), self.keys, how)
        hot_keys = find_hot_keys(
            df if typical_rows is None else typical_rows, self.keys
        )
        return spread_join(df, self.table, self.keys, hot_keys, how)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int = 0
) -> DataFrame | None:
    """Return the keys whose ``_share`` of the rows exceeds one shuffle partition's, or ``None``.

    Keys with at most roughly ``min_rows`` rows are never hot, regardless of the table size.
    """
    large_groups = find_large_groups(df, keys, get_shuffle_partitions(df), min_rows)
    hot_keys, metrics = checkpoint_with_metrics(large_groups, hot=F.count("*"))
    return hot_keys if metrics.hot else None


def spread_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Run a sort-merge ``null_safe_join``, salting each hot key in proportion to its row share.

    ``lookup_df`` can be any size. Only ``hot_keys`` is broadcast; it has the same form as the
    output of ``find_hot_keys``, so it has fewer rows than there are shuffle partitions.
    """
    if hot_keys is None:
        return null_safe_join(df, lookup_df.hint("merge"), keys, how)
    num_salts = F.coalesce(
        F.ceil(F.col("_share") * get_shuffle_partitions(df)), F.lit(1)
    )

    def add_salt(side_df: DataFrame, salt_sql: str) -> DataFrame:
        with_share = null_safe_join(side_df, F.broadcast(hot_keys), keys, "left")
        with_salt = with_share.withColumn("_salts", num_salts).withColumn(
            "_salt", F.expr(salt_sql)
        )
        return with_salt.drop("_share", "_salts")

    # Unlike a random salt, the partition ID is stable across task retries.
    left = add_salt(df, "spark_partition_id() % _salts")
    right = add_salt(lookup_df, "explode(sequence(0, _salts - 1))").hint("merge")
    return null_safe_join(left, right, [*keys, "_salt"], how).drop("_salt")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe equality, keeping only the left side's join key columns."""
    if not keys:
        raise ValueError("Need at least one key")
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    condition = all_of(
        column(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def find_large_groups(
    df: DataFrame, keys: Sequence[str], most: int, min_rows: int = 0
) -> DataFrame:
    """Return the keys whose ``_share`` of the rows exceeds ``1 / most`` (fewer than ``most`` keys).

    Sizes are estimated from a sample, so use this to choose an execution strategy, never to decide
    which rows appear in a result.
    """
    sample = df.select(quote_identifiers(keys)).sample(_SIZING_SAMPLE_FRACTION, seed=0)
    sizes, metrics = checkpoint_with_metrics(
        sample.groupBy(quote_identifiers(keys)).agg(F.count("*").alias("_size")),
        total=F.sum("_size"),
    )
    share = F.col("_size") / (metrics.total or 1)
    is_large = (share > 1 / most) & (
        F.col("_size") > min_rows * _SIZING_SAMPLE_FRACTION
    )
    return sizes.where(is_large).select(*quote_identifiers(keys), share.alias("_share"))


def estimate_size_bytes(df: DataFrame, where: Column | None = None) -> Column:
    """Return an aggregate for the rows' broadcast size in bytes, erring on the high side."""
    row_size = F.expr(" + ".join(_field_size_sql(field) for field in df.schema))
    return F.coalesce(
        F.sum(row_size if where is None else F.when(where, row_size)), F.lit(0)
    )


def _field_size_sql(field: StructField) -> str:
    name = quote_identifier(field.name)
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({name}), 0)"
    if isinstance(field.dataType, AtomicType):
        return "16L"
    return f"16L + 4L * coalesce(octet_length(cast({name} AS string)), 0)"
