"""Distributed gap-free row numbering. A global ``row_number`` would run in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from threshery.functions.columns import (
    SortKeys,
    array_literal,
    column,
    quote_identifiers,
)
from threshery.runtime.scratch import checkpoint_with_metrics

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_ROW_BITS = 33
# A block spans 2**12 values of a unique integer key, so it never has more rows than that.
_BLOCK_BITS = 12


def with_position(
    df: DataFrame, order_by: SortKeys, data_type: str = "bigint"
) -> DataFrame:
    """Sort a table of any size and number its rows from 1 in a leading ``position`` column.

    The sort order is preserved when the result is written.
    """
    sorted_df = _sort_into_partitions(df, order_by, weights=[F.lit(1)])
    position = (F.col("_offset_0") + F.col("_row") + 1).cast(data_type)
    return sorted_df.select(position.alias("position"), *quote_identifiers(df.columns))


def with_preceding_sums(
    df: DataFrame, order_by: SortKeys, sum_cols: Mapping[str, str]
) -> DataFrame:
    """Add cumulative sums in ``order_by`` order, excluding the current row.

    ``sum_cols`` maps each output column name to the column to sum, which must not contain nulls.
    """
    sorted_df = _sort_into_partitions(
        df, order_by, weights=[column(c) for c in sum_cols.values()]
    )
    preceding_window = (
        Window.partitionBy("_partition")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = [
        (
            F.col(f"_offset_{i}")
            + F.coalesce(F.sum(column(col)).over(preceding_window), F.lit(0))
        ).alias(name)
        for i, (name, col) in enumerate(sum_cols.items())
    ]
    return sorted_df.select(*quote_identifiers(df.columns), *sums)


def with_surrogate_key(
    df: DataFrame, order_by: Sequence[str], start: int = 1, name: str = "id"
) -> DataFrame:
    """Add a leading column of consecutive IDs, assigned in ascending ``order_by`` order.

    The sort key must be unique and non-null, and end in an integer column, which is used to split
    the table into small blocks. Only the per-block counts are sorted globally; the rows are
    shuffled once and never checkpointed. For any other ordering, use ``with_position``.
    """
    *leading_keys, last_key = order_by
    if not isinstance(df.schema[last_key].dataType, IntegralType):
        raise TypeError(
            f"The last key column must hold integers, but {last_key} does not"
        )
    block_keys = [*leading_keys, "_block"]
    with_block = df.withColumn("_block", F.shiftright(column(last_key), _BLOCK_BITS))
    block_sizes = with_block.groupBy(quote_identifiers(block_keys)).agg(
        F.count("*").alias("_size")
    )
    offsets = with_preceding_sums(
        block_sizes, quote_identifiers(block_keys), {"_before": "_size"}
    )

    row_in_block = F.row_number().over(
        Window.partitionBy(*quote_identifiers(block_keys)).orderBy(column(last_key))
    )
    with_offset = with_block.withColumn("_in_block", row_in_block).join(
        offsets.hint("merge"), block_keys, "left"
    )
    block_offset = F.coalesce(
        "_before", F.raise_error(f"Cannot number rows with a null in {order_by}")
    )
    surrogate_key = block_offset + F.col("_in_block") + (start - 1)
    return with_offset.select(
        surrogate_key.alias(name), *quote_identifiers(df.drop(name).columns)
    )


def _sort_into_partitions(
    df: DataFrame, order_by: SortKeys, weights: list[Column]
) -> DataFrame:
    """Sort and add ``_partition``, a 0-based ``_row`` within it, and ``_offset_<index>`` columns.

    Each offset is the sum of one weight over all preceding partitions. The sorted partitions are
    checkpointed, so the values stay consistent across task retries.
    """
    with_row_id = df.orderBy(*order_by).withColumn(
        "_slot", F.monotonically_increasing_id()
    )
    partition_id = F.shiftright("_slot", _ROW_BITS).cast("int")
    sorted_df, metrics = checkpoint_with_metrics(
        with_row_id, last_partition=F.max(partition_id)
    )
    preceding_ids = range(metrics.last_partition or 0)
    sums = sorted_df.groupBy(partition_id).agg(*map(F.sum, weights))
    sums_by_partition = (
        {index: totals for index, *totals in sums.collect()} if preceding_ids else {}
    )

    new_cols = {
        "_partition": partition_id,
        "_row": F.col("_slot").bitwiseAND((1 << _ROW_BITS) - 1),
    }
    for i, (_, data_type) in enumerate(sums.dtypes[1:]):
        weight_sums = (
            sums_by_partition[index][i] if index in sums_by_partition else 0
            for index in preceding_ids
        )
        offsets = array_literal(accumulate(weight_sums, initial=0), data_type)
        new_cols[f"_offset_{i}"] = F.get(offsets, partition_id)
    return sorted_df.withColumns(new_cols)
