"""Top-k selection, previews and sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threshery.functions.columns import SortKeys, column, quote_identifiers
from threshery.functions.numeric import missing_to_null, seeded_uniform


def top_rows(df: DataFrame, order_by: SortKeys, n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with a leading 1-based ``position`` column."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def first_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows in ascending ``order_by`` order."""
    return top_rows(
        _filter_to_extreme_values(df, order_by[0], n, ascending=True),
        quote_identifiers(order_by),
        n,
    )


def last_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the last ``n`` rows by ``order_by``, sorted in ascending order."""
    candidates = _filter_to_extreme_values(df, order_by[0], n, ascending=False)
    sort_cols = quote_identifiers(order_by)
    return top_rows(
        candidates.orderBy(sort_cols, ascending=False).limit(n), sort_cols, n
    )


def n_largest(
    df: DataFrame, col: str, order_by: Sequence[str], n: int = 5
) -> DataFrame:
    """Return the ``n`` largest rows by ``col``, missing values last. ``order_by`` breaks ties."""
    return top_rows(
        df,
        [missing_to_null(df, col).desc_nulls_last(), *quote_identifiers(order_by)],
        n,
    )


def n_smallest(
    df: DataFrame, col: str, order_by: Sequence[str], n: int = 5
) -> DataFrame:
    """Return the ``n`` smallest rows by ``col``, missing values last. ``order_by`` breaks ties."""
    return top_rows(
        df, [missing_to_null(df, col).asc_nulls_last(), *quote_identifiers(order_by)], n
    )


def get_first_matching_rows(
    df: DataFrame, predicate: Column, order_by: SortKeys, n: int = 20
) -> DataFrame:
    """Return the first ``n`` rows matching ``predicate``, for manual review."""
    return top_rows(df.where(predicate), order_by, n)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortKeys, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their ``position`` in the group.

    Spark applies the limit to every input partition before the shuffle, so even a very large group
    shuffles at most ``n`` rows per partition.
    """
    group_window = Window.partitionBy(*quote_identifiers(keys)).orderBy(*order_by)
    ranked = df.withColumn("position", F.row_number().over(group_window))
    return ranked.where(F.col("position") <= n)


def uniform_sample(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Sample the ``size`` rows with the lowest hash of a unique key, regardless of partitioning."""
    return df.orderBy(seeded_uniform(column(key), seed), column(key)).limit(size)


def _filter_to_extreme_values(
    df: DataFrame, col: str, n: int, ascending: bool
) -> DataFrame:
    """Keep rows where ``col`` is null or among its first ``n`` values in the given sort direction.

    Collecting the values first lets the scan skip the other columns for most of the data.
    """
    extreme_rows = (
        df.select(column(col)).orderBy(column(col), ascending=ascending).take(n)
    )
    non_null_values = [value for (value,) in extreme_rows if value is not None]
    return df.where(column(col).isin(non_null_values) | column(col).isNull())
