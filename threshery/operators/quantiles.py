"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module uses
iterative histogram refinement instead. The first pass counts each group's values in narrow ranges
to locate the range containing each target rank. Later passes read only those ranges: a range small
enough to sort in one task is resolved, and a larger one is split into buckets and counted again.
This takes two scans for up to about a hundred million rows per group and three for up to a
trillion, and the shuffled data is mostly counts.

Each range is a row with bounds ``_low`` and ``_high``, the number of values within them
(``_size``), the number of values below them (``_rank``) and the group's value count (``_total``).
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType

from threshery.functions.columns import any_of, array_literal, column, quote_identifiers
from threshery.functions.numeric import INTEGER_AS_DECIMAL, Measure, count_rows
from threshery.operators.joins import Lookup, find_large_groups, estimate_size_bytes
from threshery.operators.reshaping import (
    nullify_ungrouped_keys,
    unpivot_columns,
    unpivot_numeric,
)
from threshery.runtime.scratch import checkpoint, checkpoint_with_metrics

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Ranges of up to SORT_LIMIT rows are sorted; larger ones are split into SLICES buckets.
SORT_LIMIT = 1_000_000
SLICES = 16_384
# A group is considered small, and sorted directly, if it has up to about SMALL_GROUP_ROWS rows, or
# if the table is as large as MAX_LARGE_GROUPS groups of its size.
SMALL_GROUP_ROWS = 4096
MAX_LARGE_GROUPS = 100_000

# The initial buckets are 1.6% wide on a logarithmic scale; 91,000 of them cover all doubles.
_COARSE_BUCKET_SQL = "floor(64 * signum(value) * log1p(abs(value)))"
_FRACTION_TYPE = DecimalType(5, 4)


def exact_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probabilities: Mapping[str, float],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return ``column_name``, ``n`` and quantiles for each group and column with finite values.

    ``probabilities`` maps output names to probabilities. Quantile p interpolates linearly at
    zero-based position (n - 1)p of the sorted values. Decimal and integer columns are interpolated
    in decimals, so that results can be rounded or compared without floating-point error.
    """
    types = [df.schema[name].dataType for name in cols]
    return _search_quantiles(
        unpivot_numeric(df, cols, keys), [*keys, "column_name"], probabilities, types
    )


def quantiles_by_groupings(
    df: DataFrame,
    cols_by_keys: Mapping[tuple[str, ...], Sequence[str]],
    probabilities: Mapping[str, float],
) -> list[DataFrame]:
    """Compute ``exact_quantiles`` for several grouping sets in a single shared search."""
    groupings = list(cols_by_keys)
    keys = list(dict.fromkeys(key for grouping in groupings for key in grouping))
    grouping_cols = [
        (i, name) for i, cols in enumerate(cols_by_keys.values()) for name in cols
    ]
    indexes, names = zip(*grouping_cols, strict=True)
    values = {str(slot): Measure.of(df, name).double for slot, name in enumerate(names)}
    slot = F.col("column_name").cast("int")
    points = unpivot_columns(df, values, keys).withColumn(
        "_grouping", array_literal(indexes, "int")[slot]
    )

    types = [df.schema[name].dataType for name in names]
    group = ["_grouping", *keys, "column_name"]
    result = _search_quantiles(
        nullify_ungrouped_keys(points, groupings), group, probabilities, types
    )
    result = checkpoint(
        result.withColumn("column_name", array_literal(names, "string")[slot])
    )
    return [
        result.where(F.col("_grouping") == index).drop(
            "_grouping", *set(keys) - set(grouping)
        )
        for index, grouping in enumerate(groupings)
    ]


def with_group_quantiles(
    df: DataFrame,
    col: str,
    probabilities: Mapping[str, float],
    keys: Sequence[str],
    derive: Callable[[DataFrame], DataFrame] = lambda quantiles: quantiles,
) -> DataFrame:
    """Add each group's ``exact_quantiles`` to its rows, or nulls if the group has no values.

    The histogram search is only worthwhile for large groups. Rows of small groups are shuffled
    once and sorted within their group, with no join, regardless of the number of groups. ``derive``
    may add columns based on the quantiles; these are computed once per group rather than per row.
    """
    large_keys = find_large_groups(df, keys, MAX_LARGE_GROUPS, SMALL_GROUP_ROWS)
    large_groups = Lookup.of(large_keys.select(quote_identifiers(keys)), keys)

    ascending = Window.partitionBy(*quote_identifiers(keys)).orderBy(
        F.asc_nulls_last("_low")
    )
    small_df = derive(
        _quantiles_on_first_rows(
            large_groups.join(df, "left_anti"), col, probabilities, ascending
        )
    )
    added_cols = small_df.drop(*df.columns, "_low").columns
    filled_cols = [
        F.first(column(name), True).over(_unbounded_window(ascending)).alias(name)
        for name in added_cols
    ]
    small_result = small_df.select(*quote_identifiers(df.columns), *filled_cols)
    if large_groups.size_in_bytes == 0:
        return small_result

    large_df = large_groups.join(df, "left_semi")
    large_quantiles = exact_quantiles(large_df, [col], probabilities, keys).drop(
        "column_name", "n"
    )
    return small_result.unionByName(
        Lookup.of(derive(large_quantiles), keys).join(large_df, "left")
    )


def _quantiles_on_first_rows(
    df: DataFrame, col: str, probabilities: Mapping[str, float], ascending: WindowSpec
) -> DataFrame:
    """Add each group's quantiles to its first row, treating every row as a single-value range."""
    ranges = df.withColumn("_low", Measure.of(df, col).double).withColumns(
        {
            "_size": F.lit(1),
            "_rank": F.row_number().over(ascending) - 1,
            "_total": F.count("_low").over(_unbounded_window(ascending)),
        }
    )
    exact_type = _exact_decimal_type([df.schema[col].dataType], probabilities.values())
    quantiles = [
        F.when(
            F.col("_rank") == 0,
            _interpolate(p, exact_type, _unbounded_window(ascending)),
        ).alias(name)
        for name, p in probabilities.items()
    ]
    return ranges.select(*quote_identifiers(df.columns), "_low", *quantiles)


def _unbounded_window(group: WindowSpec) -> WindowSpec:
    return group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _search_quantiles(
    points: DataFrame,
    group: Sequence[str],
    probabilities: Mapping[str, float],
    types: Iterable[DataType],
) -> DataFrame:
    neighbours = _narrow_ranges(
        points, group, any_of(map(_contains_quantile, probabilities.values()))
    )
    exact_type = _exact_decimal_type(types, probabilities.values())
    quantiles = [
        _interpolate(p, exact_type).alias(name) for name, p in probabilities.items()
    ]
    return neighbours.groupBy(
        *quote_identifiers(group), F.col("_total").alias("n")
    ).agg(*quantiles)


def _narrow_ranges(
    points: DataFrame, group: Sequence[str], is_target: Column
) -> DataFrame:
    """Narrow the ranges matching ``is_target`` until each contains one distinct value."""
    points = points.withColumn("_coarse", F.expr(_COARSE_BUCKET_SQL))
    group_window = Window.partitionBy(*quote_identifiers(group))
    ranges = _aggregate_ranges(points, [*group, "_coarse"]).withColumns(
        {
            "_rank": _count_values_below(group),
            "_total": F.sum("_size").over(group_window),
        }
    )
    is_unresolved = F.col("_low") < F.col("_high")
    while True:
        ranges, metrics = checkpoint_with_metrics(
            ranges.where(is_target),
            size=estimate_size_bytes(ranges, where=is_unresolved),
            largest=F.max(F.when(is_unresolved, F.col("_size"))),
        )
        if metrics.largest is None:
            return ranges
        unresolved_ranges = Lookup(
            ranges.where(is_unresolved), [*group, "_coarse"], metrics.size
        )
        subranges = ranges.where(~is_unresolved).unionByName(
            _split_ranges(unresolved_ranges, points)
        )
        # Repartition by group so that this window and the caller's groupBy share one shuffle.
        rank = F.col("_rank") + _count_values_below([*group, "_rank"])
        ranges = subranges.repartition(*quote_identifiers(group)).withColumn(
            "_rank", rank
        )
        if metrics.largest <= SORT_LIMIT:
            return ranges.where(is_target)


def _split_ranges(ranges: Lookup, points: DataFrame) -> DataFrame:
    """Split small ranges into their distinct values and large ones into equal-width buckets.

    Each subrange keeps the ``_rank`` of its parent range.
    """
    in_range_df = ranges.join(points).where("value BETWEEN _low AND _high")
    bucket = F.floor(F.expr("(value - _low) / (_high - _low)") * SLICES)
    subrange_key = F.when(F.col("_size") > SORT_LIMIT, bucket).otherwise(F.col("value"))
    keys = [*ranges.keys, "_total", "_rank", "_part"]
    return _aggregate_ranges(in_range_df.withColumn("_part", subrange_key), keys).drop(
        "_part"
    )


def _aggregate_ranges(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    return points.groupBy(quote_identifiers(keys)).agg(
        count_rows(points).alias("_size"),
        F.min("value").alias("_low"),
        F.max("value").alias("_high"),
    )


def _count_values_below(keys: Sequence[str]) -> Column:
    ascending = Window.partitionBy(*quote_identifiers(keys)).orderBy("_low")
    return F.sum("_size").over(ascending) - F.col("_size")


def _quantile_position(probability: float) -> Column:
    if not 0 <= probability <= 1:
        raise ValueError("Probabilities must lie between 0 and 1")
    return (F.col("_total") - 1) * float(probability)


def _contains_quantile(probability: float) -> Column:
    """Return whether a range contains a value at or adjacent to the quantile's position."""
    offset = _quantile_position(probability) - F.col("_rank")
    return (offset > -1) & (offset < F.col("_size"))


def _interpolate(
    probability: float, exact_type: DecimalType | None, window: WindowSpec | None = None
) -> Column:
    """Build an aggregate or window expression for the quantile over single-value ranges."""
    neighbour = F.when(_contains_quantile(probability), F.col("_low"))
    lower = F.min(neighbour)
    upper = F.max(neighbour)
    fraction = _quantile_position(probability) % 1
    if window is not None:
        lower = lower.over(window)
        upper = upper.over(window)
    if exact_type is not None:
        lower = lower.cast(exact_type)
        upper = upper.cast(exact_type)
        fraction = fraction.cast(_FRACTION_TYPE)
    return lower + fraction * (upper - lower)


def _exact_decimal_type(
    types: Iterable[DataType], probabilities: Iterable[float]
) -> DecimalType | None:
    """Return a common decimal type with enough headroom for exact interpolation, or None."""
    decimals = [INTEGER_AS_DECIMAL if isinstance(t, IntegralType) else t for t in types]
    if not all(isinstance(t, DecimalType) for t in decimals):
        return None
    if any(round(p, _FRACTION_TYPE.scale) != p for p in probabilities):
        return None
    scale = max(t.scale for t in decimals)
    precision = max(t.precision - t.scale for t in decimals) + scale
    return DecimalType(precision, scale) if precision <= 25 else None
