"""Binned counts for histograms and scatter plots, aggregated into plot-ready tables.

Each chart takes one scan to compute its axis ranges and one to count. To skip the first scan, pass
``ranges``: a table with the ``min`` and ``max`` of each ``column_name``.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from threshery.functions.columns import column
from threshery.functions.numeric import Measure, count_rows
from threshery.operators.joins import attach_stats
from threshery.operators.reshaping import get_columns_by_kind, unpivot_columns


def histogram(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    bins: int = 30,
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Count values in equal-width bins from each column's minimum to maximum, keeping empty bins.

    Bins include their lower edge; the last bin also includes its upper edge. Defaults to all
    numeric columns. A column with no finite values produces no rows.
    """
    axis = _Axis("value")
    col_names = cols or get_columns_by_kind(df, "number")
    return _build_histogram(df, col_names, axis.bin(bins), bins, ranges).select(
        "column_name",
        "bin",
        axis.point(F.col("bin"), bins).alias("lower_edge"),
        axis.point(F.col("bin") + 1, bins).alias("upper_edge"),
        "frequency",
    )


def centered_histograms(
    df: DataFrame, cols: Sequence[str], bins: int = 50, ranges: DataFrame | None = None
) -> DataFrame:
    """Count values in equal-width bins, the first and last centred on each column's min and max.

    Bins include their upper edge.
    """
    axis, steps = _Axis("value"), bins - 1
    nearest_centre = F.ceil(axis.position(steps) - 0.5).cast("int")
    return _build_histogram(df, cols, nearest_centre, bins, ranges).select(
        "column_name",
        "bin",
        axis.point(F.col("bin") - 0.5, steps).alias("lower_edge"),
        axis.point(F.col("bin") + 0.5, steps).alias("upper_edge"),
        "frequency",
    )


def histogram_centered(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Return ``centered_histograms`` for a single column."""
    return centered_histograms(df, [col], bins).drop("column_name")


def histogram_log(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Return ``histogram_centered`` of ln(value + 1), for long-tailed distributions."""
    return histogram_centered(
        df.select(F.log1p(column(col)).alias("logged")), "logged", bins
    )


def scatter_density(
    df: DataFrame,
    x_cols: Sequence[str],
    y_col: str,
    bins: int = 30,
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Return a 2D histogram of ``y_col`` against each ``predictor``, omitting empty cells.

    Here ``ranges`` holds each plot's ``min_x``, ``max_x``, ``min_y`` and ``max_y``.
    """
    x_axis, y_axis = _Axis("value"), _Axis("_y")
    x_scale = _lookup_unit_scale(df, x_cols)
    y_scale = F.lit(_unit(df, y_col))
    with_y = df.withColumn("_y", _scale_to_integer_units(df, y_col)).where(
        "_y IS NOT NULL"
    )
    points = unpivot_columns(
        with_y,
        {name: _scale_to_integer_units(df, name) for name in x_cols},
        keep=["_y"],
    )
    if ranges is None:
        ranges = points.groupBy("column_name").agg(
            *x_axis.range(x_scale), *y_axis.range(y_scale)
        )
    else:
        ranges = ranges.select(
            "column_name",
            *x_axis.known_range(F.col("min_x"), F.col("max_x"), x_scale),
            *y_axis.known_range(F.col("min_y"), F.col("max_y"), y_scale),
        )
    bin_cols = [x_axis.bin(bins).alias("bin_x"), y_axis.bin(bins).alias("bin_y")]
    return _count_cells(points, ranges, bin_cols).select(
        F.col("column_name").alias("predictor"),
        "bin_x",
        "bin_y",
        x_axis.point(F.col("bin_x") + 0.5, bins).alias("x_center"),
        y_axis.point(F.col("bin_y") + 0.5, bins).alias("y_center"),
        "frequency",
    )


def pair_grid(
    df: DataFrame, cols: Sequence[str], bins: int = 30, ranges: DataFrame | None = None
) -> DataFrame:
    """Return 2D bin counts for every ordered pair of columns, with histograms on the diagonal.

    Each column is binned once, over all of its own values.
    """
    axes = {name: _Axis(f"axis_{index}") for index, name in enumerate(cols)}
    scaled_df = df.select(
        [_scale_to_integer_units(df, name).alias(axes[name].name) for name in cols]
    )

    def build_range_exprs(name: str) -> list[Column]:
        scale = F.lit(_unit(df, name))
        matches_column = F.col("column_name") == name
        low, high = (
            F.max(F.when(matches_column, F.col(bound))) for bound in ("min", "max")
        )
        return (
            axes[name].range(scale)
            if ranges is None
            else axes[name].known_range(low, high, scale)
        )

    axis_ranges = (ranges or scaled_df).agg(
        *[expr for name in cols for expr in build_range_exprs(name)]
    )
    binned_df = attach_stats(scaled_df, axis_ranges).select(
        [axis.bin(bins).alias(axis.name) for axis in axes.values()]
    )
    pair_structs = [
        F.struct(
            F.lit(x).alias("col_x"),
            F.lit(y).alias("col_y"),
            F.col(axes[x].name).alias("bin_x"),
            F.col(axes[y].name).alias("bin_y"),
        )
        for x, y in combinations_with_replacement(cols, 2)
    ]
    upper_triangle = (
        binned_df.select(F.inline(F.array(pair_structs)))
        .dropna()
        .groupBy("col_x", "col_y", "bin_x", "bin_y")
        .agg(F.count("*").alias("frequency"))
    )
    symmetric_pairs_sql = """array(
        struct(col_x, col_y, bin_x, bin_y),
        struct(col_y AS col_x, col_x AS col_y, bin_y AS bin_x, bin_x AS bin_y))"""
    return upper_triangle.selectExpr(
        f"inline(array_distinct({symmetric_pairs_sql}))", "frequency"
    )


class _Axis:
    """Equal-width binning over the range of a column scaled by ``_scale_to_integer_units``.

    The other methods expect the columns produced by ``range`` to be present on each row.
    """

    def __init__(self, name: str) -> None:
        self.name = name
        self._parts = [f"{name}_{suffix}" for suffix in ("low", "span", "unit")]
        self._value, self._low, self._span, self._unit = map(
            F.col, [name, *self._parts]
        )

    def range(self, scale: Column) -> list[Column]:
        """Return aggregate expressions for the axis minimum, span and scale factor."""
        return self._between(F.min(self._value), F.max(self._value), scale)

    def known_range(self, low: Column, high: Column, scale: Column) -> list[Column]:
        """Return the ``range`` columns from a precomputed, unscaled minimum and maximum."""
        bounds = (
            F.when(scale == 1, bound).otherwise(F.rint(bound * scale))
            for bound in (low, high)
        )
        return self._between(*bounds, scale)

    def _between(self, low: Column, high: Column, scale: Column) -> list[Column]:
        named_exprs = zip((low, high - low, scale), self._parts, strict=True)
        return [expr.alias(name) for expr, name in named_exprs]

    def position(self, steps: int) -> Column:
        """Return a value's offset from the minimum in steps. A constant maps to the midpoint."""
        offset = self._value - self._low
        return F.when(self._span > 0, steps * offset / self._span).otherwise(
            offset + steps / 2
        )

    def bin(self, bins: int) -> Column:
        """Return a value's zero-based bin index. The maximum falls in the last bin."""
        position = self.position(bins)
        return (
            F.when(position >= bins, bins - 1).otherwise(F.floor(position)).cast("int")
        )

    def point(self, position: Column, steps: int) -> Column:
        """Return the unscaled value at a position. A constant column's axis has width 1."""
        interpolated = (self._low + position * self._span / steps) / self._unit
        constant_fallback = self._low / self._unit - 0.5 + position / steps
        return F.when(self._span > 0, interpolated).otherwise(constant_fallback)


def _unit(df: DataFrame, name: str) -> float:
    """Return the column's scale factor: 100 for a decimal with two places, 1 for non-decimals."""
    data_type = df.schema[name].dataType
    return 10.0 ** data_type.scale if isinstance(data_type, DecimalType) else 1.0


def _scale_to_integer_units(df: DataFrame, name: str) -> Column:
    """Cast the column to double, scaling decimals to integers so that bin edges are exact."""
    value = Measure.of(df, name).double
    scale = _unit(df, name)
    return value if scale == 1 else F.rint(value * scale)


def _lookup_unit_scale(df: DataFrame, cols: Sequence[str]) -> Column:
    map_args = [F.lit(item) for name in cols for item in (name, _unit(df, name))]
    return F.create_map(map_args)[F.col("column_name")]


def _count_cells(
    points: DataFrame, ranges: DataFrame, bin_cols: Sequence[Column]
) -> DataFrame:
    """Count unpivoted points per grid cell, given one row of axis ranges per column."""
    joined_df = points.join(F.broadcast(ranges), "column_name")
    return joined_df.groupBy(*ranges.columns, *bin_cols).agg(
        count_rows(points).alias("frequency")
    )


def _build_histogram(
    df: DataFrame,
    cols: Sequence[str],
    bin_expr: Column,
    bins: int,
    ranges: DataFrame | None,
) -> DataFrame:
    axis = _Axis("value")
    scale = _lookup_unit_scale(df, cols)
    points = unpivot_columns(
        df, {name: _scale_to_integer_units(df, name) for name in cols}
    )
    if ranges is None:
        ranges = points.groupBy("column_name").agg(*axis.range(scale))
    else:
        ranges = ranges.select(
            "column_name", *axis.known_range(F.col("min"), F.col("max"), scale)
        )
    non_empty_bins = _count_cells(points, ranges, [bin_expr.alias("bin")])
    return (
        non_empty_bins.groupBy(ranges.columns)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "frequency"))).alias(
                "by_bin"
            )
        )
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .withColumn("frequency", F.expr("coalesce(by_bin[bin], 0)"))
    )
