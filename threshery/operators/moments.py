"""Centred sums of squares and cross-products for correlation and linear regression."""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshery.functions.columns import array_literal
from threshery.functions.numeric import Measure, non_finite_to_null
from threshery.operators.joins import Lookup
from threshery.operators.reshaping import (
    create_literal_df,
    fill_missing_column_rows,
    unpivot_numeric,
)

# A pair's two column indexes, followed by the indexes of its three sums in the products array.
_PAIR_FIELDS_DDL = "x int, y int, xx int, yy int, xy int"


def pearson_r() -> Column:
    """Compute the Pearson correlation from the ``sxx``, ``syy`` and ``sxy`` columns."""
    r = non_finite_to_null(F.expr("try_divide(sxy, sqrt(sxx) * sqrt(syy))"))
    return F.when(F.abs(r) > 1 - 1e-15, F.signum(r)).otherwise(r)


def target_moments(df: DataFrame, x_cols: Sequence[str], y_col: str) -> DataFrame:
    """Compute each ``column_name``'s moments with ``y_col`` over the ``n`` pairwise-complete rows.

    Returns one row per column in ``x_cols`` with the means, ranges, and centred sums of squares
    (``sxx``, ``syy``) and cross-products (``sxy``). Sums involving a constant column are exactly 0.
    """
    points = stack_points(df, x_cols, y_col)
    x_varies = "int(min(x) < max(x))"
    y_varies = "int(min(y) < max(y))"
    moments = points.groupBy("column_name").agg(
        F.count("*").alias("n"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
        F.expr(f"regr_sxx(y, x) * {x_varies}").alias("sxx"),
        F.expr(f"regr_syy(y, x) * {y_varies}").alias("syy"),
        F.expr(f"regr_sxy(y, x) * {x_varies} * {y_varies}").alias("sxy"),
    )
    return fill_missing_column_rows(moments, x_cols, zero=["n"])


def stack_points(df: DataFrame, x_cols: Sequence[str], y_col: str) -> DataFrame:
    """Unpivot ``x_cols`` into rows of ``column_name``, ``x`` and ``y``, keeping finite points."""
    with_y = df.withColumn("_y", Measure.of(df, y_col).double).where("_y IS NOT NULL")
    return unpivot_numeric(with_y, x_cols, ["_y"]).selectExpr(
        "column_name", "value AS x", "_y AS y"
    )


def pair_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute moments for each ordered pair ``col_x``, ``col_y`` over its ``n`` complete rows.

    Rows with the same null pattern are aggregated together, which costs one multiplication per pair
    and row. A pair's moments are then pooled across the patterns where both columns are present.
    """
    indexes = range(len(cols))
    pair_index = {
        pair: index
        for index, pair in enumerate(combinations_with_replacement(indexes, 2))
    }
    pairs = [
        {
            "x": x,
            "y": y,
            "xx": pair_index[x, x],
            "yy": pair_index[y, y],
            "xy": pair_index[min(x, y), max(x, y)],
        }
        for x, y in product(indexes, indexes)
    ]

    def explode_pairs(pattern_df: DataFrame) -> DataFrame:
        pair_fields = F.inline(array_literal(pairs, f"struct<{_PAIR_FIELDS_DDL}>"))
        return pattern_df.select("*", pair_fields).where(
            "means[x] + means[y] IS NOT NULL"
        )

    pattern_stats, pattern_sums = _aggregate_by_null_pattern(df, cols, list(pair_index))
    pooled_moments = _pool_moments(
        explode_pairs(pattern_stats), explode_pairs(pattern_sums)
    )
    names = array_literal(cols, "string")
    return (
        create_literal_df(df.sparkSession, pairs, _PAIR_FIELDS_DDL)
        .join(F.broadcast(pooled_moments), ["x", "y"], "left")
        .fillna(0, ["n"])
        .withColumns({"col_x": names[F.col("x")], "col_y": names[F.col("y")]})
        .select("col_x", "col_y", "n", "mean_x", "min_x", "max_x", "sxx", "syy", "sxy")
    )


def extract_column_moments(pairs: DataFrame) -> DataFrame:
    """Extract each column's count, mean, standard deviations and range from ``pair_moments``."""
    return pairs.where("col_x = col_y").selectExpr(
        "col_x AS column_name",
        "n AS count",
        "mean_x AS mean",
        "sqrt(try_divide(sxx, n - 1)) AS sd",
        "sqrt(try_divide(sxx, n)) AS population_sd",
        "min_x AS min",
        "max_x AS max",
    )


def _aggregate_by_null_pattern(
    df: DataFrame, cols: Sequence[str], pairs: Sequence[tuple[int, int]]
) -> tuple[DataFrame, DataFrame]:
    """Aggregate by null pattern in two passes: means and ranges, then centred ``products``.

    The sums are SQL strings, which are much faster to build than one ``Column`` per pair.
    """
    names = [f"v{index}" for index in range(len(cols))]
    values = df.select([Measure.of(df, name).double for name in cols]).toDF(*names)
    values = values.selectExpr(
        "*", f"xxhash64({_format_sql_list('{} IS NULL', names)}) AS pattern"
    )
    pattern_stats = values.groupBy("pattern").agg(
        F.expr("count(*) AS n"),
        F.expr(f"array({_format_sql_list('avg({})', names)}) AS means"),
        F.expr(f"array({_format_sql_list('min({})', names)}) AS lows"),
        F.expr(f"array({_format_sql_list('max({})', names)}) AS highs"),
    )
    lookup = Lookup.of(pattern_stats, ["pattern"])
    deviations = lookup.join(values).selectExpr(
        "pattern",
        *[f"{name} - means[{index}] AS {name}" for index, name in enumerate(names)],
    )
    products_sql = _format_sql_list(
        "sum({})", [f"{names[x]} * {names[y]}" for x, y in pairs]
    )
    pattern_sums = deviations.groupBy("pattern").agg(
        F.expr(f"array({products_sql}) AS products")
    )
    return lookup.table, lookup.join(pattern_sums)


def _pool_moments(pattern_stats: DataFrame, pattern_sums: DataFrame) -> DataFrame:
    """Pool each pair's sums across null patterns, recentring them on the pair's overall means."""
    pair_stats = pattern_stats.groupBy("x", "y").agg(
        F.expr("sum(n * means[x]) / sum(n) AS mean_x"),
        F.expr("sum(n * means[y]) / sum(n) AS mean_y"),
        F.expr("int(min(lows[x]) < max(highs[x])) AS x_varies"),
        F.expr("int(min(lows[y]) < max(highs[y])) AS y_varies"),
    )
    return (
        pattern_sums.join(F.broadcast(pair_stats), ["x", "y"])
        .selectExpr("*", "means[x] - mean_x AS dx", "means[y] - mean_y AS dy")
        .groupBy("x", "y")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("first(mean_x) AS mean_x"),
            F.expr("min(lows[x]) AS min_x"),
            F.expr("max(highs[x]) AS max_x"),
            F.expr("sum((products[xx] + n * (dx * dx)) * x_varies) AS sxx"),
            F.expr("sum((products[yy] + n * (dy * dy)) * y_varies) AS syy"),
            F.expr("sum((products[xy] + n * (dx * dy)) * x_varies * y_varies) AS sxy"),
        )
    )


def _format_sql_list(template: str, terms: Sequence[str]) -> str:
    return ", ".join(map(template.format, terms))
