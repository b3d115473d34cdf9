"""Pearson correlation. ``r`` is null for fewer than two rows or if either column is constant."""

from collections.abc import Mapping, Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshery.functions.columns import level_ordinal
from threshery.functions.numeric import round_half_even
from threshery.operators.cleaning import filter_complete_rows
from threshery.operators.moments import pair_moments, pearson_r, target_moments
from threshery.operators.ordering import top_rows
from threshery.operators.reshaping import get_columns_by_kind, create_literal_df

# Correlations equal to this many decimals are ties; further digits are floating-point noise.
_TIE_DIGITS = 12


def corr_pairwise(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Return the correlation matrix as rows of ``col_x``, ``col_y``, ``r`` and ``n``.

    Defaults to all numeric columns. Each pair uses the rows where both values are finite.
    """
    return corr_from_moments(
        pair_moments(df, cols or get_columns_by_kind(df, "number"))
    )


def corr_from_moments(moments: DataFrame) -> DataFrame:
    """Compute ``corr_pairwise`` from the result of ``pair_moments``."""
    return moments.select("col_x", "col_y", pearson_r().alias("r"), "n")


def corr_complete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute ``corr_pairwise`` over the rows that are complete in all of ``cols``."""
    return corr_pairwise(filter_complete_rows(df, cols), cols)


def corr_with_target(
    df: DataFrame, target: str, cols: Sequence[str], digits: int | None = 3
) -> DataFrame:
    """Rank variables by their absolute correlation with ``target``, using complete rows."""
    moments = target_moments(filter_complete_rows(df, cols), cols, target)
    correlations = moments.select(
        F.col("column_name").alias("variable"), pearson_r().alias("r")
    )
    return rank_by_abs_correlation(correlations, cols, digits)


def rank_by_abs_correlation(
    correlations: DataFrame, cols: Sequence[str], digits: int | None = 3
) -> DataFrame:
    """Rank each ``variable`` by absolute ``r``, breaking ties in ``cols`` order, then round ``r``."""
    abs_r_desc = F.round(F.abs("r"), _TIE_DIGITS).desc_nulls_last()
    ranked = top_rows(
        correlations, [abs_r_desc, level_ordinal(F.col("variable"), cols)], len(cols)
    )
    return (
        ranked
        if digits is None
        else ranked.withColumn("r", round_half_even(F.col("r"), digits))
    )


def corr_heatmap(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return ``corr_complete`` arranged by ``heatmap_layout``."""
    return heatmap_layout(corr_complete(df, cols), cols)


def heatmap_layout(matrix: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return the upper triangle of a correlation matrix, with similar variables adjacent."""
    r_by_pair = {(row.col_x, row.col_y): row.r for row in matrix.collect()}
    indexed_cols = enumerate(linkage_order(cols, r_by_pair), start=1)
    cells = [
        {"pos_x": pos_x, "pos_y": pos_y, "col_x": x, "col_y": y, "r": r_by_pair[x, y]}
        for (pos_x, x), (pos_y, y) in combinations_with_replacement(indexed_cols, 2)
    ]
    schema = "pos_x int, pos_y int, col_x string, col_y string, r double"
    return create_literal_df(matrix.sparkSession, cells, schema)


def linkage_order(
    names: Sequence[str], r_by_pair: Mapping[tuple[str, str], float | None]
) -> list[str]:
    """Order names by complete linkage on 1 - r. Earlier names win ties and come first in merges."""
    clusters = [[name] for name in names]

    def distance(pair: tuple[int, int]) -> float:
        min_r = min(
            r_by_pair[x, y] or 0.0 for x in clusters[pair[0]] for y in clusters[pair[1]]
        )
        return round(1 - min_r, _TIE_DIGITS)

    while len(clusters) > 1:
        first, second = min(combinations(range(len(clusters)), 2), key=distance)
        clusters[first].extend(clusters.pop(second))
    return clusters[0]
