"""Nearest-neighbour join on a few standardised features, without an all-pairs comparison.

Candidates are indexed in a hierarchical grid, where each cell has a bounding box and a
representative row. The search is a breadth-first branch and bound with one equi-join per level:
each query is joined to the children of its open cells, tracks the closest row so far, and prunes
the cells that cannot improve on it by more than the tolerance. The fan-out per cell is bounded, so
the work per query does not grow with the number of candidates. A candidate is pruned only when a
lower bound on its distance rules it out.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threshery.functions.columns import column, quote_identifiers
from threshery.operators.joins import Lookup
from threshery.runtime.scratch import checkpoint_with_metrics

# Each level splits a cell into this many parts along every dimension.
_SPLITS_PER_DIMENSION = 4
# A cell with at most this many candidates is a leaf and is expanded into individual points.
_LEAF_SIZE = 256
# At this depth the cell width reaches the limit of double precision.
_MAX_DEPTH = 26


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    key: str,
    features: Sequence[str],
    within: Sequence[str] = (),
    carry: Sequence[str] = (),
    slack: float = 0.05,
    factor: float = 1.1,
) -> DataFrame:
    """Find each query's approximate nearest candidate with the same ``within`` values, if any.

    The result has the query's unique ``key`` and ``carry`` columns, the Euclidean ``distance``, and
    the candidate's key and carry columns as ``neighbour_<name>``. The distance is at most ``slack``
    plus ``factor`` times the true minimum; ``slack=0`` and ``factor=1`` give an exact search.
    """
    output_cols = [key, *carry]
    parent_keys = [*within, "_parent"]
    input_cols = quote_identifiers(dict.fromkeys([*output_cols, *within, *features]))
    match_cols = [
        "distance",
        *quote_identifiers(f"neighbour_{name}" for name in output_cols),
    ]
    could_be_closer = F.col("_best") > slack + factor * F.col("_box_distance")

    # The search frontier: one row per query and open cell, with the query's best distance so far.
    open_cells = queries.selectExpr(
        *input_cols, "0L AS _parent", "false AS _is_leaf", "double('infinity') AS _best"
    )
    level_matches = []
    for level in range(1, _MAX_DEPTH + 1):
        parents = Lookup.of(
            open_cells.select(*quote_identifiers(parent_keys), "_is_leaf").distinct(),
            parent_keys,
        )
        cells = _summarize_child_cells(
            candidates.select(input_cols), parents, output_cols, features, level
        )
        # Partition and sort by query first, so the large broadcast join output needs no shuffle.
        by_query = open_cells.repartition(column(key)).sortWithinPartitions(column(key))
        query_cell_pairs = Lookup.of(cells, parent_keys).join(by_query)
        visited, metrics = checkpoint_with_metrics(
            _prune_cells(query_cell_pairs, key, features, could_be_closer).select(
                *quote_identifiers(open_cells.columns), *match_cols, "_box_distance"
            ),
            still_open=F.count(F.when(could_be_closer, True)),
        )
        level_matches.append(visited.where("distance = _best"))
        open_cells = visited.where(could_be_closer).select(
            quote_identifiers(open_cells.columns)
        )
        if not metrics.still_open:
            break

    closest = F.min(F.struct(match_cols)).alias("_closest")
    matches = (
        reduce(DataFrame.unionByName, level_matches)
        .groupBy(quote_identifiers(output_cols))
        .agg(closest)
    )
    return matches.select(*quote_identifiers(output_cols), "_closest.*")


def _grid_cell(features: Sequence[str], level: int) -> Column:
    """Return a point's cell ID. The arctangent makes cells narrow near 0, where most points are."""
    if level == 0:
        return F.lit(0).cast("bigint")
    bins = [
        f"floor(atan({name}) / pi() * {_SPLITS_PER_DIMENSION**level})"
        for name in quote_identifiers(features)
    ]
    return F.expr(f"xxhash64({', '.join(bins)})")


def _summarize_child_cells(
    candidates: DataFrame,
    parents: Lookup,
    output_cols: Sequence[str],
    features: Sequence[str],
    level: int,
) -> DataFrame:
    """Compute the size, bounding box and lowest-key row of each non-empty child of ``parents``."""
    key = column(output_cols[0])
    aggregates = [F.count("*").alias("_size")]
    aggregates += [
        F.min_by(column(name), key).alias(f"neighbour_{name}") for name in output_cols
    ]
    for axis, feature in enumerate(map(column, features)):
        aggregates += [
            F.min(feature).alias(f"_low_{axis}"),
            F.max(feature).alias(f"_high_{axis}"),
            F.min_by(feature, key).alias(f"_at_{axis}"),
        ]
    is_single_point = F.col("_is_leaf") | (level == _MAX_DEPTH)
    point_id = F.xxhash64(*quote_identifiers(features))
    cell_id = (
        F.when(is_single_point, point_id)
        .otherwise(_grid_cell(features, level))
        .alias("_cell")
    )
    return (
        parents.join(candidates.withColumn("_parent", _grid_cell(features, level - 1)))
        .groupBy(*quote_identifiers(parents.keys), cell_id)
        .agg(*aggregates)
    )


def _prune_cells(
    query_cell_pairs: DataFrame,
    key: str,
    features: Sequence[str],
    could_be_closer: Column,
) -> DataFrame:
    """Keep the child cells that contain a query's new best match or could contain a closer one."""

    def euclidean_norm(delta_template: str) -> Column:
        deltas = [
            delta_template.format(x=name, i=axis)
            for axis, name in enumerate(quote_identifiers(features))
        ]
        return F.expr(f"sqrt({' + '.join(f'{delta} * {delta}' for delta in deltas)})")

    with_distances = query_cell_pairs.withColumns(
        {
            "distance": euclidean_norm("({x} - _at_{i})"),
            "_box_distance": euclidean_norm(
                "greatest(_low_{i} - {x}, {x} - _high_{i}, 0D)"
            ),
            "_parent": F.col("_cell"),
            "_is_leaf": F.col("_size") <= _LEAF_SIZE,
        }
    )
    level_min_distance = F.min("distance").over(Window.partitionBy(column(key)))
    return (
        with_distances.where(could_be_closer)
        .withColumn("_best", F.least("_best", level_min_distance))
        .where(could_be_closer | (F.col("distance") == F.col("_best")))
    )
