"""Skew-tolerant joins and graph operations for duplicate groups that may dominate the corpus."""

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshery.operators.joins import find_hot_keys, spread_join
from threshery.runtime.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    stage_with_metrics,
)
from threshery.runtime.session import get_shuffle_partitions

# Up to this many rows per key, processing them in one task is cheaper than detecting the skew.
_MIN_HOT_ROWS = 500


def find_hot_row_keys(df: DataFrame) -> DataFrame | None:
    """Return the ``key`` values frequent enough to overload a partition, or None if there are none.

    A key can be hot only if its ``doc_id`` is. Ids are cheap to read, so they are checked first.
    """
    if find_hot_keys(df, ["doc_id"], _MIN_HOT_ROWS) is None:
        return None
    return find_hot_keys(df, ["key"], _MIN_HOT_ROWS)


def join_by_row_key(
    df: DataFrame, lookup_df: DataFrame, hot_keys: DataFrame | None, how: str = "inner"
) -> DataFrame:
    """Join one lookup row per ``key``, spreading keys from ``find_hot_row_keys`` over partitions.

    Without hot keys this is a plain join, which can reuse an existing partitioning by key.
    """
    if hot_keys is None:
        return df.join(lookup_df, "key", how)
    return spread_join(df, lookup_df, ["key"], hot_keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join one lookup row per key, salting to spread each key's rows over all partitions.

    A lookup row is replicated only for the salts that occur with its key, so a rare key costs one
    row and hot keys need not be known in advance. ``df`` is read twice and should be materialized.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), get_shuffle_partitions(df))
    )
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], "left").drop("_salt")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with a ``leader`` that identifies its component.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every node is merged into its
    lowest-hash neighbour, and the edges between those leaders are contracted next. The graph
    shrinks by a constant factor per step, so even a long chain takes a logarithmic number of steps.
    A node's edges are reduced by partial aggregation, which also computes its degree, and the join
    is salted if they would overload a partition.
    """
    steps = []
    edges = checkpoint(edges.select("a", "b").distinct())
    for step in count():
        # A step moves a star's lowest hash to its centre, so reusing the seed once collapses it.
        steps.append(_contract_to_min_neighbours(edges, seed=step // 2))
        # A checkpoint would retain the joins' size estimate, whose digit count multiplies per step.
        edges, metrics = stage_with_metrics(
            steps[-1].contract(edges), links=F.count("*")
        )
        if not metrics.links:
            break

    components = steps.pop().leaders
    for prev_step in reversed(steps):
        components = prev_step.join(
            prev_step.leaders, components.toDF("leader", "final"), "leader"
        ).select("node", F.coalesce("final", "leader").alias("leader"))
    return components


class _ContractionStep(NamedTuple):
    """One contraction step: the ``node`` to ``leader`` mapping and the hot-key nodes, if any.

    Only a node's neighbours can choose it as leader, so its degree also bounds skew on ``leader``.
    """

    leaders: DataFrame
    hubs: DataFrame | None

    def contract(self, edges: DataFrame) -> DataFrame:
        """Replace each edge's endpoints with their leaders, dropping self-loops and duplicates."""
        half_relabelled = self.join(edges, self.leaders.toDF("a", "x"), "a")
        relabelled = self.join(half_relabelled, self.leaders.toDF("b", "y"), "b").where(
            "x != y"
        )
        return relabelled.selectExpr(
            "least(x, y) AS a", "greatest(x, y) AS b"
        ).distinct()

    def join(self, df: DataFrame, lookup_df: DataFrame, node_column: str) -> DataFrame:
        """Left-join ``lookup_df`` on a column of this step's nodes, salting the hot keys."""
        hot_keys = (
            None
            if self.hubs is None
            else self.hubs.withColumnRenamed("node", node_column)
        )
        return spread_join(df, lookup_df, [node_column], hot_keys, "left")


def _contract_to_min_neighbours(edges: DataFrame, seed: int) -> _ContractionStep:
    def hash_node(node_column: str):
        return F.xxhash64(F.lit(seed), node_column)

    min_endpoint = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    nodes, degree_stats = checkpoint_with_metrics(
        candidates.groupBy("node").agg(
            F.min_by("offer", hash_node("offer")).alias("leader"),
            F.count("*").alias("degree"),
        ),
        total=F.sum("degree"),
        largest=F.max("degree"),
    )
    leaders = nodes.drop("degree")
    avg_partition_rows = (degree_stats.total or 0) / get_shuffle_partitions(edges)
    if (degree_stats.largest or 0) <= avg_partition_rows:
        return _ContractionStep(leaders, None)
    edge_share = (2 * F.col("degree") / degree_stats.total).alias("_share")
    return _ContractionStep(
        leaders,
        nodes.where(F.col("degree") > avg_partition_rows).select("node", edge_share),
    )
