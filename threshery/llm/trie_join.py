"""Link 64-bit fingerprints within a small Hamming distance, using a binary trie self-join.

The join traverses pairs of trie nodes, tracks the Hamming distance between their paths, and prunes
a pair once the distance exceeds the limit. Spark expands the top levels until every pair is small
enough for a single task; the tasks traverse the remaining levels locally.

Near the root almost every path exists, so the full distance limit would prune too few pairs.
However, one half of any matching pair contains at most half of its differing bits. The join
therefore uses two tries, one starting with each half, and each allows only half the distance in its
first 32 levels. No matches are lost.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshery.functions.columns import array_literal
from threshery.operators.joins import Lookup

FINGERPRINT_BITS = 64
_HALF_BITS = FINGERPRINT_BITS // 2
_LEVELS_PER_STEP = 4
_FRONTIER_BATCH_SIZE = 1 << 15

# A node pair is identified by the smaller of its two paths and by their XOR.
_NODE_PAIR_COLUMNS = ["swapped", "depth", "path", "differing"]


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_task_fingerprints: int = 1 << 16
) -> DataFrame:
    """Return edges ``(a, b)`` spanning the connected components of pairs within ``max_distance``.

    ``fingerprints`` must have distinct values in the bigint column ``fingerprint``, and should be
    materialised. Each task returns a spanning forest of its matching pairs, so a dense cluster of
    n fingerprints produces O(n) edges instead of O(n^2).
    """
    if not 0 <= max_distance < FINGERPRINT_BITS or max_task_fingerprints < 2:
        raise ValueError(
            "Need a distance of 0 to 63 bits, and room for two fingerprints in a task"
        )
    tries = fingerprints.withColumn(
        "swapped", F.explode(F.array(F.lit(False), F.lit(True)))
    )
    members = tries.select(
        "swapped",
        _swap_halves_if_needed("fingerprint").alias("key"),
        F.lit(0).cast("bigint").alias("differing"),
    )

    task_inputs = []
    for depth in range(_LEVELS_PER_STEP, FINGERPRINT_BITS + 1, _LEVELS_PER_STEP):
        members = _descend(members, depth, max_distance)
        sizes = members.groupBy(_NODE_PAIR_COLUMNS).count()
        oversized_pairs = Lookup.of(
            sizes.where(F.col("count") > max_task_fingerprints), _NODE_PAIR_COLUMNS
        )
        if not oversized_pairs.size_in_bytes:
            task_inputs.append(members)
            break
        task_inputs.append(oversized_pairs.join(members, "left_anti"))
        members = oversized_pairs.join(members, "left_semi")

    def build_edges(node_pair: pa.Table) -> pa.Table:
        return _build_spanning_forest(node_pair, max_distance)

    node_pairs = reduce(DataFrame.unionByName, task_inputs).groupBy(_NODE_PAIR_COLUMNS)
    edges = node_pairs.applyInArrow(build_edges, "swapped boolean, a bigint, b bigint")
    return edges.select(
        _swap_halves_if_needed("a").alias("a"), _swap_halves_if_needed("b").alias("b")
    )


def _swap_halves_if_needed(col_name: str) -> Column:
    """Swap a value's 32-bit halves where ``swapped`` is true. Applying this twice is a no-op."""
    rotated = F.shiftleft(col_name, _HALF_BITS).bitwiseOR(
        F.shiftrightunsigned(col_name, _HALF_BITS)
    )
    return F.when(F.col("swapped"), rotated).otherwise(F.col(col_name))


def _max_distance_at_depth(depth: int, max_distance: int) -> int:
    return max_distance // 2 if depth <= _HALF_BITS else max_distance


def _descend(members: DataFrame, depth: int, max_distance: int) -> DataFrame:
    """Explode each key into all descendant node pairs at ``depth`` within the distance limit."""
    shift = FINGERPRINT_BITS - depth
    distance_limit = _max_distance_at_depth(depth, max_distance)
    xor_masks = [
        mask
        for mask in range(1 << _LEVELS_PER_STEP)
        if mask.bit_count() <= distance_limit
    ]
    differing = F.col("differing").bitwiseOR(F.shiftleft("turn", shift))
    key_prefix = F.shiftleft(F.shiftrightunsigned("key", shift), shift)
    return (
        members.withColumn("turn", F.explode(array_literal(xor_masks, "bigint")))
        .where(F.bit_count(differing) <= distance_limit)
        .select(
            "swapped",
            F.lit(depth).alias("depth"),
            F.least(key_prefix, key_prefix.bitwiseXOR(differing)).alias("path"),
            differing.alias("differing"),
            "key",
        )
    )


def _build_spanning_forest(node_pair: pa.Table, max_distance: int) -> pa.Table:
    keys = np.sort(node_pair["key"].to_numpy().view(np.uint64))
    prefix_distance = (
        node_pair["differing"][0].as_py() % (1 << FINGERPRINT_BITS)
    ).bit_count()
    roots = np.arange(len(keys))
    for left, right in _find_close_leaf_pairs(
        keys, node_pair["depth"][0].as_py(), prefix_distance, max_distance
    ):
        _union_roots(roots, left, right)
    non_roots = np.flatnonzero(roots != np.arange(len(keys)))
    signed_keys = keys.view(np.int64)
    return pa.table(
        {
            "swapped": node_pair["swapped"][: len(non_roots)],
            "a": signed_keys[roots[non_roots]],
            "b": signed_keys[non_roots],
        }
    )


def _find_close_leaf_pairs(
    keys: np.ndarray, depth: int, prefix_distance: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of key pairs within ``max_distance`` under one node pair.

    A node is a range of the sorted keys, and a pair is two ranges plus their prefix distance.
    Batches of pairs are traversed depth first, which bounds memory for any number of pairs.
    """
    paths = keys >> np.uint64(FINGERPRINT_BITS - depth)
    left_end = np.count_nonzero(paths == paths[0])
    right_start = left_end if prefix_distance else 0
    if right_start == len(keys):
        return
    prefix_sums_by_depth = {}
    stack = [
        (
            depth,
            np.array(
                [[0], [left_end], [right_start], [len(keys)], [prefix_distance]],
                np.int32,
            ),
        )
    ]
    while stack:
        depth, pairs = stack.pop()
        # Two single-key nodes cannot branch further, so compare their full keys directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_match = np.bitwise_count(keys[left] ^ keys[right]) <= max_distance
        yield left[is_match], right[is_match]
        if is_leaf_pair.all():
            continue
        if depth not in prefix_sums_by_depth:
            bits = (keys >> np.uint64(FINGERPRINT_BITS - 1 - depth)).astype(
                np.int32
            ) & 1
            prefix_sums_by_depth[depth] = np.cumulative_sum(
                bits, dtype=np.int32, include_initial=True
            )
        distance_limit = _max_distance_at_depth(depth + 1, max_distance)
        children = _expand_child_pairs(
            pairs.compress(~is_leaf_pair, axis=1),
            prefix_sums_by_depth[depth],
            distance_limit,
        )
        for start in range(0, children.shape[1], _FRONTIER_BATCH_SIZE):
            stack.append((depth + 1, children[:, start : start + _FRONTIER_BATCH_SIZE]))


def _expand_child_pairs(
    pairs: np.ndarray, bit_prefix_sums: np.ndarray, distance_limit: int
) -> np.ndarray:
    """Return the non-empty child pairs within the distance limit, without symmetric duplicates."""
    left, left_end, right, right_end, distances = pairs
    left_split = left_end - (bit_prefix_sums[left_end] - bit_prefix_sums[left])
    right_split = right_end - (bit_prefix_sums[right_end] - bit_prefix_sums[right])
    children = np.hstack(
        [
            (left, left_split, right, right_split, distances),
            (left_split, left_end, right_split, right_end, distances),
            (left, left_split, right_split, right_end, distances + 1),
            (left_split, left_end, right, right_split, distances + 1),
        ]
    )
    left, left_end, right, right_end, distances = children
    is_valid = (
        (left < left_end)
        & (right < right_end)
        & (left <= right)
        & (distances <= distance_limit)
    )
    return children.compress(is_valid, axis=1)


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's union-find trees in place, with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
