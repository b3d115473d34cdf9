"""k-means clustering on standardised features.

MLlib runs k-means|| initialisation and training over all rows. Keeping the best of several restarts
avoids poor local optima. A few extra Lloyd iterations, run as aggregations, then guarantee what
MLlib does not: that no cluster is empty and that each centre is exactly the mean of its members.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshery.functions.columns import quote_identifiers
from threshery.runtime.concurrency import run_concurrently
from threshery.runtime.scratch import checkpoint_with_metrics

_NUM_RESTARTS = 4
_INIT_STEPS = 3
# A run stops once no centre moves by more than this many standard deviations.
_TOLERANCE = 0.1
# Clustering has converged once at most this fraction of rows is closer to another cluster's mean.
_MAX_REASSIGNED_FRACTION = 0.02
# Points that differ by less than this in every feature are treated as identical.
_RESOLUTION = 1e-9
_MAX_ITERATIONS = 100


def kmeans(df: DataFrame, features: Sequence[str], k: int, seed: int = 0) -> DataFrame:
    """Add each row's zero-based ``cluster`` and its ``distance`` to the mean of that cluster.

    Features must be finite doubles with roughly unit variance, and ``k`` must be at least two.
    Produces ``k`` non-empty clusters unless there are fewer distinct points. Identical points are
    assigned to the same cluster.
    """
    points, metrics = checkpoint_with_metrics(
        df.select(quote_identifiers(features)), rows=F.count("*")
    )
    if not metrics.rows:
        return df.selectExpr("*", "0 AS cluster", "0D AS distance")
    runs = [
        partial(_fit_single_run, points, k, seed * _NUM_RESTARTS + run)
        for run in range(_NUM_RESTARTS)
    ]
    centres = min(run_concurrently(df.sparkSession, runs), key=lambda run: run[1])[0]
    prev_centres = None

    for _ in range(_MAX_ITERATIONS):
        means, ranges, reassigned_fraction = _run_lloyd_iteration(
            points, features, centres, prev_centres
        )
        if len(means) < k and ranges.max() > _RESOLUTION:
            centres = _split_widest_cluster(means, ranges)
            prev_centres = None
        elif len(means) < len(centres):
            centres, prev_centres = means, None
        elif reassigned_fraction > _MAX_REASSIGNED_FRACTION:
            centres, prev_centres = means, centres
        else:
            # ``centres`` are the means of the clusters assigned by ``prev_centres``.
            distance = F.sqrt(_squared_distances(features, centres)[F.col("cluster")])
            clustered_df = df.withColumn(
                "cluster", _nearest_centre_index(features, prev_centres)
            )
            return clustered_df.withColumn("distance", distance)
    raise RuntimeError(f"k-means did not settle in {_MAX_ITERATIONS} passes")


def _fit_single_run(points: DataFrame, k: int, seed: int) -> tuple[np.ndarray, float]:
    """Fit one model and return its cluster centres and training cost."""
    vectors = points.select(array_to_vector(F.array("*")).alias("features"))
    model = KMeans(k=k, seed=seed, initSteps=_INIT_STEPS, tol=_TOLERANCE).fit(vectors)
    return np.array(model.clusterCenters()), model.summary.trainingCost


def _run_lloyd_iteration(
    df: DataFrame,
    features: Sequence[str],
    centres: np.ndarray,
    prev_centres: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return means and feature ranges of non-empty clusters, and the fraction of rows reassigned."""
    feature_cols = quote_identifiers(features)
    is_reassigned = (
        F.lit(True)
        if prev_centres is None
        else F.col("_cluster") != _nearest_centre_index(features, prev_centres)
    )
    cluster_stats = sorted(
        df.withColumn("_cluster", _nearest_centre_index(features, centres))
        .withColumn("_moved", is_reassigned)
        .groupBy("_cluster")
        .agg(
            F.count("*").alias("size"),
            F.count_if("_moved").alias("moved"),
            F.array([F.avg(name) for name in feature_cols]).alias("mean"),
            F.array([F.max(name) - F.min(name) for name in feature_cols]).alias(
                "width"
            ),
        )
        .collect()
    )
    _, sizes, reassigned_counts, means, ranges = zip(*cluster_stats, strict=True)
    return np.array(means), np.array(ranges), sum(reassigned_counts) / sum(sizes)


def _split_widest_cluster(means: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Replace the widest cluster's mean with two centres that split it along its widest feature."""
    cluster, feature = np.unravel_index(ranges.argmax(), ranges.shape)
    offset = np.eye(means.shape[1])[feature] * ranges[cluster, feature] / 1000
    other_means = np.delete(means, cluster, axis=0)
    return np.vstack([other_means, means[cluster] - offset, means[cluster] + offset])


def _squared_distances(features: Sequence[str], centres: np.ndarray) -> Column:
    def build_distance_sql(centre: list[float]) -> str:
        diffs = [
            f"({name} - {coord}D)"
            for name, coord in zip(quote_identifiers(features), centre, strict=True)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return F.expr(f"array({', '.join(map(build_distance_sql, centres.tolist()))})")


def _nearest_centre_index(features: Sequence[str], centres: np.ndarray) -> Column:
    distances = _squared_distances(features, centres)
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1
