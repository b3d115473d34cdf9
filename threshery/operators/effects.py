"""Estimate the additive effects of categorical factors on a measure using ridge regression.

One scan counts the co-occurrences of every pair of levels, which is all the normal equations need.
The equations stay distributed and are solved by conjugate gradients, one aggregation per iteration.
Levels of a factor are mutually exclusive, so the effects of the highest-cardinality factor can be
eliminated and derived from the other effects on the executors. Only those other effects, one value
per level, are held on the driver.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threshery.functions.columns import column, quote_identifiers
from threshery.functions.numeric import ROW_COUNT_COLUMN, Measure
from threshery.operators.cleaning import filter_complete_rows
from threshery.operators.joins import Lookup
from threshery.operators.numbering import with_position
from threshery.operators.tallies import GroupedCounts
from threshery.runtime.scratch import checkpoint

# Maximum total levels across all factors except the highest-cardinality one, which is unlimited.
MOST_LEVELS = 2_000_000
_MAX_ITERATIONS = 500
_LEVEL_KEYS = ["factor", "level"]


class EffectsModel(NamedTuple):
    """The ``records`` and ``effect`` per ``factor`` and ``level``, plus overall fit statistics."""

    levels: DataFrame
    intercept: float | None
    explained_share: float | None


def fit_effects(
    df: DataFrame,
    target: str,
    factors: Sequence[str],
    means_of: Sequence[str] = (),
    tolerance: float = 5e-4,
) -> EffectsModel:
    """Fit a ridge regression on complete rows, minimising squared errors plus squared effects.

    The intercept is not penalised. Every effect is guaranteed to be within ``tolerance`` of the
    optimum. The levels table also gets an ``avg_<col>`` for each column in ``means_of``.
    """
    cast_df = df.withColumns({name: column(name).cast("string") for name in factors})
    complete_df = filter_complete_rows(cast_df, [target]).dropna(
        subset=quote_identifiers(factors)
    )
    groupings = [*combinations(factors, 1), *combinations(factors, 2)]
    tallies = GroupedCounts.of(complete_df, groupings, [target, *means_of])
    marginals = tallies.table.where(F.col("_grouping") < len(factors))
    marginals = marginals.select("*", F.inline(_row_factor_levels(factors))).drop(
        *factors
    )
    levels = checkpoint(
        marginals.groupBy(_LEVEL_KEYS).agg(
            F.sum(ROW_COUNT_COLUMN).alias("records"),
            *[
                Measure.of(marginals, name).mean().alias(f"avg_{name}")
                for name in means_of
            ],
            F.sum(column(target)["total"]).cast("double").alias("total"),
        )
    )
    cardinalities = dict(levels.groupBy("factor").count().collect())
    if not cardinalities:
        return EffectsModel(levels.withColumnRenamed("total", "effect"), None, None)

    first_factor_counts = tallies.by(factors[0])
    measure = Measure.of(first_factor_counts, target)
    n, mean, sd = first_factor_counts.agg(
        measure.count(), measure.mean(), measure.population_sd()
    ).first()
    centred = levels.withColumn("total", F.col("total") - F.col("records") * mean)
    is_driver_level = F.col("factor") != max(factors, key=cardinalities.get)
    driver_levels = with_position(centred.where(is_driver_level), _LEVEL_KEYS, "int")
    joined_df = driver_levels.unionByName(
        centred.where(~is_driver_level), allowMissingColumns=True
    ).join(_count_co_occurrences(tallies, driver_levels, factors), _LEVEL_KEYS, "left")

    fitted, intercept_offset = _NormalEquations.of(
        checkpoint(joined_df), driver_levels, factors
    ).solve(tolerance)
    explained_ss = fitted.agg(F.expr("sum((total + effect) * effect)")).first()[0]
    return EffectsModel(
        fitted.drop("total"),
        mean + intercept_offset,
        explained_ss / (n * sd**2) if sd else None,
    )


class _NormalEquations(NamedTuple):
    """The normal equations with the intercept and the highest-cardinality factor eliminated.

    All eigenvalues are at least 1. ``coupling`` and ``totals`` are the intercept's column and the
    right-hand side before the intercept is eliminated; the intercept's entry is at index 0 in both.
    """

    levels: DataFrame
    factor: np.ndarray
    records: np.ndarray
    coupling: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(
        cls, levels: DataFrame, driver_levels: DataFrame, factors: Sequence[str]
    ) -> Self:
        factor_index = F.array_position(F.lit(list(factors)), F.col("factor"))
        collected = (
            driver_levels.select("position", factor_index, "records", "total")
            .limit(MOST_LEVELS + 1)
            .toArrow()
        )
        if len(collected) > MOST_LEVELS:
            raise ValueError(
                f"Beside the widest, the factors have more than {MOST_LEVELS} levels; "
                "pool the rare ones"
            )
        _, factor, records, totals = (
            c.to_numpy() for c in collected.sort_by("position").columns
        )

        eliminated_levels = levels.where("position IS NULL")
        co_occurrences = eliminated_levels.selectExpr(
            "records", "total", "inline(together)"
        ).union(
            eliminated_levels.selectExpr(
                "records", "total", "0 AS other", "records AS rows"
            )
        )
        weight = F.col("rows") / (F.col("records") + 1)
        sums = (
            co_occurrences.groupBy("other")
            .agg(F.sum(weight), F.sum(weight * F.col("total")))
            .toArrow()
        )
        _, coupling, rhs_correction = (
            c.to_numpy() for c in sums.sort_by("other").columns
        )
        factor = np.unique(factor, return_inverse=True)[1]
        return cls(
            levels, factor, records, coupling, np.append(0, totals) - rhs_correction
        )

    def solve(self, tolerance: float) -> tuple[DataFrame, float]:
        """Return the levels with their ``effect``, and the intercept's offset from the mean."""
        effects = self._held_effects(tolerance)
        intercept_offset = float(
            (self.totals[0] - self.coupling[1:] @ effects) / self.coupling[0]
        )
        base_schema = self.levels.drop("position", "together").schema

        def append_effects(
            batch: pa.RecordBatch, padded_vector: np.ndarray, cross_sums: np.ndarray
        ) -> pa.RecordBatch:
            records = batch["records"].to_numpy()
            position = batch["position"].fill_null(0)
            eliminated_effects = (
                batch["total"].to_numpy() - records * intercept_offset - cross_sums
            ) / (records + 1)
            effect = np.where(
                position.to_numpy() > 0,
                padded_vector[position.to_numpy()],
                eliminated_effects,
            )
            return batch.select(base_schema.names).append_column(
                "effect", pa.array(effect)
            )

        schema = StructType(base_schema.fields[:]).add("effect", "double")
        return (
            _map_levels(self.levels, effects, append_effects, schema),
            intercept_offset,
        )

    def _held_effects(self, tolerance: float) -> np.ndarray:
        """Solve for the driver-side effects by preconditioned conjugate gradients.

        The residual norm bounds the error of every effect, including the eliminated ones.
        """
        residual = (
            self.totals[1:] - self.coupling[1:] * self.totals[0] / self.coupling[0]
        )
        effects = np.zeros(len(residual))
        direction, prev_rho = effects, 1.0
        for _ in range(_MAX_ITERATIONS):
            if np.linalg.norm(residual) <= tolerance:
                return effects
            # A factor's optimal effects sum to 0. Enforcing this removes the directions that
            # converge most slowly.
            preconditioned = residual / (self.records + 1)
            preconditioned -= (
                np.bincount(self.factor, preconditioned) / np.bincount(self.factor)
            )[self.factor]
            rho = residual @ preconditioned
            direction = preconditioned + rho / prev_rho * direction
            prev_rho = rho
            matvec = self._times(direction)
            step_size = rho / (direction @ matvec)
            effects = effects + step_size * direction
            residual = residual - step_size * matvec
        raise RuntimeError(f"The effects did not settle in {_MAX_ITERATIONS} passes")

    def _times(self, vector: np.ndarray) -> np.ndarray:
        def compute_partial_sums(
            batch: pa.RecordBatch, padded_vector: np.ndarray, cross_sums: np.ndarray
        ) -> pa.RecordBatch:
            position = batch["position"].fill_null(0).to_numpy()
            other_positions, counts = (
                c.to_numpy() for c in batch["together"].flatten().flatten()
            )
            parent_indices = batch["together"].value_parent_indices().to_numpy()
            correction = np.where(
                position > 0, 0, cross_sums / (batch["records"].to_numpy() + 1)
            )
            sums = np.bincount(position, cross_sums, len(padded_vector))
            sums = sums - np.bincount(
                other_positions, counts * correction[parent_indices], len(padded_vector)
            )
            indices = np.flatnonzero(sums[1:])
            return pa.record_batch({"place": indices, "term": sums[1:][indices]})

        input_df = self.levels.select("position", "records", "together")
        partial_sums = _map_levels(
            input_df, vector, compute_partial_sums, "place bigint, term double"
        )
        indices, sums = partial_sums.groupBy("place").sum("term").toArrow().columns
        pivot = self.coupling[0]
        coupling = self.coupling[1:]
        result = (self.records + 1) * vector - coupling * (coupling @ vector) / pivot
        result[indices.to_numpy()] += sums.to_numpy()
        return result


def _map_levels(
    levels: DataFrame,
    vector: np.ndarray,
    batch_fn: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``batch_fn`` to each Arrow batch of levels.

    ``batch_fn`` also receives the vector, padded with a leading zero so it is indexed by position,
    and for each level the sum of the vector weighted by that level's co-occurrence counts.

    The vector is shipped in the closure. As a literal it would be embedded in the query plan
    string, of which Spark retains many copies long after the job ends.
    """
    padded_vector = np.append(0, vector)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            other_positions, counts = (
                c.to_numpy() for c in batch["together"].flatten().flatten()
            )
            parent_indices = batch["together"].value_parent_indices().to_numpy()
            yield batch_fn(
                batch,
                padded_vector,
                np.bincount(
                    parent_indices, counts * padded_vector[other_positions], len(batch)
                ),
            )

    return levels.mapInArrow(process_batches, schema)


def _count_co_occurrences(
    tallies: GroupedCounts, driver_levels: DataFrame, factors: Sequence[str]
) -> DataFrame:
    """Count the ``rows`` each level shares with the driver-side level at each ``other`` position."""
    pair_counts = tallies.table.where(F.col("_grouping") >= len(factors))
    pair = _row_factor_levels(factors)
    symmetric_pairs = pair_counts.select(
        ROW_COUNT_COLUMN, pair.alias("pair")
    ).selectExpr(
        f"{ROW_COUNT_COLUMN} AS rows", "explode(array(pair, reverse(pair))) AS pair"
    )
    edges = symmetric_pairs.selectExpr(
        "rows", "pair[0] AS own", *[f"pair[1].{k} AS {k}" for k in _LEVEL_KEYS]
    )
    position_lookup = Lookup.of(
        driver_levels.selectExpr(*_LEVEL_KEYS, "position AS other"), _LEVEL_KEYS
    )
    co_occurrences = F.collect_list(F.struct("other", "rows")).alias("together")
    return (
        position_lookup.join(edges)
        .select("own.*", "other", "rows")
        .groupBy(_LEVEL_KEYS)
        .agg(co_occurrences)
    )


def _row_factor_levels(factors: Sequence[str]) -> Column:
    levels = [
        F.struct(F.lit(f).alias("factor"), column(f).alias("level")) for f in factors
    ]
    return F.filter(F.array(levels), lambda level: level["level"].isNotNull())
