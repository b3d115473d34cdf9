"""Single-scan pre-aggregation of a table into small summaries that many reports can reuse.

A pre-aggregated table has one row per key combination, with the source row count and the partial
aggregates of its measures. Operators that aggregate through ``count_rows`` and ``Measure`` return
the same result on it as on the source table, provided that they group, filter and bin only by its
keys and compute only means and totals of its measures.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshery.functions.columns import column, quote_identifiers
from threshery.functions.numeric import ROW_COUNT_COLUMN, Measure
from threshery.operators.reshaping import expand_grouping_sets
from threshery.runtime.scratch import checkpoint


@dataclass(frozen=True, eq=False)
class GroupedCounts:
    """Row counts and partial aggregates of one table for several grouping sets."""

    table: DataFrame
    groupings: Sequence[tuple[str, ...]]
    measures: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        groupings: Sequence[Sequence[str]],
        measures: Sequence[str] = (),
    ) -> Self:
        """Compute the aggregates eagerly. No column may be both a key and a measure."""
        keys = dict.fromkeys(key for grouping in groupings for key in grouping)
        grouped = expand_grouping_sets(df, groupings).groupBy(
            "_grouping", *quote_identifiers(keys)
        )
        partials = [Measure.of(df, name).partials().alias(name) for name in measures]
        aggregated_df = checkpoint(
            grouped.agg(F.count("*").alias(ROW_COUNT_COLUMN), *partials)
        )
        return cls(aggregated_df, [tuple(grouping) for grouping in groupings], measures)

    def by(self, *grouping: str) -> DataFrame:
        """Return the aggregates for one grouping set."""
        grouping_df = self.table.where(
            F.col("_grouping") == self.groupings.index(grouping)
        )
        return grouping_df.select(
            *quote_identifiers([*grouping, *self.measures]), ROW_COUNT_COLUMN
        )

    def with_all_keys(self, *grouping: str) -> DataFrame:
        """Return one grouping set's aggregates, plus the others' rows with null counts and measures.

        This allows distinct non-null values to be counted for all keys at once.
        """
        in_grouping = F.col("_grouping") == self.groupings.index(grouping)
        masked_cols = {
            name: F.when(in_grouping, column(name))
            for name in [*self.measures, ROW_COUNT_COLUMN]
        }
        return self.table.withColumns(masked_cols).drop("_grouping")

    def by_each(self, keys: Sequence[str]) -> DataFrame:
        """Return the single-key counts in one table, for operators that work column by column."""
        is_selected = F.col("_grouping").isin(
            [self.groupings.index((key,)) for key in keys]
        )
        return self.table.where(is_selected).select(
            *quote_identifiers(keys), ROW_COUNT_COLUMN
        )
