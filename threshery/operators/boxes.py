"""Box plot statistics: quartiles, whiskers and outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshery.functions.columns import quote_identifiers
from threshery.functions.numeric import count_rows
from threshery.operators.joins import Lookup
from threshery.operators.outliers import is_outside_fences, with_fences
from threshery.operators.quantiles import QUARTILES, exact_quantiles
from threshery.operators.reshaping import fill_missing_column_rows, unpivot_numeric


class BoxPlot:
    """Box plot data per numeric column and group. Quartiles are computed once, unless provided."""

    def __init__(
        self,
        df: DataFrame,
        cols: Sequence[str],
        keys: Sequence[str] = (),
        quartiles: DataFrame | None = None,
    ) -> None:
        self._df, self._cols, self._keys = df, cols, keys
        boxes = with_fences(quartiles or exact_quantiles(df, cols, QUARTILES, keys))
        boxes = boxes.withColumn("median", F.col("median").cast("double")).drop("n")
        self._boxes = Lookup.of(boxes, [*keys, "column_name"])

    def stats(self) -> DataFrame:
        """Return the quartiles, whiskers and outlier count of each box.

        Whiskers end at the most extreme observed values within the IQR fences. Groups with no
        values are omitted, but without grouping keys every column gets a row.
        """
        is_outlier = is_outside_fences(F.col("value"))
        inlier_value = F.when(~is_outlier, F.col("value"))
        grouped = self._points(keep=self._keys).groupBy(
            quote_identifiers(self._boxes.keys)
        )
        stats = grouped.agg(
            count_rows(self._df).alias("n"),
            F.min(inlier_value).alias("lower_whisker"),
            *[F.first(name).alias(name) for name in QUARTILES],
            F.max(inlier_value).alias("upper_whisker"),
            count_rows(self._df, is_outlier).alias("flier_count"),
        )
        return (
            stats
            if self._keys
            else fill_missing_column_rows(stats, self._cols, ["n", "flier_count"])
        )

    def fliers(self) -> DataFrame:
        """Return one row per value beyond the whiskers, with the columns of its source row.

        Adds ``column_name``, ``value`` and ``side``, which is ``low`` or ``high``.
        """
        side = (
            F.when(F.col("value") < F.col("lower_bound"), "low")
            .otherwise("high")
            .alias("side")
        )
        source_cols = [
            name
            for name in self._df.columns
            if name not in ("column_name", "value", "side")
        ]
        outliers_df = self._points(source_cols).where(is_outside_fences(F.col("value")))
        return outliers_df.select(
            *quote_identifiers(source_cols), "column_name", "value", side
        )

    def _points(self, keep: Sequence[str]) -> DataFrame:
        return self._boxes.join(unpivot_numeric(self._df, self._cols, keep))


def box_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return ``BoxPlot.stats`` with one box per column."""
    return BoxPlot(df, cols).stats()


def box_stats_by(df: DataFrame, col: str, key: str) -> DataFrame:
    """Return ``BoxPlot.stats`` of one column for each key with values, including the null key."""
    return BoxPlot(df, [col], [key]).stats().drop("column_name")


def box_outliers(
    df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the outliers beyond the whiskers. See ``BoxPlot.fliers``."""
    return BoxPlot(df, cols, keys).fliers()
