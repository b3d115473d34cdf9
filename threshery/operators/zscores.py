"""Z-score standardisation and outlier detection. Values exactly at the threshold are inliers."""

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshery.functions.columns import any_of, array_literal, column, quote_identifiers
from threshery.functions.numeric import Measure, non_finite_to_null

Z_THRESHOLD = 3.0

# Prevents rounding error in the mean and standard deviation from flagging a value at the threshold.
_ROUNDING_MARGIN = 1 + 1e-12


class ColumnScale(NamedTuple):
    """Statistics for standardising a column. A constant or empty column has no usable ``sd``."""

    mean: float | None
    sd: float | None
    low: float | None
    high: float | None
    missing: int

    def z(self, value: Column) -> Column:
        """Return the z-score of a value, or null if there is no usable standard deviation."""
        return (value - self.mean) / self.sd if self.sd else F.lit(None).cast("double")

    def clipped_range(self, threshold: float) -> tuple[float, float] | None:
        """Return the range clipped to ``threshold`` standard deviations, or None if unchanged."""
        if not self.sd:
            return None
        max_deviation = threshold * _ROUNDING_MARGIN * self.sd
        clipped = max(self.low, self.mean - max_deviation), min(
            self.high, self.mean + max_deviation
        )
        return None if clipped == (self.low, self.high) else clipped


def fit_scales(df: DataFrame, cols: Sequence[str]) -> dict[str, ColumnScale]:
    """Compute each column's mean, population standard deviation and range in a single scan."""
    return _collect_scales(df, _scale_aggregates(df, cols))


def with_zscores(
    df: DataFrame,
    cols: Sequence[str],
    nan_policy: Literal["omit", "propagate"] = "omit",
    scales: Mapping[str, ColumnScale] | None = None,
) -> DataFrame:
    """Add ``<col>_z``, the distance from the mean in population standard deviations.

    The z-score is null for missing values and constant columns. With ``propagate``, it is null for
    the whole column if any value is missing. If ``scales`` is not given, it is fitted eagerly.
    """
    scores = {}
    for name, scale in (scales or fit_scales(df, cols)).items():
        propagate_nulls = nan_policy == "propagate" and scale.missing > 0
        effective_scale = scale._replace(sd=None) if propagate_nulls else scale
        scores[f"{name}_z"] = effective_scale.z(Measure.of(df, name).double)
    return df.withColumns(scores)


def exceeds_threshold(z: Column, threshold: float = Z_THRESHOLD) -> Column:
    """Return whether a z-score is non-null and strictly above the threshold."""
    return F.coalesce(z > threshold * _ROUNDING_MARGIN, F.lit(False))


def flag_zscores(
    df: DataFrame,
    cols: Sequence[str],
    threshold: float = Z_THRESHOLD,
    scales: Mapping[str, ColumnScale] | None = None,
) -> DataFrame:
    """Add z-scores and ``is_outlier``, which is true if any absolute z-score exceeds the threshold."""
    is_outlier = any_of(
        exceeds_threshold(F.abs(column(f"{name}_z")), threshold) for name in cols
    )
    return with_zscores(df, cols, scales=scales).withColumn("is_outlier", is_outlier)


def zscore_outliers(
    df: DataFrame,
    cols: Sequence[str],
    threshold: float = Z_THRESHOLD,
    scales: Mapping[str, ColumnScale] | None = None,
) -> DataFrame:
    """Return the rows with an absolute z-score above the threshold in any of the columns."""
    flagged = flag_zscores(df, cols, threshold, scales)
    return flagged.where("is_outlier").select(quote_identifiers(df.columns))


def sigma_clip(
    df: DataFrame,
    cols: Sequence[str],
    threshold: float = Z_THRESHOLD,
    max_passes: int = 10,
) -> DataFrame:
    """Remove z-score outliers iteratively, as extreme values inflate the variance and mask others.

    Returns the removed rows with the pass number in ``removed_in_pass``. The rows remaining after a
    pass are those inside one interval per column, so each pass is a filtered scan and no
    intermediate table is needed.
    """
    values = {name: Measure.of(df, name).double for name in cols}
    aggregates = _scale_aggregates(df, cols)
    bounds_history: dict[str, list[dict[str, float]]] = {name: [] for name in cols}
    out_of_bounds: dict[str, Column] = {}
    is_removed = F.lit(False)
    for pass_number in range(1, max_passes + 1):
        scales = _collect_scales(df.where(~is_removed), aggregates)
        new_bounds = {
            name: bounds
            for name in cols
            if (bounds := scales[name].clipped_range(threshold))
        }
        if not new_bounds:
            break
        for name, (low, high) in new_bounds.items():
            bounds_history[name].append(
                {"number": pass_number, "low": low, "high": high}
            )
            out_of_bounds[name] = ~values[name].between(low, high)
        is_removed = F.coalesce(any_of(out_of_bounds.values()), F.lit(False))
    failed_passes = F.concat(
        *[_failed_passes(values[name], bounds_history[name]) for name in cols]
    )
    return df.where(is_removed).withColumn(
        "removed_in_pass", F.array_min(failed_passes)
    )


def _failed_passes(value: Column, intervals: Sequence[Mapping[str, float]]) -> Column:
    """Return the numbers of the passes whose interval excludes the value."""
    passes = array_literal(intervals, "struct<number int, low double, high double>")
    return F.filter(
        passes, lambda interval: ~value.between(interval.low, interval.high)
    )["number"]


def _scale_aggregates(df: DataFrame, cols: Sequence[str]) -> dict[str, Column]:
    def build_scale_struct(measure: Measure) -> Column:
        return F.struct(
            F.avg(measure.double),
            non_finite_to_null(measure.population_sd()),
            measure.min().cast("double"),
            measure.max().cast("double"),
            F.count("*") - measure.count(),
        )

    return {name: build_scale_struct(Measure.of(df, name)).alias(name) for name in cols}


def _collect_scales(
    df: DataFrame, aggregates: Mapping[str, Column]
) -> dict[str, ColumnScale]:
    (scales,) = df.agg(*aggregates.values()).collect()
    return {
        name: ColumnScale(*scale)
        for name, scale in zip(aggregates, scales, strict=True)
    }
