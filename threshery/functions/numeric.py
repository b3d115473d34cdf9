"""Arithmetic for dirty data: results are never NaN and division by zero never raises."""

import math
from dataclasses import dataclass, replace
from typing import Literal, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StructType,
)

from threshery.functions.columns import column

# Wide enough for any 64-bit integer.
INTEGER_AS_DECIMAL = DecimalType(19, 0)
# In a pre-aggregated table, the number of source rows that each row represents.
ROW_COUNT_COLUMN = "_rows"


def is_floating(data_type: DataType) -> bool:
    """Return whether the type is floating point, and so can hold NaN and infinity."""
    return isinstance(data_type, (FloatType, DoubleType))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark otherwise treats NaN as greater than infinity."""
    return F.nanvl(value, F.lit(None))


def non_finite_to_null(value: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return F.when(F.abs(value) < math.inf, value)


def missing_to_null(df: DataFrame, name: str) -> Column:
    """Return the named column, with NaN replaced by null if it is floating point."""
    return (
        nan_to_null(column(name))
        if is_floating(df.schema[name].dataType)
        else column(name)
    )


def ratio(
    numerator: Column,
    denominator: Column,
    on_zero: Literal["infinity", "null"] = "infinity",
) -> Column:
    """Divide as doubles. By default x/0 is infinity with the sign of x, and 0/0 is null."""
    dividend = numerator.cast("double")
    divisor = denominator.cast("double")
    zero_division_result = {"infinity": dividend * math.inf, "null": F.lit(None)}[
        on_zero
    ]
    return nan_to_null(
        F.when(divisor == 0, zero_division_result).otherwise(
            F.try_divide(dividend, divisor)
        )
    )


def scaled_ratio(numerator: Column, denominator: Column, scale: float = 100) -> Column:
    """Return ``numerator`` per ``scale`` units of ``denominator``."""
    return ratio(numerator, denominator) * scale


def percentage(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, in a decimal type that rounds exactly."""
    return F.try_divide(count.cast(INTEGER_AS_DECIMAL) * 100, total)


def round_half_even(value: Column, digits: int) -> Column:
    """Round half to even (banker's rounding) and return a double.

    Rounding at a much higher precision first removes floating-point error that would mask a tie.
    """
    return F.bround(F.bround(value, digits + 11), digits).cast("double")


def seeded_uniform(key: Column, seed: int = 0) -> Column:
    """Hash the key and seed to a deterministic pseudo-random number between 0 and 1."""
    return F.xxhash64(key, F.lit(seed)) / 2.0**64 + 0.5


def count_rows(df: DataFrame, where: Column | None = None) -> Column:
    """Return a row count aggregate, weighted by ``ROW_COUNT_COLUMN`` for pre-aggregated input."""
    if ROW_COUNT_COLUMN not in df.columns:
        return F.count("*") if where is None else F.count_if(where)
    row_count = F.col(ROW_COUNT_COLUMN)
    return F.coalesce(
        F.sum(row_count if where is None else F.when(where, row_count)), F.lit(0)
    )


@dataclass(frozen=True, eq=False)
class Measure:
    """A numeric column and its aggregates, which ignore null, NaN and infinite values.

    Decimal and integer columns are summed exactly, so equal means compare equal and rankings do
    not depend on how the rows are partitioned.
    """

    value: Column
    data_type: DataType

    @classmethod
    def of(cls, df: DataFrame, name: str) -> "Measure":
        """Create a measure from a numeric column or a pre-aggregated ``partials`` column."""
        data_type = df.schema[name].dataType
        if isinstance(data_type, StructType):
            return _PreAggregatedStats(
                column(name), data_type["min"].dataType, data_type["total"].dataType
            )
        return cls(
            (
                non_finite_to_null(column(name))
                if is_floating(data_type)
                else column(name)
            ),
            data_type,
        )

    @property
    def double(self) -> Column:
        """The value cast to double."""
        return self.value.cast("double")

    def where(self, condition: Column) -> Self:
        """Return a copy of the measure that is null on rows that fail the condition."""
        return replace(self, value=F.when(condition, self.value))

    def count(self) -> Column:
        """Return the number of non-null values."""
        return F.count(self.value)

    def min(self) -> Column:
        """Return the minimum, preserving the column's type."""
        return F.min(self.value)

    def max(self) -> Column:
        """Return the maximum, preserving the column's type."""
        return F.max(self.value)

    def total(self) -> Column:
        """Return the sum. Integer columns are summed as decimals to avoid 64-bit overflow."""
        if isinstance(self.data_type, IntegralType):
            return F.sum(self.value.cast(INTEGER_AS_DECIMAL))
        return F.sum(self.value)

    def exact_mean(self) -> Column:
        """Return the mean for rounding: a high-precision decimal, except for float columns."""
        return F.try_divide(self.total(), self.count())

    def mean(self) -> Column:
        """Return the mean as a double. For decimals, Spark's ``avg`` adds only 4 to the scale."""
        if isinstance(self.data_type, DecimalType):
            return self.exact_mean().cast("double")
        return F.avg(self.value)

    def population_sd(self) -> Column:
        """Return the population standard deviation (divisor n)."""
        return self._zero_if_constant(F.stddev_pop(self.value))

    def sample_sd(self) -> Column:
        """Return the sample standard deviation (divisor n - 1), or null if n < 2."""
        return self._zero_if_constant(F.stddev_samp(self.value))

    def partials(self) -> Column:
        """Return a struct of partial aggregates that can be merged across groups."""
        aggregates = {
            "n": self.count(),
            "total": self.total(),
            "min": self.min(),
            "max": self.max(),
        }
        aggregates["variance"] = F.var_pop(self.value)
        return F.struct([agg.alias(name) for name, agg in aggregates.items()])

    def _zero_if_constant(self, stddev: Column) -> Column:
        # Merging moments across partitions leaves rounding error even for a constant column.
        return stddev * (self.min() < self.max()).cast("int")


@dataclass(frozen=True, eq=False)
class _PreAggregatedStats(Measure):
    total_type: DataType

    def count(self) -> Column:
        return F.coalesce(F.sum(self.value["n"]), F.lit(0))

    def min(self) -> Column:
        return F.min(self.value["min"])

    def max(self) -> Column:
        return F.max(self.value["max"])

    def total(self) -> Column:
        return F.sum(self.value["total"]).cast(self.total_type)

    def mean(self) -> Column:
        return self.exact_mean().cast("double")

    def population_sd(self) -> Column:
        return self._spread(divisor=self.count())

    def sample_sd(self) -> Column:
        return self._spread(divisor=self.count() - 1)

    def _spread(self, divisor: Column) -> Column:
        n = self.value["n"]
        total = self.value["total"].cast("double")
        ss_within = F.sum(self.value["variance"] * n)
        ss_between = F.sum(F.try_divide(total**2, n)) - F.try_divide(
            F.sum(total) ** 2, self.count()
        )
        ss_total = ss_within + F.greatest(ss_between, F.lit(0.0))
        return self._zero_if_constant(F.sqrt(F.try_divide(ss_total, divisor)))
