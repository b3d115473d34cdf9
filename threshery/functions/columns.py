"""Helpers for quoting column names, combining conditions and building large literals."""

import json
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SortKeys = Sequence[Column | str]


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this literal name."""
    return F.col(quote_identifier(name))


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote column names for use in ``select``, ``groupBy`` or ``partitionBy``."""
    return [quote_identifier(name) for name in names]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def case_when(
    cases: Iterable[tuple[Column, Column | str]], default: Column | str | None = None
) -> Column:
    """Build a CASE WHEN from (condition, value) pairs. Strings are treated as literals."""
    result = F.when(F.lit(False), None)
    for condition, value in cases:
        result = result.when(condition, value)
    return result.otherwise(default)


def level_ordinal(value: Column, levels: Sequence[str]) -> Column:
    """Return the 1-based position of a value in ``levels``, or null if it is not found."""
    position = F.array_position(array_literal(levels, "string"), value)
    return F.nullif(position, F.lit(0)).cast("int")


def most_frequent(value: str, count_column: str) -> Column:
    """Aggregate pre-counted values to their mode, breaking ties by the smallest value."""
    return F.min_by(column(value), F.struct(-column(count_column), column(value)))


def array_literal(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal of numbers, strings or structs (passed as dicts).

    The array is sent to the JVM as a single JSON string and constant-folded during planning,
    whereas ``F.lit(list)`` would build one expression per element.
    """
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
