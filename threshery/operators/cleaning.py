"""Row-level cleaning: trimming, rule-based quality flags, domain checks and filters."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshery.functions.columns import all_of, column, case_when, level_ordinal
from threshery.functions.numeric import Measure


class QualityVerdict(NamedTuple):
    """A quality flag and the note that explains it."""

    flag: str
    note: str


def trim_strings(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Trim leading and trailing spaces. Tabs, other whitespace, case and nulls are preserved."""
    return df.withColumns({name: F.trim(column(name)) for name in cols})


def flag_quality(
    df: DataFrame,
    rules: Sequence[tuple[Column, QualityVerdict]],
    default: QualityVerdict,
) -> DataFrame:
    """Set ``data_quality_flag`` and ``cleaning_notes`` from the first matching rule."""
    flags = [(condition, verdict.flag) for condition, verdict in rules]
    notes = [(condition, verdict.note) for condition, verdict in rules]
    return df.withColumns(
        {
            "data_quality_flag": case_when(flags, default.flag),
            "cleaning_notes": case_when(notes, default.note),
        }
    )


def check_domain(
    df: DataFrame, col: str, levels: Sequence[str], strict: bool = False
) -> DataFrame:
    """Add each value's ``ordinal`` in ``levels`` and an ``is_valid`` flag. Nulls are valid.

    In strict mode an invalid value fails the job instead.
    """
    checked_df = enforce_domain(df, col, levels) if strict else df
    return checked_df.withColumns(
        {
            "ordinal": level_ordinal(column(col), levels),
            "is_valid": _is_in_domain(col, levels),
        }
    )


def enforce_domain(df: DataFrame, col: str, levels: Sequence[str]) -> DataFrame:
    """Return the rows unchanged, failing at execution time on a non-null value not in ``levels``."""
    message = F.concat(
        F.lit(f"{col} must be one of {', '.join(levels)}, not: "), column(col)
    )
    # Assert in a filter so that the check runs even if the column is never selected.
    return df.where(F.assert_true(_is_in_domain(col, levels), message).isNull())


def filter_complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows that have a finite value in all of the given numeric columns."""
    return df.where(all_of(Measure.of(df, name).value.isNotNull() for name in cols))


def _is_in_domain(col: str, levels: Sequence[str]) -> Column:
    return F.coalesce(column(col).isin(*levels), F.lit(True))
