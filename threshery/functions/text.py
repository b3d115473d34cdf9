"""Normalisation of string values and column headers."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from column headers.
HEADER_PUNCTUATION = "()/%"

_HEADER_TRANSLATION = str.maketrans(" ", "_", HEADER_PUNCTUATION)


def tidy_name(header: str) -> str:
    """Normalise a header to a column name: ``Iron (% DV)`` becomes ``iron__dv``."""
    return header.lower().translate(_HEADER_TRANSLATION)


def normalise_column_names(headers: Iterable[str]) -> list[str]:
    """Normalise a table's headers, raising ``ValueError`` if the resulting names collide."""
    names = [tidy_name(header) for header in headers]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"Several headers tidy to the same column name: {duplicates}")
    return names


def trim_blanks(text: Column) -> Column:
    """Trim leading and trailing spaces and tabs. ``F.trim`` removes only spaces."""
    return F.btrim(text, F.lit(" \t"))


def fold_spelling(text: Column) -> Column:
    """Lowercase and trim text, collapsing runs of spaces, tabs and no-break spaces to one space."""
    collapsed = F.trim(F.regexp_replace(text, "[ \t\N{NO-BREAK SPACE}]+", " "))
    # The root collation makes lowercasing independent of the JVM's locale.
    return F.collate(F.lower(F.collate(collapsed, "UNICODE")), "UTF8_BINARY")
