"""Parse the headers of a directory's CSV files and detect mismatches."""

import csv
import logging
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from threshery.functions.text import HEADER_PUNCTUATION
from threshery.operators.joins import Lookup
from threshery.sources.tables import replace_table, table_exists

logger = logging.getLogger(__name__)

# More distinct first lines than this suggests that the files have no header rows.
MAX_LAYOUTS = 1000


class Layout(NamedTuple):
    """A distinct header line, its column names, and the first file that uses it."""

    header: str
    names: list[str]
    first_file: str

    def require(self, required_cols: Iterable[str]) -> None:
        """Raise ``ValueError`` if a required column is missing or any column name is duplicated."""
        if missing := [name for name in required_cols if name not in self.names]:
            raise ValueError(f"The header of {self.first_file} lacks {missing}")
        if duplicates := [
            name for name, count in Counter(self.names).items() if count > 1
        ]:
            raise ValueError(f"The header of {self.first_file} repeats {duplicates}")


def get_first_header(headers: Lookup) -> list[str]:
    """Return the column names in the first file's header, or ``[]`` if there are no files."""
    first_row = headers.table.orderBy("line_id").first()
    return [] if first_row is None else _parse_header(first_row.header)


def read_layouts(headers: Lookup) -> list[Layout]:
    """Return one ``Layout`` per distinct header, in order of first occurrence."""
    first_seen = F.min(F.struct("line_id", "file_name")).alias("first")
    rows = (
        headers.table.groupBy("header")
        .agg(first_seen)
        .orderBy("first")
        .take(MAX_LAYOUTS + 1)
    )
    if len(rows) > MAX_LAYOUTS:
        raise ValueError(
            f"The files start with more than {MAX_LAYOUTS} different headers"
        )
    return [
        Layout(header, _parse_header(header), first_seen.file_name)
        for header, first_seen in rows
    ]


def report_mismatched_headers(
    headers: Lookup, expected: Sequence[str], path: str
) -> None:
    """Warn about files read by position with unexpected headers, and list them in a table.

    The comparison ignores case, whitespace, quotes and punctuation. The table is not created until
    a mismatch is found.
    """
    mismatched = headers.table.where(
        _normalize_header(F.col("header"))
        != _normalize_header(F.lit(",".join(expected)))
    )
    example = mismatched.first()
    if example is not None:
        logger.warning(
            "%s has an unexpected header; %s lists all", example.file_name, path
        )
    if example is not None or table_exists(mismatched.sparkSession, path):
        replace_table(mismatched.select("file_name", "header"), path)


def _parse_header(header: str) -> list[str]:
    return next(csv.reader([header])) or [""]


def _normalize_header(header: Column) -> Column:
    ignored_chars = f' \t_"{HEADER_PUNCTUATION}'
    return F.translate(
        header, string.ascii_uppercase + ignored_chars, string.ascii_lowercase
    )
