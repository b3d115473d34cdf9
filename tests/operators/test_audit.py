import math
from decimal import Decimal

import pandas as pd
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, make_column_df, rows, table, values
from threshery.operators import audit

NUMBERS = st.sampled_from([0.0, -0.0, 1.0, math.nan, None])
TEXTS = st.sampled_from(["a", "", None])


@given(st.lists(st.tuples(NUMBERS, TEXTS), min_size=1))
def test_duplicate_detection_matches_pandas(spark, records):
    df = table(
        spark,
        [(i, *record) for i, record in enumerate(records)],
        "id int, x double, y string",
    )
    expected = pd.DataFrame(records).astype({0: float}).duplicated().tolist()
    assert (
        values(audit.mark_duplicates(df, "id").orderBy("id"), "is_duplicate")
        == expected
    )
    assert rows(audit.duplicate_count(df, ["x", "y"])) == [
        (len(records), sum(expected))
    ]


def test_padding_audit_reports_byte_length(spark):
    df = make_column_df(spark, ["é", "a ", "a", "a ", None], "string")
    expected = [(1, None, None, 1), (2, "a", 1, 1), (3, "a ", 2, 2), (4, "é", 2, 1)]
    assert rows(audit.audit_padding(df, "x")) == expected


def test_percentages_round_half_away_from_zero(spark):
    result = audit.count_with_percentage(
        make_column_df(spark, [None] + ["a"] * 31, "string"), "x"
    )
    assert_same_rows(
        rows(result), [(None, 1, Decimal("3.13")), ("a", 31, Decimal("96.88"))]
    )


def test_duplicate_keys_are_sorted_by_count_descending(spark):
    df = make_column_df(spark, ["a", "a", "b", None, None, None], "string")
    assert rows(audit.duplicate_keys(df, ["x"])) == [(None, 3), ("a", 2)]


def test_coverage_is_sorted_by_period(spark):
    records = [(2001, "a"), (2001, "a"), (2001, None), (1999, "b"), (None, "b")]
    df = table(spark, records, "year int, name string")
    coverage = audit.period_coverage(df, "year", {"names": "name"})
    assert rows(coverage) == [(None, 1, 1), (1999, 1, 1), (2001, 3, 1)]


def test_gaps_are_found_only_between_observed_periods(spark):
    records = [
        ("a", 1),
        ("a", 2),
        ("a", 2),
        ("a", 6),
        ("a", None),
        (None, 0),
        (None, 2),
        ("b", 9),
    ]
    gaps = audit.find_period_gaps(
        table(spark, records, "key string, year int"), ["key"], "year"
    )
    assert_same_rows(rows(gaps), [("a", 3, 5, 3), (None, 1, 1, 1)])
