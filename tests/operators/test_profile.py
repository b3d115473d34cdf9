import math

import numpy as np
import pandas as pd
import pytest

from tests.helpers import assert_same_rows, rows, table, values
from threshery.operators import profile

SCHEMA = "`Fat (g.)` double, count int, name string, unused string, fresh boolean"
RECORDS = [
    (1.5, 3, "b", None, True),
    (math.nan, 1, "a", None, None),
    (None, 4, "b", None, False),
    (4.0, 1, "a", None, True),
    (-2.25, None, "", None, True),
]


@pytest.fixture
def df(spark):
    return table(spark, RECORDS, SCHEMA)


def test_table_shape_counts_rows_and_columns(df):
    assert rows(profile.table_shape(df)) == [(5, 5)]


def test_column_info_counts_nan_as_missing_but_not_empty_string(df):
    assert rows(profile.column_info(df).drop("total_rows", "total_columns")) == [
        (1, "Fat (g.)", "double", "number", 3, 2),
        (2, "count", "int", "number", 4, 1),
        (3, "name", "string", "text", 5, 0),
        (4, "unused", "string", "text", 0, 5),
        (5, "fresh", "boolean", "other", 4, 1),
    ]


def test_missing_summary_sorts_by_missing_count_desc_then_column_order(df):
    ranked_columns = values(profile.missing_summary(df), "variable")
    assert ranked_columns == ["unused", "Fat (g.)", "count", "fresh", "name"]


def test_describe_numeric_matches_pandas(df):
    expected = pd.DataFrame(RECORDS, columns=df.columns).describe().T.itertuples()
    assert_same_rows(rows(profile.describe_numeric(df)), map(tuple, expected))


def test_describe_text_breaks_ties_by_smallest_value(df):
    expected = [("name", 5, 3, "a", 2), ("unused", 0, 0, None, None)]
    assert_same_rows(rows(profile.describe_text(df)), expected)


def test_wide_stats_are_rounded_and_prefixed_with_column_name(df):
    stats = (
        profile.wide_stats(df, ["Fat (g.)", "count"], ["q25", "sd"]).first().asDict()
    )
    assert stats == {
        "Fat (g.)_q25": -0.38,
        "count_q25": 1.0,
        "Fat (g.)_sd": round(np.std([1.5, 4, -2.25], ddof=1), 2),
        "count_sd": 1.5,
    }


def test_null_dimension_or_year_counts_only_in_cardinalities(df):
    dims = {"names": "name", "states": "fresh"}
    assert rows(profile.table_overview(df, dims, "count")) == [(5, 3, 2, 1, 4)]
    assert rows(profile.cardinalities(df, dims, "count")) == [
        (5, 5, 3, 3, 1, 4, "NA to NA")
    ]
    non_null_df = df.dropna(subset=["count"])
    assert (
        profile.cardinalities(non_null_df, dims, "count").first().year_range == "1 to 4"
    )
