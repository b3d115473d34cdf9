import pytest
from pyspark.sql import functions as F

from tests.helpers import make_column_df, rows, table, values
from threshery.operators.cleaning import (
    QualityVerdict,
    check_domain,
    flag_quality,
    trim_strings,
)
from threshery.operators.reshaping import normalize_names, project, select_by_type


def test_trim_removes_only_leading_and_trailing_spaces(spark):
    df = make_column_df(
        spark, [" a  b ", "\ta", "a\N{NO-BREAK SPACE}", "  ", None], "string"
    )
    assert values(trim_strings(df, ["x"]), "x") == [
        "a  b",
        "\ta",
        "a\N{NO-BREAK SPACE}",
        "",
        None,
    ]


def test_flag_quality_applies_first_matching_rule(spark):
    huge = QualityVerdict("huge", "Over 100")
    high = QualityVerdict("high", "Over 10")
    default = QualityVerdict("ok", "")
    rules = [(F.col("x") > 100, huge), (F.col("x") > 10, high)]
    flagged = flag_quality(make_column_df(spark, [500, 50, 5, None]), rules, default)
    assert rows(flagged.drop("id", "x")) == [huge, high, default, default]


def test_domain_check_requires_exact_match_and_allows_null(spark):
    df = make_column_df(spark, ["low", "high", "High", "", None], "string")
    checked = check_domain(df, "x", ["low", "high"])
    assert values(checked, "ordinal") == [1, 2, None, None, None]
    assert values(checked, "is_valid") == [True, True, False, False, True]


def test_strict_domain_check_raises_even_if_column_is_unused(spark):
    def validate_and_count(*texts):
        return check_domain(
            make_column_df(spark, texts, "string"), "x", ["low"], strict=True
        ).count()

    assert validate_and_count("low", None) == 2
    with pytest.raises(Exception, match="x must be one of low, not: lwo"):
        validate_and_count("low", "lwo")


def test_selects_columns_by_data_type(spark):
    df = table(spark, [], "a int, b string, c decimal(5,2), d boolean")
    assert select_by_type(df, "number").columns == ["a", "c"]
    assert select_by_type(df, "text").columns == ["b"]


def test_normalizes_column_names(spark):
    assert normalize_names(spark.range(1).toDF("Vit. A (% DV)")).columns == [
        "vit._a__dv"
    ]


def test_project_inserts_label_first_or_after_position_column(spark):
    df = table(spark, [(1, "a")], "position int, name string")
    assert rows(project(df, label="Check")) == [(1, "Check", "a")]
    assert rows(project(df, ["name"], label="Check")) == [("Check", "a")]
