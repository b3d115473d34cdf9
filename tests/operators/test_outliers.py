import math
from decimal import Decimal

from pyspark.sql import functions as F

from tests.helpers import make_column_df, rows, table, values
from threshery.operators import boxes, outliers


def test_decimal_equal_to_iqr_fence_is_not_outlier(spark):
    # The quartiles are 0.1 and 0.3. In floating point, the upper fence would be just below 0.6.
    literals = ["-0.21", "0.1", "0.1", "0.1", "0.2", "0.3", "0.3", "0.6", "0.61"]
    df = make_column_df(spark, [*map(Decimal, literals), None], "decimal(5,2)")
    assert values(outliers.flag_iqr(df, "x"), "is_outlier") == [
        True,
        *[False] * 7,
        True,
        None,
    ]


def test_fences_fitted_on_subset_apply_to_all_rows(spark):
    df = make_column_df(spark, [-50, 0, 10, 11, 12, 13, 14, None])
    assert rows(outliers.iqr_fences(df, "x", fit_where=F.col("x") > 0)) == [
        (11, 13, 8, 16, 2)
    ]
    assert rows(outliers.iqr_fences(df, "x", fit_where=F.col("x") > 99)) == [
        (*[None] * 4, 0)
    ]


def test_fences_are_computed_per_group(spark):
    records = [
        (key, float(x))
        for key, xs in {"a": [1] * 4, None: [50] * 4}.items()
        for x in xs
    ]
    df = table(
        spark, [*records, ("a", 50.0), (None, 1.0), ("c", None)], "key string, x double"
    )
    flagged_df = outliers.flag_iqr_by(df, "x", ["key"])
    assert flagged_df.count() == 11
    assert set(rows(flagged_df.where("is_outlier").select("key", "x"))) == {
        ("a", 50),
        (None, 1),
    }


def test_outlier_rate_denominator_includes_missing_values(spark):
    df = make_column_df(spark, [1, 1, 1, 1, 9, None, math.nan, None])
    assert rows(outliers.outlier_rate(df, "x")) == [(8, 1, 12.5)]


def test_whiskers_end_at_observed_values_and_exclude_fliers(spark):
    df = make_column_df(spark, [-40, 0, 4, 5, 6, 7, 8, 13, 15, math.inf])
    plot = boxes.BoxPlot(df.withColumn("y", F.lit(math.nan)), ["x", "y"])
    assert rows(plot.stats()) == [("x", 9, 0, 4, 6, 8, 13, 2), ("y", 0, *[None] * 5, 0)]
    assert sorted(rows(plot.fliers().select("value", "side"))) == [
        (-40, "low"),
        (15, "high"),
    ]


def test_box_outliers_supports_input_column_named_value(spark):
    df = make_column_df(spark, [1, 1, 1, 1, 9]).toDF("id", "value")
    assert rows(boxes.box_outliers(df, ["value"])) == [(4, "value", 9, "high")]
