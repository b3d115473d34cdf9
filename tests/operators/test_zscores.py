import math

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import reference_sigma_clip
from tests.helpers import make_column_df, rows, table, values
from threshery.operators import zscores


def test_zscores_use_population_stddev_and_skip_missing_values(spark):
    df = make_column_df(spark, [1, 3, None, math.nan, math.inf])
    assert values(zscores.with_zscores(df, ["x"]), "x_z") == [-1, 1, None, None, None]
    assert (
        values(zscores.with_zscores(df, ["x"], nan_policy="propagate"), "x_z")
        == [None] * 5
    )


def test_constant_column_has_null_zscores_and_no_outliers(spark):
    flagged_df = zscores.flag_zscores(
        make_column_df(spark, [0.1] * 9).repartition(4), ["x"]
    )
    assert set(rows(flagged_df.select("x_z", "is_outlier"))) == {(None, False)}


@pytest.mark.parametrize(("others", "expected"), [(9, []), (10, [0.7])])
def test_zscore_of_exactly_three_is_not_outlier(spark, others, expected):
    df = make_column_df(spark, [0.1] * others + [0.7])
    assert values(zscores.zscore_outliers(df, ["x"]), "x") == expected


@pytest.mark.parametrize("max_passes", [2, 10])
def test_sigma_clip_matches_reference_implementation(spark, max_passes):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {"x": rng.standard_cauchy(400), "y": rng.lognormal(size=400), "z": 5.0}
    )
    pdf.loc[::17, "x"], pdf.loc[::23, "y"] = math.nan, math.inf
    df = table(spark, pdf.itertuples(), "id int, x double, y double, z double")

    removed_df = zscores.sigma_clip(df, ["x", "y", "z"], max_passes=max_passes)
    assert dict(
        rows(removed_df.select("id", "removed_in_pass"))
    ) == reference_sigma_clip(pdf, max_passes)


def test_sigma_clip_returns_empty_result_without_outliers(spark):
    removed_df = zscores.sigma_clip(make_column_df(spark, [1, 2, 3]), ["x"])
    assert (rows(removed_df), removed_df.dtypes[-1]) == ([], ("removed_in_pass", "int"))
