"""Check queries that have no SQL equivalent against brute-force results on edge-case data."""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.awkward_tables import write_meal_menu
from tests.helpers import rows
from threshery.functions.student_t import t_critical
from threshery.operators.correlation import linkage_order
from threshery.plans.crop import queries as crop
from threshery.plans.crop.rules import (
    BUSINESS_KEY,
    NAME_COLUMNS,
    NUMERIC_COLUMNS,
    YIELD_PREDICTORS,
)
from threshery.plans.menu import queries as menu
from threshery.plans.menu.nutrition import NUTRIENTS
from threshery.sources.datasets import CROP_YIELD_RAW, MENU_ITEMS


@pytest.fixture
def trimmed(awkward_dir):
    raw = pd.read_parquet(CROP_YIELD_RAW.path(awkward_dir)).set_index("id").sort_index()
    trimmed_columns = {name: raw[name].str.strip(" ") for name in NAME_COLUMNS}
    return raw.assign(**trimmed_columns).astype(dict.fromkeys(NUMERIC_COLUMNS, float))


@pytest.fixture
def clean(trimmed):
    return trimmed[~((trimmed["yield"] <= 0) | (trimmed["yield"] > 1000))]


@pytest.fixture
def measured(clean):
    return clean.dropna(subset="yield")


@pytest.fixture
def items(data_dir):
    return pd.read_parquet(MENU_ITEMS.path(data_dir)).set_index("row_id").sort_index()


def standardise(items):
    complete_rows = items[NUTRIENTS][np.isfinite(items[NUTRIENTS]).all(axis=1)]
    return (complete_rows - complete_rows.mean()) / complete_rows.std(ddof=0)


def test_approx_crop_quartiles(spark, awkward_dir, clean):
    actual = crop.approx_crop_quartiles(spark, awkward_dir).collect()
    assert len({(row.variable, row.percent) for row in actual}) == len(actual) == 21
    for variable, percent, n, estimate in actual:
        assert n == clean[variable].count()
        brute_force.assert_within_rank_error(
            clean[variable].dropna(), estimate, percent / 100
        )


def test_approx_crop_yield_fences(spark, awkward_dir, measured):
    yields_by_crop = measured["yield"].groupby(measured.crop.map(repr))
    actual = crop.approx_crop_yield_fences(spark, awkward_dir).collect()
    assert {repr(row.crop): row.n for row in actual} == yields_by_crop.size().to_dict()
    for row in actual:
        brute_force.assert_approx_outlier_bounds(
            yields_by_crop.get_group(repr(row.crop)), row
        )


def test_approx_crop_year_coverage(spark, awkward_dir, trimmed):
    actual = (
        crop.approx_crop_year_coverage(spark, awkward_dir)
        .toPandas()
        .sort_values("crop_year")
    )
    year_groups = [group for _, group in trimmed.groupby("crop_year", dropna=False)]
    assert actual.records.tolist() == [len(group) for group in year_groups]
    expected = [
        (
            group.state.nunique(),
            group.crop.nunique(),
            len(group.drop_duplicates(NAME_COLUMNS)),
        )
        for group in year_groups
    ]
    np.testing.assert_allclose(actual.filter(like="covered"), expected, rtol=0.03)


def test_approx_menu_frequent_items(spark, data_dir, items):
    counts = items["item"].value_counts()
    n = items["item"].count()
    actual = dict(rows(menu.approx_menu_frequent_items(spark, data_dir)))
    assert (
        set(counts.index[counts >= 0.002 * n])
        <= actual.keys()
        <= set(counts.index[counts >= 0.001 * n])
    )
    assert all(
        abs(estimate - counts[item]) <= 0.001 * n for item, estimate in actual.items()
    )


def test_crop_correlation_heatmap(spark, awkward_dir, measured):
    matrix = measured[NUMERIC_COLUMNS].dropna().corr()
    correlations = matrix.unstack().replace(np.nan, None).to_dict()
    indexed_columns = enumerate(linkage_order(NUMERIC_COLUMNS, correlations), start=1)
    assert rows(crop.crop_correlation_heatmap(spark, awkward_dir)) == [
        pytest.approx((pos_x, pos_y, x, y, correlations[x, y]))
        for (pos_x, x), (pos_y, y) in combinations_with_replacement(indexed_columns, 2)
    ]


def test_crop_scatter_sample(spark, awkward_dir, measured, monkeypatch):
    def collect_sample():
        sample = crop.crop_scatter_sample(spark, awkward_dir).toPandas()
        return sample.set_index("id", verify_integrity=True).sort_index().astype(float)

    points = measured[[*YIELD_PREDICTORS, "yield"]]
    pd.testing.assert_frame_equal(collect_sample(), points)
    monkeypatch.setattr(crop, "SCATTER_SAMPLE_SIZE", 100)
    small_sample = collect_sample()
    assert len(small_sample) == 100
    pd.testing.assert_frame_equal(small_sample, points.loc[small_sample.index])


def test_crop_yield_fit_bands(spark, awkward_dir, measured):
    actual = (
        crop.crop_yield_fit_bands(spark, awkward_dir).toPandas().set_index("predictor")
    )
    for predictor in YIELD_PREDICTORS:
        x, y = measured[[predictor, "yield"]].dropna().to_numpy().T
        coefficients, covariance = np.polyfit(x, y, 1, cov=True)
        grid = np.vander(np.linspace(x.min(), x.max(), 80), 2)
        fit = grid @ coefficients
        std_error = np.sqrt(np.diag(grid @ covariance @ grid.T))
        margin = t_critical(0.95, len(x) - 2) * std_error
        expected = np.column_stack(
            [range(80), grid[:, 0], fit, std_error, fit - margin, fit + margin]
        )
        np.testing.assert_allclose(actual.loc[predictor], expected, atol=1e-9)


def test_crop_yield_multiple_regression(spark, awkward_dir, measured):
    complete = measured.dropna(subset=YIELD_PREDICTORS)
    design = complete.assign(intercept=1.0)[["intercept", *YIELD_PREDICTORS]]
    y = complete["yield"]
    scales = design.abs().max()
    scaled_coefficients, (rss,), *_ = np.linalg.lstsq(design / scales, y)
    r_squared = 1 - rss / (len(y) * y.var(ddof=0))
    actual = crop.crop_yield_multiple_regression(spark, awkward_dir).toPandas()
    assert (actual.term.tolist(), set(actual.n)) == (list(design), {len(y)})
    np.testing.assert_allclose(
        actual.coefficient, scaled_coefficients / scales, rtol=1e-6
    )
    np.testing.assert_allclose(actual.r_squared, r_squared, rtol=1e-6)


def test_crop_yield_robust_fits(spark, awkward_dir, measured):
    actual = sorted(rows(crop.crop_yield_robust_fits(spark, awkward_dir)))
    assert [row[0] for row in actual] == sorted(YIELD_PREDICTORS)
    for predictor, n, slope, intercept, mean_loss in actual:
        x, y = measured[[predictor, "yield"]].dropna().to_numpy().T
        assert n == len(x)
        assert mean_loss == pytest.approx(
            brute_force.huber_loss(y - intercept - slope * x)
        )
        assert mean_loss <= brute_force.min_huber_loss(x, y) * 1.0001


def test_crop_yield_forecast(spark, awkward_dir, measured):
    """These yields are random, so accuracy is covered by the job tests, whose data has a signal."""
    actual = (
        crop.crop_yield_forecast(spark, awkward_dir)
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    holdout = measured[measured.crop_year > 2016]
    pd.testing.assert_series_equal(actual["yield"].astype(float), holdout["yield"])
    assert actual.predicted_yield.between(0, 1000, inclusive="right").all()


def test_menu_masked_outliers(spark, data_dir, items):
    actual = menu.menu_masked_outliers(spark, data_dir).drop("item")
    assert dict(rows(actual)) == brute_force.reference_sigma_clip(
        items[NUTRIENTS], passes=10
    )


def test_menu_food_clusters(spark, data_dir, items):
    z_scores = standardise(items)
    actual = menu.menu_food_clusters(spark, data_dir).orderBy("row_id").toPandas()
    assert actual.row_id.tolist() == z_scores.index.tolist()
    labels = actual.cluster.to_numpy()
    brute_force.assert_cluster_quality(
        z_scores.to_numpy(), labels, actual.distance, k=8
    )


def test_menu_lower_sodium_swaps(spark, data_dir, items):
    z_scores = standardise(items.dropna(subset="category"))
    category = items.category[z_scores.index]
    is_high_sodium = z_scores.pop("sodium") > 3
    swaps = menu.menu_lower_sodium_swaps(spark, data_dir).collect()
    has_candidate = is_high_sodium & category.isin(category[~is_high_sodium])
    assert (
        swaps
        and sorted(swap.row_id for swap in swaps)
        == z_scores.index[has_candidate].tolist()
    )
    for row_id, swap_id, distance, sodium_saved in swaps:
        candidates = z_scores[~is_high_sodium & (category == category[row_id])]
        distances = ((candidates - z_scores.loc[row_id]) ** 2).sum(axis=1) ** 0.5
        assert distance == pytest.approx(distances[swap_id])
        assert distance <= 0.05 + 1.1 * distances.min()
        assert sodium_saved == items.sodium[row_id] - items.sodium[swap_id]


@pytest.mark.parametrize("on_sample", [False, True])
def test_menu_balanced_meal_recommender(spark, sample_dir, tmp_path, on_sample):
    write_meal_menu(tmp_path)
    input_dir = sample_dir if on_sample else str(tmp_path)
    items = pd.read_parquet(MENU_ITEMS.path(input_dir)).set_index("row_id")
    valid_meals = brute_force.balanced_meals(items)
    meals_df = menu.menu_balanced_meal_recommender(spark, input_dir)
    actual = rows(meals_df.select("main_row_id", "side_row_id", "drink_row_id"))
    assert len(actual) > 10 and set(actual) <= valid_meals
    assert sorted(main for main, *_ in actual) == sorted(
        {main for main, *_ in valid_meals}
    )


def test_crop_yield_factor_effects(spark, awkward_dir, measured):
    complete = measured.dropna(subset=BUSINESS_KEY).astype({"crop_year": int})
    design = pd.get_dummies(complete[BUSINESS_KEY].astype(str), prefix_sep="=").assign(
        intercept=True
    )
    x = design.to_numpy(float)
    penalty = np.diag(design.columns != "intercept")
    y = complete["yield"]
    expected = pd.Series(
        np.linalg.solve(x.T @ x + penalty, x.T @ np.log(y)), design.columns
    )
    actual = crop.crop_yield_factor_effects(spark, awkward_dir).collect()
    assert len(actual) == len(expected) - 1
    for factor, level, record_count, avg_yield, effect in actual:
        level_mask = design[f"{factor}={level}"]
        assert (record_count, avg_yield) == (
            level_mask.sum(),
            pytest.approx(y[level_mask].mean()),
        )
        assert effect == pytest.approx(expected[level_mask.name], abs=1e-3)
