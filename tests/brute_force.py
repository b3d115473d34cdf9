"""Naive single-machine reference implementations for validating the models and estimates."""

from itertools import repeat

import numpy as np

from threshery.plans.menu.meals import MEAL_LIMITS, MEAL_TARGETS
from threshery.plans.menu.nutrition import NUTRIENTS

RANK_ERROR = 0.001


def assert_within_rank_error(values, estimate, probability):
    assert np.sum(values < estimate) <= (probability + RANK_ERROR) * len(values) + 1
    assert np.sum(values <= estimate) >= (probability - RANK_ERROR) * len(values) - 1


def assert_approx_outlier_bounds(values, row):
    assert_within_rank_error(values, row.q1, 0.25)
    assert_within_rank_error(values, row.q3, 0.75)
    iqr_margin = 1.5 * (row.q3 - row.q1)
    assert (row.lower_bound, row.upper_bound) == (
        row.q1 - iqr_margin,
        row.q3 + iqr_margin,
    )
    assert row.outlier_count == np.sum(
        (values < row.lower_bound) | (values > row.upper_bound)
    )


def huber_loss(residuals):
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 1, abs_residuals**2 / 2, abs_residuals - 0.5
    ).mean()


def min_huber_loss(x, y):
    """Return the minimum Huber loss, running iteratively reweighted least squares well past convergence."""
    design = np.column_stack([np.ones_like(x), (x - x.mean()) / x.std()])
    weights = np.ones_like(x)
    for _ in range(3000):
        weighted = design.T * weights
        residuals = y - design @ np.linalg.solve(weighted @ design, weighted @ y)
        weights = 1 / np.maximum(np.abs(residuals), 1)
    return huber_loss(residuals)


def reference_sigma_clip(pdf, passes):
    """Map the index of each clipped row to the sigma-clipping pass that removed it."""
    remaining_pdf = pdf.where(np.isfinite(pdf))
    pass_by_index = {}
    for pass_number in range(1, passes + 1):
        is_outlier = (
            (remaining_pdf - remaining_pdf.mean()).abs() > 3 * remaining_pdf.std(ddof=0)
        ).any(axis=1)
        pass_by_index |= dict.fromkeys(remaining_pdf.index[is_outlier], pass_number)
        remaining_pdf = remaining_pdf[~is_outlier]
    return pass_by_index


def assert_cluster_quality(points, labels, reported_distances, k):
    """Assert that assignments are stable and the cost is within 10% of the best of ten k-means runs."""
    assert set(labels) == set(range(k))
    centroid_distances = _distances_to_centroids(
        points, _compute_centroids(points, labels)
    )
    assigned_distances = centroid_distances[np.arange(len(points)), labels]
    np.testing.assert_allclose(reported_distances, assigned_distances, atol=1e-9)
    assert np.mean(centroid_distances.argmin(axis=1) == labels) >= 0.95
    assert (assigned_distances**2).sum() <= 1.1 * min(
        _kmeans_cost(points, k, seed) for seed in range(10)
    )


def _kmeans_cost(points, k, seed):
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), k, replace=False
    )
    for _ in range(60):
        centroids = _compute_centroids(
            points, _distances_to_centroids(points, centroids).argmin(axis=1)
        )
    return (_distances_to_centroids(points, centroids).min(axis=1) ** 2).sum()


def _compute_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def _distances_to_centroids(points, centroids):
    return np.linalg.norm(points[:, None] - centroids, axis=2)


def balanced_meals(menu):
    """Return the (main, side, drink) ids of every balanced meal, using exhaustive search."""
    has_valid_nutrients = np.isfinite(menu[NUTRIENTS]).all(axis=1) & (
        menu[NUTRIENTS] >= 0
    ).all(axis=1)
    estimated_calories = 9 * menu.total_fat + 4 * menu.protein + 4 * menu.carbohydrates
    is_consistent = (
        abs(menu.calories - estimated_calories) <= 20 + estimated_calories / 5
    ) & (menu.sugars <= menu.carbohydrates)
    menu = menu[has_valid_nutrients & is_consistent & menu.serving_size.notna()]
    is_drink = menu.serving_size.str.strip().str.endswith("ml")
    is_large = menu.calories >= 300
    mains = menu[~is_drink & is_large]
    sides = menu[~is_drink & ~is_large]
    drinks = menu[is_drink]

    nutrient_cols = [*MEAL_TARGETS, *MEAL_LIMITS]
    lower_bounds = [0.75 * MEAL_TARGETS.get(name, 0) for name in nutrient_cols]
    upper_bounds = [1.25 * grams for grams in MEAL_TARGETS.values()] + list(
        MEAL_LIMITS.values()
    )
    meals = set()
    for main_id, main in mains[
        (mains[nutrient_cols] <= upper_bounds).all(axis=1)
    ].iterrows():
        main_nutrients = main[nutrient_cols].to_numpy(float)
        candidate_sides, candidate_drinks = (
            course_items.loc[
                (course_items[nutrient_cols] + main_nutrients <= upper_bounds).all(
                    axis=1
                )
            ].loc[
                lambda df: df.vegetarian.eq(True) | (not main.vegetarian), nutrient_cols
            ]
            for course_items in (sides, drinks)
        )
        totals = (
            main_nutrients
            + candidate_sides.to_numpy()[:, None]
            + candidate_drinks.to_numpy()
        )
        match_indices = np.nonzero(
            ((totals >= lower_bounds) & (totals <= upper_bounds)).all(axis=2)
        )
        meals |= set(
            zip(
                repeat(main_id),
                candidate_sides.index[match_indices[0]],
                candidate_drinks.index[match_indices[1]],
            )
        )
    return meals
