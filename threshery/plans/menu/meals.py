"""Recommend a side and a drink that make each main dish a balanced meal.

A coarse-to-fine grid search avoids a full cross join. Sides and drinks are bucketed by nutrient
values, and each cell stores its nutrient bounds and a representative item (``pick``), the one
lowest in sodium and sugars. Each main dish is tested against the representatives of the cell pairs
whose bounds allow a balanced meal, which resolves most dishes. The rest search only those pairs on
finer grids, and finally on exact nutrient values, so a balanced meal is always found if one exists.

Main dishes with the same nutrition label share one search. Each grid is built only within the cells
that are still candidates, and the search itself shuffles only numeric columns.
"""

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshery.functions.columns import all_of, any_of
from threshery.operators.cleaning import filter_complete_rows
from threshery.operators.joins import Lookup, estimate_size_bytes
from threshery.plans.menu.labels import consistency_checks
from threshery.plans.menu.nutrition import NUTRIENTS
from threshery.runtime.scratch import checkpoint, checkpoint_with_metrics
from threshery.runtime.session import get_shuffle_partitions

# Targets are the grams in a 700 kcal meal with 30% of its energy from fat, 20% from protein and 50%
# from carbohydrates. Limits are a third of the daily allowances of sodium (mg) and sugars (g).
MEAL_TARGETS = {"total_fat": 23, "protein": 35, "carbohydrates": 88}
MEAL_LIMITS = {"sodium": 800, "sugars": 30}
# Maximum relative deviation of a balanced meal from each target.
TARGET_TOLERANCE = 0.25
# Weight of limit usage in a balanced meal's cost, relative to the squared error from the targets.
LIMIT_WEIGHT = 0.1
# Minimum calories of a main dish. Items served in millilitres are always classified as drinks.
MAIN_DISH_CALORIES = 300

_MIN_TOTALS = {
    name: grams * (1 - TARGET_TOLERANCE) for name, grams in MEAL_TARGETS.items()
}
_MAX_TOTALS = {
    name: grams * (1 + TARGET_TOLERANCE) for name, grams in MEAL_TARGETS.items()
} | MEAL_LIMITS
# The widest possible nutrient bounds of a cell, used to initialize the search.
_WIDEST_BOUNDS = {f"low_{name}": 0 for name in _MAX_TOTALS} | {
    f"high_{name}": _MAX_TOTALS[name] for name in _MIN_TOTALS
}
# Prevents floating-point error from pruning a cell. Not applied when checking the meals themselves.
_EPSILON = 1e-9
# Cells per nutrient at each grid level. One final level then groups by exact nutrient values.
_GRID_RESOLUTIONS = (3, 9, 27, 81, 243)
_EXTRA_COURSES = ("side", "drink")
_SEARCH_COLUMNS = ("label", "side_cell", "drink_cell")


def balanced_meals(menu: DataFrame) -> DataFrame:
    """Return a side, a drink and nutrient totals for each main dish that has a balanced meal.

    Selects the lowest-cost balanced meal at the coarsest grid level that yields one. A vegetarian
    main dish gets a vegetarian side and drink.
    """
    # Rows are few but compute-heavy, so set the partition count instead of sizing tasks by bytes.
    num_partitions = get_shuffle_partitions(menu)
    items = checkpoint(_get_eligible_items(menu).repartition(num_partitions, "row_id"))
    mains = items.where("course = 'main'").withColumn(
        "label", F.xxhash64("vegetarian", *_MAX_TOTALS)
    )
    initial_candidates = mains.select(
        "label",
        *[F.col(name).alias(f"main_{name}") for name in _MAX_TOTALS],
        *[
            F.xxhash64(F.lit(course), "vegetarian").alias(f"{course}_cell")
            for course in _EXTRA_COURSES
        ],
        *[
            F.lit(amount).alias(f"drink_{bound}")
            for bound, amount in _WIDEST_BOUNDS.items()
        ],
    )
    candidates = checkpoint(
        initial_candidates.repartition(num_partitions, "label").distinct()
    )

    best_meals, representatives = [], []
    for level in range(len(_GRID_RESOLUTIONS) + 1):
        cells, level_representatives = _build_grid_cells(
            items.where("course != 'main'"), candidates, level
        )
        resolved = Lookup.of(_select_best_meals(candidates, cells), ["label"])
        best_meals.append(resolved.table.withColumn("level", F.lit(level)))
        representatives.append(level_representatives.withColumn("level", F.lit(level)))
        unresolved = resolved.join(candidates, "left_anti")
        if not resolved.is_small:
            unresolved = unresolved.repartition(num_partitions, *_SEARCH_COLUMNS)
        # A few dishes account for most cell pairs, so partition by pair, not by dish, to avoid skew.
        refined = (
            _refine_cell_pairs(unresolved, cells)
            .select(initial_candidates.columns)
            .repartition(num_partitions, *_SEARCH_COLUMNS)
        )
        candidates, metrics = checkpoint_with_metrics(refined, pairs=F.count("*"))
        if not metrics.pairs:
            break

    meals = _join_meal_items(
        mains,
        *(reduce(DataFrame.unionByName, dfs) for dfs in (best_meals, representatives)),
    )
    course_columns = product(["main", *_EXTRA_COURSES], ["row_id", "item"])
    return meals.select(
        *[
            F.col(f"{course}.{name}").alias(f"{course}_{name}")
            for course, name in course_columns
        ],
        "vegetarian",
        *[
            F.expr(f"main.{name} + side.{name} + drink.{name} AS {name}")
            for name in NUTRIENTS
        ],
    )


def _get_eligible_items(menu: DataFrame) -> DataFrame:
    """Return items that have a valid label and are within the meal limits, with their course."""
    has_valid_label = F.col("serving_size").isNotNull() & ~any_of(
        consistency_checks(menu).values()
    )
    is_within_limits = all_of(
        F.col(name) <= limit for name, limit in _MAX_TOTALS.items()
    )
    course = (
        F.when(F.col("serving_size").rlike(r"(?i)ml\s*$"), "drink")
        .when(F.col("calories") >= MAIN_DISH_CALORIES, "main")
        .otherwise("side")
    )
    eligible = filter_complete_rows(menu, NUTRIENTS).where(
        has_valid_label & is_within_limits
    )
    vegetarian = F.coalesce("vegetarian", F.lit(False)).alias("vegetarian")
    return eligible.select(
        "row_id", "item", *NUTRIENTS, course.alias("course"), vegetarian
    )


def _build_grid_cells(
    sides_and_drinks: DataFrame, candidates: DataFrame, level: int
) -> tuple[Lookup, DataFrame]:
    """Return a lookup of the non-empty children of candidate cells, and their representatives."""
    grid_coords = [
        [
            F.floor(F.col(name) / limit * resolution)
            for name, limit in _MAX_TOTALS.items()
        ]
        for resolution in _GRID_RESOLUTIONS
    ]
    cell_ids = [
        F.xxhash64("course", "vegetarian", *coords)
        for coords in [[], *grid_coords, list(_MAX_TOTALS)]
    ]
    compatible_diets = F.explode(F.array_distinct(F.array("vegetarian", F.lit(False))))
    bucketed_items = sides_and_drinks.withColumn(
        "vegetarian", compatible_diets
    ).withColumn("parent", cell_ids[level])
    candidate_cells = candidates.select(
        F.explode(F.array("side_cell", "drink_cell")).alias("parent")
    )
    candidate_items = Lookup.of(candidate_cells.distinct(), ["parent"]).join(
        bucketed_items, "left_semi"
    )

    limit_usage = sum(F.col(name) / limit for name, limit in MEAL_LIMITS.items())
    cells = candidate_items.groupBy(cell_ids[level + 1].alias("cell"), "parent").agg(
        *[F.min(name).alias(f"low_{name}") for name in _MAX_TOTALS],
        *[F.max(name).alias(f"high_{name}") for name in _MIN_TOTALS],
        F.min_by(_item_struct(), F.struct(limit_usage, "row_id")).alias("pick"),
    )
    cell_key = F.xxhash64("parent", "cell").alias("place")
    cells = cells.select(
        "*", cell_key, *[f"pick.{name}" for name in ["row_id", *_MAX_TOTALS]]
    )
    cells, metrics = checkpoint_with_metrics(
        cells, size=estimate_size_bytes(cells.drop("pick"))
    )
    return Lookup(cells.drop("pick"), ["parent"], metrics.size), cells.select(
        "place", "pick"
    )


def _refine_cell_pairs(candidates: DataFrame, cells: Lookup) -> DataFrame:
    """Expand each cell pair into the child pairs whose bounds still allow a balanced meal."""
    sides = _expand_course_cells(
        _with_required_bounds(candidates, "drink"), cells, "side"
    )
    sides = sides.where(_meets_bounds_sql("side_low", "side_high"))
    pairs = _expand_course_cells(_with_required_bounds(sides, "side"), cells, "drink")
    return pairs.where(_meets_bounds_sql("drink_low", "drink_high"))


def _select_best_meals(candidates: DataFrame, cells: Lookup) -> DataFrame:
    """Return each label's lowest-cost balanced meal among the child cells' representative items."""
    sides = _expand_course_cells(
        _with_required_bounds(candidates, "drink"), cells, "side"
    ).where(_meets_bounds_sql("side", "side"))
    meals = _expand_course_cells(sides, cells, "drink").where(_is_balanced())
    squared_error = sum(
        (_meal_total(name) / grams - 1) ** 2 for name, grams in MEAL_TARGETS.items()
    )
    limit_usage = sum(_meal_total(name) / limit for name, limit in MEAL_LIMITS.items())
    cost = (squared_error + LIMIT_WEIGHT * limit_usage).alias("cost")
    best_meal = F.min(
        F.struct(cost, "side_row_id", "drink_row_id", "side_place", "drink_place")
    )
    return meals.groupBy("label").agg(best_meal.alias("best")).select("label", "best.*")


def _expand_course_cells(
    candidates: DataFrame, cells: Lookup, course: str
) -> DataFrame:
    """Expand one course's cell into its child cells, prefixing their columns with the course."""
    renames = {name: f"{course}_{name}" for name in cells.table.drop("parent").columns}
    child_cells = Lookup(
        cells.table.withColumnsRenamed(renames), cells.keys, cells.size_in_bytes
    )
    parents = candidates.withColumnRenamed(f"{course}_cell", "parent").drop(
        *renames.values()
    )
    return child_cells.join(parents).drop("parent")


def _with_required_bounds(candidates: DataFrame, other_course: str) -> DataFrame:
    """Add the nutrient bounds that a course must meet, given the main dish and ``other_course``."""
    bounds = {
        f"need_{name}": f"{total - _EPSILON}D - main_{name} - {other_course}_high_{name}"
        for name, total in _MIN_TOTALS.items()
    }
    bounds |= {
        f"room_{name}": f"{total + _EPSILON}D - main_{name} - {other_course}_low_{name}"
        for name, total in _MAX_TOTALS.items()
    }
    return candidates.withColumns({name: F.expr(sql) for name, sql in bounds.items()})


def _meets_bounds_sql(low_prefix: str, high_prefix: str) -> str:
    # The join evaluates many pairs, so its condition only compares precomputed columns.
    lower_bound_checks = [
        f"{high_prefix}_{name} >= need_{name}" for name in _MIN_TOTALS
    ]
    return " AND ".join(
        lower_bound_checks
        + [f"{low_prefix}_{name} <= room_{name}" for name in _MAX_TOTALS]
    )


def _join_meal_items(
    mains: DataFrame, best_meals: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Join each main dish to the side and drink of the best meal for its label."""
    meal = F.struct(
        "vegetarian", _item_struct().alias("main"), "level", "side_place", "drink_place"
    )
    best_meal = F.min_by(
        meal, F.struct("level", "cost", "side_row_id", "drink_row_id")
    ).alias("meal")
    meal_lookup = Lookup.of(best_meals, ["label"])
    meals = meal_lookup.join(mains).groupBy("row_id").agg(best_meal).select("meal.*")
    cell_keys = meal_lookup.table.selectExpr(
        "level", "explode(array(side_place, drink_place)) AS place"
    )
    item_lookup = Lookup.of(
        representatives.join(cell_keys.distinct(), ["level", "place"]),
        ["level", "place"],
    )
    for course in _EXTRA_COURSES:
        meals = item_lookup.join(meals.withColumnRenamed(f"{course}_place", "place"))
        meals = meals.withColumnRenamed("pick", course).drop("place")
    return meals


def _is_balanced() -> Column:
    return all_of(
        _meal_total(name).between(_MIN_TOTALS.get(name, 0), limit)
        for name, limit in _MAX_TOTALS.items()
    )


def _meal_total(nutrient: str) -> Column:
    return F.expr(f"main_{nutrient} + side_{nutrient} + drink_{nutrient}")


def _item_struct() -> Column:
    return F.struct("row_id", "item", *NUTRIENTS)
