import pandas as pd
import pytest

from tests import brute_force
from tests.awkward_tables import write_meal_menu
from tests.helpers import rows
from threshery.operators.joins import BROADCAST_LIMIT_SETTING
from threshery.plans.menu.meals import balanced_meals
from threshery.sources.datasets import MENU_ITEMS


def test_avoids_shuffle_join_when_grid_fits_broadcast_limit(
    spark, tmp_path, set_conf, monkeypatch
):
    # Each grid of this menu fits under the broadcast limit, but their combined size does not.
    set_conf(BROADCAST_LIMIT_SETTING, "50000")
    monkeypatch.setattr(
        "threshery.operators.joins.spread_join", lambda *_: pytest.fail("shuffled")
    )
    write_meal_menu(tmp_path)
    path = MENU_ITEMS.path(str(tmp_path))
    valid_meals = brute_force.balanced_meals(pd.read_parquet(path).set_index("row_id"))
    menu = MENU_ITEMS.read(spark, str(tmp_path))
    duplicate_mains = menu.where("calories >= 300").withColumn(
        "row_id", menu.row_id + 1000
    )

    meals = balanced_meals(menu.union(duplicate_mains)).select(
        "main_row_id", "side_row_id", "drink_row_id"
    )
    actual = sorted(rows(meals))
    original_meals = [meal for meal in actual if meal[0] < 1000]
    assert set(original_meals) <= valid_meals
    assert [main for main, *_ in original_meals] == sorted(
        {main for main, *_ in valid_meals}
    )
    assert actual == original_meals + [
        (main + 1000, *extras) for main, *extras in original_meals
    ]
