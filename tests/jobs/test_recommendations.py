import numpy as np

from tests.awkward_tables import write_meal_menu
from tests.helpers import list_visible_names
from threshery.plans.menu.nutrition import NUTRIENTS
from threshery.plans.menu.recommendations import run_recommendations
from threshery.plans.outputs import read_report
from threshery.sources.datasets import MENU_ITEMS


def test_writes_all_reports_and_cluster_profiles_match_member_means(spark, tmp_path):
    data_dir = str(tmp_path)
    output = str(tmp_path / "output")
    write_meal_menu(tmp_path)
    assert not run_recommendations(spark, MENU_ITEMS.path(data_dir), output).isEmpty()
    assert list_visible_names(f"{output}/reports") == {
        *("food_clusters", "cluster_profiles"),
        *("healthy_picks", "lower_sodium_swaps", "balanced_meals"),
    }

    assignments = read_report(spark, output, "food_clusters")
    items = assignments.join(MENU_ITEMS.read(spark, data_dir), "row_id").toPandas()
    profiles = (
        read_report(spark, output, "cluster_profiles").orderBy("cluster").toPandas()
    )
    np.testing.assert_array_equal(profiles["items"], items.groupby("cluster").size())
    np.testing.assert_allclose(
        profiles[NUTRIENTS], items.groupby("cluster")[NUTRIENTS].mean()
    )
