"""End-to-end tests for the nutrition job, using synthetic menu files with data quality issues."""

import pytest

from tests.awkward_tables import MENU_HEADER
from tests.helpers import (
    assert_same_rows,
    list_visible_names,
    rows,
    values,
    write_lines,
)
from threshery.operators import distribution, profile
from threshery.operators.boxes import box_outliers
from threshery.plans.menu import nutrition, reading
from threshery.plans.menu.nutrition import NUTRIENTS
from threshery.plans.menu.nutrition_job import run_nutrition_analysis
from threshery.plans.outputs import read_report
from threshery.sources.datasets import MENU_COLUMNS, MENU_CSV_LINES
from threshery.sources.tables import read_table

HEADER = "Item,Calories,Total Fat,Protein,Carbohydrates,Sodium,Sugars,Vit. A (% DV)"
LINES = [
    *[
        f"Dish {n},{300 + n},{n % 4},{10 + n % 3},{n},{400 + n},5,{n}"
        for n in range(20)
    ],
    '"Brine, Large",310,1,11,9,90000,N/A,',
    "Tea",
    "Soup, Small,1,1,1,1,1,1,1",
]


def test_handles_menu_with_extra_columns_and_no_category(spark, tmp_path):
    source = tmp_path / "source"
    output = str(tmp_path / "output")
    write_lines(source / "menu.csv", [HEADER, *LINES])
    outliers = run_nutrition_analysis(spark, str(source), output)

    assert rows(outliers) == [(22, "Brine, Large", 310, 1, 11, 9, 90000, None)]
    assert (
        values(read_table(spark, f"{output}/rejected_menu_lines"), "line") == LINES[-1:]
    )
    assert list_visible_names(f"{output}/reports") == {
        *(
            "preview",
            "column_profile",
            "duplicate_marks",
            "numeric_columns",
            "text_columns",
        ),
        *("histograms", "nutrient_boxes", "nutrient_box_fliers", "pair_grid"),
        *(
            "calorie_fat_scatter",
            "correlations",
            "correlations_with_ratios",
            "nutrient_ratios",
        ),
        *("top_protein_density", "lowest_sodium", "outliers"),
    }
    numeric_columns = {*NUTRIENTS, "vit._a__dv"}
    assert (
        set(values(read_report(spark, output, "correlations"), "col_x"))
        == numeric_columns
    )
    assert read_report(spark, output, "correlations_with_ratios").count() == 9 * 9
    assert rows(nutrition.category_means(read_table(spark, f"{output}/menu"))) == []


def test_shared_scan_reports_match_standalone_reports(spark, awkward_dir, tmp_path):
    run_nutrition_analysis(spark, MENU_CSV_LINES.path(awkward_dir), str(tmp_path))
    menu = read_table(spark, f"{tmp_path}/menu")
    data = nutrition.select_data_columns(menu)
    standalone_reports = {
        "column_profile": profile.column_info(data),
        "numeric_columns": profile.describe_numeric(data),
        "text_columns": profile.describe_text(data),
        "histograms": distribution.histogram(data),
        "pair_grid": nutrition.nutrient_pair_grid(menu),
        "calorie_fat_scatter": nutrition.calorie_fat_scatter(menu),
        "nutrient_boxes": nutrition.nutrient_boxes(menu),
        "nutrient_box_fliers": box_outliers(
            menu.select("row_id", "item", *NUTRIENTS), NUTRIENTS
        ),
        "lowest_sodium": nutrition.lowest_sodium(menu),
        "sugar_by_category": nutrition.sugar_by_category(menu),
    }
    for name, report in standalone_reports.items():
        assert_same_rows(rows(read_report(spark, str(tmp_path), name)), rows(report))


def test_misspelled_header_falls_back_to_standard_schema_only_if_column_count_matches(
    caplog,
):
    with pytest.raises(ValueError, match=r"lacks \['carbohydrates'\]"):
        reading.column_names(HEADER.replace("Carbohydrates", "Carbs").split(","))
    full_width_header = MENU_HEADER.replace("Carbohydrates", "Carbs").split(",")
    assert reading.column_names(full_width_header) == list(MENU_COLUMNS)
    assert "The header lacks" in caplog.text


def test_file_with_mismatched_header_is_reported_or_read_by_column_name(
    spark, tmp_path, caplog
):
    source = tmp_path / "source"
    output = str(tmp_path / "output")
    reordered_header = "ITEM,Calories,Total Fat,Protein,Carbohydrates,Sugars,Sodium"
    write_lines(source / "a.csv", [HEADER, "Pie,1,1,1,1,900,5,7"])
    write_lines(source / "b.csv", [reordered_header, "Tea,1,1,1,1,6,20"])
    write_lines(source / "c.csv", [HEADER.upper()])
    reading.read_menu(spark, str(source), output)
    assert rows(read_table(spark, f"{output}/odd_menu_headers")) == [
        ("b.csv", reordered_header)
    ]
    assert "b.csv has an unexpected header" in caplog.text

    merged_df = reading.read_mixed_menus(spark, str(source), output)
    assert sorted(row[-3:] for row in merged_df.collect()) == [
        (20, 6, None),
        (900, 5, 7),
    ]
    layouts = read_report(spark, output, "menu_layouts").select(
        "file_name", "absent_columns"
    )
    assert dict(rows(layouts)) == {"a.csv": [], "b.csv": ["vit._a__dv"], "c.csv": []}


@pytest.mark.parametrize(
    ("header", "problem"),
    [
        (HEADER.replace("Sodium", "Salt"), "lacks ..sodium"),
        (f"{HEADER},ITEM", "repeats ..item"),
    ],
)
def test_read_mixed_menus_error_names_file_with_invalid_header(
    spark, tmp_path, header, problem
):
    write_lines(tmp_path / "source" / "a.csv", [HEADER])
    write_lines(tmp_path / "source" / "b.csv", [header])
    with pytest.raises(ValueError, match=f"b.csv {problem}"):
        reading.read_mixed_menus(
            spark, str(tmp_path / "source"), str(tmp_path / "output")
        )
