"""Small edge-case input tables. All names, numbers and malformed lines are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np

from tests.helpers import write_parquet
from threshery.sources import datasets

MAX_INT64 = 2**63 - 1

CROPS = (
    ["Rye"] * 9
    + ["Oat"] * 4
    + [None] * 4
    + [" Rye ", "rye", "Rye\t", "", "  ", "NA", " NA"]
)
CROPS += ['Bean "Tall", Red', "Two\nlines", "Péa", "Péa", "Ａ", "\U0001f33e"]
SEASONS = ["Wet   "] * 4 + ["Dry", "Dry ", "DRY", "Late  Wet", "Late Wet", "", None]
STATES = (
    ["North"] * 5
    + ["South "] * 4
    + [None] * 3
    + ["", "a\\b", "#1", "x" * 150, "East\r"]
)
YEARS = [*range(2009, 2021), *range(2012, 2019), None, -(2**31), 2**31 - 1]
YIELDS = [
    "0",
    "-1",
    "1000",
    "1000.000001",
    "0.000001",
    "1.005",
    "0.125",
    "2.675",
    None,
    None,
]
YIELDS += ["999999999.999999", "-999999999.999999"]
NUMERIC_STRINGS = [
    "",
    "NA",
    '"NA"',
    '""',
    " 12 ",
    '"7"',
    "+3",
    "-0",
    "1.5",
    ".5",
    "5.",
    "1e2",
    "1_0",
]
NUMERIC_STRINGS += [
    "0.005",
    "-0.005",
    "1.2.3",
    "nil",
    "\t4",
    " ",
    "1d",
    "0x10",
    "NaN",
    "inf",
    "1e999",
]
NUMERIC_STRINGS += [
    "99999999.995",
    "9" * 14,
    str(MAX_INT64),
    str(MAX_INT64 + 1),
    "١",
    '"1,000"',
]
CROP_HEADER = ",".join(datasets.HARVEST_COLUMNS)
MENU_HEADER = (
    "Category,Item,Serving Size,Calories,Total Fat,Protein,Carbohydrates,Sodium,Sugars,"
    'Saturated Fat,Fiber,Cholesterol,Iron (% DV),Servings,"Caffeine (mg/cup)",Vegetarian'
)


def write_edge_case_tables(output_dir: Path, seed: int = 7, size: int = 900) -> str:
    """Write all six input tables, each in random row order across three Parquet files."""
    rng = random.Random(seed)
    raw_records = [
        {"id": key, **_random_harvest_record(rng), "created_at": _random_timestamp(rng)}
        for key in _keys(rng, size)
    ]
    for row in raw_records[: size // 20]:
        row.update({**raw_records[-1], "id": row["id"]})
    reports = [
        {
            "report_id": key,
            **_random_harvest_record(rng),
            "reported_at": _random_timestamp(rng),
        }
        for key in _keys(rng, size // 3)
    ]
    menu_records = [
        {"row_id": key, **_random_nutrition_record(rng)} for key in _keys(rng, size)
    ]
    for row in menu_records[: size // 3]:
        row.update(
            {
                **menu_records[-1],
                "row_id": row["row_id"],
                "fiber": rng.choice([None, math.nan]),
            }
        )
    tables = {
        datasets.CROP_YIELD_RAW: raw_records,
        datasets.CROP_DELIVERIES: reports + reports[::4] + reports[:1] * 9,
        datasets.CROP_REVIEWS: [
            _random_review_record(rng, key, raw_records)
            for key in _keys(rng, size // 3)
        ],
        datasets.MENU_ITEMS: menu_records,
        datasets.CROP_CSV_LINES: _random_csv_lines(
            rng, size, CROP_HEADER, _random_crop_fields
        ),
        datasets.MENU_CSV_LINES: _random_csv_lines(
            rng, size, MENU_HEADER, _random_menu_fields
        ),
    }
    for dataset, records in tables.items():
        rng.shuffle(records)
        for part in range(3):
            path = Path(dataset.path(str(output_dir)), f"part-{part}.parquet")
            write_parquet(path, dataset, records[part::3])
    return str(output_dir)


def write_meal_menu(output_dir: Path) -> None:
    """Write a menu where the sides with no sodium or sugars have invalid nutrition values."""
    rng = np.random.default_rng(12)
    mains = _make_course_items(rng, 100, "300 g", [12, 12, 38], [27, 40, 70])
    sides = _make_course_items(rng, 200, "90 g", [5, 6, 15], [10, 13, 35])
    drinks = _make_course_items(rng, 300, "250 ml", [0, 0, 10], [3, 5, 35])
    invalid_overrides = [
        {"total_fat": math.nan},
        {"sodium": -5},
        {"calories": 0},
        {"protein": None},
    ]
    base_side = {**sides[0], "sodium": 0, "sugars": 0}
    invalid_sides = [
        {**base_side, "row_id": key, **override}
        for key, override in enumerate(invalid_overrides)
    ]
    dataset = datasets.MENU_ITEMS
    write_parquet(
        dataset.path(str(output_dir)),
        dataset,
        [*mains, *sides, *drinks, *invalid_sides],
    )


def _make_course_items(rng, first_id, serving_size, lower_bounds, upper_bounds):
    items = []
    for key in range(first_id, first_id + 40):
        fat, protein, carbohydrates = map(int, rng.integers(lower_bounds, upper_bounds))
        item = {"row_id": key, "item": f"Item {key}", "serving_size": serving_size}
        item |= {"total_fat": fat, "protein": protein, "carbohydrates": carbohydrates}
        item |= {
            "calories": 9 * fat + 4 * (protein + carbohydrates),
            "vegetarian": key % 3 > 0,
        }
        items.append(
            item | {"sodium": int(rng.integers(400)), "sugars": int(rng.integers(11))}
        )
    return items


def _keys(rng, count):
    return [-MAX_INT64 - 1, MAX_INT64, 0, *rng.sample(range(1, 10**12), count)][:count]


def _sample_with_rare_values(rng, default, rare_values, rare_probability=0.15):
    return rng.choice(rare_values) if rng.random() < rare_probability else default


def _to_decimal(text):
    return None if text is None else Decimal(text)


def _random_timestamp(rng):
    base_time = rng.choice(
        [datetime(2021, 3, 1, tzinfo=UTC), datetime(1970, 1, 1, tzinfo=UTC)]
    )
    return _sample_with_rare_values(
        rng, base_time + timedelta(microseconds=rng.choice([-1, 0, 1])), [None]
    )


def _random_harvest_record(rng):
    def random_decimal(rare_values):
        return _to_decimal(
            _sample_with_rare_values(
                rng, f"{rng.randrange(1, 3000) / 100}", [None, "0", *rare_values], 0.08
            )
        )

    return {
        "crop": rng.choice(CROPS),
        "crop_year": rng.choice(YEARS),
        "season": rng.choice(SEASONS),
        "state": rng.choice(STATES),
        "area": random_decimal(["-5"]),
        "production": _sample_with_rare_values(
            rng, rng.randrange(500), [None, 0, 0, MAX_INT64]
        ),
        "annual_rainfall": random_decimal(["-999"]),
        "fertilizer": random_decimal(["9999999999999.99"]),
        "pesticide": _to_decimal(_sample_with_rare_values(rng, "0.10", [None], 0.05)),
        "yield": _to_decimal(
            _sample_with_rare_values(
                rng, f"{round(rng.expovariate(3), 1) + 0.1:.1f}", YIELDS
            )
        ),
    }


def _random_review_record(rng, review_id, raw_records):
    return {
        "review_id": review_id,
        "raw_id": _sample_with_rare_values(
            rng, rng.choice(raw_records[:40])["id"], [None, -7]
        ),
        "verdict": rng.choice(
            [
                "clean",
                "outlier",
                "zero_yield",
                "extreme_value",
                "Clean",
                "clean ",
                "",
                None,
            ]
        ),
        "corrected_yield": _to_decimal(rng.choice(YIELDS)),
        "note": "first line\nsecond line",
        "reviewed_at": _random_timestamp(rng),
    }


def _random_nutrition_record(rng):
    def random_int(upper_bound, rare_values=()):
        return _sample_with_rare_values(
            rng,
            rng.randrange(upper_bound),
            [None, 0, 0, -3, upper_bound * 9, *rare_values],
            0.06,
        )

    def random_grams():
        special_values = [None, math.nan, math.inf, -math.inf, -0.0]
        return _sample_with_rare_values(
            rng, rng.randrange(60) / 2, special_values, 0.06
        )

    return {
        "category": rng.choice(["Grill"] * 5 + ["Soup", "Soup ", "soup", "", None]),
        "item": rng.choice(
            ["Wrap", "Wrap ", "", None, "y" * 4000, f"Dish {rng.randrange(999)}"]
        ),
        "serving_size": rng.choice(["200 g", "300 ml", None]),
        **{name: random_int(60) for name in ("protein", "carbohydrates", "sugars")},
        **{name: random_grams() for name in ("total_fat", "saturated_fat", "fiber")},
        "calories": random_int(600),
        "sodium": random_int(900, [7000]),
        "cholesterol": random_int(90, [MAX_INT64]),
        "iron__dv": None,
        "servings": rng.choice([1, None]),
        "caffeine_mgcup": None,
        "vegetarian": rng.choice([True, False, None]),
    }


def _random_csv_lines(rng, count, header, make_fields):
    lines, seen_files = [], set()
    for line_id in sorted(_keys(rng, count)):
        file_name = rng.choice(["b.csv", "B.csv", "a 1.csv", "é.csv"])
        fields = make_fields(rng)
        malformed_lines = [
            "",
            "  ",
            ",".join(fields[:3]),
            ",".join([*fields, ""]),
            "," * (len(fields) - 1),
        ]
        line = (
            _sample_with_rare_values(rng, ",".join(fields), malformed_lines, 0.08)
            if file_name in seen_files
            else header
        )
        seen_files.add(file_name)
        lines.append({"line_id": line_id, "file_name": file_name, "line": line})
    return lines


def _random_text_field(rng, text):
    text = (text or "").replace("\n", " ").replace("\r", " ")
    if "," in text or '"' in text or rng.random() < 0.3:
        return '"' + text.replace('"', '""') + '"'
    return text


def _random_numeric_field(rng, upper_bound):
    return _sample_with_rare_values(
        rng, str(rng.randrange(upper_bound)), NUMERIC_STRINGS, 0.08
    )


def _random_crop_fields(rng):
    long_names = ["é" * 100, "\U0001f33e" * 100, "x" * 100 + " ", 'a"' * 1000]
    return [
        _random_text_field(
            rng, _sample_with_rare_values(rng, rng.choice(CROPS), long_names, 0.04)
        ),
        _random_numeric_field(rng, 2021),
        _random_text_field(
            rng,
            _sample_with_rare_values(
                rng, rng.choice(SEASONS), ["s" * 50, "s" * 51], 0.03
            ),
        ),
        _random_text_field(rng, rng.choice(STATES)),
        *[_random_numeric_field(rng, 1100) for _ in range(6)],
    ]


def _random_menu_fields(rng):
    null_markers = [
        "",
        "NA",
        "N/A",
        "n/a",
        "#N/A",
        "NaN",
        "nan",
        "null",
        "NULL",
        '"None"',
    ]
    names = ["Wrap ", "a,b", 'Sub 12"', "none", " NA", "None"]
    return [
        *[_random_text_field(rng, rng.choice(names)) for _ in range(3)],
        *[
            _sample_with_rare_values(
                rng, str(rng.randrange(50)), [*null_markers, " 900 ", "+2"]
            )
            for _ in range(3)
        ],
        *[_random_numeric_field(rng, 50) for _ in range(3)],
        rng.choice(["1", "2.5", "1e3", *null_markers]),
        rng.choice(null_markers),
        rng.choice(["1", str(MAX_INT64 + 1)]),
        rng.choice(["1", "true"]),
        "1",
        _sample_with_rare_values(rng, "5", ["trace"], 0.01),
        rng.choice(["True", "FALSE", "true", *null_markers]),
    ]
