import inspect

import pytest

from threshery import cli
from threshery.catalog import get_named_queries
from threshery.sources.datasets import CROP_CSV_LINES, CROP_DELIVERIES
from threshery.sources.tables import read_table

COMMAND_LINES = [
    *[
        f"{job} in out"
        for job in ("run", "check", "load", "clean", "explore", "nutrition")
    ],
    *[
        f"{update} in out --raw-table raw"
        for update in ("append", "upsert", "review", "alerts")
    ],
    *[
        f"{job} in out"
        for job in ("repair", "dashboard", "effects", "sheets", "recommend")
    ],
    "history in out --raw-table raw",
    "forecast in out --last-training-year 2010",
    "stream in out --keep daily_flag_counts --every 1",
    "query menu_preview data",
    "show table",
    "current table",
    "superseded table",
]


@pytest.mark.parametrize("line", COMMAND_LINES)
def test_parsed_options_match_handler_signature(line):
    options = vars(cli.build_parser().parse_args(line.split()))
    handler, _, _ = map(options.pop, ["run", "master", "rows"])
    inspect.signature(handler).bind("spark", **options)


def test_queries_are_listed_with_descriptions(capsys):
    cli.main(["queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_named_queries().keys()
    assert descriptions["menu_lowest_sodium"] == "The five items with the least sodium."


def test_query_result_is_saved_and_shown(spark, small_dir, tmp_path, capsys):
    for _ in range(2):
        cli.main(
            [
                "--rows",
                "1",
                "query",
                "menu_lowest_sodium",
                small_dir,
                "--save",
                str(tmp_path),
            ]
        )
    assert "only showing top 1 row" in capsys.readouterr().out
    assert read_table(spark, str(tmp_path)).count() == 5
    cli.main(["superseded", str(tmp_path)])
    assert capsys.readouterr().out == f"{tmp_path}/v00000001-full\n"
    cli.main(["current", str(tmp_path)])
    assert capsys.readouterr().out == f"{tmp_path}/v00000002-full\n"


def test_upsert_starts_from_previously_loaded_table(spark, small_dir, tmp_path, capsys):
    cli.main(["load", CROP_CSV_LINES.path(small_dir), str(tmp_path)])
    cli.main(["upsert", CROP_DELIVERIES.path(small_dir), str(tmp_path)])
    capsys.readouterr()
    cli.main(
        ["sql", "SELECT sort_array(collect_set(origin)) FROM current", str(tmp_path)]
    )
    assert "[delivery, raw]" in capsys.readouterr().out
