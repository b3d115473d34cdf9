"""Run the cleaning and exploration jobs from a shell or a scheduler."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from threshery import __version__
from threshery.catalog import get_named_queries
from threshery.plans.crop import (
    dashboard,
    deliveries,
    history,
    loading,
    repair_job,
    reviews,
)
from threshery.plans.crop.cleaning_job import CLEANED_TABLE, run_cleaning
from threshery.plans.crop.end_to_end import run_files_to_findings
from threshery.plans.crop.exploration_job import run_exploration
from threshery.plans.crop.factors import run_factor_effects
from threshery.plans.crop.forecast import LAST_TRAINING_YEAR, run_forecast
from threshery.plans.menu.nutrition_job import MENU_TABLE, run_nutrition_analysis
from threshery.plans.menu.recommendations import run_recommendations
from threshery.runtime.files import join_path
from threshery.runtime.session import build_session
from threshery.sources.csv_exports import list_superseded_exports
from threshery.sources.tables import read_table, replace_table, table_exists
from threshery.sources.versions import list_current_folders, list_superseded_folders
from threshery.streaming.jobs import FEEDS, run_feed, run_yield_alerts

_SQL_TABLES = [
    loading.RAW_TABLE,
    CLEANED_TABLE,
    deliveries.CURRENT_TABLE,
    reviews.REVIEWED_TABLE,
    repair_job.REPAIRED_TABLE,
    history.HISTORY_TABLE,
    dashboard.CUBE_TABLE,
    MENU_TABLE,
]

_CSV_FILES_HELP = "folder of headed CSV files, or a *.parquet table of their lines"
_OUTPUT_HELP = "folder for tables, reports and exports; created if absent"
_RAW_HELP = "Parquet table of raw observations"
_DELIVERIES_HELP = "Parquet table or folder of delivered reports"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    handler = options.pop("run")
    master = options.pop("master")
    num_rows = options.pop("rows")
    if handler is _list_queries:
        handler()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("threshery").setLevel(logging.INFO)
    result = handler(build_session(master=master), **options)
    if result is not None:
        result.show(num_rows, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand's help comes from its handler's docstring."""
    parser = argparse.ArgumentParser(prog="threshery", description=__doc__)
    parser.add_argument("--version", action="version", version=__version__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--rows", type=int, default=20, help="rows of the result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, **positional_args: str
    ) -> argparse.ArgumentParser:
        """Register a subcommand. Its argument names must match the handler's parameter names."""
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=inspect.getdoc(handler),
        )
        subparser.set_defaults(run=handler)
        for arg_name, help_text in positional_args.items():
            subparser.add_argument(arg_name, help=help_text)
        return subparser

    add_command(
        "run", run_files_to_findings, source=_CSV_FILES_HELP, output_dir=_OUTPUT_HELP
    )
    add_command(
        "check",
        loading.quarantine_rejects,
        source=_CSV_FILES_HELP,
        output_dir=_OUTPUT_HELP,
    )
    add_command(
        "load", loading.load_raw_table, source=_CSV_FILES_HELP, output_dir=_OUTPUT_HELP
    )
    add_command("clean", run_cleaning, raw_table=_RAW_HELP, output_dir=_OUTPUT_HELP)
    add_command(
        "explore",
        run_exploration,
        export_dir="the clean export",
        output_dir=_OUTPUT_HELP,
    )
    add_command(
        "repair", repair_job.run_repairs, raw_table=_RAW_HELP, output_dir=_OUTPUT_HELP
    )
    add_command(
        "dashboard",
        dashboard.run_dashboard,
        raw_table=_RAW_HELP,
        output_dir=_OUTPUT_HELP,
    )
    add_command(
        "effects", run_factor_effects, raw_table=_RAW_HELP, output_dir=_OUTPUT_HELP
    )
    add_command(
        "sheets",
        reviews.load_review_sheets,
        source=_CSV_FILES_HELP,
        output_dir=_OUTPUT_HELP,
    )
    add_command(
        "nutrition",
        run_nutrition_analysis,
        source=_CSV_FILES_HELP,
        output_dir=_OUTPUT_HELP,
    )
    add_command(
        "recommend",
        run_recommendations,
        menu_table="a stored menu",
        output_dir=_OUTPUT_HELP,
    )
    forecast_parser = add_command(
        "forecast", run_forecast, raw_table=_RAW_HELP, output_dir=_OUTPUT_HELP
    )
    forecast_parser.add_argument(
        "--last-training-year", type=int, default=LAST_TRAINING_YEAR
    )

    for update_parser in (
        add_command(
            "append",
            deliveries.run_append,
            source=_DELIVERIES_HELP,
            output_dir=_OUTPUT_HELP,
        ),
        add_command(
            "upsert",
            deliveries.run_upsert,
            source=_DELIVERIES_HELP,
            output_dir=_OUTPUT_HELP,
        ),
        add_command(
            "history",
            history.run_history,
            source=_DELIVERIES_HELP,
            output_dir=_OUTPUT_HELP,
        ),
        add_command(
            "review",
            reviews.run_merge,
            source="Parquet table of reviews",
            output_dir=_OUTPUT_HELP,
        ),
    ):
        update_parser.add_argument(
            "--raw-table", help=f"{_RAW_HELP} to start from, if not output_dir/raw"
        )

    feed_parser = add_command(
        "stream", run_feed, source="folder where files arrive", output_dir=_OUTPUT_HELP
    )
    feed_parser.add_argument(
        "--keep", choices=FEEDS, required=True, help="the table to keep current"
    )
    alerts_parser = add_command(
        "alerts", run_yield_alerts, source=_DELIVERIES_HELP, output_dir=_OUTPUT_HELP
    )
    alerts_parser.add_argument(
        "--raw-table", required=True, help=f"{_RAW_HELP} to fit the fences on"
    )
    for streaming_parser in (feed_parser, alerts_parser):
        streaming_parser.add_argument(
            "--every", help="keep looking for files, e.g. every '1 minute'"
        )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="see 'queries'"
    )
    query_parser.add_argument("data_dir", help="folder of input tables")
    query_parser.add_argument(
        "--save", metavar="TABLE", help="store the whole result here"
    )
    add_command("queries", _list_queries)
    add_command(
        "sql",
        _run_sql,
        statement="Spark SQL",
        output_dir="folder that the jobs wrote to",
    )
    add_command("show", read_table, path="a stored table or report")
    add_command("current", _list_current, path="a stored table or report")
    add_command("superseded", _list_superseded, path="a stored table, report or export")
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _run_query(
    spark: SparkSession, name: str, data_dir: str, save: str | None
) -> DataFrame:
    """Run a named query on a folder of input tables."""
    result = get_named_queries()[name](spark, data_dir)
    return result if save is None else replace_table(result, save)


def _run_sql(spark: SparkSession, statement: str, output_dir: str) -> DataFrame:
    """Run SQL on an output folder's tables, such as raw, cleaned, current, repaired and menu."""
    for name in _SQL_TABLES:
        path = join_path(output_dir, name)
        if table_exists(spark, path):
            read_table(spark, path).createOrReplaceTempView(name)
    return spark.sql(statement)


def _list_queries() -> None:
    """List the named queries with their descriptions."""
    print(
        "\n".join(
            f"{name:32}{_get_docstring_summary(query)}"
            for name, query in get_named_queries().items()
        )
    )


def _list_current(spark: SparkSession, path: str) -> None:
    """List the data folders of a table's current version."""
    for folder in list_current_folders(spark, path):
        print(folder)


def _list_superseded(spark: SparkSession, path: str) -> None:
    """List an output's superseded folders, which are no longer read and can be deleted."""
    for folder in [
        *list_superseded_folders(spark, path),
        *list_superseded_exports(spark, path),
    ]:
        print(folder)
