"""Read and write job reports, stored as Parquet tables under ``<output_dir>/reports``."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from threshery.runtime.concurrency import run_concurrently
from threshery.runtime.files import join_path
from threshery.sources.tables import read_table, replace_table

Report = Callable[[DataFrame], DataFrame]
# Builds several named reports that are cheaper to compute together than separately.
Section = Callable[[DataFrame], Mapping[str, DataFrame]]


def save_report(report: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite a report and return the stored table."""
    return replace_table(report, _report_path(output_dir, name))


def save_reports(reports: Mapping[str, DataFrame], output_dir: str) -> None:
    """Overwrite several reports concurrently."""
    spark = next(iter(reports.values())).sparkSession
    run_concurrently(
        spark,
        [partial(save_report, reports[name], output_dir, name) for name in reports],
    )


def read_report(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the latest version of the named report."""
    return read_table(spark, _report_path(output_dir, name))


def build_report_steps(
    df: DataFrame, reports: Mapping[str, Report], output_dir: str
) -> list[Callable[[], DataFrame]]:
    """Return one step per report that builds it from ``df`` and saves it."""

    def build_and_save(name: str) -> DataFrame:
        return save_report(reports[name](df), output_dir, name)

    return [partial(build_and_save, name) for name in reports]


def build_section_steps(
    df: DataFrame, sections: Iterable[Section], output_dir: str
) -> list[Callable[[], None]]:
    """Return one step per section that builds its reports from ``df`` and saves them."""

    def build_and_save(section: Section) -> None:
        save_reports(section(df), output_dir)

    return [partial(build_and_save, section) for section in sections]


def _report_path(output_dir: str, name: str) -> str:
    return join_path(output_dir, "reports", name)
