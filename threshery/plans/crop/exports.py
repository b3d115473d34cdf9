"""User-facing CSV exports: clean rows, flagged rows and rankings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from threshery.functions.columns import SortKeys
from threshery.operators.numbering import with_position
from threshery.plans.crop import rules
from threshery.runtime.files import join_path
from threshery.runtime.scratch import checkpoint
from threshery.sources.csv_exports import write_csv

CLEAN_EXPORT = "clean_export"
FLAGGED_EXPORT = "flagged_export"


@dataclass(frozen=True, eq=False)
class ExportSpec:
    """A sorted CSV export to the directory ``name``, with nulls written as empty fields."""

    name: str
    rows: DataFrame
    columns: list[str]
    order: SortKeys

    def write(self, output_dir: str) -> int:
        """Overwrite the export and return the number of rows written."""
        observation = Observation()
        sorted_df = self.rows.orderBy(*self.order).select(self.columns)
        self._write_sorted(
            sorted_df.observe(observation, F.count("*").alias("rows")), output_dir
        )
        return observation.get["rows"]

    def write_numbered(self, output_dir: str) -> DataFrame:
        """Overwrite the export and return its rows with their row number in ``position``."""
        numbered = with_position(self.rows.select("id", *self.columns), self.order)
        self._write_sorted(numbered.select(self.columns), output_dir)
        return numbered.select("position", *self.columns)

    def _write_sorted(self, df: DataFrame, output_dir: str) -> None:
        write_csv(df, join_path(output_dir, self.name), null="")


def export_clean(cleaned: DataFrame) -> ExportSpec:
    """Build the export spec for clean rows used in analysis, sorted by year, state and crop."""
    sort_keys = ["crop_year", "state", "crop", "id"]
    return ExportSpec(
        CLEAN_EXPORT, cleaned.where(rules.is_clean()), rules.BUSINESS_COLUMNS, sort_keys
    )


def export_flagged(cleaned: DataFrame) -> ExportSpec:
    """Build the export spec for flagged rows, with their flag and notes for manual review.

    Rows are sorted by flag, then by descending year.
    """
    columns = [*rules.BUSINESS_COLUMNS, "data_quality_flag", "cleaning_notes"]
    sort_keys = [rules.flag_ordinal(), F.desc("crop_year"), "id"]
    # A global sort reads its input twice. Shuffling the few flagged rows first saves a table scan.
    flagged = cleaned.where(~rules.is_clean()).repartition("id")
    return ExportSpec(FLAGGED_EXPORT, flagged, columns, sort_keys)


def export_ranking(ranking: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite a summary CSV with a sorted ranking (nulls as NA) and return the ranking."""
    checkpointed = checkpoint(ranking)
    write_csv(
        checkpointed.drop("position"),
        join_path(output_dir, "summaries", name),
        null="NA",
    )
    return checkpointed
