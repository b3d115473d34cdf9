"""Progress tracking for resuming a multi-stage job after an interruption."""

import json
import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from threshery.runtime.files import exists, read_text, write_text
from threshery.sources.versions import resolve_read_paths

logger = logging.getLogger(__name__)

Counts = dict[str, int]


class RowCountMismatch(RuntimeError):
    """Raised when row counts do not reconcile between two stages."""


def require_equal_counts(description: str, expected: int, actual: int) -> None:
    """Raise ``RowCountMismatch`` if the two counts differ."""
    if actual != expected:
        raise RowCountMismatch(f"{description}: expected {expected}, found {actual}")


def fingerprint_input(spark: SparkSession, source: str) -> str:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    listing = spark.read.format("binaryFile").load(resolve_read_paths(spark, source))
    digest_expr = (
        "concat_ws(':', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
    )
    return listing.selectExpr(digest_expr).first()[0]


class JobProgress:
    """Tracks a job's completed stages and their row counts in a small JSON state file.

    Saved state is discarded if the input fingerprint differs or an interruption truncated the file.
    """

    def __init__(self, spark: SparkSession, path: str, input_fingerprint: str) -> None:
        self._spark = spark
        self._path = path
        self._input = input_fingerprint
        self._stages = self._load()
        self._save()

    def run(self, name: str, stage_fn: Callable[[], Counts]) -> Counts:
        """Run a stage unless it has already completed, and return its counts either way."""
        if name in self._stages:
            logger.info("Skipping stage %s, which finished earlier", name)
        else:
            self._stages[name] = stage_fn()
            self._save()
            logger.info("Finished stage %s: %s", name, self._stages[name])
        return self._stages[name]

    def _load(self) -> dict[str, Counts]:
        if not exists(self._spark, self._path):
            return {}
        try:
            state = json.loads(read_text(self._spark, self._path))
        except json.JSONDecodeError:
            return {}
        return state["stages"] if state["input"] == self._input else {}

    def _save(self) -> None:
        content = json.dumps({"input": self._input, "stages": self._stages}, indent=2)
        write_text(self._spark, self._path, content)
