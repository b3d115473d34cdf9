"""Test helpers for building input data and comparing results."""

import csv
import math
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threshery.catalog import get_equivalent_sql
from threshery.sources.datasets import DATASETS
from threshery.sources.versions import list_current_folders


def rows(df):
    """Collect the rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in df.collect()]


def values(df, col_name):
    return [row[col_name] for row in df.collect()]


def make_column_df(spark, items, data_type="double"):
    """Create a DataFrame with a zero-based ``id`` column and the items in column ``x``."""
    convert = float if data_type == "double" else lambda item: item
    records = [
        (i, None if item is None else convert(item)) for i, item in enumerate(items)
    ]
    return table(spark, records, f"id bigint, x {data_type}")


def table(spark, records, ddl):
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def make_dataset_df(spark, dataset, records):
    """Create a DataFrame with the dataset's schema from dicts; omitted columns are null."""
    row_tuples = [tuple(map(record.get, dataset.schema.names)) for record in records]
    return table(spark, row_tuples, dataset.schema.toDDL())


def write_parquet(path, dataset, records):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(dataset.schema)), path)


def connect_duckdb(data_dir, datasets=DATASETS):
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for dataset in datasets:
        path = Path(dataset.path(data_dir))
        path_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(path_pattern)).create_view(dataset.name)
    return connection


def write_lines(path, lines):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def read_export(path):
    """Return the header and records of a CSV export, reading part files in name order."""
    header, records = None, []
    for part_path in sorted(Path(path).glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as file:
            header, *part_records = csv.reader(file)
        records += part_records
    return header, records


def list_visible_names(directory):
    return {
        path.name for path in Path(directory).iterdir() if not path.name.startswith(".")
    }


def read_latest_version_rows(spark, path):
    """Count only the rows in the table's latest version directory."""
    return spark.read.parquet(list_current_folders(spark, str(path))[-1]).count()


def make_failing_df(df):
    """Return a DataFrame with the same schema that fails any job that evaluates it."""
    return df.repartition(2).where(
        F.assert_true(F.rand(0) > 1, F.lit("stopped")).isNull()
    )


def largest_partition_share(df):
    partition_sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def work_done(spark):
    """Yield input and shuffle metrics for the Spark jobs run in the block, populated on exit."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Spark evicts skipped stages from the status store first; they add nothing to the metrics.
        if sc.statusTracker().getStageInfo(stage_id):
            stage = scala_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows_read=stage.inputRecords(),
                rows_shuffled=stage.shuffleWriteRecords(),
                bytes_shuffled=stage.shuffleWriteBytes(),
            )


def assert_matches_sql(actual_table, query, data_dir, datasets=DATASETS):
    """Assert that an Arrow table matches the schema and rows of the query's SQL run in DuckDB."""
    connection = connect_duckdb(data_dir, datasets)
    actual = connection.from_arrow(actual_table)
    expected = connection.sql(get_equivalent_sql(query))
    assert (actual.columns, actual.types) == (expected.columns, expected.types)
    assert_same_rows(actual.fetchall(), expected.fetchall())


def assert_same_rows(actual, expected):
    """Assert that two collections of tuples match, ignoring order and floating-point error."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _sort_key(row):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_reprs,
        [value for value in row if isinstance(value, float)],
        repr(row),
    )


def _values_close(found, wanted):
    if isinstance(found, dict) and isinstance(wanted, dict):
        return _values_close(list(found.items()), list(wanted.items()))
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_values_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, (float, int)):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted
