"""Materialise intermediate results in shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from threshery.runtime.files import join_path, make_temporary_folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="threshery-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory under the checkpoint directory, deleted on application exit."""
    path = join_path(get_checkpoint_dir(spark), f"threshery-{uuid.uuid4().hex}")
    make_temporary_folder(spark, path)
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage, preserving partitions and row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Row]:
    """Run ``checkpoint`` and also return aggregate metrics observed during the write."""
    return _materialize_with_metrics(checkpoint, df, metrics)


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialise ``df`` as temporary Parquet so that readers can scan only the data they need."""
    path = join_path(create_scratch_folder(df.sparkSession), "staged")
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Row]:
    """Run ``stage`` and also return aggregate metrics observed during the write."""
    return _materialize_with_metrics(stage, df, metrics)


def _materialize_with_metrics(
    materialize: Callable[[DataFrame], DataFrame],
    df: DataFrame,
    metrics: Mapping[str, Column],
) -> tuple[DataFrame, Row]:
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    materialized = materialize(df.observe(observation, *metric_cols))
    return materialized, Row(**observation.get)
