"""Streaming file sources and table sinks. A stopped stream resumes from its checkpoint."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from threshery.runtime.files import is_file, join_path
from threshery.sources.tables import read_table, table_exists, update_table

# Late rows are never dropped, so state never expires. RocksDB keeps it on disk, off the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
MAX_FILES_PER_BATCH = 10_000


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read existing and newly arriving Parquet files in a folder as a stream.

    The stream uses a copy of the session, with ``STATE_SETTINGS`` as defaults for unset configs.
    """
    stream_session = spark.newSession()
    for key, value in (STATE_SETTINGS | spark.conf.getAll).items():
        if stream_session.conf.get(key, None) != value:
            stream_session.conf.set(key, value)
    if is_file(spark, path):
        # The file source rejects a single file path, but accepts a glob matching only that file.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    reader = stream_session.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


class StreamedTable(ABC):
    """Base class for streaming sinks that store a table and its checkpoint under ``output_dir``."""

    def __init__(self, stream: DataFrame, output_dir: str) -> None:
        self.stream = stream
        self.path = join_path(output_dir, "table")
        self._progress = join_path(output_dir, "progress")

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``1 minute``, or ``availableNow`` by default."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = self._writer().option("checkpointLocation", self._progress)
        return writer.trigger(**trigger).start()

    def run(self, every: str | None = None) -> DataFrame:
        """Start the query, block until it finishes or is stopped, and return the table."""
        self.start(every).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter: ...


class AppendedTable(StreamedTable):
    """Append-only sink. Spark's file sink prevents duplicates when a micro-batch is replayed."""

    def read(self) -> DataFrame:
        return self.stream.sparkSession.read.schema(self.stream.schema).parquet(
            self.path
        )

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.format("parquet").option("path", self.path)


class UpdatedTable(StreamedTable):
    """Sink for aggregates. Each micro-batch upserts its changed rows, so replays are idempotent."""

    def __init__(self, stream: DataFrame, output_dir: str, keys: Sequence[str]) -> None:
        super().__init__(stream, output_dir)
        self.keys = keys

    def read(self) -> DataFrame:
        spark = self.stream.sparkSession
        if not table_exists(spark, self.path):
            return spark.createDataFrame([], self.stream.schema)
        return read_table(spark, self.path)

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        update_table(batch_df, self.path, self.keys)
