"""Corpus dataset definitions and column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from threshery.functions.columns import quote_identifiers
from threshery.runtime.files import get_size_bytes, is_file
from threshery.sources.datasets import Dataset, build_schema

DOCUMENTS = Dataset(
    "documents",
    build_schema(
        {
            "doc_id": LongType(),
            "text": StringType(),
            "lang": StringType(),
            "source": StringType(),
            "n_chars": LongType(),
        }
    ),
)
LABELS = Dataset(
    "labels",
    build_schema(
        {"doc_id": LongType(), "quality": IntegerType(), "toxic": IntegerType()}
    ),
)
CONVERSATIONS = Dataset(
    "conversations",
    build_schema(
        {
            "conv_id": LongType(),
            "turn": LongType(),
            "role": StringType(),
            "text": StringType(),
        }
    ),
)

# Only these six ASCII characters count as word separators.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_TASK_BYTES = 1 << 20
_ROW_GROUP_BYTES = 128 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents dataset from ``data_dir``.

    Spark cannot split a Parquet row group, so a single file of up to about one row group is
    repartitioned across the available cores.
    """
    docs = DOCUMENTS.read(spark, data_dir)
    path = DOCUMENTS.path(data_dir)
    file_size = get_size_bytes(spark, path) if is_file(spark, path) else 0
    num_tasks = min(file_size // _TASK_BYTES, spark.sparkContext.defaultParallelism)
    return (
        docs.repartition(num_tasks, "doc_id")
        if num_tasks > 1 and file_size <= _ROW_GROUP_BYTES
        else docs
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def id_sort_key(doc_id: str = "doc_id") -> Column:
    """Return a non-null sort key for the id column that orders null ids last."""
    return F.coalesce(F.col(doc_id).cast("bigint"), F.lit(2**63 - 1))


def row_key(*content_columns: str) -> Column:
    """Build the key for joining results back to their rows, even with null or duplicate ids.

    The key combines the id with a hash of the text and any additional ``content_columns``.
    """
    # Match the type of a stored key so joins need no cast and can reuse a partitioning by key.
    key = F.struct(id_sort_key(), F.xxhash64(text_or_empty(), *content_columns))
    return key.cast("struct<rank: bigint, content: bigint>")


def with_row_key(docs: DataFrame, *content_columns: str) -> DataFrame:
    """Return each ``key`` with its columns nested in ``row``, to avoid name collisions in joins."""
    return docs.select(
        row_key(*content_columns).alias("key"),
        F.struct(*quote_identifiers(docs.columns)).alias("row"),
    )


def cumulative_sums(numbers: Column) -> Column:
    """Compute the prefix sums of an integer array in O(log n) passes."""

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - offset), F.lit(0))
        )

    def scan(values: Column) -> Column:
        last_step = F.floor(F.log2(F.greatest(F.size(values), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), last_step), values, add_shifted)

    # Bind the array to a lambda argument so it is evaluated once despite being used twice.
    return F.transform(F.array(numbers.cast("array<int>")), scan)[0]
