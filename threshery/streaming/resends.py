"""Deduplication for streams with at-least-once delivery."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key, no matter how late a duplicate arrives.

    Unlike its batch version, streaming ``dropDuplicates`` shuffles every duplicate. Each Arrow
    batch is deduplicated map-side first, so a producer stuck in a retry loop cannot skew the shuffle.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_values = batch.column(key)
            yield batch.take(pc.index_in(key_values.unique(), value_set=key_values))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
