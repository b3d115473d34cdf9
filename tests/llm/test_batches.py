import pyarrow as pa

from tests.helpers import values
from threshery.llm.batches import BATCH_BYTES_SETTING, bounded_batches


def test_limits_batch_size_within_context_without_dropping_rows(spark):
    def count_batch_rows(batches):
        return (pa.record_batch({"size": [len(batch)]}) for batch in batches)

    texts = spark.range(1000, numPartitions=1).selectExpr("repeat('a', 1000) AS text")
    original_limit = spark.conf.get(BATCH_BYTES_SETTING)
    with bounded_batches(spark, 100_000):
        batch_sizes = values(texts.mapInArrow(count_batch_rows, "size bigint"), "size")
    assert sum(batch_sizes) == 1000 and 90 <= max(batch_sizes) <= 101
    assert spark.conf.get(BATCH_BYTES_SETTING) == original_limit
    assert values(texts.mapInArrow(count_batch_rows, "size bigint"), "size") == [1000]
