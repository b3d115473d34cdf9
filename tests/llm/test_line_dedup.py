import math
import random
import zlib

from pyspark.sql import functions as F

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    largest_partition_share,
    rows,
)
from tests.llm.texts import ascii_lower, documents
from threshery.llm import queries
from threshery.llm.corpus import DOCUMENTS
from threshery.llm.line_dedup import (
    apply_bitmaps,
    drop_repeated_lines,
    build_keep_bitmaps,
)
from threshery.runtime.scratch import checkpoint


def reference_line_dedup(records):
    def split_keyed_lines(doc_id, text):
        rank = math.inf if doc_id is None else doc_id
        return [
            (x, ascii_lower(x.strip(" \t\r\x0b\x0c")), rank)
            for x in (text or "").split("\n")
        ]

    min_rank_by_key, result = {}, []
    for doc_id, text, *_ in records:
        for _, key, rank in split_keyed_lines(doc_id, text):
            min_rank_by_key[key] = min(min_rank_by_key.get(key, rank), rank)
    for doc_id, text, *_ in records:
        lines = split_keyed_lines(doc_id, text)
        kept_lines = [
            line
            for line, key, rank in lines
            if len(key) < 10 or min_rank_by_key[key] == rank
        ]
        result.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return result


def test_sample_matches_sql(spark, sample_dir):
    result = queries.repeated_lines(spark, sample_dir).toArrow()
    assert_matches_sql(result, queries.repeated_lines, sample_dir, [DOCUMENTS])


def test_deduplicates_lines_across_partitions_and_batches(
    spark, set_conf, all_partitions
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(0)
    common_lines = [
        "Accept cookies",
        " accept COOKIES\r",
        "ninechärs",
        "ten chärs!",
        "TEN CHÄRS!",
    ]
    choices = [*common_lines * 30, "", *(f"line number {i}" for i in range(100))]
    texts = ["accept cookies\n" * 400]
    texts += ["\n".join(rng.choices(choices, k=rng.randint(1, 12))) for _ in range(150)]
    docs = documents(spark, texts)
    expected = reference_line_dedup(list(enumerate(texts)))
    assert_same_rows(rows(apply_bitmaps(docs, build_keep_bitmaps(docs))), expected)


def test_hot_key_does_not_skew_partitions(repeating_docs, wide_shuffles):
    result = apply_bitmaps(repeating_docs, build_keep_bitmaps(repeating_docs))
    assert_same_rows(rows(result), reference_line_dedup(rows(repeating_docs)))
    assert largest_partition_share(checkpoint(result)) < 0.2


def test_bitmap_is_compressed_and_marks_kept_lines(spark):
    docs = documents(spark, ["a shared footer", "x\na shared footer" + "\nx" * 9_998])
    (row,) = build_keep_bitmaps(docs).collect()
    assert (row.key.rank, row.n_dropped) == (1, 1) and len(row.keep_bitmap) < 30
    assert zlib.decompress(row.keep_bitmap, -15) == b"\xbf" + b"\xff" * 1_249


def test_preserves_schema_and_updates_length_column_for_edge_cases(
    odd_docs, odd_records
):
    docs = odd_docs.withColumn("n_chars", F.length("text").cast("bigint"))
    result = drop_repeated_lines(docs, length_column="n_chars")
    assert result.dtypes == docs.dtypes
    expected = [
        (doc_id, None, None) if before is None else (doc_id, after, len(after))
        for (doc_id, before, _), (*_, after) in zip(
            odd_records, reference_line_dedup(odd_records), strict=True
        )
    ]
    assert_same_rows(rows(result.select("doc_id", "text", "n_chars")), expected)
    assert (6, "", 0) in expected


def test_empty_input_returns_no_rows(no_docs):
    assert rows(apply_bitmaps(no_docs, build_keep_bitmaps(no_docs))) == []
