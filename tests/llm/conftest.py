import random

import pyarrow.parquet as pq
import pytest

from tests.helpers import table
from tests.llm.texts import random_prose
from threshery.llm.corpus import DOCUMENTS

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "kept",
    "size",
    "slot",
    "fingerprint",
    "block",
    "rank",
    "m",
    "a.b",
]


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Return the sample document texts keyed by ``doc_id``."""
    columns = pq.read_table(DOCUMENTS.path(sample_dir)).to_pydict()
    return dict(zip(columns["doc_id"], columns["text"], strict=True))


@pytest.fixture(scope="session")
def odd_records():
    """Return ``(doc_id, text, source)`` edge cases: nulls, duplicates, ties, empty and long texts."""
    rng = random.Random(1)
    shared_text = random_prose(rng, 60)
    tied_text = random_prose(rng, 50)
    null_id_text = random_prose(rng, 40)
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c\n", "a"),
        (4, shared_text, "b"),
        (4, shared_text, "b"),
        (4, random_prose(rng, 45), "b"),
        (5, tied_text, "c"),
        (6, tied_text, None),
        (None, null_id_text, "a"),
        (None, null_id_text, "a"),
        (None, shared_text, None),
        (None, None, None),
        (-7, f"Ünï CODE 😀 ▁\x00\x1c  {random_prose(rng, 30)}\n{shared_text}", "é"),
        (2**62, random_prose(rng, 70_000), "a"),
        (9, "x" * 20_000, "c"),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_records):
    """Return ``odd_records`` as a DataFrame, with extra columns to expose name collisions."""
    extra_columns_ddl = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    records = [(*record, *CONFLICTING_COLUMNS) for record in odd_records]
    return table(
        spark,
        records,
        f"doc_id bigint, text string, source string, {extra_columns_ddl}",
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, [], DOCUMENTS.schema.toDDL())


@pytest.fixture(scope="session")
def repeating_docs(spark):
    """Return skewed documents: a third are duplicates of one row, another third have a null ID."""
    return spark.range(0, 9_000, numPartitions=16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 6 WHEN 1 THEN id END AS doc_id",
        "concat('a footer that all share', char(10), 'own line ', sign(id % 3) * id) AS text",
        "'web' AS source",
    )


@pytest.fixture
def wide_shuffles(set_conf, all_partitions):
    """Force shuffle joins with enough partitions to expose skew from a hot key."""
    set_conf("spark.sql.shuffle.partitions", "24")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
