"""Convert raw documents to training tokens: filter, deduplicate, mix sources and tokenize.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input columns, regardless of their names. See the stage and
operator docstrings for how nulls, duplicate rows and empty input are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from threshery.llm import pieces
from threshery.llm.corpus import read_documents
from threshery.llm.line_dedup import drop_repeated_lines
from threshery.llm.mixing import cyclic_weights, mix_sources
from threshery.llm.quality_rules import drop_low_quality
from threshery.llm.queries import SOURCE_WEIGHTS
from threshery.llm.simhash import drop_near_duplicates
from threshery.runtime.scratch import stage
from threshery.runtime.session import build_session
from threshery.sources.tables import replace_table


def filter_by_quality_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, empty, too short, repetitive or incompressible."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines, keeping each only in the first document that contains it.

    No rows are dropped, even if their text becomes empty.
    """
    return drop_repeated_lines(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact or near duplicates, choosing the smallest id."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each row up to three times, in serving order. Rows with no words are excluded."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS)).documents()


def encode_with_dropout(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, validated by decoding. Null or empty text yields no tokens."""
    return pieces.encode(docs, pieces.PieceModel.load())


STAGES = [
    ("quality_rules", filter_by_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece_encoding", encode_with_dropout),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line or ``spark-submit`` and write the token table."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("table", help="where to store the tokens")
    args = parser.parse_args()
    replace_table(run(build_session("corpus-pipeline"), args.data_dir), args.table)


if __name__ == "__main__":
    main()
