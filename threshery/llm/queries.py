"""Queries that run each corpus operator with production settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threshery.llm import chat, pieces
from threshery.llm.corpus import CONVERSATIONS, LABELS, read_documents
from threshery.llm.exact_dedup import exact_duplicate_groups
from threshery.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from threshery.llm.mixing import cyclic_weights, mix_sources
from threshery.llm.quality_classifier import train_classifier
from threshery.llm.quality_rules import assess_quality
from threshery.llm.secret_scan import BASE_RULES, scan_secrets
from threshery.llm.simhash import near_duplicate_groups
from threshery.llm.suffix_tree import train_suffix_tree

QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (1, 2, 3)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on four fifths of the labels and score every document."""
    held_out = _in_fold(0, of=5)
    docs = read_documents(spark, data_dir)
    labels = (
        LABELS.read(spark, data_dir)
        .where(~held_out)
        .withColumnRenamed("quality", "label")
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored_df = train_classifier(docs, labels).score(docs)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a suffix tree model on six sevenths of the documents and score all of them."""
    held_out = _in_fold(2, of=7)
    docs = read_documents(spark, data_dir)
    model = train_suffix_tree(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, repetition and compression metrics, and whether it is kept."""
    return assess_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reason",
        "compression_ratio",
        "n_chunks",
        "repetitive_chunks",
        "incompressible_chunks",
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with BPE-dropout and check that it round-trips through decoding."""
    return pieces.encode(read_documents(spark, data_dir), pieces.PieceModel.load())


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical up to whitespace and identify the one to keep."""
    groups = exact_duplicate_groups(read_documents(spark, data_dir))
    hex_digest = F.translate(F.hex("digest"), "ABCDEF", "abcdef")
    return groups.withColumn("text_sha256", hex_digest).drop("digest")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest of the base-rule matches."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(formatted, ",")

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate lines removed from each document and hash the remaining text."""
    docs = read_documents(spark, data_dir)
    deduplicated_df = apply_bitmaps(docs, build_keep_bitmaps(docs))
    return deduplicated_df.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight the sources, using the corpus size as the budget, and report per-document usage."""
    return mix_sources(
        read_documents(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS)
    ).usage()


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render and tokenize every conversation once for each participant, with loss masks."""
    return chat.with_token_masks(
        chat.rotate_perspectives(CONVERSATIONS.read(spark, data_dir))
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``of`` folds. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
