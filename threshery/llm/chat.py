"""Convert multi-speaker conversations into chat training examples, one per participant.

In a participant's example, their own turns take the assistant role and contribute to the loss,
and every other participant is a named user. Examples are rendered in ChatML format::

    <|im_start|>user name=ada
    Hello<|im_end|>
    <|im_start|>assistant
    Hello, Ada<|im_end|>
"""

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshery.llm.batches import to_list_array, slice_text_batches
from threshery.llm.corpus import cumulative_sums, text_or_empty
from threshery.operators.joins import Lookup
from threshery.operators.numbering import with_position

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"
MAX_MESSAGES = 512

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MESSAGE_SORT_COLUMNS = ["unnumbered", "turn", "speaker", "content"]


def rotate_perspectives(
    turns: DataFrame, max_messages: int = MAX_MESSAGES
) -> DataFrame:
    """Build one chat example per ``conv_id``, ``part`` and ``participant``.

    The input has columns ``(conv_id, turn, role, text)``, where ``role`` names the speaker. Every
    speaker except the system is a participant. Each output row has the ``messages`` (``role``,
    ``name``, ``content``) from that participant's perspective, their rendered ``text``, and
    ``loss_spans``: the code point ranges of the participant's own content, including end markers.

    Conversations are split into parts of at most ``max_messages`` messages, numbered from 0. Every
    part is rendered for every participant of the conversation, even one with no messages in that
    part, so concatenating a participant's parts gives the full conversation.

    Duplicate rows count once. Messages with the same turn number are ordered by speaker and text,
    and null turn numbers sort last. Null text is treated as empty, a null role as the speaker
    "unknown", and rows with a null id as one conversation. System-only conversations produce no
    examples.
    """
    examples = _group_parts_by_participant(turns, max_messages).select(
        "conv_id",
        "part",
        "participant",
        F.transform("said", _to_participant_view).alias("messages"),
    )

    end_offsets = cumulative_sums(
        F.transform("messages", lambda message: F.length(_render_message(message)))
    )
    spans = F.array_compact(F.zip_with("messages", end_offsets, _loss_span))
    text = F.array_join(F.transform("messages", _render_message), "")
    return examples.withColumns({"text": text, "loss_spans": spans})


def with_token_masks(examples: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Replace each example's ``messages`` with ``token_ids`` and a binary ``loss_mask``.

    ``ranks_path`` is a tiktoken rank file and defaults to ``RANKS_FILE`` in ``TOKENIZER_DIR``. The
    start and end markers get the two ids after the end-of-text id. Messages are encoded separately,
    so a literal marker in the content stays plain text and cannot end a turn or shift the mask.
    """
    path = Path(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    entries = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    start_id, end_id = len(ranks) + 1, len(ranks) + 2
    encoding = tiktoken.Encoding(
        path.stem, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    broadcast_encoding = examples.sparkSession.sparkContext.broadcast(encoding)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            token_ids, loss_mask = _tokenize(
                batch["messages"], broadcast_encoding.value, start_id, end_id
            )
            passthrough = batch.drop_columns("messages")
            yield passthrough.append_column("token_ids", token_ids).append_column(
                "loss_mask", loss_mask
            )

    def to_tokenizer_input(message: Column) -> Column:
        return F.struct(
            _render_header(message), message["content"], message["role"] == "assistant"
        )

    passthrough_ddl = examples.drop("messages").schema.toDDL()
    return examples.withColumn(
        "messages", F.transform("messages", to_tokenizer_input)
    ).mapInArrow(
        tokenize_batches,
        f"{passthrough_ddl}, token_ids array<int>, loss_mask array<tinyint>",
    )


def _group_parts_by_participant(turns: DataFrame, max_messages: int) -> DataFrame:
    """Collect each part's messages into ``said``, with one row per conversation ``participant``.

    Long conversations are numbered with a range sort and joined to their participants, whose count
    is unbounded. Short conversations skip both steps.
    """
    if max_messages < 1:
        raise ValueError("A part must have room for a message")
    messages = turns.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit(UNKNOWN_SPEAKER)).alias("speaker"),
        text_or_empty().alias("content"),
    )
    turn_counts = turns.groupBy("conv_id").count()
    long_convs = Lookup.of(
        turn_counts.where(F.col("count") > max_messages), ["conv_id"]
    )
    short_convs = _collect_messages(
        long_convs.join(messages, "left_anti"), F.lit(0).cast("bigint")
    )
    speakers = F.array_remove(F.array_distinct("said.speaker"), SYSTEM)
    short_parts = short_convs.withColumn("participant", F.explode(speakers))
    if not long_convs.size_in_bytes:
        return short_parts

    numbered = with_position(
        long_convs.join(messages, "left_semi").distinct(),
        ["conv_id", *_MESSAGE_SORT_COLUMNS],
    )
    first_positions = numbered.groupBy("conv_id").agg(F.min("position").alias("first"))
    with_offsets = Lookup.of(first_positions, ["conv_id"]).join(numbered)
    part = F.floor((F.col("position") - F.col("first")) / max_messages)
    non_system = numbered.where(F.col("speaker") != SYSTEM)
    participants = non_system.select(
        "conv_id", F.col("speaker").alias("participant")
    ).distinct()
    return short_parts.unionByName(
        Lookup.of(participants, ["conv_id"]).join(_collect_messages(with_offsets, part))
    )


def _collect_messages(messages: DataFrame, part: Column) -> DataFrame:
    grouped = messages.groupBy("conv_id", part.alias("part"))
    return grouped.agg(
        F.sort_array(F.collect_set(F.struct(*_MESSAGE_SORT_COLUMNS))).alias("said")
    )


def _to_participant_view(said: Column) -> Column:
    is_assistant = said["speaker"] == F.col("participant")
    is_system = said["speaker"] == SYSTEM
    return F.struct(
        F.when(is_assistant, "assistant")
        .when(is_system, SYSTEM)
        .otherwise("user")
        .alias("role"),
        F.when(~is_assistant & ~is_system, said["speaker"]).alias("name"),
        said["content"].alias("content"),
    )


def _render_header(message: Column) -> Column:
    """Render the header line, replacing line breaks in the name so they cannot end it early."""
    name = F.translate(message["name"], "\r\n", "  ")
    return F.concat(F.concat_ws(" name=", message["role"], name), F.lit("\n"))


def _render_message(message: Column) -> Column:
    return F.concat(
        F.lit(START), _render_header(message), message["content"], F.lit(f"{END}\n")
    )


def _loss_span(message: Column, message_end: Column) -> Column:
    end = message_end - len("\n")
    start = end - len(END) - F.length(message["content"])
    return F.when(
        message["role"] == "assistant", F.struct(start.alias("start"), end.alias("end"))
    )


def _tokenize(
    messages: pa.ListArray, encoding: tiktoken.Encoding, start_id: int, end_id: int
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return the token ids and loss mask of each example.

    Headers and contents repeat across perspectives, so each distinct string is encoded only once.
    """
    headers, contents, is_assistant = messages.flatten().flatten()
    strings = pa.concat_arrays([headers, contents]).dictionary_encode()
    delimiters = [[start_id], [end_id], encoding.encode_ordinary("\n")]
    encoded = map(encoding.encode_ordinary, strings.dictionary.to_pylist())
    token_lookup = pa.array([*delimiters, *encoded], pa.list_(pa.int32()))

    header_idx, content_idx = strings.indices.to_numpy().reshape(2, -1) + len(
        delimiters
    )
    segments = token_lookup.take(
        np.stack(np.broadcast_arrays(0, header_idx, content_idx, 1, 2), axis=1).ravel()
    )
    segment_lengths = pc.list_value_length(segments).to_numpy()
    segment_mask = np.outer(
        is_assistant.to_numpy(zero_copy_only=False), [0, 0, 1, 1, 0]
    ).astype(np.int8)
    example_idx = pc.list_parent_indices(messages).to_numpy()
    lengths = np.bincount(
        example_idx, segment_lengths.reshape(segment_mask.shape).sum(axis=1)
    ).astype(np.int64)
    return to_list_array(segments.flatten(), lengths), to_list_array(
        segment_mask.repeat(segment_lengths), lengths
    )
