"""SentencePiece encoding with seeded BPE-dropout (Provilkov et al., 2020), and decoding.

Byte-pair encoding keeps a priority queue of adjacent pieces that could merge, and pops the
best-ranked pair, leftmost first. Here a keyed hash decides whether that merge is dropped, so a word
is segmented differently at different positions, yet a retried task produces the same ids.
Without dropout, the ids match those of the ``sentencepiece`` library, whose own sampling cannot be
keyed like this.
"""

import heapq
import os
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType

from threshery.llm.batches import to_list_array, slice_rows_by_size, slice_text_batches
from threshery.llm.corpus import text_or_empty
from threshery.sources.datasets import build_schema

MODEL_FILE = "piece_bpe_32k.model"
DROPOUT = 0.1

_SPACE_MARKER = "▁"
_NO_PIECE = 0
_MERGED_TOMBSTONE = -1
_NO_PAIR = -1
_NO_MERGE_PRIORITY = np.iinfo(np.int64).max
_POSITION_BITS = 32
_UINT64_MASK = 2**64 - 1
_MAX_VECTORIZED_LENGTH = 64
_CHARACTERS_AT_ONCE = 1 << 16
_ENCODED_SCHEMA = build_schema(
    {
        "doc_id": LongType(),
        "token_ids": ArrayType(IntegerType()),
        "lossless": BooleanType(),
    }
)


class PieceModel(NamedTuple):
    """A SentencePiece BPE model stored as arrays.

    ``pairs`` has a key for each mergeable pair of pieces, and for each pair of characters that are
    adjacent in some piece. ``merged`` holds the piece that a pair forms, if any, and ``ranks`` its
    merge priority.
    """

    surfaces: pa.Array
    byte_pieces: np.ndarray
    character_pieces: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    ranks: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a BPE model with byte fallback whose only normalisation is adding a leading space.

        Defaults to the 32,000-piece model in the ``TOKENIZER_DIR`` directory.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        byte_pieces = [piece for piece in ids if model.is_byte(piece)]
        probe = "A  ﬁ\n"
        preserves_text = model.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARKER
        )
        if not (
            len(byte_pieces) == 256 and preserves_text and model.is_unknown(_NO_PIECE)
        ):
            raise ValueError(
                f"{path} is not a model that can encode every text without loss"
            )

        special_ids = {_NO_PIECE, *byte_pieces, *filter(model.is_control, ids)}
        normal_ids = [piece for piece in ids if piece not in special_ids]
        vocab = {
            model.id_to_piece(piece).replace(_SPACE_MARKER, " "): piece
            for piece in normal_ids
        }
        surfaces = {piece: text.encode() for text, piece in vocab.items()}
        surfaces |= {piece: bytes([value]) for value, piece in enumerate(byte_pieces)}
        char_to_id = {
            ord(text): piece for text, piece in vocab.items() if len(text) == 1
        }
        character_pieces = np.full(max(char_to_id) + 2, _NO_PIECE)
        character_pieces[list(char_to_id)] = list(char_to_id.values())

        merges = _build_merge_table(vocab)
        merged = np.array(list(merges.values()))
        _, ranks = np.unique_inverse([-model.get_score(piece) for piece in ids])
        return cls(
            pa.array([surfaces.get(piece, b"") for piece in ids]),
            np.array(byte_pieces),
            character_pieces,
            pd.Index([left * len(ids) + right for left, right in merges]),
            merged,
            ranks[merged],
        )

    def find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index in ``pairs`` of each pair of pieces, or -1 if absent."""
        return self.pairs.get_indexer(left * len(self.surfaces) + right)

    def find_pair(self, left: int, right: int) -> int:
        """Return the index in ``pairs`` of a single pair of pieces, or -1 if absent."""
        key = left * len(self.surfaces) + right
        return self.pairs.get_loc(key) if key in self.pairs else _NO_PAIR

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Encode texts as token ids. Long texts are chunked, which affects only memory use."""
        prefixed = [text and f" {text}" for text in texts.to_pylist()]
        row_chunks = [
            (row, *chunk)
            for row, text in enumerate(prefixed)
            for chunk in self._parts(text)
        ]
        rows, starts, chunks = zip(*row_chunks, strict=True)
        chunk_keys = keys.take(rows) + starts
        batches = slice_rows_by_size(
            pa.array(map(len, chunks), pa.int64()), _CHARACTERS_AT_ONCE
        )
        ids = pa.concat_arrays(
            [
                _MergeQueues(
                    self, chunks[batch], chunk_keys[batch], dropout
                ).token_ids()
                for batch in batches
            ]
        )
        lengths = np.bincount(rows, pc.list_value_length(ids).to_numpy())
        return to_list_array(ids.flatten(), lengths.astype(np.int64))

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to UTF-8 bytes. Control pieces produce no output."""
        lengths = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        surfaces = self.surfaces.take(token_ids.flatten()).fill_null(b"")
        joined = pc.binary_join(to_list_array(surfaces, lengths), b"")
        without_prefix = pc.binary_replace_slice(joined, 0, 1, "")
        return pc.if_else(pc.starts_with(joined, " "), without_prefix, joined)

    def _parts(self, text: str) -> Iterator[tuple[int, str]]:
        """Yield ``(offset, chunk)`` pairs, splitting a long text only where no merge can cross."""
        start, end = 0, _CHARACTERS_AT_ONCE
        while end < len(text):
            boundary_chars = [ord(text[end - 1]), ord(text[end])]
            if (
                self.find_pair(*self.character_pieces.take(boundary_chars, mode="clip"))
                == _NO_PAIR
            ):
                yield start, text[start:end]
                start, end = end, end + _CHARACTERS_AT_ONCE
            end += 1
        yield start, text[start:]


def encode(
    docs: DataFrame, model: PieceModel, dropout: float = DROPOUT, seed: int = 0
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and a ``lossless`` flag.

    Each candidate merge is dropped with probability ``dropout``, based on a hash of the seed, the
    document id, the merge and its position. Use a different seed for each epoch. Duplicate rows get
    identical token ids, and a null ``doc_id`` is hashed like any other key. A null or empty text
    has no tokens. Out-of-vocabulary characters fall back to bytes, as does a literal U+2581, which
    would otherwise decode as a space.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("Dropout is a probability")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(*broadcast_model.value)
        for batch in slice_text_batches(batches):
            ids = model.encode(batch["text"], batch["key"].to_numpy(), dropout)
            lossless = pc.equal(model.decode(ids), batch["text"].cast(pa.binary()))
            yield pa.record_batch(
                [batch["doc_id"], ids, lossless], _ENCODED_SCHEMA.names
            )

    doc_id = F.col("doc_id").cast("bigint")
    dropout_key = F.xxhash64(F.lit(seed), doc_id)
    keyed_df = docs.select(
        doc_id, text_or_empty().alias("text"), dropout_key.alias("key")
    )
    encoded_df = keyed_df.mapInArrow(encode_batches, _ENCODED_SCHEMA)
    n_tokens = F.size("token_ids").cast("bigint").alias("n_tokens")
    return encoded_df.select("doc_id", "token_ids", n_tokens, "lossless")


def decode(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    Null lists, null token ids and control pieces produce no output. Invalid UTF-8, which ``encode``
    never produces, is replaced with U+FFFD. A token id outside the vocabulary raises an error.
    """
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(tuple(model))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(*broadcast_model.value)
        for batch in batches:
            for rows in slice_rows_by_size(pc.list_value_length(batch["token_ids"])):
                decoded = model.decode(batch["token_ids"][rows]).to_pylist()
                texts = pa.array(
                    [text.decode(errors="replace") for text in decoded], pa.string()
                )
                yield pa.record_batch({"doc_id": batch["doc_id"][rows], "text": texts})

    tokens_df = encoded_df.select(F.col("doc_id").cast("bigint"), "token_ids")
    return tokens_df.mapInArrow(decode_batches, "doc_id bigint, text string")


def _build_merge_table(vocab: dict[str, int]) -> dict[tuple[int, int], int]:
    splits = [(text, pos) for text in vocab for pos in range(1, len(text))]
    candidates = {(text[pos - 1], text[pos]): _NO_PIECE for text, pos in splits}
    candidates |= {(text[:pos], text[pos:]): vocab[text] for text, pos in splits}
    return {
        (vocab[left], vocab[right]): piece
        for (left, right), piece in candidates.items()
        if left in vocab and right in vocab
    }


class _MergeQueues:
    """BPE state for a batch of texts: a doubly linked list of pieces and their pending merges.

    No merge can cross two characters that are never adjacent in a piece. The segments between such
    boundaries, roughly words, therefore have independent merge queues, which advance in lockstep.
    """

    def __init__(
        self, model: PieceModel, texts: Sequence[str], keys: np.ndarray, dropout: float
    ):
        self.model = model
        self.threshold = round(dropout * 2**32)
        self.bounds = np.cumsum([0, *map(len, texts)])
        self.characters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        positions = np.arange(len(self.characters))
        text_keys = np.repeat(keys - self.bounds[:-1], np.diff(self.bounds))
        self.keys = (text_keys + positions).view(np.uint64)
        self.pieces = model.character_pieces.take(self.characters, mode="clip")
        self.before = positions - 1
        self.after = positions + 1

        self.pairs = model.find_pairs(self.pieces, np.roll(self.pieces, -1))
        self.pairs[self.bounds[self.bounds > 0] - 1] = _NO_PAIR
        self.agenda = np.append(
            self._entries(positions, self.pairs), _NO_MERGE_PRIORITY
        )

    def token_ids(self) -> pa.ListArray:
        ends = np.flatnonzero(self.pairs == _NO_PAIR) + 1
        segments = np.stack([ends - np.diff(ends, prepend=0), ends], axis=1)
        lengths = segments[:, 1] - segments[:, 0]
        for start, end in segments[lengths > _MAX_VECTORIZED_LENGTH].tolist():
            self._work_off_heap(start, end)
        active = segments[(lengths > 1) & (lengths <= _MAX_VECTORIZED_LENGTH)]
        while len(active):
            best_entries = np.minimum.reduceat(self.agenda, active.ravel())[::2]
            has_merge = best_entries != _NO_MERGE_PRIORITY
            active = active.compress(has_merge, axis=0)
            self._take(best_entries[has_merge] & ((1 << _POSITION_BITS) - 1), *active.T)
        return self._spelled_out()

    def _entries(self, left: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Build queue entries that order merges by rank, then by position."""
        mergeable = (pairs != _NO_PAIR) & (self.model.merged[pairs] != _NO_PIECE)
        entries = self.model.ranks[pairs] << _POSITION_BITS | left
        return np.where(mergeable, entries, _NO_MERGE_PRIORITY)

    def _take(self, left: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Pop one merge from each segment's queue and apply those that survive dropout."""
        self.agenda[left] = _NO_MERGE_PRIORITY
        accepted = (
            _dropout_hash(self.keys[left], self.pairs[left].view(np.uint64))
            >= self.threshold
        )
        left = left[accepted]
        starts = starts[accepted]
        ends = ends[accepted]
        right = self.after[left]
        self.pieces[left] = self.model.merged[self.pairs[left]]
        self.pieces[right], self.agenda[right] = _MERGED_TOMBSTONE, _NO_MERGE_PRIORITY
        self.after[left] = self.after[right]

        non_tail = left[self.after[left] < ends]
        self.before[self.after[non_tail]] = non_tail
        changed = np.concatenate([self.before[left[left > starts]], non_tail])
        pairs = self.model.find_pairs(
            self.pieces[changed], self.pieces[self.after[changed]]
        )
        self.pairs[changed], self.agenda[changed] = pairs, self._entries(changed, pairs)

    def _work_off_heap(self, start: int, end: int) -> None:
        """Merge one long segment using a heap, as scanning it at every step would be quadratic."""
        model = self.model
        pieces = self.pieces
        prev_pos = self.before
        next_pos = self.after
        heap = []

        def push_candidate(left: int) -> None:
            if left >= start and next_pos[left] < end:
                piece_ids = int(pieces[left]), int(pieces[next_pos[left]])
                pair = model.find_pair(*piece_ids)
                if pair != _NO_PAIR and model.merged[pair] != _NO_PIECE:
                    heapq.heappush(
                        heap, (int(model.ranks[pair]), int(left), pair, piece_ids)
                    )

        for left in range(start, end):
            push_candidate(left)
        while heap:
            _, left, pair, (left_piece, right_piece) = heapq.heappop(heap)
            right = next_pos[left]
            is_current = pieces[left] == left_piece and pieces[right] == right_piece
            if (
                is_current
                and _dropout_hash(int(self.keys[left]), pair) >= self.threshold
            ):
                pieces[left], pieces[right] = model.merged[pair], _MERGED_TOMBSTONE
                next_pos[left] = next_pos[right]
                if next_pos[left] < end:
                    prev_pos[next_pos[left]] = left
                push_candidate(prev_pos[left])
                push_candidate(left)

    def _spelled_out(self) -> pa.ListArray:
        """Return the ids of the remaining pieces, with byte fallback for unknown characters."""
        positions = np.flatnonzero(self.pieces != _MERGED_TOMBSTONE)
        is_unknown = self.pieces[positions] == _NO_PIECE
        unknown_chars = self.characters[positions[is_unknown]]
        widths = np.ones(len(positions), np.int64)
        widths[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], unknown_chars, side="right"
        )
        ids = np.repeat(self.pieces[positions], widths).astype(np.int32)
        fallback_bytes = unknown_chars.tobytes().decode("utf-32-le").encode()
        ids[ids == _NO_PIECE] = self.model.byte_pieces[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        offsets = np.cumulative_sum(widths, include_initial=True)
        return to_list_array(
            ids, np.diff(offsets[np.searchsorted(positions, self.bounds)])
        )


def _dropout_hash(
    position_key: int | np.ndarray, pair: int | np.ndarray
) -> int | np.ndarray:
    """Hash a position key and a pair index to 32 bits using the SplitMix64 finaliser."""
    bits = position_key ^ (pair << _POSITION_BITS)
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9 & _UINT64_MASK
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB & _UINT64_MASK
    return bits >> 32
