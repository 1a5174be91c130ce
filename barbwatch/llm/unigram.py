"""SentencePiece encoding by unigram Viterbi search, with lossless decoding.

Each text is prefixed with a space and segmented into the pieces with the highest total log score.
In a piece, the marker ▁ represents a space. Out-of-vocabulary characters fall back to one piece per
UTF-8 byte, as does a literal ▁ in the input. No normalization is applied, so every text
round-trips exactly.
"""

import math
from array import array
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from barbwatch.errors import BarbwatchError
from barbwatch.llm.batches import (
    SegmentEncoder,
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
    slice_bounds,
    slice_text_batches,
)
from barbwatch.llm.double_array import NO_VALUE, ROOT, build_double_array
from barbwatch.llm.vocabularies import create_worker_cache

MARKER = "▁"

# Out-of-vocabulary characters score this far below the lowest-scoring piece, as in SentencePiece.
_FALLBACK_PENALTY = 10.0

# Multiples of this step sum exactly, so ties break the same way regardless of a word's position.
_SCORE_STEP = 2.0**-24

# Byte length of a UTF-8 character, indexed by its leading byte.
_CHARACTER_BYTES = [1] * 0xC0 + [2] * 0x20 + [3] * 0x10 + [4] * 0x10


@dataclass(frozen=True)
class UnigramModel:
    """Surface forms and log scores by piece id, byte fallback ids, and a double-array trie."""

    surfaces: list[bytes]
    scores: list[float]
    byte_ids: list[int]
    fallback_score: float
    base: list[int]
    check: list[int]
    piece_at: list[int]

    @classmethod
    def from_pieces(
        cls,
        pieces: Mapping[int, tuple[str, float]],
        byte_ids: Sequence[int],
        vocab_size: int,
    ) -> "UnigramModel":
        """Build a model from pieces and log scores. Other non-byte ids decode to empty strings."""
        surfaces = [b""] * vocab_size
        scores = [0.0] * vocab_size
        for piece_id, (piece, score) in pieces.items():
            surfaces[piece_id] = piece.replace(MARKER, " ").encode()
            scores[piece_id] = round(score / _SCORE_STEP) * _SCORE_STEP
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])
        trie = build_double_array({surfaces[piece_id]: piece_id for piece_id in pieces})
        return cls(
            surfaces, scores, list(byte_ids), min(scores) - _FALLBACK_PENALTY, *trie
        )

    def best_split(self, text: bytes) -> list[int]:
        """Return the ids of the highest-scoring segmentation. Ties favor the longer last piece."""
        base = self.base
        check = self.check
        piece_at = self.piece_at
        scores = self.scores
        size = len(text)
        best_scores = [0.0] + [-math.inf] * size
        backpointers = [0] * (size + 1)
        last_piece = [NO_VALUE] * (size + 1)
        start = 0
        while start < size:
            prefix_score, node = best_scores[start], ROOT
            for end in range(start + 1, size + 1):
                child = base[node] + text[end - 1]
                if check[child] != node:
                    break
                node, piece_id = child, piece_at[child]
                if (
                    piece_id != NO_VALUE
                    and prefix_score + scores[piece_id] > best_scores[end]
                ):
                    best_scores[end] = prefix_score + scores[piece_id]
                    backpointers[end], last_piece[end] = start, piece_id
            end = min(start + _CHARACTER_BYTES[text[start]], size)
            if prefix_score + self.fallback_score > best_scores[end]:
                best_scores[end] = prefix_score + self.fallback_score
                backpointers[end], last_piece[end] = start, NO_VALUE
            start = end

        reversed_ids, end = [], size
        while end:
            if last_piece[end] == NO_VALUE:
                reversed_ids += (
                    self.byte_ids[byte]
                    for byte in reversed(text[backpointers[end] : end])
                )
            else:
                reversed_ids.append(last_piece[end])
            end = backpointers[end]
        return reversed_ids[::-1]

    def cuts(self) -> np.ndarray:
        """Return a mask of safe split points: byte pairs that no piece or character spans."""
        split_mask = np.ones((256, 256), bool)
        split_mask[:, 0x80:0xC0] = False
        for pair in {pair for piece in self.surfaces for pair in zip(piece, piece[1:])}:
            split_mask[pair] = False
        return split_mask


def load_model(path: str) -> UnigramModel:
    """Load a SentencePiece ``.model`` file, which must support byte fallback.

    Unigram models provide log scores. BPE models provide integer merge ranks instead, which are
    converted to log scores using Zipf's law. The resulting token ids may differ from those of
    standard BPE encoding, but decode to the same text.
    """
    model = SentencePieceProcessor(model_file=path)
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise BarbwatchError(f"{path} has no byte pieces to fall back on")
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    vocab_size = model.get_piece_size()
    ids = [
        i for i in range(vocab_size) if not any(check(i) for check in special_checks)
    ]
    scores = {piece_id: model.get_score(piece_id) for piece_id in ids}
    if all(score.is_integer() for score in scores.values()):
        harmonic_sum = sum(1 / rank for rank in range(1, len(ids) + 1))
        ranked = enumerate(sorted(ids, key=lambda piece_id: -scores[piece_id]), 1)
        scores = {piece_id: -math.log(rank * harmonic_sum) for rank, piece_id in ranked}
    pieces = {
        piece_id: (model.id_to_piece(piece_id), scores[piece_id]) for piece_id in ids
    }
    return UnigramModel.from_pieces(pieces, byte_ids, vocab_size)


def _decode(ids: pa.ListArray, surfaces: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffer(surfaces.take(ids.flatten()))
    joined = from_byte_buffer(
        data,
        offsets[lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())],
    )
    without_space = pc.binary_replace_slice(joined, 0, 1, b"")
    texts = pc.if_else(pc.starts_with(joined, " "), without_space, joined)
    return pc.if_else(ids.is_valid(), texts, None)


def encode_pieces(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return ``doc_id``, ``ids``, ``n_tokens``, ``n_byte_tokens``, and ``round_trips`` per row.

    ``round_trips`` is true if the ids decode to the original text. Texts are encoded without
    truncation or a shuffle. An empty text has no ids; a null text has null ids and counts of 0. Rows
    are encoded independently, regardless of ``doc_id``. Empty input produces empty output.
    """
    spark = docs.sparkSession
    model_state = spark.sparkContext.broadcast(vars(model))
    cache = create_worker_cache(spark)
    split_mask = model.cuts()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = UnigramModel(**model_state.value)
        surfaces = pa.array(local_model.surfaces, pa.large_binary())
        is_byte = np.isin(np.arange(len(surfaces)), local_model.byte_ids)

        def encode_segments(segments: list[bytes]) -> Iterator[bytes]:
            return (
                array("i", local_model.best_split(segment)).tobytes()
                for segment in segments
            )

        encode = SegmentEncoder(split_mask, encode_segments, cache.value)
        for batch in slice_text_batches(batches):
            texts = batch["text"].cast(pa.large_binary())
            prefixed = pc.binary_replace_slice(texts, 0, 0, b" ")
            ids = encode(
                pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)
            )
            ids = pa.ListArray.from_arrays(
                ids.offsets, ids.values, mask=texts.is_null()
            )
            offsets = ids.offsets.to_numpy().astype(np.int64)
            byte_token_indices = np.flatnonzero(is_byte.take(ids.values.to_numpy()))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "n_tokens": np.diff(offsets),
                    "n_byte_tokens": np.diff(
                        np.searchsorted(byte_token_indices, offsets)
                    ),
                    "round_trips": pc.equal(_decode(ids, surfaces), texts).fill_null(
                        True
                    ),
                }
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        encode_batches,
        "doc_id long, ids array<int>, n_tokens long, n_byte_tokens long, round_trips boolean",
    )


def decode_pieces(encoded: DataFrame, model: UnigramModel) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Markers become spaces, and one leading space is removed. Control ids and null elements are
    skipped, a null list decodes to null, and invalid UTF-8 is replaced with U+FFFD. An id outside
    the model's vocabulary raises an error.
    """
    surfaces = encoded.sparkSession.sparkContext.broadcast(
        pa.array(model.surfaces, pa.large_binary())
    )

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        slices = slice_bounds(pc.list_value_length(ids))
        texts = pa.concat_arrays(
            [_decode(ids[rows], surfaces.value) for rows in slices]
        )
        return texts.cast(pa.binary())

    return encoded.select(
        "doc_id", make_valid_utf8(decode("ids").cast("string")).alias("text")
    )
