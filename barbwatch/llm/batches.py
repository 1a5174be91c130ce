"""Helpers for processing Arrow text batches inside tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text that a task processes at once. Intermediate arrays are about 20 times as large.
SLICE_BYTES = 2 << 20

ASCII_SPACE = b" \t\n\x0b\x0c\r"


def slice_bounds(sizes: pa.Array) -> Iterator[slice]:
    """Return contiguous row slices of about `SLICE_BYTES` each. Rows are never split."""
    ends = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // SLICE_BYTES, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices bounded by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in slice_bounds(pc.binary_length(batch["text"])):
            yield batch[row_slice]


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, much faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), lengths_to_offsets(
        pc.list_value_length(words).fill_null(0).to_numpy()
    )


def hash_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the uint64 hashes of the distinct words and each input word's index into them."""
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_list(encoded.dictionary)), np.uint64
    )
    return hashes, encoded.indices.to_numpy()


class SegmentEncoder:
    """Encodes texts as lists of 32-bit integers, encoding each distinct segment only once.

    ``boundaries[a, b]`` is true if byte ``b`` starts a new segment when it follows byte ``a``.
    Splitting there must not change the encoding. ``encode`` returns the packed integers for each
    segment in a list. Short segments are memoized in ``cache``, which is cleared when full.
    """

    MEMO_ENTRIES = 1_000_000
    MEMO_SEGMENT_BYTES = 32

    def __init__(
        self,
        boundaries: np.ndarray,
        encode: Callable[[list[bytes]], Iterable[bytes]],
        cache: dict,
    ):
        self._cuts = boundaries.ravel()
        self._encode = encode
        self._memo = cache

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(texts)
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        segments = from_byte_buffer(data, starts).dictionary_encode()
        codes = pa.array(self._codes(as_list(segments.dictionary)), pa.large_binary())
        packed, byte_offsets = to_byte_buffer(codes.take(segments.indices))
        list_offsets = byte_offsets[np.searchsorted(starts, offsets)] // 4
        return pa.ListArray.from_arrays(
            pa.array(list_offsets, pa.int32()), packed.view(np.int32)
        )

    def _codes(self, segments: list[bytes]) -> list[bytes]:
        cache = self._memo
        codes = list(map(cache.get, segments))
        misses = [i for i, code in enumerate(codes) if code is None]
        if len(cache) + len(misses) > self.MEMO_ENTRIES:
            cache.clear()
        for i, code in zip(
            misses, self._encode([segments[i] for i in misses]), strict=True
        ):
            codes[i] = code
            if len(segments[i]) <= self.MEMO_SEGMENT_BYTES:
                cache[segments[i]] = code
        return codes
