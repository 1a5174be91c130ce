"""Word shingle sets, represented as 64-bit hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from barbwatch.llm.batches import (
    hash_words,
    lengths_to_offsets,
    split_words,
    slice_text_batches,
)

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_MIXER = np.uint64(0x9E3779B97F4A7C15)


def _build_shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    words, offsets = split_words(pc.ascii_lower(texts))
    word_hashes, codes = hash_words(words)
    # Zero-pad each text so that a short text's only shingle does not extend into the next text.
    padded = np.insert(word_hashes[codes], np.repeat(offsets[1:], width), 0)
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for i in range(width):
        window_hashes = (window_hashes ^ padded[i : i + len(window_hashes)]) * _MIXER
        window_hashes ^= window_hashes >> np.uint64(32)

    n_words = np.diff(offsets)
    starts = offsets[:-1] + width * np.arange(len(texts))
    counts = np.maximum(n_words - width + 1, n_words > 0)
    shingle_sets = []
    for start, count in zip(starts.tolist(), counts.tolist()):
        shingles = np.sort(window_hashes[start : start + count])
        shingle_sets.append(
            np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        )
    bounds = pa.array(
        lengths_to_offsets([len(shingles) for shingles in shingle_sets]), pa.int32()
    )
    return pa.ListArray.from_arrays(bounds, np.concatenate(shingle_sets).view(np.int64))


def with_shingles(df: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with ``shingles``, the sorted distinct hashes of its ``width``-word n-grams.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``width`` words
    produces one shingle, and a null or blank text produces none.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets = _build_shingle_sets(batch["text"], width)
            yield batch.drop_columns("text").append_column("shingles", shingle_sets)

    shingles_field = StructField("shingles", ArrayType(LongType()))
    return df.mapInArrow(
        shingle_batches, StructType([*df.drop("text").schema, shingles_field])
    )
