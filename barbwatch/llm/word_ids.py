"""Build a shared vocabulary for the target and background corpora and encode texts as word ids.

The vocabulary is a table that grows with the corpus. Common words are bounded in number, so they
use a broadcast lookup. Rare words cannot become hot keys, so they are looked up with a join.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    raise_error,
    row_number,
    sort_array,
    transform,
    when,
)

from barbwatch.llm.batches import (
    hash_words,
    lengths_to_offsets,
    split_words,
    slice_text_batches,
)
from barbwatch.scratch import Store, workspace

CORPORA = ("target", "background")

# The id assigned to out-of-vocabulary words.
UNKNOWN = 0

# A word is common if its share of all tokens exceeds 1 / _COMMON_WORDS, so this is also an upper
# bound on the number of common words.
_COMMON_WORDS = 1 << 22

# Sentinel hash for the end-of-text token.
_END_OF_TEXT = 0

# Placeholder id for a rare word that has not been looked up yet.
_WAITING = -1

# Number of hash buckets in which word ids are assigned independently.
_LANES = 1024
_GREATEST_ID = 2**31 - 1


class EncodedCorpus(NamedTuple):
    """Texts encoded as word ids, with ``target`` and ``background`` counts for each ``id``."""

    texts: DataFrame
    common_words: DataFrame
    rare_words: DataFrame
    n_ids: int
    n_tokens: dict[str, int]


def is_rare(word_id: Column) -> Column:
    """Return whether the id belongs to a rare word. Rare words have odd ids."""
    return word_id % 2 == 1


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and the per-text offsets."""
    words, offsets = split_words(pc.utf8_lower(texts))
    hashes, codes = hash_words(words)
    n_words = np.diff(offsets)
    codes = np.insert(codes, offsets[1:][n_words > 0], len(hashes))
    hashes = np.append(hashes.view(np.int64), _END_OF_TEXT)
    return hashes, codes, lengths_to_offsets(n_words + (n_words > 0))


def _sum_corpus_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in CORPORA]


def _count_words(docs: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            hashes, codes, offsets = _hash_tokens(batch["text"])
            in_target = np.repeat(batch["in_target"].to_numpy() == 1, np.diff(offsets))
            counts = [
                np.bincount(corpus_codes, minlength=len(hashes))
                for corpus_codes in (codes[in_target], codes)
            ]
            yield pa.record_batch([hashes, *counts], names=["word", *CORPORA])

    partial_counts = docs.mapInArrow(
        count_partition, "word long, target long, background long"
    )
    return partial_counts.groupBy("word").agg(*_sum_corpus_counts())


def _with_ids(words: DataFrame) -> DataFrame:
    bucket = pmod("word", lit(_LANES))
    rank = (
        row_number()
        .over(Window.partitionBy(bucket, "rare").orderBy("word"))
        .cast("long")
    )
    word_id = 2 * (rank * _LANES + bucket) + col("rare").cast("int")
    overflow_error = raise_error(
        "the vocabulary does not fit 32-bit ids; raise min_count"
    )
    checked_id = when(col("id") <= _GREATEST_ID, col("id").cast("int")).otherwise(
        overflow_error
    )
    return words.withColumn("id", word_id).withColumn("id", checked_id)


def _encode_common_words(docs: DataFrame, common: DataFrame) -> DataFrame:
    """Encode common words into ``ids`` and collect the unresolved word hashes in ``waiting``."""
    lookup_table = common.select("word", "id").toArrow().sort_by("word")
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in lookup_table.columns]
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Append a sentinel so hashes that sort after every lookup key still index in bounds.
        words, word_ids = (
            np.append(column, _WAITING) for column in broadcast_lookup.value
        )
        for batch in slice_text_batches(batches):
            hashes, codes, offsets = _hash_tokens(batch["text"])
            indices = np.searchsorted(words[:-1], hashes)
            ids = np.where(words[indices] == hashes, word_ids[indices], _WAITING)
            ids = ids.astype(np.int32)[codes]
            pending_positions = np.flatnonzero(ids == _WAITING)
            pending_hashes = _to_list_array(
                hashes[codes[pending_positions]],
                np.searchsorted(pending_positions, offsets),
            )
            output_batch = batch.select(["doc_id", "in_target"]).append_column(
                "waiting", pending_hashes
            )
            yield output_batch.append_column("ids", _to_list_array(ids, offsets))

    schema = "doc_id long, in_target int, waiting array<long>, ids array<int>"
    return docs.mapInArrow(encode_partition, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _fill_pending_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["ids"].flatten().to_numpy().copy()
        offsets = lengths_to_offsets(pc.list_value_length(batch["ids"]).to_numpy())
        ids[ids == _WAITING] = batch["found"].flatten().to_numpy()
        yield batch.select(["doc_id", "in_target"]).append_column(
            "ids", _to_list_array(ids, offsets)
        )


def _encode_rare_words(
    partially_encoded: DataFrame, rare: DataFrame, store: Store
) -> DataFrame:
    """Replace each placeholder with its rare word's id, or `UNKNOWN` if out of vocabulary."""
    # Pack position and id into one integer, which collects and sorts much faster than a struct.
    packed = col("gap") * (_GREATEST_ID + 1) + coalesce("id", lit(UNKNOWN))
    sorted_packed = sort_array(collect_list(packed))
    ids = transform(sorted_packed, lambda x: x.bitwiseAND(_GREATEST_ID).cast("int"))
    resolved_ids = (
        partially_encoded.select("row", posexplode("waiting").alias("gap", "word"))
        .join(rare, "word", "left")
        .groupBy("row")
        .agg(ids.alias("found"))
    )
    joined = partially_encoded.drop("waiting").join(store(resolved_ids), "row", "left")
    return joined.mapInArrow(
        _fill_pending_ids, "doc_id long, in_target int, ids array<int>"
    )


def encode_corpus(docs: DataFrame, min_count: int, store: Store) -> EncodedCorpus:
    """Encode ``text`` as ``ids``. Each row also needs a ``doc_id`` and an ``in_target`` of 0 or 1.

    Texts are lowercased and split on ASCII whitespace, and words are identified by 64-bit hash.
    An end-of-text token is appended to each text with at least one word. The vocabulary contains
    that token, every word occurring at least ``min_count`` times in the target corpus, and
    `UNKNOWN`, which is treated as common. The background corpus includes all rows.
    """
    with workspace(docs.sparkSession) as temp_store:
        counts = temp_store(_count_words(docs))
        n_tokens = counts.agg(*_sum_corpus_counts()).fillna(0).first().asDict()
        rare = col("background") <= n_tokens["background"] // _COMMON_WORDS
        counts = counts.withColumn("rare", rare)

        in_vocab = (col("target") >= min_count) | (col("word") == _END_OF_TEXT)
        vocab = store(_with_ids(counts.filter(in_vocab)))
        words = vocab.unionByName(
            counts.filter(~in_vocab).withColumn("id", lit(UNKNOWN))
        )
        partially_encoded = temp_store(
            _encode_common_words(docs, words.filter(~col("rare")))
        )
        return EncodedCorpus(
            texts=store(
                _encode_rare_words(partially_encoded, vocab.filter("rare"), temp_store)
            ),
            common_words=store(
                words.filter(~is_rare(col("id")))
                .groupBy("id")
                .agg(*_sum_corpus_counts())
            ),
            rare_words=vocab.filter("rare").select("id", *CORPORA),
            n_ids=vocab.count() + 1,
            n_tokens=n_tokens,
        )
