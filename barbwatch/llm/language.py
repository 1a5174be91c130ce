"""Compression-based language identification.

A text compresses best with a dictionary of its own language. Each language is modelled as a
zstandard raw-content dictionary: plain sample text that the compressor can back-reference. The
margin is the relative reduction in compressed size of the best dictionary over the second best.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    count,
    floor,
    greatest,
    length,
    lit,
    make_valid_utf8,
    row_number,
    substring,
    xxhash64,
)

from barbwatch.errors import BarbwatchError
from barbwatch.llm.batches import as_list, slice_bounds
from barbwatch.scratch import stash

UNDETERMINED = "und"
MIN_MARGIN = 0.02
MAX_LANGUAGES = 256

# Compress in chunks, or a long text would mostly back-reference itself instead of the dictionary.
_CHUNK_BYTES = 2048

# ASCII digits, punctuation and whitespace carry little language signal, so map them to spaces.
_NON_LETTER_BYTES = (string.digits + string.punctuation + string.whitespace).encode()
_NON_LETTERS_TO_SPACES = bytes.maketrans(
    _NON_LETTER_BYTES, b" " * len(_NON_LETTER_BYTES)
)


@dataclass(frozen=True)
class LanguageDictionaries:
    """Sample text per language, in descending order of labelled row count."""

    contents: dict[str, bytes]


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    lowercased = as_list(pc.utf8_lower(texts).cast(pa.large_binary()))
    return [
        b" ".join(text.translate(_NON_LETTERS_TO_SPACES).split()) for text in lowercased
    ]


def fit_dictionaries(
    labelled_docs: DataFrame, sample_rows: int = 512, excerpt_chars: int = 512
) -> LanguageDictionaries:
    """Build a dictionary for each ``lang`` from a bounded sample of its ``text``.

    The sample is the ``sample_rows`` distinct texts with the lowest hashes per language, so it is
    unaffected by partitioning or duplicates. Each text contributes ``excerpt_chars`` characters
    from its middle. Rows with a null language or no letters are ignored.
    """
    docs = labelled_docs.select("lang", make_valid_utf8("text").alias("text"))
    valid_docs = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    hashed_docs = valid_docs.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    lang_counts = stash(
        hashed_docs.groupBy("lang").agg(
            count("*").alias("n_rows"), approx_count_distinct("draw").alias("n_texts")
        )
    )
    if lang_counts.count() > MAX_LANGUAGES:
        raise BarbwatchError(f"lang has more than {MAX_LANGUAGES} values")

    excerpt_start = greatest(floor((length("text") - excerpt_chars) / 2), lit(0)).cast(
        "int"
    )
    # Downsample to a small multiple of the sample size first, so that no single task has to rank
    # all rows of a large language.
    excerpts = (
        hashed_docs.join(broadcast(lang_counts), "lang")
        .filter(col("draw") * col("n_texts") <= 2 * sample_rows + 64)
        .withColumn("part", substring("text", excerpt_start + 1, excerpt_chars))
        .select("lang", "n_rows", "draw", "part")
        .distinct()
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy("lang").orderBy("draw", "part")),
        )
        .filter(col("rank") <= sample_rows)
    )
    excerpts_by_lang = {}
    for row in sorted(
        excerpts.collect(), key=lambda row: (-row.n_rows, row.lang, row.rank)
    ):
        excerpts_by_lang.setdefault(row.lang, []).append(row.part)
    return LanguageDictionaries(
        {
            lang: b" %b " % b" ".join(_normalize_texts(pa.array(texts)))
            for lang, texts in excerpts_by_lang.items()
        }
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=max(len(content).bit_length(), 12),
        hash_log=17,
        chain_log=17,
        search_log=3,
        min_match=4,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_sizes(
    texts: list[bytes], compressor: zstandard.ZstdCompressor
) -> list[int]:
    return [
        sum(
            len(compressor.compress(b" %b " % text[offset : offset + _CHUNK_BYTES]))
            for offset in range(0, len(text), _CHUNK_BYTES)
        )
        for text in texts
    ]


def _predict_language(
    docs: DataFrame, model: LanguageDictionaries, min_margin: float
) -> Column:
    broadcast_contents = docs.sparkSession.sparkContext.broadcast(
        list(model.contents.values())
    )
    languages = [*model.contents, UNDETERMINED]

    def predict_batch(
        texts: pa.Array, compressors: list[zstandard.ZstdCompressor]
    ) -> pa.StructArray:
        best_indices = np.full(len(texts), len(compressors))
        margin = np.zeros(len(texts))
        valid_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, r"\pL")
        ).to_numpy()
        if compressors and len(valid_indices):
            normalized = _normalize_texts(texts.take(valid_indices))
            sizes = np.array(
                [
                    _compressed_sizes(normalized, compressor)
                    for compressor in compressors
                ]
            )
            best_indices[valid_indices] = sizes.argmin(axis=0)
            smallest, second_smallest = np.sort(
                np.vstack([sizes, np.full(len(valid_indices), np.inf)]), 0
            )[:2]
            margin[valid_indices] = 1 - smallest / second_smallest
        rejected = (best_indices == len(compressors)) | (margin < min_margin)
        columns = [
            pa.array(languages).take(best_indices),
            pa.array(margin),
            pa.array(rejected),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [
            _build_compressor(content) for content in broadcast_contents.value
        ]
        for texts in batches:
            slices = slice_bounds(pc.binary_length(texts))
            yield pa.concat_arrays(
                [predict_batch(texts[rows], compressors) for rows in slices]
            )

    return identify(make_valid_utf8("text"))


def identify_language(
    docs: DataFrame, model: LanguageDictionaries, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (the margin) and ``rejected`` for each row.

    Texts are compressed in full, regardless of length. A text with a margin below ``min_margin`` is
    rejected but still gets a prediction; ties resolve to the more common language. Null texts and
    texts without letters are labelled "und", scored 0 and rejected, as is every text if the model
    is empty. A single-language model gives a score of 1. Rows are classified independently,
    regardless of id.
    """
    prediction = _predict_language(docs, model, min_margin).alias("verdict")
    return docs.select("doc_id", prediction).select("doc_id", "verdict.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageDictionaries, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows that `identify_language` rejects."""
    return docs.filter(~_predict_language(docs, model, min_margin)["rejected"])
