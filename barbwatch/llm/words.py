"""Words and their hashes, with built-in functions only.

A bare word is a run of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

# Listed one by one, the separators become a bit set, which Java tests much faster than ranges.
_SEPARATOR_PATTERN = "[%s]+" % "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    # ``lower`` is several times faster than ``translate``, but would change other scripts too.
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def tokenize_and_hash(rows: DataFrame, key: Column) -> DataFrame:
    """Each row's ``key``, and the ``words`` of its text with their ``hashes``; null has none."""
    padded = concat_ws(" ", lit(""), lower_ascii(col("text")), lit(""))
    # Coming out of a generator, key and parts are computed once, whatever is done with them later.
    split = rows.select(inline(array(struct(key, F.split(padded, _SEPARATOR_PATTERN)))))
    words = F.slice("parts", 2, size("parts") - 2).alias("words")
    hashes = transform("words", lambda word: xxhash64(word))
    return split.toDF("key", "parts").select("key", words).withColumn("hashes", hashes)


def explode_positions(texts: DataFrame) -> DataFrame:
    """One row of `bare_words` per word position ``at``, or with a null one if it has no words.

    Generated code hands on the arrays of these rows by reference. Drop them before any shuffle.
    """
    return texts.select("*", posexplode_outer("hashes").alias("at", "hash")).drop(
        "hash"
    )


def hash_ahead(offset: int) -> Column:
    """The hash of the word that many places after a row of `positions`; 0 beyond the text."""
    return coalesce(get("hashes", col("at") + offset), lit(0))


def document_key() -> Column:
    """A join key that is never null, and tells apart different texts that share a ``doc_id``."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))
