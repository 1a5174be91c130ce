"""Finding benchmark passages in training text by winnowing, with built-in functions only.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes all runs of k words, and keeps the least
hash of every w in a row as a fingerprint. Texts that share w + k - 1 words therefore share a
fingerprint, though only about 2 in w + 1 hashes are kept. Fingerprints of documents and benchmark
items are joined, and each hit is extended word by word to both sides, which makes the result exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    reverse,
    size,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
    zip_with,
)

from barbwatch.llm.words import (
    tokenize_and_hash,
    document_key,
    hash_ahead,
    explode_positions,
)
from barbwatch.operators.layout import broadcast_if_small, with_computed
from barbwatch.scratch import stash

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

# A benchmark with more fingerprints than this, some 500 bytes each, is joined in a shuffle.
_MAX_BROADCAST_FINGERPRINTS = 500_000


def _hashes_per_window(guarantee: int) -> int:
    """The w of the winnowing that finds every shared run of ``guarantee`` words."""
    return max(guarantee // 2, 1)


def _least(columns: Sequence[Column]) -> Column:
    return F.least(*columns) if len(columns) > 1 else columns[0]


def winnow(texts: DataFrame, guarantees: Sequence[int]) -> DataFrame:
    """The fingerprints of `bare_words` under each guarantee, as a ``hash`` and its ``place``.

    There is a row per guarantee and word position ``at``. Its hash is null unless a whole window
    starts there that chooses another fingerprint than the one before. Ties go to the first place.
    """
    offsets = range(-1, max(guarantees))
    rows = explode_positions(texts).withColumns(
        {f"word_{at + 1}": hash_ahead(at) for at in offsets}
    )
    choices = []
    for guarantee in guarantees:
        w = _hashes_per_window(guarantee)
        k = guarantee - w + 1
        grams = {
            f"gram_{guarantee}_{first}": xxhash64(
                *(f"word_{first + at}" for at in range(k))
            )
            for first in range(w + 1)
        }
        left_behind, *window = map(col, grams)
        rows = rows.withColumns(grams).withColumn(f"least_{guarantee}", _least(window))
        least = col(f"least_{guarantee}")
        offset = coalesce(*(when(gram == least, at) for at, gram in enumerate(window)))
        is_new = (col("at") == 0) | (left_behind <= least) | (offset == w - 1)
        is_whole = col("at") + guarantee <= size("words")
        choices += [lit(guarantee), when(is_new & is_whole, least), col("at") + offset]
    chosen = stack(lit(len(guarantees)), *choices).alias("guarantee", "hash", "place")
    return rows.select("key", "words", "at", chosen)


def _with_context(fingerprints: DataFrame, window: int) -> DataFrame:
    """Replace the words by those of any window around the place: ``before``, backwards, and on."""
    place = col("place")
    back = F.least(place, lit(_hashes_per_window(window) - 1))
    context = {
        "n_words": size("words").cast("long"),
        "before": reverse(F.slice("words", place - back + 1, back)),
        "onward": F.slice("words", place + 1, window),
    }
    return fingerprints.withColumns(context).drop("words")


def _common_length(left: str, right: str) -> Column:
    same = zip_with(left, right, lambda one, other: one.eqNullSafe(other))
    return array_position(array_append(same, False), False) - 1


def _find_shared_spans(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Overlapping runs from ``start`` up to ``stop`` that cover each occurrence of a window.

    So that the texts are read only once, each row also gives one run without a start.
    """
    if window < 1:
        raise ValueError("a window needs a word at least")
    # Short items are winnowed with a lower guarantee, a power of two so that there are only a few.
    rounded_down = expr("shiftleft(1, length(bin(size(words))) - 1)")
    guarantee = when(size("words") >= window, window).otherwise(rounded_down)
    items = tokenize_and_hash(benchmark, col("item_id"))
    in_use = items.filter(size("words") > 0).select(guarantee).distinct().collect()
    guarantees = sorted(row[0] for row in in_use) or [window]

    has_hash = col("hash").isNotNull()
    wanted = winnow(items, guarantees).filter(
        has_hash & (col("guarantee") == guarantee)
    )
    wanted = _with_context(wanted, window).select(
        "hash",
        col("key").alias("item_id"),
        F.least("n_words", lit(window)).alias("needed"),
        col("before").alias("item_before"),
        col("onward").alias("item_onward"),
    )
    wanted = broadcast_if_small(stash(wanted.distinct()), _MAX_BROADCAST_FINGERPRINTS)

    row_start = (coalesce("at", lit(0)) == 0) & (col("guarantee") == guarantees[0])
    roles = when(row_start, lit([False, True])).when(has_hash, lit([False]))
    offered = (
        winnow(tokenize_and_hash(docs, document_key()), guarantees)
        .withColumn("is_mark", explode(roles))
        .withColumn("hash", when(~col("is_mark"), col("hash")))
    )
    return (
        _with_context(offered, window)
        .join(wanted, "hash", "left")
        .filter(col("is_mark") | col("needed").isNotNull())
        .withColumn("start", col("place") - _common_length("before", "item_before"))
        .transform(
            with_computed,
            "stop",
            col("place") + _common_length("onward", "item_onward"),
        )
        .filter(col("is_mark") | (col("stop") - col("start") >= col("needed")))
        .select("key", "n_words", "item_id", "start", "stop")
    )


def _max_preceding_stop(*by: str) -> Column:
    """Where the runs that start before this one end; null for the first."""
    earlier = Window.partitionBy(*by).orderBy("start", "stop")
    return F.max("stop").over(earlier.rowsBetween(Window.unboundedPreceding, -1))


def _aggregate_hits(runs: DataFrame, percent: int) -> DataFrame:
    """Per document with a hit: ``n_hit``, the sorted ``items``, and whether it is contaminated."""
    fresh = col("stop") - greatest("start", _max_preceding_stop("key"))
    return stash(
        runs.dropna(subset="start")
        .distinct()
        .withColumn("fresh", greatest(fresh, lit(0)))
        .groupBy("key", "n_words")
        .agg(
            F.sum("fresh").alias("n_hit"),
            sort_array(collect_set("item_id")).alias("items"),
        )
        .withColumn("contaminated", 100 * col("n_hit") >= percent * col("n_words"))
        .drop("n_words")
    )


def find_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """The stretches that `find_contamination` finds, per document and item.

    The columns are ``doc_id``, ``item_id``, ``first_word`` and ``last_word``, with words counted
    from 0. Occurrences that overlap or touch are one stretch, and a repeated row has them once.
    """
    in_order = Window.partitionBy("key", "item_id").orderBy("start", "stop")
    return (
        _find_shared_spans(docs, benchmark, window)
        .dropna(subset="start")
        .distinct()
        .withColumn("after_gap", col("start") > _max_preceding_stop("key", "item_id"))
        .withColumn("stretch", count_if("after_gap").over(in_order))
        .groupBy("key", "item_id", "stretch")
        .agg(F.min("start").alias("first_word"), (F.max("stop") - 1).alias("last_word"))
        .select("key.doc_id", "item_id", "first_word", "last_word")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``n_hit``, the sorted ``items`` hit, and ``contaminated``.

    ``benchmark`` has an ``item_id`` and a ``text``. A word is hit if it lies in an occurrence of
    ``window`` consecutive words of an item, or of the whole of a shorter item. A document is
    contaminated if it has a hit, and ``percent`` of its words or more are hit. Words are runs of
    ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased.

    Texts are searched to their end; a null or empty one, on either side, has no words and no hits.
    Repeated documents each get a row, and rows that only share an id are judged apart. A repeated
    item counts once, and one with a null id hits but is not listed. No documents give no rows, and
    no items give no hits.
    """
    runs = stash(_find_shared_spans(docs, benchmark, window))
    return (
        runs.filter(col("start").isNull())
        .join(_aggregate_hits(runs, percent), "key", "left")
        .fillna({"n_hit": 0, "contaminated": False})
        .withColumn("items", coalesce("items", array()))
        .select("key.doc_id", "n_words", "n_hit", "items", "contaminated")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """The rows that `find_contamination` does not call contaminated."""
    hits = _aggregate_hits(_find_shared_spans(docs, benchmark, window), percent).filter(
        "contaminated"
    )
    rows = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return rows.join(hits, "key", "left_anti").select("row.*")
