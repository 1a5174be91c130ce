"""Detect license text by diagonal voting, using only built-in Spark functions.

Each word k-gram in a text is joined on its hash to its positions in the templates, and votes for a
diagonal: its text position minus its template position. An exact copy puts all its votes on one
diagonal, and each inserted or deleted word shifts later votes by one, so neighbouring diagonals are
merged into a band. Each band's span is verified by its word-level edit distance to the template.
Only votes are shuffled, never texts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    decode,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    levenshtein,
    lit,
    lpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from barbwatch.llm.license_templates import BASE_PHRASES, DEFAULT_TEMPLATES, Template
from barbwatch.llm.words import (
    tokenize_and_hash,
    document_key,
    hash_ahead,
    explode_positions,
)
from barbwatch.operators.layout import with_computed
from barbwatch.scratch import stash

GRAM_WORDS = 3

# Placeholder hash for the sentinel vote emitted once per input row.
_ROW_SENTINEL = 0

# To compute word-level edit distance, each distinct template word is encoded as one character.
# The code points from here up to the surrogate range are enough for `MAX_TEMPLATE_WORDS` words.
_FIRST_SYMBOL = 0x100
_UNMATCHED_SYMBOL = "?"
MAX_TEMPLATE_WORDS = 50_000


def _encode_symbol(word_index: Column) -> Column:
    return decode(unhex(lpad(F.hex(word_index + _FIRST_SYMBOL), 4, "0")), "UTF-16BE")


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template], k: int
) -> DataFrame:
    """Build one row per template: words, symbol encoding, k-gram ``width`` and band ``slack``."""
    if not templates:
        raise ValueError("there is no template to look for")
    rows = [struct(*map(lit, (i, *template))) for i, template in enumerate(templates)]
    templates_df = spark.range(0, 1, 1, 1).select(inline(array(*rows)))
    templates_df = templates_df.toDF("template", "label", "text", "min_percent")
    symbols = transform(
        "words", lambda word: _encode_symbol(array_position("words", word))
    )
    return (
        tokenize_and_hash(templates_df, struct("template", "label", "min_percent"))
        .select("key.*", "words", "hashes", F.size("words").alias("length"))
        .withColumn("width", least("length", lit(k)))
        .withColumn("slack", floor(col("length") * (100 - col("min_percent")) / 100))
        .withColumn("spelling", array_join(symbols, ""))
    )


def _find_kgram_matches(docs: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return the word position ``at`` and ``diagonal`` of each k-gram that matches a template.

    Each input row also emits a sentinel vote with a null template, so texts are scanned only once.
    """
    sizes = templates_df.select("length", "width").collect()
    if not all(0 < size.length <= MAX_TEMPLATE_WORDS for size in sizes):
        raise ValueError(f"a template must have 1 to {MAX_TEMPLATE_WORDS} words")
    hashes = {
        size.width: xxhash64(*map(hash_ahead, range(size.width))) for size in sizes
    }
    gram_hash = coalesce(
        *(when(col("width") == width, expr) for width, expr in hashes.items())
    )
    gram = F.slice("words", col("at") + 1, col("width"))
    template_grams = (
        explode_positions(templates_df)
        .filter(col("at") + col("width") <= col("length"))
        .withColumns({"hash": gram_hash, "place": col("at"), "expected": gram})
        .select("hash", "template", "width", "slack", "place", "expected")
    )
    sentinel_hash = when(coalesce("at", lit(0)) == 0, lit(_ROW_SENTINEL).cast("long"))
    return (
        explode_positions(tokenize_and_hash(docs, document_key()))
        .withColumn("hash", explode(array(sentinel_hash, *hashes.values())))
        .join(broadcast(template_grams), "hash", "left")
        .filter((col("hash") == _ROW_SENTINEL) | (col("expected") == gram))
        .withColumns({"diagonal": col("at") - col("place"), "n_words": F.size("words")})
        .select("key", "n_words", "template", "slack", "at", "diagonal")
    )


def _group_into_bands(votes: DataFrame) -> DataFrame:
    """Group votes into bands whose successive diagonals differ by at most the template's slack."""
    vote = struct("at", "diagonal")
    diagonals = votes.groupBy("key", "template", "slack", "diagonal").agg(
        collect_set(vote).alias("votes")
    )
    window_spec = Window.partitionBy("key", "template").orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(window_spec)
    # When several diagonals in a band cover the same word, the one with the most votes sorts first.
    weighted_votes = transform(
        "votes", lambda x: struct(-F.size("votes"), x.alias("vote"))
    )
    return (
        diagonals.withColumn("band", count_if(gap > col("slack")).over(window_spec))
        .groupBy("key", "template", "band")
        .agg(sort_array(flatten(collect_list(weighted_votes)))["vote"].alias("votes"))
    )


def _encode_span() -> Column:
    """Encode a band's span as template symbols. Words not covered by a vote never match."""

    def get_symbol(position: Column) -> Column:
        covering_votes = F.filter(
            "votes", lambda vote: (position - vote["at"]).between(0, col("width") - 1)
        )
        template_pos = position - get(covering_votes, 0)["diagonal"]
        return coalesce(
            substring("spelling", template_pos + 1, 1), lit(_UNMATCHED_SYMBOL)
        )

    return array_join(transform(sequence("first_word", "last_word"), get_symbol), "")


def _find_matching_bands(votes: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return the bands whose span meets the template's ``min_percent`` match threshold."""
    threshold = col("length") * col("min_percent")
    max_length = greatest("length", col("last_word") - col("first_word") + 1)

    def is_near_top_diagonal(vote: Column) -> Column:
        """Check whether a vote is within ``slack`` of the diagonal with the most votes.

        This bounds the span, since a repeating phrase can chain diagonals together indefinitely.
        """
        return F.abs(vote["diagonal"] - col("votes")[0]["diagonal"]) <= col("slack")

    return (
        _group_into_bands(votes.filter(col("template").isNotNull()))
        .join(broadcast(templates_df.drop("words", "hashes")), "template")
        .filter(100 * F.size("votes") * col("width") >= threshold)
        .transform(with_computed, "votes", F.filter("votes", is_near_top_diagonal))
        .withColumn("first_word", array_min("votes.at"))
        .withColumn("last_word", array_max("votes.at") + col("width") - 1)
        .withColumn("in_place", max_length - levenshtein(_encode_span(), "spelling"))
        .filter(100 * col("in_place") >= threshold)
        .withColumn("similarity", col("in_place") / max_length)
    )


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    k: int = GRAM_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``label``, ``template``, ``first_word`` and ``last_word`` for each match.

    ``template`` is the index into ``templates``. Word positions are zero-based, and words are runs
    of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each match also has a
    ``similarity``: 1 minus the ratio of word-level edit distance to the longer length. Matching
    runs shorter than ``k`` words count as edits.

    Texts are never truncated, and matches of different templates may overlap. Null or empty texts
    have no matches, duplicate rows yield each match once, and null ids are treated like any other.
    """
    columns = ["label", "template", "first_word", "last_word", "similarity"]
    templates_df = _build_template_table(docs.sparkSession, templates, k)
    return _find_matching_bands(
        _find_kgram_matches(docs, templates_df), templates_df
    ).select("key.doc_id", *columns)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    base_templates: Sequence[Template] = BASE_PHRASES,
) -> DataFrame:
    """Summarize the `find_license_spans` matches for each input row, including duplicates.

    ``n_base`` counts matches of templates that are also in ``base_templates``; ``first_word`` and
    ``last_word`` are their minimum and maximum start positions, or null. ``base_labels`` and
    ``labels`` are the sorted, comma-separated labels of base matches and of all matches, empty if
    there are none. ``score`` is the highest similarity, or 0. Empty input yields no rows.
    """
    is_base = col("template").isin(
        [i for i, template in enumerate(templates) if template in base_templates]
    )
    base_start = when(is_base, col("first_word").cast("long"))

    def concat_labels(label: Column) -> Column:
        return array_join(sort_array(collect_set(label)), ",")

    templates_df = _build_template_table(docs.sparkSession, templates, GRAM_WORDS)
    votes = stash(_find_kgram_matches(docs, templates_df))
    summaries = (
        _find_matching_bands(votes, templates_df)
        .groupBy("key")
        .agg(
            count(base_start).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            concat_labels(when(is_base, col("label"))).alias("base_labels"),
            concat_labels(col("label")).alias("labels"),
            F.max("similarity").alias("score"),
        )
    )
    return (
        votes.filter(col("template").isNull())
        .select("key", col("n_words").cast("long"))
        .join(stash(summaries), "key", "left")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
        .select("key.doc_id", "n_words", *summaries.columns[1:])
    )
