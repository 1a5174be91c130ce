"""Normalize, compare, apply and expand lexicons (keyword lists) stored as DataFrames."""

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    when,
)

from barbwatch.functions import text
from barbwatch.functions.keywords import DEFAULT_KEYWORDS, has_keyword, keyword_label
from barbwatch.scratch import materialize, scratch_path, stash

log = logging.getLogger(__name__)

# Maximum number of terms to inline in the query plan; longer lists use a join.
MAX_INLINE_TERMS = 1_000

_SINGLE_WORD_PATTERN = r"\A[a-z]+\z"

# Sentinel join key that represents the record itself. Real tokens never contain a space.
_ALL_RECORDS_TOKEN = " "

_EXPANSION_SCHEMA = pa.schema(
    {
        "token": pa.string(),
        "round_no": pa.int32(),
        "n_records": pa.int64(),
        "n_flagged": pa.int64(),
        "strength": pa.float64(),
    }
)


def _normalize_term() -> Column:
    return text.trim(text.lowercase("term"))


def _is_valid_term() -> Column:
    return coalesce(_normalize_term().rlike(_SINGLE_WORD_PATTERN), lit(False))


def get_valid_terms(entries: DataFrame) -> DataFrame:
    """Return the distinct valid terms per ``lexicon``, lowercased and trimmed, as ``token``."""
    return (
        entries.filter(_is_valid_term())
        .select("lexicon", _normalize_term().alias("token"))
        .distinct()
    )


def get_ignored_terms(entries: DataFrame) -> DataFrame:
    """Return the distinct entries that can never match a token, each with a ``reason``."""
    reason = (
        when(col("term").isNull(), "missing")
        .when(_normalize_term() == "", "blank")
        .when(_normalize_term().rlike(text.NON_LETTER_PATTERN), "not_letters")
        .otherwise("phrase")
    )
    return (
        entries.filter(~_is_valid_term())
        .select("lexicon", "term", reason.alias("reason"))
        .distinct()
    )


def report_ignored_terms(entries: DataFrame, max_examples: int = 20) -> None:
    """Write invalid entries to Parquet for lexicon maintainers and log a sample as warnings."""
    ignored = get_ignored_terms(entries)
    examples = ignored.orderBy("lexicon", "term").take(max_examples)
    if examples:
        path = scratch_path(entries.sparkSession, "ignored-terms")
        ignored.write.parquet(path)
        log.warning("all ignored lexicon entries are listed in %s", path)
    for entry in examples:
        log.warning(
            "lexicon %r: ignoring %r (%s)", entry.lexicon, entry.term, entry.reason
        )


def label_with_terms(
    tokenized: DataFrame,
    terms: DataFrame,
    id_col: str = "record_id",
    max_inline: int = MAX_INLINE_TERMS,
) -> DataFrame:
    """Set ``label`` using the keywords in the ``token`` column of ``terms``.

    Up to ``max_inline`` terms are inlined to avoid a shuffle; longer lists use a join.
    """
    inline_terms = [row.token for row in terms.select("token").take(max_inline + 1)]
    if len(inline_terms) <= max_inline:
        return tokenized.withColumn("label", keyword_label("tokens", inline_terms))
    toxic_labels = (
        tokenized.select(id_col, explode(array_distinct("tokens")).alias("token"))
        .join(terms, "token", "semi")
        .select(id_col, lit(1.0).alias("label"))
        .distinct()
    )
    return (
        tokenized.drop("label")
        .join(toxic_labels, id_col, "left")
        .fillna(0.0, ["label"])
    )


def compare_lexicons(
    labelled: DataFrame, entries: DataFrame, id_col: str = "record_id"
) -> DataFrame:
    """Count the records each lexicon flags, and those gained and lost relative to ``label``.

    All lexicons are matched in one pass over the corpus. A baseline lexicon with a null name
    matches exactly the toxic records, so the same pass counts them. Spark broadcasts the terms
    if they are under its broadcast threshold, and otherwise splits the skewed partitions of the
    shuffle join.
    """
    is_toxic = col("label") == 1
    lexicon = col("lexicon")
    distinct_tokens = array_distinct("tokens")
    tokens = labelled.select(id_col, "label", distinct_tokens.alias("held")).select(
        id_col,
        "label",
        explode(
            when(is_toxic, array_append("held", _ALL_RECORDS_TOKEN)).otherwise(
                col("held")
            )
        ).alias("token"),
    )
    baseline = labelled.sparkSession.range(1, numPartitions=1).select(
        lit(None).cast("string").alias("lexicon"),
        lit(_ALL_RECORDS_TOKEN).alias("token"),
    )
    match_counts = materialize(
        tokens.join(get_valid_terms(entries).union(baseline), "token")
        .select(lexicon, id_col, "label")
        .distinct()
        .groupBy(lexicon)
        .agg(count("*").alias("n_flagged"), count_if(is_toxic).alias("n_kept"))
    )
    n_toxic = coalesce(
        match_counts.filter(lexicon.isNull()).select("n_flagged").scalar(), lit(0)
    )
    lexicon_sizes = entries.groupBy(lexicon).agg(
        count_distinct(when(_is_valid_term(), _normalize_term())).alias("n_terms")
    )
    return (
        lexicon_sizes.join(match_counts, "lexicon", "left")
        .fillna(0)
        .select(
            lexicon,
            "n_terms",
            "n_flagged",
            (col("n_flagged") - col("n_kept")).alias("n_gained"),
            (n_toxic - col("n_kept")).alias("n_lost"),
        )
    )


def expand_lexicon(
    tokenized: DataFrame,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    steps: int = 5,
    per_step: int = 10,
    smoothing: int = 20,
) -> DataFrame:
    """Iteratively expand a keyword list with the words that co-occur most strongly with it.

    A word's ``strength`` is ``n_flagged / (n_records + smoothing)``, so a word seen once with an
    insult doesn't outrank real slang. Text cleaning and document frequencies are computed once;
    each step then recounts only the flagged records.
    """
    token_sets = stash(tokenized.select(array_distinct("tokens").alias("tokens")))

    def count_by_token(records: DataFrame, count_col: str) -> DataFrame:
        tokens = records.select(text.explode_tokens("tokens"))
        return tokens.groupBy("token").agg(count("*").alias(count_col))

    doc_freqs = materialize(count_by_token(token_sets, "n_records")).filter(
        col("token").rlike(_SINGLE_WORD_PATTERN)
    )
    current_keywords, added_rows = list(keywords), []
    for step in range(1, steps + 1):
        top_candidates = (
            count_by_token(
                token_sets.filter(has_keyword("tokens", current_keywords)), "n_flagged"
            )
            .filter(~col("token").isin(*current_keywords))
            .join(doc_freqs, "token")
            .withColumn("strength", col("n_flagged") / (col("n_records") + smoothing))
            .orderBy(desc("strength"), "token")
            .take(per_step)
        )
        if not top_candidates:
            break
        current_keywords += [row.token for row in top_candidates]
        added_rows += [{**row.asDict(), "round_no": step} for row in top_candidates]
    return tokenized.sparkSession.createDataFrame(
        pa.Table.from_pylist(added_rows, _EXPANSION_SCHEMA)
    )
