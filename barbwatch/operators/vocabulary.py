"""Word and token statistics for a labelled corpus.

Counts are partially aggregated before the shuffle, so a word that appears in every comment
costs one row per task. Each record's words are deduplicated within the row, without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    call_function,
    col,
    concat,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode,
    size,
    stack,
    struct,
    when,
    xxhash64,
)

from barbwatch.functions import text
from barbwatch.functions.keywords import DEFAULT_KEYWORDS
from barbwatch.functions.numeric import (
    round_for_ranking,
    inverse_document_frequency,
    total,
)
from barbwatch.operators.cleaning import stop_words, with_content_words
from barbwatch.operators.layout import merge_bucket
from barbwatch.operators.ranking import top_per_group
from barbwatch.operators.tfidf import with_bucket
from barbwatch.scratch import materialize

# Sentinel for counting records alongside words. Real words are never empty, so it cannot collide.
_ALL_RECORDS_GROUP = ""


def word_counts(labelled: DataFrame) -> DataFrame:
    """Count occurrences, records and toxic records per word, and flag stop words."""
    words = labelled.select("label", text.extract_words("clean_text").alias("words"))
    # Emit each record's words (for occurrence counts), then its distinct words (for record counts).
    word_positions = posexplode(concat("words", array_distinct("words"))).alias(
        "position", "word"
    )
    exploded = words.withColumn("n_words", size("words")).select(
        "label", "n_words", word_positions
    )
    is_distinct_entry = col("position") >= col("n_words")
    counts = exploded.groupBy("word").agg(
        count_if(~is_distinct_entry).alias("n_occurrences"),
        count_if(is_distinct_entry).alias("n_records"),
        count_if(is_distinct_entry & (col("label") == 1)).alias("n_toxic_records"),
    )
    return counts.withColumn("is_stop_word", col("word").isin(stop_words()))


def summarize_buckets(
    tokenized: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Return token counts, the most frequent token and keyword occurrences per hash bucket.

    Tokens are counted first, so each distinct token is hashed only once.
    """
    tokens = tokenized.select(text.explode_tokens("tokens"))
    counts = tokens.groupBy("token").agg(count("*").alias("n"))
    most_frequent = F.min(struct((-col("n")).alias("negated"), "token"))
    return (
        with_bucket(counts)
        .groupBy("bucket")
        .agg(
            count("*").alias("n_distinct_tokens"),
            F.sum("n").alias("n_occurrences"),
            most_frequent["token"].alias("top_token"),
            (-most_frequent["negated"]).alias("top_occurrences"),
            total(when(col("token").isin(*keywords), col("n"))).alias(
                "keyword_occurrences"
            ),
        )
    )


def top_toxic_words(labelled: DataFrame, group_col: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` words by TF-IDF weight in each non-null group's toxic records.

    A single pass computes both the term frequencies, under each toxic record's group, and the
    document frequencies for the IDF, under the null group.
    """
    group, word = col(group_col), col("word")
    doc_freq_words = array_append(array_distinct("content_words"), _ALL_RECORDS_GROUP)
    toxic_words = when((col("label") == 1) & group.isNotNull(), col("content_words"))
    counts = materialize(
        with_content_words(labelled)
        .select(
            stack(lit(2), group, toxic_words, lit(None), doc_freq_words).alias(
                group_col, "words"
            )
        )
        .select(group, explode("words").alias("word"))
        .groupBy(group, word)
        .agg(count("*").alias("n_occurrences"))
    )
    frequencies = counts.filter(group.isNull()).drop(group_col).toDF("word", "doc_freq")
    n_records = (
        frequencies.filter(word == _ALL_RECORDS_GROUP).select("doc_freq").scalar()
    )
    idf = inverse_document_frequency(n_records, col("doc_freq"))
    weighted = (
        counts.filter(group.isNotNull())
        .join(frequencies, "word")
        .withColumn("weight", col("n_occurrences") * idf)
    )
    ranked = top_per_group(
        weighted, [group_col], [round_for_ranking("weight").desc(), word], k
    )
    return ranked.select(group, "rank", word, "n_occurrences", "weight")


def estimate_vocabulary_growth(
    tokenized: DataFrame, period_col: str, precision: int = 14
) -> DataFrame:
    """Estimate per-period and cumulative distinct token counts.

    HyperLogLog sketches of ``2 ** precision`` registers are shuffled instead of the vocabulary.
    The default has a standard error of 0.8%.
    """
    # Hash each token first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("token"), precision)
    period_sketches = (
        tokenized.select(period_col, merge_bucket(), "tokens")
        .select(period_col, "lane", text.explode_tokens("tokens"))
        .groupBy(period_col, "lane")
        .agg(count("*").alias("n_tokens"), sketch.alias("sketch"))
        .groupBy(period_col)
        .agg(
            F.sum("n_tokens").alias("n_tokens"), hll_union_agg("sketch").alias("sketch")
        )
    )
    # The unpartitioned window sorts only one sketch per period.
    cumulative_window = Window.orderBy(period_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return period_sketches.select(
        period_col,
        "n_tokens",
        hll_sketch_estimate("sketch").alias("distinct_tokens"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "distinct_so_far"
        ),
    )


def estimate_frequent_words(labelled: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find every content word that makes up at least ``min_share`` of a label's occurrences.

    Uses a frequent-items sketch instead of exact counts. The sketch is sized to keep the error
    below a quarter of ``min_share``, so no word below half of ``min_share`` is reported.
    """
    # A sketch that tracks m items has an error of at most 3.5 / m of all occurrences.
    max_tracked = lit(round(20 / min_share))
    n_candidates = lit(round(2 / min_share))
    sketch = call_function("approx_top_k_accumulate", col("word"), max_tracked)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    estimates = call_function("approx_top_k_estimate", col("sketch"), n_candidates)
    class_label = col("label").cast("int").alias("class_label")
    return (
        with_content_words(labelled)
        .select(class_label, merge_bucket(), "content_words")
        .withColumn("word", explode("content_words"))
        .groupBy("class_label", "lane")
        .agg(count("*").alias("total_words"), sketch.alias("sketch"))
        .groupBy("class_label")
        .agg(F.sum("total_words").alias("total_words"), merged_sketch.alias("sketch"))
        .select(
            "class_label",
            inline(estimates).alias("word", "estimated_count"),
            "total_words",
        )
        .filter(col("estimated_count") >= 0.75 * min_share * col("total_words"))
    )
