"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two bigram models are estimated, one on the target documents and one on all documents. They share
the same vocabulary and smoothing, so their losses differ only because of their training data. Each
interpolates the bigram estimate with an add-one unigram, weighted by ``prior`` pseudo-counts:

    p(word | prev) = (count(prev, word) + prior * p(word)) / (count(prev) + prior)

Each token is scored with leave-one-out counts, so neither model benefits from having seen it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    element_at,
    get,
    lit,
    log2,
    make_valid_utf8,
    posexplode,
    rint,
    shiftleft,
    size,
    try_divide,
)

from barbwatch.llm.word_ids import CORPORA, EncodedCorpus, is_rare, encode_corpus
from barbwatch.scratch import Store, stash, workspace

# A packed bigram uses this many low bits for its second token id and the high bits for its first.
_ID_BITS = 32

# The most frequent bigrams in a sample of _ROUTING_TOKENS tokens use a broadcast join, so the rest
# can be shuffled without hot keys. The sample only selects the strategy and never affects counts.
_COMMON_BIGRAMS = 1 << 18
_ROUTING_TOKENS = 1 << 23

# Losses are summed as fixed-point integers so that the totals do not depend on row order.
_UNITS_PER_BIT = 1 << 20


def _explode_bigrams(texts: DataFrame) -> DataFrame:
    """Return one row per token, with the previous and current token ids packed into a long.

    The end-of-text token also serves as the context for the first word.
    """
    tokens = texts.select("*", posexplode("ids"))
    prev_id = coalesce(get("ids", col("pos") - 1), element_at("ids", -1))
    bigram = shiftleft(prev_id.cast("long"), _ID_BITS) + col("col")
    return tokens.select("doc_id", "in_target", bigram.alias("bigram"))


def _word() -> Column:
    return col("bigram").bitwiseAND((1 << _ID_BITS) - 1)


def _with_counts_by_key(tokens: DataFrame, *key: str) -> DataFrame:
    window = Window.partitionBy(*key)
    counts = {
        "target": F.sum("in_target").over(window),
        "background": count("*").over(window),
    }
    return tokens.withColumns(counts)


def _as_word_counts(words: DataFrame) -> DataFrame:
    counts = (col(name).alias(f"word_{name}") for name in CORPORA)
    return words.select(col("id").cast("long"), *counts)


def _find_frequent_bigrams(corpus: EncodedCorpus) -> DataFrame:
    fraction = min(1.0, _ROUTING_TOKENS / max(corpus.n_tokens["background"], 1))
    sample = _explode_bigrams(corpus.texts.sample(fraction, seed=0)).filter(
        ~is_rare(_word())
    )
    repeated = sample.groupBy("bigram").count().filter(col("count") > 1)
    return (
        repeated.orderBy(desc("count"), "bigram")
        .limit(_COMMON_BIGRAMS)
        .select("bigram")
    )


def _count_ngrams(corpus: EncodedCorpus, store: Store) -> DataFrame:
    """Return `_explode_bigrams` rows with exact bigram and second-word counts for both corpora.

    Each token is shuffled at most once: by word for rare words, otherwise by bigram for
    infrequent bigrams.
    """
    tokens = _explode_bigrams(corpus.texts)
    frequent_bigrams = broadcast(store(_find_frequent_bigrams(corpus)))
    frequent_counts = store(
        tokens.join(frequent_bigrams, "bigram")
        .groupBy("bigram")
        .agg(F.sum("in_target").alias("target"), count("*").alias("background"))
    )
    infrequent_rows = tokens.filter(~is_rare(_word())).join(
        frequent_bigrams, "bigram", "left_anti"
    )
    common_word_rows = (
        tokens.join(broadcast(frequent_counts), "bigram")
        .unionByName(_with_counts_by_key(infrequent_rows, "bigram"))
        .withColumn("id", _word())
        .join(broadcast(_as_word_counts(corpus.common_words)), "id")
    )
    rare_word_rows = (
        tokens.filter(is_rare(_word()))
        .withColumn("id", _word())
        .join(_as_word_counts(corpus.rare_words), "id")
    )
    return common_word_rows.unionByName(
        _with_counts_by_key(rare_word_rows, "id", "bigram")
    )


def cross_entropy_difference(
    docs: DataFrame, in_target: Column, *, min_count: int = 2, prior: float = 500.0
) -> DataFrame:
    """Return ``n_tokens``, ``target_bits``, ``background_bits`` and ``difference`` per ``doc_id``.

    Scores are mean losses per token. A lower difference means the document is more similar to the
    rows where ``in_target`` is true. To use an external target corpus, union it into ``docs``.
    Tokens are lowercased words split on ASCII whitespace, plus an end-of-text token. The vocabulary
    has no size limit and contains every word that occurs at least ``min_count`` times in the
    target. Out-of-vocabulary words are counted and scored as the unknown token.

    All tokens in all texts are counted. Null or blank text has no tokens and null scores. Rows with
    duplicate or null ids are counted individually and scored as a group. A null ``in_target`` is
    treated as false, and with an empty target the scores depend only on text length. Empty input
    returns an empty DataFrame.
    """
    flag = coalesce(in_target, lit(False)).cast("int").alias("in_target")
    docs = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text"), flag
    )
    with workspace(docs.sparkSession) as store:
        corpus = encode_corpus(docs, min_count, store)

        def token_loss(model: str, held_out: Column) -> Column:
            word_count = col(f"word_{model}") - held_out
            p_unigram = (word_count + 1) / (
                lit(corpus.n_tokens[model] + corpus.n_ids) - held_out
            )
            # Each token is the context for exactly one token, so dividing by its own count instead
            # of the previous token's gives the same total loss per text and avoids a lookup.
            factor = (col(model) - held_out + prior * p_unigram) / (word_count + prior)
            return rint(-log2(factor) * _UNITS_PER_BIT).cast("long").alias(model)

        losses = _count_ngrams(corpus, store).select(
            "doc_id",
            token_loss("target", col("in_target")),
            token_loss("background", lit(1)),
        )
        empty_docs = corpus.texts.filter(size("ids") == 0).select("doc_id")
        n_tokens = count("target")
        mean_losses = [
            try_divide(F.sum(model) / _UNITS_PER_BIT, n_tokens).alias(f"{model}_bits")
            for model in CORPORA
        ]
        scores = (
            losses.unionByName(empty_docs, allowMissingColumns=True)
            .groupBy("doc_id")
            .agg(n_tokens.alias("n_tokens"), *mean_losses)
            .withColumn("difference", col("target_bits") - col("background_bits"))
        )
        return stash(scores)
