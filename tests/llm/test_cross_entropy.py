import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, lit

from barbwatch.llm import cross_entropy, word_ids
from barbwatch.llm.cross_entropy import cross_entropy_difference
from barbwatch.llm.queries import read_documents
from barbwatch.scratch import stash
from tests.comparison import pairwise_auc
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_words,
    split_on_whitespace,
)


def reference_cross_entropy(rows, is_target, prior):
    texts = [
        (doc_id, split_on_whitespace((text or "").lower())) for doc_id, text in rows
    ]
    word_counts = Counter(
        word for doc_id, words in texts if is_target(doc_id) for word in words
    )
    vocabulary = {word for word, count in word_counts.items() if count >= 2}

    def extract_bigrams(words):
        tokens = [
            " edge",
            *(word if word in vocabulary else " other" for word in words),
            " edge",
        ]
        return list(zip(tokens, tokens[1:])) if words else []

    def compute_losses(is_train):
        pairs = [
            pair
            for doc_id, words in texts
            if is_train(doc_id)
            for pair in extract_bigrams(words)
        ]
        bigram_counts = Counter(pairs)
        context_counts = Counter(prev for prev, _ in pairs)
        unigram_counts = Counter(word for _, word in pairs)
        losses = {doc_id: [] for doc_id, _ in texts}
        for doc_id, words in texts:
            self_count = int(is_train(doc_id))
            for prev, word in extract_bigrams(words):
                p_unigram = (unigram_counts[word] - self_count + 1) / (
                    len(pairs) - self_count + len(vocabulary) + 2
                )
                p_bigram = (
                    bigram_counts[prev, word] - self_count + prior * p_unigram
                ) / (context_counts[prev] - self_count + prior)
                losses[doc_id].append(-math.log2(p_bigram))
        return losses

    target_losses = compute_losses(is_target)
    background_losses = compute_losses(lambda _: True)
    scores = {}
    for doc_id, losses in target_losses.items():
        n = len(losses)
        target_sum = sum(losses)
        background_sum = sum(background_losses[doc_id])
        scores[doc_id] = (
            (n, target_sum / n, background_sum / n, (target_sum - background_sum) / n)
            if n
            else (0, *[None] * 3)
        )
    return scores


@pytest.mark.parametrize(
    "n_words, n_bigrams, below", [(700, 20, 30), (1, 20, 3_000), (1 << 22, 1 << 18, 0)]
)
def test_scores_match_brute_force_on_all_code_paths(
    spark, monkeypatch, n_words, n_bigrams, below
):
    monkeypatch.setattr(word_ids, "_COMMON_WORDS", n_words)
    monkeypatch.setattr(cross_entropy, "_COMMON_BIGRAMS", n_bigrams)
    rows = [
        *make_edge_case_rows(),
        *((i, " ".join(make_random_words(i, 60, 20 + i))) for i in range(80)),
    ]
    in_target = col("doc_id").between(0, below - 1)
    actual = cross_entropy_difference(
        documents(spark, rows), in_target, prior=5.0
    ).collect()
    expected = reference_cross_entropy(rows, lambda doc_id: doc_id in range(below), 5.0)
    assert len(actual) == len(expected)
    for doc_id, *metrics in actual:
        assert metrics == pytest.approx(expected[doc_id], abs=1e-5)


def test_vocabulary_can_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(word_ids, "_COMMON_WORDS", 100)
    rows = [
        (i, " ".join(f"hot w{i // 2}x{n}" for n in range(1_000))) for i in range(140)
    ]
    docs = documents(spark, rows).select("doc_id", "text", lit(1).alias("in_target"))
    corpus = word_ids.encode_corpus(docs, 2, stash)
    assert corpus.n_ids == 70_000 + len(["hot", "end of text", "unknown"])
    assert corpus.common_words.select("background").collect() == [(140_000,)]
    used_ids = corpus.texts.select(explode("ids").alias("id")).distinct()
    assert used_ids.where(col("id") != word_ids.UNKNOWN).count() == corpus.n_ids - 1


def test_held_out_high_quality_documents_score_lower_than_low_quality(spark, large_dir):
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    docs = read_documents(spark, large_dir).join(labels, "doc_id")
    is_even = col("doc_id") % 2 == 0
    scores = cross_entropy_difference(docs, is_even & (col("quality") == 1))
    held_out = scores.where(~is_even).join(labels, "doc_id").toPandas()
    assert pairwise_auc(held_out.quality == 0, held_out.difference) > 0.9


def test_empty_table(spark):
    assert cross_entropy_difference(documents(spark, []), lit(True)).collect() == []
