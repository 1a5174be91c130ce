"""Tests for sketch accuracy against exact counts and for lexicons, using synthetic comments."""

import random
from collections import Counter

import pytest

from barbwatch.operators import lexicons
from barbwatch.operators.cleaning import stop_words, tokenize
from barbwatch.queries import inputs, words
from tests.comparison import collect_sorted_rows
from tests.made_up import make_dataframe, make_sentence

DATA_DIR_FIXTURES = ["medium_dir", "awkward_dir", "empty_dir"]


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_approx_vocabulary_growth_is_within_three_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    records = (
        inputs.read_tokenized_comments(spark, data_dir)
        .select("dump_file", "tokens")
        .collect()
    )
    seen, expected = set(), []
    for dump in sorted({record.dump_file for record in records}):
        tokens = [token for r in records if r.dump_file == dump for token in r.tokens]
        seen.update(tokens)
        vocab_sizes = (
            pytest.approx(len(vocab), rel=0.03) for vocab in (set(tokens), seen)
        )
        expected.append((dump, len(tokens), *vocab_sizes))
    assert (
        collect_sorted_rows(words.approx_vocabulary_growth(spark, data_dir)) == expected
    )


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_approx_frequent_words_includes_all_frequent_and_excludes_rare(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    stop_word_set = set(stop_words())
    counts = [Counter(), Counter()]
    for label, text in (
        inputs.labelled(spark, data_dir).select("label", "clean_text").collect()
    ):
        counts[int(label)].update(
            word for word in text.split() if word not in stop_word_set
        )
    actual = collect_sorted_rows(words.approx_frequent_words(spark, data_dir))
    for label, word, estimate, total in actual:
        assert total == counts[label].total()
        assert counts[label][word] >= 0.001 * total
        assert estimate == pytest.approx(counts[label][word], abs=0.0005 * total)
    for label, counter in enumerate(counts):
        min_count = 0.002 * counter.total()
        frequent_words = {word for word, count in counter.items() if count >= min_count}
        assert frequent_words <= {row[1] for row in actual if row[0] == label}


def test_large_lexicon_join_matches_inline_labels(spark, awkward_dir):
    records = inputs.labelled(spark, awkward_dir)
    terms = make_dataframe(
        spark, zip(["zorp", "kill", "zorp", "unheard"]), "token string"
    )
    inline_labels = collect_sorted_rows(
        lexicons.label_with_terms(records, terms), "record_id", "label"
    )
    joined_df = lexicons.label_with_terms(records, terms, max_inline=2)
    assert collect_sorted_rows(joined_df, "record_id", "label") == inline_labels
    assert {label for _, label in inline_labels} == {0.0, 1.0}


def test_expansion_finds_slang_first_and_stops_without_candidates(spark):
    rng = random.Random(2)
    texts = [make_sentence(rng, rude=n % 4 == 0) for n in range(2_000)] + ["hermit"]
    corpus = tokenize(make_dataframe(spark, zip(texts), "body string"))
    top_terms = collect_sorted_rows(
        lexicons.expand_lexicon(corpus, steps=1, per_step=2), "token"
    )
    assert top_terms == [("blargh",), ("zorp",)]
    all_terms = collect_sorted_rows(
        lexicons.expand_lexicon(corpus, per_step=100), "token", "round_no"
    )
    assert {step for _, step in all_terms} == {1} and ("hermit", 1) not in all_terms


def test_ignored_terms_include_reason(spark):
    terms = ["Fine ", None, " ", "two words", "id10t", "id10t", "tür"]
    entries = make_dataframe(
        spark, [("list", term) for term in terms], "lexicon string, term string"
    )
    assert collect_sorted_rows(
        lexicons.get_ignored_terms(entries), "term", "reason"
    ) == [
        (" ", "blank"),
        ("id10t", "not_letters"),
        ("two words", "phrase"),
        ("tür", "not_letters"),
        (None, "missing"),
    ]
