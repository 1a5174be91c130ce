import random

import pytest
from pyspark.sql.functions import col

from barbwatch.llm import decontamination, words
from barbwatch.llm.decontamination import (
    find_benchmark_spans,
    drop_contaminated,
    find_contamination,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    normalized_words,
    documents,
    make_edge_case_rows,
    sort_rows,
    make_random_words,
)


def reference_contamination(rows, items, ngram_size=13):
    ngram_index = {}
    for item_id, text in items:
        tokens = normalized_words(text)
        for start in range(max(len(tokens) - ngram_size + 1, 1) if tokens else 0):
            ngram_index.setdefault(
                tuple(tokens[start : start + ngram_size]), set()
            ).add(item_id)
    for doc_id, text in rows:
        tokens = normalized_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(tokens) - width + 1):
                if item_ids := ngram_index.get(tuple(tokens[start : start + width])):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(tokens), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(tokens)


def benchmark(spark, items):
    return documents(spark, items, "item_id")


@pytest.mark.parametrize("vocabulary, broadcast_limit", [(5_000, 10**6), (2, 0)])
def test_finds_all_shared_ngrams(
    spark, monkeypatch, configure, vocabulary, broadcast_limit
):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_FINGERPRINTS", broadcast_limit)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(0)
    lengths = range(1 if vocabulary > 2 else 9, 30)
    passages = [make_random_words(length, length, vocabulary) for length in lengths]
    items = [
        *enumerate(map(" ".join, passages)),
        (90, None),
        (91, "..."),
        (92, "same " * 20),
    ]
    items += [
        items[-4],
        (None, "the greatest id"),
        (93, " ".join(make_random_words(2_000, 60_000)[-13:])),
    ]
    rows = [
        *make_edge_case_rows(),
        (900, "same " * 12),
        (901, "Same, " * 40),
        (901, "SAME " * 13),
    ]
    for doc_id in range(300):
        tokens = make_random_words(100 + doc_id, rng.randint(0, 40), vocabulary)
        for passage in rng.choices(passages, k=2):
            start = rng.randint(0, len(tokens))
            tokens[start:start] = passage[rng.choice([0, 0, 1, 5]) :][
                : rng.randint(12, 16)
            ]
        rows.append((doc_id, rng.choice([" ", ", ", "\n"]).join(tokens).title()))
    actual = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert collect_sorted_rows(actual) == sort_rows(
        reference_contamination(rows, items)
    )


def test_winnowing_density_is_two_sevenths(spark):
    texts = words.tokenize_and_hash(
        documents(spark, [(1, " ".join(make_random_words(1, 20_000)))]), col("doc_id")
    )
    positions = collect_sorted_rows(
        decontamination.winnow(texts, [13]).dropna(subset="hash"), "place"
    )
    assert (
        len(set(positions)) == len(positions) == pytest.approx(20_000 * 2 / 7, rel=0.05)
    )


def test_finds_spans_and_applies_contamination_threshold(spark):
    item = make_random_words(1, 40)
    texts = [
        make_random_words(2, 247) + item[:13],
        make_random_words(3, 248) + item[:13],
        [*item, "gap", *item[5:25]],
    ]
    docs = documents(
        spark, [*enumerate(map(" ".join, texts)), (0, "clean"), (None, None)] * 2
    )
    items = benchmark(spark, [(7, " ".join(item))])
    expected_spans = [(0, 7, 247, 259), (1, 7, 248, 260), (2, 7, 0, 39), (2, 7, 41, 60)]
    assert collect_sorted_rows(find_benchmark_spans(docs, items)) == expected_spans
    decontaminated = drop_contaminated(docs, items)
    assert decontaminated.columns == docs.columns
    clean_rows = [(0, "clean"), (1, " ".join(texts[1])), (None, None)]
    assert collect_sorted_rows(decontaminated, "doc_id", "text") == sort_rows(
        clean_rows * 2
    )


def test_empty_tables(spark):
    rows, empty_rows = [(1, "two words")], []
    assert (
        find_contamination(
            documents(spark, empty_rows), benchmark(spark, rows)
        ).collect()
        == []
    )
    actual = find_contamination(documents(spark, rows), benchmark(spark, empty_rows))
    assert collect_sorted_rows(actual) == [(1, 2, 0, [], False)]
