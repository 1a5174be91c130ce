import itertools
import random

import pytest

from barbwatch.llm import jaccard
from barbwatch.llm.components import merge_components
from barbwatch.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicate_components,
)
from barbwatch.scratch import workspace
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    lower_ascii,
    make_edge_case_rows,
    sort_rows,
    make_random_words,
    split_on_whitespace,
)


def reference_clusters(rows, config=Similarity()):
    def extract_shingles(text):
        words = split_on_whitespace(lower_ascii(text))
        starts = range(max(len(words) - config.width + 1, 1)) if words else []
        return {tuple(words[start : start + config.width]) for start in starts}

    shingle_sets = [extract_shingles(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= config.percent * (
            len(left) + len(right) - overlap
        ):
            for member in (merged := clusters[i] | clusters[j]):
                clusters[member] = merged
    component_ids = [
        min({rows[i][0] for i in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return sort_rows(
        (row[0], len(shingles), component_id)
        for row, shingles, component_id in zip(rows, shingle_sets, component_ids)
    )


def make_near_duplicate_chains(rng):
    """Generate chains of near duplicates with many pairs just above and below the threshold."""
    for seed in range(25):
        variants = [
            make_random_words(
                seed, rng.randint(5, 150), vocabulary=rng.choice([3, 5_000])
            )
        ]
        for _ in range(10):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 3)):
                start = rng.randrange(len(words) + 1)
                words[start : start + rng.randint(0, 2)] = ["edit"] * rng.randint(0, 2)
            variants.append(words)
        yield from map(" ".join, variants)


def test_components_match_brute_force_on_near_duplicates_and_edge_cases(spark):
    rng = random.Random(1)
    texts = list(make_near_duplicate_chains(rng))
    rng.shuffle(texts)
    words = make_random_words(77, 104)
    long_near_duplicate = " ".join(make_random_words(2_000, 60_000)[:55_000])
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (500, " ".join(words)),
        (501, " ".join(words[:84])),
        (502, " ".join(words[21:])),
        (503, "TWO words"),
        (504, long_near_duplicate),
        (None, "ONE"),
    ]
    actual = collect_sorted_rows(find_near_duplicate_components(documents(spark, rows)))
    assert actual == reference_clusters(rows)
    component_ids = {doc_id: component for doc_id, _, component in actual}
    assert [component_ids[doc_id] for doc_id in (501, 502, 1_004, 2_000)] == [
        500,
        502,
        503,
        504,
    ]


@pytest.mark.parametrize("rule", [Similarity(1, 70, 2), Similarity(2, 45, 4)])
def test_dense_shingle_sets_match_brute_force_with_custom_config(spark, rule):
    vocab_size = 24 // rule.width**2
    rows = [
        (i, " ".join(make_random_words(i, 4 + i % 13, vocab_size))) for i in range(250)
    ]
    expected = reference_clusters(rows, rule)
    assert 20 < len({component for *_, component in expected}) < 245
    assert (
        collect_sorted_rows(
            find_near_duplicate_components(documents(spark, rows), rule)
        )
        == expected
    )


def test_candidate_pairs_scale_linearly_with_duplicates_and_boilerplate(
    spark, monkeypatch
):
    base = make_random_words(1, 150)
    boilerplate = make_random_words(2, 80)
    near_duplicates = [
        [*base[: i % 150], f"edit{i}", *base[i % 150 + 1 :]] for i in range(600)
    ]
    boilerplate_docs = [
        boilerplate + make_random_words(100 + i, 40) for i in range(600)
    ]
    rows = list(
        enumerate(map(" ".join, near_duplicates + [base] * 600 + boilerplate_docs))
    )
    pair_counts = []
    original_verified = jaccard._verified

    def count_and_verify(candidates, *args):
        pair_counts.append(candidates.select("node", "hub_node").distinct().count())
        return original_verified(candidates, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    actual = collect_sorted_rows(
        find_near_duplicate_components(documents(spark, rows)), "doc_id", "component_id"
    )
    assert actual == [(i, 0 if i < 1_200 else i) for i in range(1_800)]
    assert sum(pair_counts) < 10 * len(near_duplicates)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    words = make_random_words(1, 100)
    text = " ".join(words)
    near_duplicate = " ".join(words[:95])
    unrelated = " ".join(make_random_words(2, 50))
    rows = [
        (5, text),
        (3, near_duplicate),
        (3, near_duplicate),
        (None, text),
        (3, unrelated),
    ]
    rows += [(7, None), (8, None), (9, "")]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == sort_rows(
        rows[1:2] + rows[4:]
    )


def test_empty_table(spark):
    assert find_near_duplicate_components(documents(spark, [])).collect() == []


def test_long_shuffled_chain_is_one_component(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (70, 71), (80, 80)], "a long, b long"
    )
    with workspace(spark) as store:
        labels = collect_sorted_rows(merge_components(edges, store))
    assert labels == [(node, 0) for node in range(1, 60)] + [(71, 70)]
