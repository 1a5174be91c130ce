"""Tests for row limits, dataset splits and top-k selection."""

import random

import pytest
from pyspark.sql.functions import col, desc, rand, when

from barbwatch.operators import ranking, sampling
from tests.comparison import collect_sorted_rows
from tests.made_up import make_dataframe

_rng = random.Random(1)
ID_SETS = {
    "dense": list(range(-20_000, 20_000)),
    "whole range": [
        -(2**63),
        2**63 - 1,
        *(_rng.getrandbits(63) - 2**62 for _ in range(500)),
    ],
    "clump and outlier": [*range(10**15, 10**15 + 900, 3), 2**63 - 1, -5],
}


@pytest.mark.parametrize("name", ID_SETS)
def test_take_lowest_ids_matches_sort_and_limit(spark, name):
    ids = ID_SETS[name]
    ids_df = make_dataframe(spark, zip(ids), "record_id long").repartition(3)
    for n in (0, 1, len(ids) // 3, len(ids) - 1, len(ids) + 1):
        assert [
            row[0] for row in collect_sorted_rows(sampling.take_lowest_ids(ids_df, n))
        ] == sorted(ids)[:n]


def test_nulls_count_toward_sample_size_but_not_row_cap(spark):
    rows = [(5, "e"), (1, None), (2, ""), (4, "d"), (3, None)]
    comments_df = make_dataframe(spark, rows, "record_id long, body string")
    assert collect_sorted_rows(sampling.head_sample(comments_df, 2)) == [(2, "")]
    assert collect_sorted_rows(sampling.cap_rows(comments_df, 2)) == [(2, ""), (4, "d")]


def test_split_is_complete_near_target_ratio_and_independent_of_partitioning(spark):
    ids_df = spark.range(20_000).toDF("record_id")
    assignments = collect_sorted_rows(sampling.with_split(ids_df))
    assert assignments == collect_sorted_rows(
        sampling.with_split(ids_df.repartition(7).sortWithinPartitions(rand(1)))
    )
    assert {split for _, split in assignments} == {"train", "test"}
    assert sum(split == "test" for _, split in assignments) == pytest.approx(
        4_000, abs=200
    )
    assert assignments != collect_sorted_rows(sampling.with_split(ids_df, seed=7))


def test_fold_sizes_are_balanced(spark):
    fold_counts_df = (
        sampling.with_fold(spark.range(9_000).toDF("record_id"), 3)
        .groupBy("fold")
        .count()
    )
    assert collect_sorted_rows(fold_counts_df) == [
        (fold, pytest.approx(3_000, abs=150)) for fold in range(3)
    ]


@pytest.mark.parametrize("k", [3, 1_200])
def test_top_per_group_is_exact_for_skewed_group(spark, k):
    group_col = when(col("id") > 1, "hot")
    skewed_df = spark.range(20_000).select(group_col.alias("group"), "id")
    top_df = ranking.top_per_group(skewed_df, ["group"], [desc("id")], k)
    hot_key_rows = [("hot", rank, 20_000 - rank) for rank in range(1, k + 1)]
    assert collect_sorted_rows(top_df, "group", "rank", "id") == [
        *hot_key_rows,
        (None, 1, 1),
        (None, 2, 0),
    ]
