from collections import Counter

import numpy as np
from pyspark.sql.functions import col, lit

from barbwatch.llm.sharding import (
    jump_hash,
    read_shards,
    rows_to_move,
    assign_shard,
    write_shards,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows

KEYS = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)


def reference_jump_hash(key: int, n_shards: int) -> int:
    shard = target = 0
    while target < n_shards:
        shard = target
        key = (key * 2862933555777941757 + 1) % 2**64
        target = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(sharded_df):
    slots_by_shard = {}
    for shard, slot in collect_sorted_rows(sharded_df, "shard", "slot"):
        slots_by_shard.setdefault(shard, []).append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_jump_hash_matches_reference_implementation():
    keys = np.append(KEYS[:500], np.array([0, 2**64 - 1], np.uint64))
    for n_shards in (1, 2, 16, 1_000, 2**31 - 1):
        assert jump_hash(keys, n_shards).tolist() == [
            reference_jump_hash(int(key), n_shards) for key in keys
        ]


def test_shards_are_balanced_and_adding_a_shard_moves_minimal_keys():
    before = jump_hash(KEYS, 16)
    after = jump_hash(KEYS, 17)
    assert np.ptp(np.bincount(before)) < 200
    assert set(after[before != after]) == {16}
    assert abs((before != after).mean() - 1 / 17) < 0.01


def test_rows_to_move_returns_reassigned_rows(spark):
    df = spark.range(2_000).toDF("doc_id")
    old_shard = assign_shard(col("doc_id"), 4)
    new_shard = assign_shard(col("doc_id").cast("string"), 6)
    reassigned_df = df.filter(old_shard != new_shard).select("doc_id", new_shard)
    assert collect_sorted_rows(rows_to_move(df, 4, 6)) == collect_sorted_rows(
        reassigned_df
    )


def test_edge_case_rows_round_trip_in_key_order(spark, tmp_path):
    docs = documents(
        spark, [*make_edge_case_rows(), *((i, str(i)) for i in range(100))]
    )
    write_shards(
        docs.withColumns({"shard": lit("x"), "slot": lit("y")}), str(tmp_path), 4
    )
    sharded_df = read_shards(spark, str(tmp_path))
    assert collect_sorted_rows(sharded_df, *docs.columns) == collect_sorted_rows(docs)
    assert sharded_df.filter(col("shard") != assign_shard(col("doc_id"), 4)).isEmpty()
    assert_contiguous_slots(sharded_df)
    ids_in_slot_order = sharded_df.orderBy("shard", "slot").select("doc_id").collect()
    assert (
        ids_in_slot_order
        == sharded_df.orderBy("shard", "doc_id").select("doc_id").collect()
    )


def test_skewed_key_is_split_across_write_tasks(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(0, 6_000, 1, 24).selectExpr(
        "if(id % 2 = 0, 7, id) AS doc_id"
    )
    write_shards(skewed_df, str(tmp_path), 2)
    assert_contiguous_slots(read_shards(spark, str(tmp_path)))
    rows_per_task = Counter()
    for run in spark.read.parquet(str(tmp_path / "runs")).collect():
        rows_per_task[run.task] += run.n_rows
    assert rows_per_task.total() == 6_000 and max(rows_per_task.values()) < 1_500


def test_empty_table(spark, tmp_path):
    write_shards(documents(spark, []), str(tmp_path), 4)
    assert read_shards(spark, str(tmp_path)).collect() == []
