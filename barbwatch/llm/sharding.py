"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A key's shard depends only on the key and the shard count, with no hash ring or lookup table. When
shards are added, keys move only to the new shards, and only enough move to rebalance the load.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from barbwatch.operators.layout import broadcast_if_small
from barbwatch.sources import filesystem
from barbwatch.sources.tables import SMALL_ROW_GROUPS

# The multiplier of the algorithm's linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)

# ``monotonically_increasing_id`` stores the partition id above this many bits of row number.
_ROW_BITS = 33
_MAX_BROADCAST_RUNS = 2_000_000


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Compute the shard of each unsigned 64-bit key in about ``ln(n_shards)`` jumps."""
    shards = np.zeros(len(keys), np.int32)
    active, state = np.arange(len(keys)), keys
    while len(active):
        state = state * _MULTIPLIER + np.uint64(1)
        target = (shards[active] + 1.0) * (2.0**31 / ((state >> np.uint64(33)) + 1.0))
        in_range = target < n_shards
        active, state = active[in_range], state[in_range]
        shards[active] = target[in_range]
    return shards


def assign_shard(key: Column, n_shards: int) -> Column:
    """Return a key's 0-based shard. Keys hash as strings, so 7 and "7" match; null is valid too."""
    if not 1 <= n_shards < 2**31:
        raise ValueError(f"cannot make {n_shards} shards")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), n_shards))

    return jump_hash_udf(xxhash64(key.cast("string")))


def rows_to_move(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that are reassigned when shards are added, with their new ``shard``."""
    if new_n_shards < n_shards:
        raise ValueError("shards can only be appended")
    resharded = df.withColumn("shard", assign_shard(col(key), new_n_shards))
    return resharded.filter(col("shard") >= n_shards)


def write_shards(
    df: DataFrame,
    path: str,
    n_shards: int,
    key: str = "doc_id",
    then_by: Sequence[str] = (),
) -> None:
    """Write all rows to ``data/shard=N`` in a new directory, sorting each shard by ``key``.

    A shard, or even a single hot key, can be written by multiple tasks. Null keys sort first. Rows
    with the same key, including duplicates, go to one shard, ordered by a hash of the ``then_by``
    columns. Existing ``shard`` and ``slot`` columns are replaced; all other values are stored
    unchanged, including empty and very long ones. Empty input produces a readable, empty dataset.
    """
    spark = df.sparkSession
    df = df.drop("shard", "slot")
    sort_columns = ["shard", "key", "tie", "origin"]
    sorted_df = (
        df.select(
            assign_shard(col(key), n_shards).alias("shard"),
            col(key).alias("key"),
            xxhash64(key, *then_by).alias("tie"),
            spark_partition_id().alias("origin"),
            struct("*").alias("row"),
        )
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select("row.*", monotonically_increasing_id().alias("slot"), "shard")
    )
    sorted_df.write.options(**SMALL_ROW_GROUPS).parquet(
        f"{path}/data", partitionBy="shard", compression="zstd"
    )

    # A run is one task's output for one shard. Adding a per-run offset gives its final slots.
    written_df = spark.read.schema(sorted_df.schema).parquet(f"{path}/data")
    runs = written_df.select("shard", "slot").groupBy(
        "shard", shiftright("slot", _ROW_BITS).alias("task")
    )
    runs = runs.agg(F.min("slot").alias("first"), count("*").alias("n_rows"))
    run_start = F.sum("n_rows").over(Window.partitionBy("shard").orderBy("task")) - col(
        "n_rows"
    )
    offsets = runs.select(
        "shard", "task", "n_rows", (run_start - col("first")).alias("shift")
    )
    offsets.write.parquet(f"{path}/runs")
    layout = {"n_shards": n_shards, "key": key, "schema": written_df.schema.jsonValue()}
    filesystem.create_json(spark, f"{path}/layout.json", layout)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read `write_shards` output, with each row's ``shard`` and contiguous 0-based ``slot`` in it."""
    schema = StructType.fromJson(
        filesystem.read_json(spark, f"{path}/layout.json")["schema"]
    )
    df = spark.read.schema(schema).parquet(f"{path}/data")
    runs = broadcast_if_small(spark.read.parquet(f"{path}/runs"), _MAX_BROADCAST_RUNS)
    join_condition = (df["shard"] == runs["shard"]) & (
        shiftright(df["slot"], _ROW_BITS) == runs["task"]
    )
    columns = [df[i] for i, name in enumerate(df.columns) if name != "slot"]
    return df.join(runs, join_condition).select(
        *columns, (df["slot"] + runs["shift"]).alias("slot")
    )
