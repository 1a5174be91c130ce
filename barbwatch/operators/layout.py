"""Helpers for tuning partitioning, query plans and job concurrency without changing results."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)

MERGE_LANES = 256

# Bitmap size in 64-bit words. Ten million keys set 7% of the bits.
_BITMAP_WORDS = 1 << 21

Item = TypeVar("Item")
Result = TypeVar("Result")


def repartition_small_scan(
    frame: DataFrame, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan that would use at most half of the cores. Larger scans are unchanged.

    A stream's partitions cannot be counted, so streaming input needs a batch ``scan`` of its files.
    """
    scan = frame if scan is None else scan
    cores = frame.sparkSession.sparkContext.defaultParallelism
    parallelism = scan.rdd.getNumPartitions()
    if cores / 2 < parallelism <= 2 * cores and any(
        f.endswith(".parquet") for f in scan.inputFiles()
    ):
        # Only splits that contain a row group yield rows. Counting reads just the Parquet footers.
        row_counts = [
            count for _, count in scan.groupBy(spark_partition_id()).count().collect()
        ]
        parallelism = sum(row_counts) / max(row_counts, default=1)
    return frame.repartition(cores) if parallelism <= cores / 2 else frame


def with_computed(frame: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, regardless of downstream filters.

    Predicate pushdown inlines a projected expression into the filter, so filtering on cleaned
    text would clean every comment twice. Spark never pushes down a filter on a generator's
    output, and exploding a one-element array yields exactly one row.
    """
    return frame.withColumn(name, explode(array(value)))


def merge_bucket() -> Column:
    """Bucket the partition id as ``lane``, so large partial aggregates are merged in parallel."""
    return pmod(spark_partition_id(), lit(MERGE_LANES)).alias("lane")


def broadcast_if_small(frame: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a materialized DataFrame of at most ``max_rows`` rows to avoid a shuffle join."""
    return broadcast(frame) if frame.count() <= max_rows else frame


def prefilter_for_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Drop ``left`` rows whose join key is definitely not in ``right``, without shuffling them.

    The keys of ``right`` are hashed into a fixed-size bitmap (a single-hash Bloom filter), which
    is broadcast. Matching rows are always kept, but false positives increase as the bitmap fills,
    so the actual join is still required.
    """
    key_hash = xxhash64(col(key).cast("string"))
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = right.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    is_set = (word_index == bitmap["_word"]) & (bitmap["_bits"].bitwiseAND(mask) != 0)
    return left.join(broadcast(bitmap), is_set, "left_semi")


def run_concurrently(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 4,
) -> list[Result]:
    """Run independent Spark jobs concurrently, as iterative fits leave cores idle between steps."""
    with ThreadPoolExecutor(at_once) as pool:
        # Each job is wrapped separately so that it gets its own copy of the caller's job group.
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]
