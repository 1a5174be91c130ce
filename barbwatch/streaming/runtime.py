"""Shared streaming utilities: query startup, deduplication and idempotent sinks."""

import threading
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barbwatch.scratch import cached

# State is unbounded, so keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query checkpointed in ``folder``. The caller's state store settings take priority."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _QUERY_START_LOCK:
        # A query copies the session config on startup, so the config can be restored right away.
        unset_keys = [
            key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_STORE_SETTINGS[key])
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{folder}/_checkpoint"
            )
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` on each cached batch of a stateless stream."""

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.foreachBatch(process_cached_batch)
    return start(stream.sparkSession, writer, folder, interval)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one ``batch`` partition of a Parquet table, overwriting it on replay."""
    df.write.parquet(f"{path}/batch={batch_id}", mode="overwrite")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, however far apart its duplicates arrive.

    Spark shuffles all duplicates of a row to the task that holds its state, with no map-side
    combine. Each Arrow batch is therefore deduplicated before that shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            distinct = table.group_by(table.column_names, use_threads=False).aggregate(
                []
            )
            yield from distinct.cast(table.schema).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()
