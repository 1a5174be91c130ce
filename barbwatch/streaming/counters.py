"""Streaming counts by event-time hour or day. Each row counts once, even if late or redelivered.

Spark's state store holds the deduplication state and running counts. Each micro-batch emits only
the counts that changed, and these are upserted into a table sorted by date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    unix_date,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from barbwatch.functions.numeric import safe_divide
from barbwatch.functions.utc import utc_date, utc_hour
from barbwatch.operators.labelling import label_comments
from barbwatch.operators.metrics import CELLS, ClassCounts, accuracy, confusion_cells
from barbwatch.operators.prediction_log import filter_valid_deliveries
from barbwatch.scratch import materialize
from barbwatch.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    STRING,
    TIMESTAMP,
    build_schema,
)
from barbwatch.sources.versioned import VersionedTable
from barbwatch.streaming.runtime import deduplicate_stream, start

HOURLY_SCHEMA = build_schema(
    community=STRING,
    hour_start=TIMESTAMP,
    n_comments=BIGINT,
    n_toxic=BIGINT,
    toxic_rate=DOUBLE,
)
DAILY_SCHEMA = build_schema(
    run_name=STRING,
    scored_date=DATE,
    **dict.fromkeys(CELLS, BIGINT),
    accuracy=DOUBLE,
    toxic_f1=DOUBLE,
)


def _start_upserts(
    df: DataFrame,
    table: VersionedTable,
    keys: Sequence[str],
    job_dir: str,
    interval: str | None,
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch commits state, so evaluate it exactly once, even on replay. Caching
        # is not enough: Spark misses the cache when an aggregated batch appears twice in a plan.
        table.upsert(materialize(batch_df), keys, batch_id)

    writer = df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start(df.sparkSession, writer, job_dir, interval)


def hourly_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    """Return the table of distinct and ever-toxic comment counts per community and UTC hour."""
    return VersionedTable(
        spark, f"{job_dir}/hourly", HOURLY_SCHEMA, unix_seconds("hour_start")
    )


def start_hourly_toxicity(
    comments_df: DataFrame, job_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates `hourly_table` from a stream of raw comments."""
    # Every record emits False for the total count; toxic records also emit True for the toxic count.
    flags = when(col("label") == 1, lit([False, True])).otherwise(lit([False]))
    flags_df = label_comments(
        comments_df.dropna(subset=["community", "created_at"])
    ).select(
        "community",
        utc_hour("created_at").alias("hour_start"),
        "comment_id",
        explode(flags).alias("was_toxic"),
    )
    keys = ["community", "hour_start"]
    counts_df = (
        deduplicate_stream(flags_df)
        .groupBy(*keys)
        .agg(
            count_if(~col("was_toxic")).alias("n_comments"),
            count_if("was_toxic").alias("n_toxic"),
        )
        .withColumn("toxic_rate", safe_divide("n_toxic", "n_comments"))
    )
    table = hourly_table(comments_df.sparkSession, job_dir)
    return _start_upserts(counts_df, table, keys, job_dir, interval)


def daily_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    """Return the table of confusion counts, accuracy and toxic F1 per classifier and UTC date."""
    return VersionedTable(
        spark, f"{job_dir}/daily", DAILY_SCHEMA, unix_date("scored_date")
    )


def start_daily_metrics(
    log_df: DataFrame, job_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates `daily_table` from a stream of logged predictions."""
    predictions_df = filter_valid_deliveries(log_df).select(
        "prediction_id",
        "run_name",
        "scored_at",
        col("label").cast("boolean"),
        col("prediction").cast("boolean"),
    )
    metrics_df = (
        deduplicate_stream(predictions_df)
        .groupBy("run_name", window("scored_at", "1 day"))
        .agg(*confusion_cells())
        .withColumn("scored_date", utc_date("window.start"))
        .withColumns({"accuracy": accuracy(), "toxic_f1": ClassCounts.of(1).f1()})
        .drop("window")
    )
    keys = ["run_name", "scored_date"]
    return _start_upserts(
        metrics_df, daily_table(log_df.sparkSession, job_dir), keys, job_dir, interval
    )
