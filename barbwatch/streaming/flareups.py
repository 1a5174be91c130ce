"""Streaming detection of flare-ups, which are bursts of toxic comments within a thread.

An arbitrarily late record can extend a session or merge two, which session windows with a
watermark cannot express. State keyed by thread would also put a very large thread into one task.
Instead, toxic posts are stored in a narrow table and each micro-batch recomputes affected threads.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barbwatch.operators.labelling import label_comments
from barbwatch.operators.trends import find_flareups, select_toxic_posts
from barbwatch.scratch import materialize
from barbwatch.sources.schemas import BIGINT, TIMESTAMP, build_schema
from barbwatch.sources.versioned import VersionedTable
from barbwatch.streaming.runtime import start_foreach_batch

SCHEMA = build_schema(
    thread_id=BIGINT, first_at=TIMESTAMP, last_at=TIMESTAMP, n_comments=BIGINT
)

_POSTS_SCHEMA = build_schema(thread_id=BIGINT, created_at=TIMESTAMP, comment_id=BIGINT)


def flareup_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    """Return the table with one row per detected flare-up."""
    return VersionedTable(spark, f"{job_dir}/flareups", SCHEMA, "thread_id")


def start_flareups(
    df: DataFrame, job_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates `flareup_table` from a stream of raw comments."""
    spark = df.sparkSession
    posts = VersionedTable(spark, f"{job_dir}/posts", _POSTS_SCHEMA, "thread_id")
    flareups = flareup_table(spark, job_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        posts.append(batch_df.distinct(), batch_id)
        thread_ids_df = batch_df.select("thread_id").distinct()
        history_df = posts.read(near=batch_df).join(thread_ids_df, "thread_id", "semi")
        # Sessions only grow or merge, so a thread that had a flare-up still has one to upsert.
        flareups.upsert(materialize(find_flareups(history_df)), ["thread_id"], batch_id)

    return start_foreach_batch(
        select_toxic_posts(label_comments(df)), process_batch, job_dir, interval
    )
