"""Maintain a table of each comment's latest text and label as comments are edited or deleted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, nullif, struct

from barbwatch.functions import text
from barbwatch.functions.keywords import DEFAULT_KEYWORDS, has_keyword
from barbwatch.operators.layout import repartition_small_scan, with_computed
from barbwatch.operators.ranking import latest_per_key
from barbwatch.scratch import stash
from barbwatch.sources.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, build_schema
from barbwatch.sources.versioned import VersionedTable

SCHEMA = build_schema(
    comment_id=BIGINT,
    record_id=BIGINT,
    retrieved_at=TIMESTAMP,
    clean_text=STRING,
    label=DOUBLE,
)


def comment_table(spark: SparkSession, table_path: str) -> VersionedTable:
    """Return the latest-comments table, which has one row per comment."""
    return VersionedTable(spark, table_path, SCHEMA, "comment_id")


def merge_dump(
    dump: DataFrame, table_path: str, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> None:
    """Upsert the comments in a dump that are new or were fetched later than the stored version.

    The latest fetch wins, with ties broken by the highest record id, so merges are idempotent
    and order-independent. A comment with no letters left keeps its row, with null text and
    label. Stored text is read only from files that contain a changed comment.
    """
    cleaned = with_computed(
        repartition_small_scan(dump), "clean_text", text.normalize("body")
    )
    cleaned = cleaned.withColumn("clean_text", nullif("clean_text", lit("")))
    label = has_keyword(text.split_tokens("clean_text"), keywords).cast("double")
    incoming = cleaned.withColumn("label", label).select(*SCHEMA.names)

    table = comment_table(dump.sparkSession, table_path)
    order_by = ["retrieved_at", "record_id"]
    existing = table.read(near=dump).select(
        "comment_id", struct(*order_by).alias("stored")
    )
    upserts = (
        latest_per_key(incoming, ["comment_id"], order_by)
        .join(existing, "comment_id", "left")
        .filter(isnull("stored") | (struct(*order_by) > col("stored")))
    )
    table.upsert(stash(upserts.drop("stored")), ["comment_id"])
