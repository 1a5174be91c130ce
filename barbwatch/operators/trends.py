"""Toxicity trends by group, time and author. Inputs have a ``label`` of 0 or 1."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    lag,
    lit,
    sequence,
    stack,
    unix_micros,
    when,
)

from barbwatch.functions.numeric import safe_divide
from barbwatch.functions.utc import SECONDS_PER_HOUR, period_number, utc_date
from barbwatch.operators.ranking import top_overall

# Placeholder author name shared by all deleted accounts.
DELETED_AUTHOR = "[deleted]"


def _is_toxic() -> Column:
    return col("label") == 1


def _has_author() -> Column:
    return col("author") != DELETED_AUTHOR


def aggregate_toxicity(
    labelled: DataFrame, group_cols: Sequence[Column | str]
) -> DataFrame:
    """Compute record counts, the toxic rate and the number of distinct toxic authors per group."""
    toxic_author = when(_is_toxic() & _has_author(), col("author"))
    return labelled.groupBy(*group_cols).agg(
        count("*").alias("n_records"),
        count_if(_is_toxic()).alias("n_toxic"),
        safe_divide(count_if(_is_toxic()), count("*")).alias("toxic_rate"),
        count_distinct(toxic_author).alias("n_toxic_authors"),
    )


def compute_daily_trend(labelled: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute daily and rolling toxic rates for each UTC date that has records.

    The rolling window covers ``window_days`` days, up to and including that date.
    """
    daily_counts = (
        labelled.filter(col("created_at").isNotNull())
        .groupBy(utc_date("created_at").alias("day"))
        .agg(count("*").alias("records"), count_if(_is_toxic()).alias("toxic"))
    )

    def sum_current_day(col_name: str) -> Column:
        return F.sum(when(col("age") == 0, col(col_name)))

    # Replicate each day's counts to every date whose trailing window includes that day.
    return (
        daily_counts.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add("day", "age").alias("created_date"))
        .agg(
            sum_current_day("records").alias("n_records"),
            sum_current_day("toxic").alias("n_toxic"),
            safe_divide(sum_current_day("toxic"), sum_current_day("records")).alias(
                "toxic_rate"
            ),
            safe_divide(F.sum("toxic"), F.sum("records")).alias(
                f"toxic_rate_{window_days}d"
            ),
        )
        .filter(col("n_records").isNotNull())
    )


def most_toxic_authors(labelled: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` authors with the most toxic comments, counting refetched comments once.

    Each record yields a comment row and, if toxic, a community row. One shuffle deduplicates
    both, keyed by author, comment and community to avoid skew from prolific authors.
    """
    comment_id = col("comment_id")
    community = col("community")
    null = lit(None)
    stacked = stack(lit(2), comment_id, null, null, community)
    deduplicated = (
        labelled.filter(_has_author())
        .select("author", "label", stacked.alias("comment_id", "community"))
        .filter(comment_id.isNotNull() | _is_toxic())
        .groupBy("author", comment_id, community)
        .agg(F.max("label").alias("label"))
    )
    author_stats = deduplicated.groupBy("author").agg(
        count(comment_id).alias("n_comments"),
        count(when(_is_toxic(), comment_id)).alias("n_toxic_comments"),
        count(community).alias("n_communities"),
    )
    toxic_authors = author_stats.filter(col("n_toxic_comments") > 0)
    ranked = top_overall(toxic_authors, [desc("n_toxic_comments"), "author"], k)
    return ranked.select("rank", *author_stats.columns)


def select_toxic_posts(labelled: DataFrame) -> DataFrame:
    """Select thread id, timestamp and comment id of toxic records with non-null thread and time."""
    valid = labelled.dropna(subset=["thread_id", "created_at"])
    return valid.filter(_is_toxic()).select("thread_id", "created_at", "comment_id")


def find_flareups(
    posts: DataFrame, max_gap_seconds: int = SECONDS_PER_HOUR, min_comments: int = 2
) -> DataFrame:
    """Sessionize `select_toxic_posts` output by thread, splitting on gaps over ``max_gap_seconds``.

    Posts are binned into slots as long as the maximum gap, so a session can end only between
    slots. Only a thread's slots are sorted, never its posts, regardless of thread size.
    """
    binned = posts.withColumn("slot", period_number("created_at", max_gap_seconds))
    created_micros = unix_micros("created_at")
    thread_window = Window.partitionBy("thread_id").orderBy("slot")
    gap_micros = col("first") - lag("last").over(thread_window)
    sessions = (
        binned.groupBy("thread_id", "slot")
        .agg(F.min(created_micros).alias("first"), F.max(created_micros).alias("last"))
        .withColumn("interrupted", gap_micros > max_gap_seconds * 1_000_000)
        .select(
            "thread_id",
            "slot",
            count_if("interrupted").over(thread_window).alias("run"),
        )
    )
    return (
        binned.join(sessions, ["thread_id", "slot"])
        .groupBy("thread_id", "run")
        .agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            count_distinct("comment_id").alias("n_comments"),
        )
        .filter(col("n_comments") >= min_comments)
        .drop("run")
    )
