"""Comment labelling: weak labels from a keyword list, and labels from moderator verdicts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, size

from barbwatch.functions import text
from barbwatch.functions.keywords import (
    DEFAULT_KEYWORDS,
    has_keyword,
    keyword_hits,
    keyword_label,
    format_keyword_hits,
)
from barbwatch.functions.numeric import safe_divide
from barbwatch.operators.cleaning import tokenize
from barbwatch.operators.layout import prefilter_for_join, with_computed
from barbwatch.operators.ranking import latest_per_key


def with_label(
    tokenized: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Add ``label``: 1.0 if ``tokens`` contains a keyword, otherwise 0.0."""
    return tokenized.withColumn("label", keyword_label("tokens", keywords))


def label_comments(
    comments: DataFrame,
    text_col: str = "body",
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    separator: str = text.SPACE,
) -> DataFrame:
    """Add ``clean_text``, ``tokens`` and ``label``, keeping only comments that contain a letter.

    Requires no shuffle and supports both batch and streaming DataFrames.
    """
    return with_label(tokenize(comments, text_col, separator), keywords)


def with_hits(
    tokenized: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Add ``hits``: the ``tokens`` that match a keyword, including duplicates."""
    return with_computed(tokenized, "hits", keyword_hits("tokens", keywords))


def keep_toxic(
    tokenized: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Return the records that match at least one keyword, with their ``hits``."""
    return with_hits(tokenized, keywords).filter(size("hits") > 0)


def class_balance(labelled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the total, toxic and non-toxic counts and the toxic rate in one pass."""
    total_count = count("*")
    toxic_count = count_if(col("label") == 1)
    return labelled.groupBy(*by).agg(
        total_count.alias("total"),
        toxic_count.alias("toxic"),
        (total_count - toxic_count).alias("non_toxic"),
        safe_divide(toxic_count, total_count).alias("toxic_rate"),
    )


def missed_by_split(
    tokenized: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Return records labelled non-toxic only because a keyword is next to a tab or line break."""
    candidates = tokenized.filter(
        col("clean_text").rlike("[^a-z ]") & ~has_keyword("tokens", keywords)
    )
    missed = format_keyword_hits(
        keyword_hits(text.extract_words("clean_text"), keywords)
    )
    return with_computed(candidates, "missed_keywords", missed).filter(
        col("missed_keywords") != ""
    )


def filter_decided_reviews(reviews: DataFrame) -> DataFrame:
    """Return the reviews that have a verdict, excluding those the moderator skipped."""
    return reviews.filter(col("toxic").isNotNull())


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest ``verdict`` for each record, by review time and then review id."""
    decided = filter_decided_reviews(reviews).select(
        "record_id", "reviewed_at", "review_id", col("toxic").alias("verdict")
    )
    latest = latest_per_key(decided, ["record_id"], ["reviewed_at", "review_id"])
    return latest.select("record_id", "verdict")


def label_by_verdict(comments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Tokenize the comments that have a ``verdict`` and use that verdict as their ``label``.

    Most comments are unreviewed, so they are prefiltered before the join shuffles any text and
    are never cleaned.
    """
    candidates = prefilter_for_join(
        comments, filter_decided_reviews(reviews), "record_id"
    )
    reviewed = tokenize(candidates.join(get_latest_verdicts(reviews), "record_id"))
    return reviewed.withColumn("label", col("verdict").cast("double"))
