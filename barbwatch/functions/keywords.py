"""Whole-token keyword matching: no stemming, substrings, phrases or negation."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    exists,
    lit,
    sort_array,
)

# Default keyword list: a comment containing any of these words is labelled toxic.
DEFAULT_KEYWORDS = (
    "awful",
    "bastard",
    "die",
    "disgusting",
    "dumb",
    "fool",
    "hate",
    "idiot",
    "jerk",
    "kill",
    "loser",
    "moron",
    "pathetic",
    "racist",
    "scum",
    "stupid",
    "terrible",
    "trash",
    "worthless",
)


def has_keyword(
    tokens: Column | str, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> Column:
    """Return whether any token is a keyword, using one set lookup per token for any list size."""
    return exists(tokens, lambda token: token.isin(*keywords))


def keyword_label(
    tokens: Column | str, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> Column:
    """Return 1.0 if any token is a keyword, otherwise 0.0 (including for null tokens)."""
    return coalesce(has_keyword(tokens, keywords), lit(False)).cast("double")


def keyword_hits(
    tokens: Column | str, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> Column:
    """Return the tokens that match a keyword, preserving order and duplicates."""
    return F.filter(tokens, lambda token: token.isin(*keywords))


def remove_keywords(
    tokens: Column | str, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> Column:
    """Return the non-keyword tokens, preserving order and duplicates."""
    return F.filter(tokens, lambda token: ~token.isin(*keywords))


def format_keyword_hits(hits: Column | str) -> Column:
    """Format the distinct hits as an alphabetically sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(hits)), ",")
