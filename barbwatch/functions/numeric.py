"""Numeric expressions shared by the scoring and evaluation operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    exp,
    floor,
    get,
    least,
    lit,
    log,
    try_divide,
    when,
)

# A comment is flagged when its toxicity probability is strictly above this threshold.
DECISION_THRESHOLD = 0.5


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning null for a zero denominator."""
    return try_divide(numerator, denominator)


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0 for a zero denominator, as is conventional for precision and recall."""
    return coalesce(safe_divide(numerator, denominator), lit(0.0))


def total(counts: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(counts), lit(0))


def sigmoid(margin: Column) -> Column:
    """Convert a margin to a probability. Extreme margins saturate to exactly 0 or 1, never NaN."""
    return 1.0 / (1.0 + exp(-margin))


def apply_threshold(probability: Column) -> Column:
    """Return 1.0 if the probability exceeds the decision threshold, otherwise 0.0."""
    return (probability > DECISION_THRESHOLD).cast("double")


def probability_bin(probability: Column, n_bins: int) -> Column:
    """Return the zero-based equal-width bin index. A probability of 1 falls in the last bin."""
    return least(floor(probability * n_bins), lit(n_bins - 1)).cast("int")


def inverse_document_frequency(n_records: Column, doc_freq: Column) -> Column:
    """Compute smoothed IDF, which is 0 for a term in every record and finite for an unseen term."""
    return log((n_records + 1) / (doc_freq + 1))


def round_for_ranking(value: Column | str) -> Column:
    """Round to six decimal places so that floating-point noise does not affect rankings."""
    return F.round(value, 6)


def count_below(sorted_array: Column | str, value: Column, max_length: int) -> Column:
    """Count the elements less than ``value`` in an ascending array, using binary search."""
    steps = [1 << bit for bit in reversed(range(max_length.bit_length()))]

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    return aggregate(lit(steps), lit(0), advance)
