"""Monitoring for scored comments: review queues, conversation summaries and score drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    count_if,
    first,
    lit,
    log,
    when,
    zip_with,
)

from barbwatch.functions.numeric import round_for_ranking, probability_bin
from barbwatch.operators.labelling import filter_decided_reviews
from barbwatch.operators.ranking import top_per_group
from barbwatch.operators.scoring import filter_flagged


def queue_for_review(scored: DataFrame, reviews: DataFrame, k: int = 20) -> DataFrame:
    """Return each community's ``k`` highest-scoring flagged records that have no verdict yet."""
    decided_ids = filter_decided_reviews(reviews).select("record_id").distinct()
    candidates = filter_flagged(scored).filter(col("community").isNotNull())
    undecided = candidates.join(decided_ids, "record_id", "anti")
    return top_per_group(
        undecided, ["community"], [round_for_ranking("margin").desc(), "record_id"], k
    )


def summarize_conversations(scored_turns: DataFrame) -> DataFrame:
    """Aggregate turn counts, toxicity probabilities and the first flagged turn per conversation."""
    is_flagged = col("prediction") == 1
    return scored_turns.groupBy("conv_id").agg(
        count("*").alias("n_turns"),
        count_if(is_flagged).alias("n_flagged"),
        F.max("probability").alias("max_probability"),
        avg("probability").alias("mean_probability"),
        F.min(when(is_flagged, col("turn"))).alias("first_flagged_turn"),
    )


def compute_score_drift(
    scored: DataFrame, period_col: str, bins: int = 10
) -> DataFrame:
    """Compute score statistics and the population stability index (PSI) for each period.

    The first period is the baseline. Add-one smoothing keeps ``psi`` finite when a bin is empty.
    """
    score_bin = probability_bin(col("probability"), bins)
    n_records = count("*")
    bin_fractions = [
        (count_if(score_bin == i) + 1) / (n_records + bins) for i in range(bins)
    ]
    periods = scored.groupBy(period_col).agg(
        n_records.alias("n_records"),
        avg("probability").alias("mean_probability"),
        avg("prediction").alias("flagged_rate"),
        array(*bin_fractions).alias("shares"),
    )
    # The unpartitioned window is cheap because it sorts only one row per period.
    with_baseline = periods.withColumn(
        "baseline", first("shares").over(Window.orderBy(period_col))
    )
    psi_terms = zip_with(
        "shares", "baseline", lambda curr, base: (curr - base) * log(curr / base)
    )
    psi = aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term)
    return with_baseline.withColumn("psi", psi).drop("shares", "baseline")
