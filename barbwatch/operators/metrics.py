"""Metrics that depend on a decision threshold, derived from one confusion matrix aggregation.

Inputs have a true ``label`` and a ``prediction``, both 0 or 1, or a ``score`` from 0 to 1.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    percentile_approx,
    row_number,
    sequence,
    struct,
    when,
)

from barbwatch.functions.numeric import (
    probability_bin,
    safe_divide,
    divide_or_zero,
    total,
)

CELLS = ("tn", "fp", "fn", "tp")
REPORT_METRICS = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")


@dataclass(frozen=True)
class ClassCounts:
    """Confusion matrix counts for one class. Metrics are 0 when their denominator is zero."""

    actual: Column
    predicted: Column
    correct: Column

    @classmethod
    def of(cls, class_label: int) -> "ClassCounts":
        tn, fp, fn, tp = map(col, CELLS)
        return (
            cls(tp + fn, tp + fp, tp) if class_label == 1 else cls(tn + fp, tn + fn, tn)
        )

    def precision(self) -> Column:
        return divide_or_zero(self.correct, self.predicted)

    def recall(self) -> Column:
        return divide_or_zero(self.correct, self.actual)

    def f1(self) -> Column:
        return divide_or_zero(2 * self.correct, self.actual + self.predicted)


def confusion_cells(
    label_col: str = "label", prediction_col: str = "prediction"
) -> list[Column]:
    """Build the ``tn``, ``fp``, ``fn`` and ``tp`` aggregates from numeric or boolean columns."""
    toxic = col(label_col).cast("boolean")
    flagged = col(prediction_col).cast("boolean")
    conditions = (
        ~toxic & ~flagged,
        ~toxic & flagged,
        toxic & ~flagged,
        toxic & flagged,
    )
    return [
        count_if(condition).alias(cell) for cell, condition in zip(CELLS, conditions)
    ]


def confusion_matrix(
    predictions: DataFrame,
    by: Sequence[str] = (),
    label_col: str = "label",
    prediction_col: str = "prediction",
) -> DataFrame:
    """Compute all four confusion matrix counts per group, even if a class is absent."""
    return predictions.groupBy(*by).agg(*confusion_cells(label_col, prediction_col))


def accuracy() -> Column:
    """Compute accuracy from the confusion matrix counts, or null if they are all zero."""
    tn, fp, fn, tp = map(col, CELLS)
    return safe_divide(tn + tp, tn + fp + fn + tp)


def with_report_metrics(confusion: DataFrame) -> DataFrame:
    """Add accuracy and the support-weighted averages of precision, recall and F1."""
    non_toxic = ClassCounts.of(0)
    toxic = ClassCounts.of(1)

    def weighted_average(metric) -> Column:
        weighted_sum = non_toxic.actual * metric(non_toxic) + toxic.actual * metric(
            toxic
        )
        return divide_or_zero(weighted_sum, non_toxic.actual + toxic.actual)

    return confusion.withColumns(
        {
            "accuracy": accuracy(),
            "weighted_precision": weighted_average(ClassCounts.precision),
            "weighted_recall": weighted_average(ClassCounts.recall),
            "weighted_f1": weighted_average(ClassCounts.f1),
        }
    )


def per_class_metrics(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Expand each confusion matrix into one row per class with counts, precision, recall and F1."""

    def build_metrics(class_label: int) -> Column:
        counts = ClassCounts.of(class_label)
        return struct(
            lit(class_label).alias("class_label"),
            counts.actual.alias("n_actual"),
            counts.predicted.alias("n_predicted"),
            counts.correct.alias("n_correct"),
            counts.precision().alias("precision"),
            counts.recall().alias("recall"),
            counts.f1().alias("f1"),
        )

    return confusion.select(*by, inline(array(build_metrics(0), build_metrics(1))))


def sweep_thresholds(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts and toxic-class F1 at each 1% threshold and mark the best one.

    Each row is counted once, in the bucket of the highest threshold its score exceeds. Only
    those 102 buckets per group are then exploded across the 101 thresholds.
    """
    score = col("score")
    nearest_pct = floor(score * 100 + 0.5)
    highest_exceeded = when(score > nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    bucket_counts = predictions.groupBy(
        *by, highest_exceeded.alias("highest_exceeded")
    ).agg(
        count_if(col("label") == 1).alias("toxic"),
        count_if(col("label") == 0).alias("non_toxic"),
    )
    flagged = col("threshold_pct") <= col("highest_exceeded")
    confusion = (
        bucket_counts.withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
        .groupBy(*by, "threshold_pct")
        .agg(
            total(when(~flagged, col("non_toxic"))).alias("tn"),
            total(when(flagged, col("non_toxic"))).alias("fp"),
            total(when(~flagged, col("toxic"))).alias("fn"),
            total(when(flagged, col("toxic"))).alias("tp"),
        )
    )
    f1_window = Window.partitionBy(*by).orderBy(desc("f1"), desc("threshold_pct"))
    scored = confusion.withColumn("f1", ClassCounts.of(1).f1())
    return scored.withColumn("is_best", row_number().over(f1_window) == 1)


def calibration_curve(
    predictions: DataFrame, by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compute the mean score, observed toxic rate and Brier score for each score bin."""
    score, label = col("score"), col("label")
    return predictions.groupBy(
        *by, probability_bin(score, bins).alias("score_bin")
    ).agg(
        count("*").alias("n_predictions"),
        avg(score).alias("mean_score"),
        avg(label).alias("toxic_rate"),
        avg((score - label) * (score - label)).alias("brier"),
    )


def score_quantiles(
    predictions: DataFrame,
    by: Sequence[str],
    percentiles: Sequence[int] = (50, 75, 90, 95, 99),
    rank_error: float = 0.0001,
) -> DataFrame:
    """Approximate the score percentiles per group, with relative rank error ``rank_error``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = predictions.groupBy(*by).agg(
        count("*").alias("n_scores"),
        percentile_approx("score", probabilities, round(1 / rank_error)).alias(
            "cutoffs"
        ),
    )
    pairs = inline(arrays_zip(lit(list(percentiles)), "cutoffs"))
    exploded = quantiles.select(*by, "n_scores", pairs.alias("quantile_pct", "cutoff"))
    return exploded.select(*by, "quantile_pct", "n_scores", "cutoff")
