"""Clean and analyze a classifier prediction log that contains duplicate and invalid rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from barbwatch.functions.numeric import apply_threshold, safe_divide
from barbwatch.operators import roc
from barbwatch.operators.ranking import top_per_group, with_bodies


def filter_valid_scores(deliveries: DataFrame) -> DataFrame:
    """Keep the deliveries with a score in [0, 1], which excludes null and NaN."""
    return deliveries.filter(col("score").between(0, 1))


def filter_valid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the deliveries with a valid score and label, and add the thresholded ``prediction``."""
    valid = filter_valid_scores(deliveries).filter(
        (col("label") == 0) | (col("label") == 1)
    )
    return valid.withColumn("prediction", apply_threshold(col("score")))


def deduplicate_deliveries(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns once per prediction. Duplicates are assumed to be identical."""
    return deliveries.select("prediction_id", *columns).distinct()


def get_valid_predictions(
    deliveries: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per valid prediction, shuffling only the core columns and ``extra_cols``."""
    columns = ("run_name", "label", "score", "prediction", *extra_cols)
    return deduplicate_deliveries(filter_valid_deliveries(deliveries), *columns)


def error_rates_by(
    predictions: DataFrame, comments: DataFrame, group_col: str
) -> DataFrame:
    """Compute error rates and AUC per run and value of the comment column ``group_col``.

    Predictions with no matching comment are grouped under null. The join key is unique on the
    right side, so adaptive query execution can split partitions skewed by a hot or null id.
    """
    enriched = predictions.join(
        comments.select("record_id", group_col), "record_id", "left"
    )
    return roc.evaluate(enriched, ["run_name", group_col]).select(
        "run_name",
        group_col,
        (col("n_toxic") + col("n_non_toxic")).alias("n_predictions"),
        "n_toxic",
        safe_divide("fp", "n_non_toxic").alias("false_positive_rate"),
        safe_divide("fn", "n_toxic").alias("false_negative_rate"),
        "auc",
    )


def most_confident_errors(
    predictions: DataFrame, comments: DataFrame, k: int = 20
) -> DataFrame:
    """Return the ``k`` most confident false positives and false negatives per run, with ``body``.

    Errors are ranked before the text is joined, so the corpus is scanned but not shuffled.
    """
    is_toxic = col("label") == 1
    score = col("score")
    errors = predictions.filter(col("label") != col("prediction")).withColumn(
        "error_kind", when(is_toxic, "false_negative").otherwise("false_positive")
    )
    confidence_order = [when(is_toxic, score).otherwise(-score), "prediction_id"]
    top_errors = top_per_group(errors, ["run_name", "error_kind"], confidence_order, k)
    return with_bodies(top_errors, comments)
