"""Evaluate keyword labels and saved models against human verdicts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    size,
    struct,
    when,
)

from barbwatch.functions.keywords import DEFAULT_KEYWORDS
from barbwatch.functions.numeric import round_for_ranking, safe_divide
from barbwatch.model import RECORD_BUCKET
from barbwatch.operators import roc
from barbwatch.operators.labelling import keep_toxic, with_hits
from barbwatch.operators.metrics import CELLS, ClassCounts, accuracy, confusion_cells
from barbwatch.operators.scoring import score_with_effects_table


def label_agreement(
    labelled: DataFrame, verdicts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Evaluate the keyword ``label`` against the ``verdict`` per group, without shuffling text."""
    toxic_counts = ClassCounts.of(1)
    return (
        labelled.select("record_id", "label", *group_cols)
        .join(verdicts, "record_id")
        .groupBy(*group_cols)
        .agg(*confusion_cells("verdict", "label"))
        .withColumns(
            {
                "precision": toxic_counts.precision(),
                "recall": toxic_counts.recall(),
                "accuracy": accuracy(),
            }
        )
    )


def keyword_statistics(
    tokenized: DataFrame,
    verdicts: DataFrame,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Count how often each keyword matches, is the only match, and is confirmed by a verdict."""
    keyword = col("keyword")
    n_other_hits = size(array_remove("hits", keyword))
    counts = (
        keep_toxic(tokenized, keywords)
        .select("record_id", "hits")
        .join(verdicts, "record_id", "left")
        .withColumn("keyword", explode(array_distinct("hits")))
        .groupBy(keyword)
        .agg(
            F.sum(size("hits") - n_other_hits).alias("n_occurrences"),
            count("*").alias("n_records"),
            count_if(n_other_hits == 0).alias("n_alone"),
            count("verdict").alias("n_reviewed"),
            count_if("verdict").alias("n_confirmed"),
        )
    )
    all_keywords = tokenized.sparkSession.tvf.explode(lit(list(keywords))).toDF(
        "keyword"
    )
    all_counts = all_keywords.join(counts, "keyword", "left").fillna(0)
    return all_counts.withColumn("precision", safe_divide("n_confirmed", "n_reviewed"))


def keyword_errors(
    tokenized: DataFrame,
    truth_col: str,
    group_cols: Sequence[str],
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Return the keyword label's confusion counts and the top false-positive keyword per group."""
    hits = with_hits(tokenized, keywords).withColumn("fired", size("hits") > 0)
    false_positive_hits = when(~col(truth_col).cast("boolean"), array_distinct("hits"))
    # Each record counts once under the null keyword, and once under each false-positive keyword.
    keyword_keys = concat(
        array(lit(None).cast("string")), coalesce(false_positive_hits, array())
    )
    per_keyword = (
        hits.withColumn("keyword", explode(keyword_keys))
        .groupBy(*group_cols, "keyword")
        .agg(*confusion_cells(truth_col, "fired"))
    )
    is_total_row = col("keyword").isNull()
    top_false_positive = F.min(when(~is_total_row, struct(-col("fp"), "keyword")))
    return per_keyword.groupBy(*group_cols).agg(
        *[F.max(when(is_total_row, col(cell))).alias(cell) for cell in CELLS],
        top_false_positive["keyword"].alias("top_false_keyword"),
    )


def evaluate_each_model(labelled: DataFrame, effects: DataFrame) -> DataFrame:
    """Compute confusion counts, accuracy and AUC against ``label`` per model in ``effects``."""
    scored = score_with_effects_table(labelled, effects, ["record_id", "label"])
    metrics = roc.evaluate(
        scored.withColumn("score", round_for_ranking("margin")), ["model_name"]
    )
    models = effects.filter(col("bucket") == RECORD_BUCKET).select("model_name")
    all_metrics = models.join(metrics, "model_name", "left").fillna(0, list(CELLS))
    return all_metrics.select("model_name", *CELLS, accuracy().alias("accuracy"), "auc")
