"""Score text with pretrained linear models. This module does no fitting."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    avg,
    broadcast,
    col,
    count,
    count_if,
    inline,
    posexplode,
    when,
)

from barbwatch.functions.numeric import round_for_ranking, apply_threshold, sigmoid
from barbwatch.functions.text import explode_tokens
from barbwatch.functions.vectors import vector_indices, vector_values, vector_sum
from barbwatch.model import RECORD_BUCKET, LinearModel
from barbwatch.operators.layout import with_computed
from barbwatch.operators.ranking import top_per_group
from barbwatch.operators.tfidf import build_scaler, with_bucket, with_term_counts


def _with_prediction(margins: DataFrame) -> DataFrame:
    """Add ``probability`` and ``prediction`` columns derived from ``margin``."""
    scored = margins.withColumn("probability", sigmoid(col("margin")))
    return scored.withColumn("prediction", apply_threshold(col("probability")))


def score_vectors(
    df: DataFrame, vector_col: str, coefficients: np.ndarray, intercept: float
) -> DataFrame:
    """Score any vector column with a linear model, adding the same columns as `score`."""
    effects = build_scaler(coefficients, vector_col, "effects").transform(df)
    margins = with_computed(effects, "margin", vector_sum("effects") + intercept)
    return _with_prediction(margins.drop("effects"))


def score_counts(term_counts: DataFrame, model: LinearModel) -> DataFrame:
    """Score records whose tokens are already hashed into ``term_counts``. See `score`."""
    return score_vectors(term_counts, "term_counts", model.effects, model.intercept)


def score(tokenized: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``margin``, ``probability`` and ``prediction`` for each row's ``tokens``.

    The weights, one per bucket, are serialized with the tasks, so this needs no join or
    shuffle and works on both streaming and batch DataFrames.
    """
    term_counts = with_term_counts(tokenized, num_buckets=model.num_buckets)
    return score_counts(term_counts, model).drop("term_counts")


def filter_flagged(scored: DataFrame) -> DataFrame:
    """Return the rows predicted to be toxic."""
    return scored.filter(col("prediction") == 1)


def score_with_models(
    term_counts: DataFrame, models: Sequence[LinearModel]
) -> DataFrame:
    """Score ``term_counts`` with a small number of models in a single pass.

    Returns one row per record and model, with the model's zero-based index in ``model``.
    """
    effect_cols = [f"effects_{index}" for index in range(len(models))]
    for name, model in zip(effect_cols, models):
        term_counts = build_scaler(model.effects, "term_counts", name).transform(
            term_counts
        )
    margins = array(
        *[
            vector_sum(name) + model.intercept
            for name, model in zip(effect_cols, models)
        ]
    )
    exploded = term_counts.select("*", posexplode(margins).alias("model", "margin"))
    return _with_prediction(exploded.drop(*effect_cols))


def score_with_effects_table(
    tokenized: DataFrame, effects: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Score each record, identified by ``keys``, with every model in the ``effects`` table.

    The table has one ``effect`` per ``model_name`` and ``bucket``. Intercepts are stored under
    ``RECORD_BUCKET``, which is appended once to every record. The table is joined rather than
    collected to support any number of models; Spark broadcasts it if it is below the threshold.
    """
    buckets = array_append(vector_indices("term_counts"), RECORD_BUCKET)
    counts = array_append(vector_values("term_counts"), 1.0)
    terms = with_term_counts(tokenized).select(
        *keys, inline(arrays_zip(buckets, counts)).alias("bucket", "tf")
    )
    margins = (
        terms.join(effects, "bucket")
        .groupBy("model_name", *keys)
        .agg(F.sum(col("tf") * col("effect")).alias("margin"))
    )
    return _with_prediction(margins)


def compare_models(
    tokenized: DataFrame,
    old_model: LinearModel,
    new_model: LinearModel,
    group_cols: Sequence[str],
) -> DataFrame:
    """Compare, per group, how many records two models flag.

    Tokens are hashed only once, so the models must have the same number of buckets.
    """
    if old_model.num_buckets != new_model.num_buckets:
        raise ValueError("the models must have the same number of buckets")
    term_counts = with_term_counts(tokenized, num_buckets=old_model.num_buckets)
    old_scores = score_counts(term_counts, old_model).select(
        *group_cols,
        "term_counts",
        col("probability").alias("old_probability"),
        (col("prediction") == 1).alias("was_flagged"),
    )
    was_flagged = col("was_flagged")
    is_flagged = col("prediction") == 1
    return (
        score_counts(old_scores, new_model)
        .groupBy(*group_cols)
        .agg(
            count_if(was_flagged & is_flagged).alias("n_both"),
            count_if(was_flagged & ~is_flagged).alias("n_only_old"),
            count_if(~was_flagged & is_flagged).alias("n_only_new"),
            count_if(~was_flagged & ~is_flagged).alias("n_neither"),
            avg(F.abs(col("probability") - col("old_probability"))).alias(
                "mean_abs_change"
            ),
        )
    )


def _effect() -> Column:
    return col("idf") * col("coefficient")


def top_contributions(
    tokenized: DataFrame, model: LinearModel, k: int = 3, id_col: str = "record_id"
) -> DataFrame:
    """Return the ``k`` distinct tokens that increase each record's margin the most.

    The weights (one row per bucket) are broadcast, so tokens without a positive effect are
    dropped before the shuffle.
    """
    effects = model.weight_table(tokenized.sparkSession).withColumn("effect", _effect())
    positive_effects = broadcast(effects.filter(col("effect") > 0))
    tokens = with_bucket(
        tokenized.select(id_col, explode_tokens("tokens")), model.num_buckets
    )
    positive_tokens = tokens.join(positive_effects, "bucket").select(
        id_col, "token", "effect"
    )
    # Repartition by record so the aggregation and the ranking share one shuffle.
    contributions = (
        positive_tokens.repartition(id_col)
        .groupBy(id_col, "token", "effect")
        .agg(count("*").cast("int").alias("n_occurrences"))
        .withColumn("contribution", col("n_occurrences") * col("effect"))
    )
    ranked = top_per_group(
        contributions, [id_col], [round_for_ranking("contribution").desc(), "token"], k
    )
    return ranked.select(id_col, "rank", "token", "n_occurrences", "contribution")


def get_top_buckets(weights: DataFrame, k: int = 50) -> DataFrame:
    """Return the ``k`` buckets with the largest absolute effect per model and ``direction``."""
    effect = _effect()
    nonzero_effects = weights.filter(effect != 0).select(
        "model_name",
        when(effect > 0, "toxic").otherwise("non_toxic").alias("direction"),
        "bucket",
        effect.alias("effect"),
    )
    order_by = [F.abs("effect").desc(), "bucket"]
    return top_per_group(nonzero_effects, ["model_name", "direction"], order_by, k)
