"""Train production models on all available labelled data."""

from pyspark.sql import DataFrame, SparkSession

from barbwatch.operators.experiments import fit_on_all, tune_penalty
from barbwatch.operators.labelling import label_by_verdict, label_comments
from barbwatch.operators.layout import repartition_small_scan
from barbwatch.sources import schemas
from barbwatch.sources.model_store import (
    ModelRegistry,
    require_model_path_available,
    save_model,
)
from barbwatch.sources.tables import read_validated


def release_keyword_model(
    spark: SparkSession, raw_path: str, registry_path: str, model_name: str
) -> DataFrame:
    """Fit the standard model on the whole corpus, publish it by name, and return its weights."""
    registry = ModelRegistry(spark, registry_path)
    registry.require_unused(model_name)
    comments_df = repartition_small_scan(
        read_validated(spark, raw_path, schemas.KEYED_RAW_TEXT)
    )
    model = fit_on_all(label_comments(comments_df))
    registry.publish(model_name, model)
    return model.weight_table(spark)


def tune_verdict_model(
    spark: SparkSession,
    raw_path: str,
    reviews_path: str,
    model_path: str,
    replace: bool = False,
) -> DataFrame:
    """Cross-validate the L2 penalty on moderator verdicts and return each candidate's AUC.

    The best model is refitted on all reviewed records and saved.
    """
    require_model_path_available(spark, model_path, replace)
    comments_df = repartition_small_scan(
        read_validated(spark, raw_path, schemas.KEYED_RAW_TEXT)
    )
    reviews_df = read_validated(spark, reviews_path, schemas.REVIEWS)
    report_df, best_model = tune_penalty(label_by_verdict(comments_df, reviews_df))
    save_model(spark, best_model, model_path, replace)
    return report_df
