"""Score stored comments with models from a registry."""

import logging

from pyspark.sql import DataFrame, SparkSession

from barbwatch.errors import BarbwatchError
from barbwatch.model import LinearModel
from barbwatch.operators.audits import evaluate_each_model
from barbwatch.operators.cleaning import tokenize
from barbwatch.operators.layout import repartition_small_scan
from barbwatch.operators.scoring import score
from barbwatch.operators.tfidf import Featurizer
from barbwatch.sources import schemas
from barbwatch.sources.filesystem import require_input_outside_output
from barbwatch.sources.model_store import ModelRegistry, load_model
from barbwatch.sources.tables import read_validated, replace_table

log = logging.getLogger(__name__)


def publish_saved_model(
    spark: SparkSession, model_path: str, registry_path: str, model_name: str
) -> None:
    """Publish a saved model to a registry so that scoring jobs can load it by name."""
    pipeline = load_model(spark, model_path)
    if len(pipeline.stages) == 1:
        raise BarbwatchError(
            f"{model_path} holds no IDF weights, so it cannot score text"
        )
    model = LinearModel.from_mllib(pipeline)
    if pipeline.stages[0].getStatement() != Featurizer(model.idf).tokenizer_sql():
        raise BarbwatchError(
            f"{model_path} doesn't use the default tokens, as registry models do"
        )
    ModelRegistry(spark, registry_path).publish(model_name, model)


def score_corpus(
    spark: SparkSession,
    registry_path: str,
    model_name: str,
    input_path: str,
    output_path: str,
) -> DataFrame:
    """Score every comment that contains a letter, then overwrite and return the scores table.

    Raises `ModelUnavailable` if the model is missing or has no weights, leaving existing
    scores unchanged.
    """
    require_input_outside_output(spark, input_path, output_path)
    model = ModelRegistry(spark, registry_path).load(model_name)
    comments_df = repartition_small_scan(
        read_validated(spark, input_path, schemas.KEYED_RAW_TEXT)
    )
    replace_table(
        score(tokenize(comments_df), model).select(*schemas.SCORES.names), output_path
    )
    return spark.read.schema(schemas.SCORES).parquet(output_path)


def evaluate_registry(registry: ModelRegistry, labelled_df: DataFrame) -> DataFrame:
    """Evaluate each model on labelled records, skipping those without weights with a warning."""
    for row in registry.models_without_weights().select("model_name").toLocalIterator():
        log.warning("skipping the model %r, which has no weights", row.model_name)
    return evaluate_each_model(labelled_df, registry.effects())
