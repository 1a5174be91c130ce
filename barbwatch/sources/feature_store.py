"""Storage for the feature table and the featurizer that produced it."""

from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barbwatch.errors import SchemaMismatchError
from barbwatch.operators.tfidf import Featurizer
from barbwatch.sources import filesystem, schemas
from barbwatch.sources.tables import replace_table, require_schema


def _featurizer_path(table_path: str) -> str:
    """Return the sidecar file path. The leading underscore makes Parquet readers skip the file."""
    return f"{table_path}/_featurizer.json"


def write_features(features_df: DataFrame, featurizer: Featurizer, path: str) -> None:
    """Overwrite the feature table and save the text settings and IDF weights in its directory."""
    replace_table(features_df.select(*schemas.FEATURES.names), path)
    params = {**asdict(featurizer), "idf": featurizer.idf.tolist()}
    filesystem.create_json(features_df.sparkSession, _featurizer_path(path), params)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the feature table, including its vectors, and validate its schema.

    ``record_id`` is optional because tables written by other tools may not have it.
    """
    df = spark.read.parquet(path)
    fields = [
        f for f in schemas.FEATURES if f.name != "record_id" or f.name in df.columns
    ]
    return require_schema(df, StructType(fields), path)


def read_featurizer(spark: SparkSession, path: str) -> Featurizer:
    """Load the featurizer saved by `write_features`, to compute matching features for new text."""
    if not filesystem.exists(spark, _featurizer_path(path)):
        raise SchemaMismatchError(
            f"{path} lacks its IDF weights; did the feature job finish?"
        )
    params = filesystem.read_json(spark, _featurizer_path(path))
    return Featurizer(**{**params, "idf": np.array(params["idf"])})
