"""Classifier persistence: MLlib model directories and a registry of weight tables."""

import json

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    from_json,
    lit,
    struct,
)

from barbwatch.errors import BarbwatchError, ModelUnavailable, OutputExists
from barbwatch.model import NUM_BUCKETS, RECORD_BUCKET, LinearModel
from barbwatch.sources import filesystem, schemas
from barbwatch.sources.tables import read_if_present, table_path


def require_model_path_available(spark: SparkSession, path: str, replace: bool) -> None:
    """Raise unless a model can be saved at ``path``. Jobs call this before fitting to fail fast."""
    if replace:
        filesystem.require_replaceable(spark, path)
    elif filesystem.exists(spark, path):
        raise OutputExists(
            f"{path} exists; choose another model path or ask to replace it"
        )


def save_model(
    spark: SparkSession, model: PipelineModel, path: str, replace: bool = False
) -> None:
    """Save a pipeline model, including the parameters of all its stages."""
    require_model_path_available(spark, path, replace)
    writer = model.write().session(spark)
    (writer.overwrite() if replace else writer).save(path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a `save_model` pipeline, or a standalone MLlib classifier as a one-stage pipeline."""
    if not filesystem.exists(spark, path):
        raise ModelUnavailable(f"there is no saved model at {path}")
    if not filesystem.exists(spark, f"{path}/stages"):
        return PipelineModel([LogisticRegressionModel.read().session(spark).load(path)])
    return PipelineModel.read().session(spark).load(path)


class ModelRegistry:
    """A model registry backed by the ``saved_models`` and ``model_weights`` tables in a directory.

    Registered models use the default tokenization and feature dimension, so each has at most
    `NUM_BUCKETS` weights.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._models_path = table_path(folder, "saved_models")
        self._weights_path = table_path(folder, "model_weights")

    def models(self) -> DataFrame:
        return read_if_present(self._spark, self._models_path, schemas.SAVED_MODELS)

    def weights(self) -> DataFrame:
        return read_if_present(self._spark, self._weights_path, schemas.MODEL_WEIGHTS)

    def _models_by_weights(self, join_type: str) -> DataFrame:
        names_with_weights_df = self.weights().select("model_name").distinct()
        return self.models().join(names_with_weights_df, "model_name", join_type)

    def models_without_weights(self) -> DataFrame:
        """Return the models that have no weights and so cannot be used for scoring."""
        return self._models_by_weights("anti")

    def effects(self) -> DataFrame:
        """Return the ``effect`` on the margin per usable model and bucket, including intercepts."""
        effect = (col("idf") * col("coefficient")).alias("effect")
        weights_df = self.weights().join(self.models(), "model_name", "semi")
        intercepts_df = self._models_by_weights("semi")
        return weights_df.select("model_name", "bucket", effect).union(
            intercepts_df.select("model_name", lit(RECORD_BUCKET), "intercept")
        )

    def inventory(self) -> DataFrame:
        """Return each model's weight count and effective parameters (null if unparseable)."""
        metadata = from_json(
            "metadata_json",
            "paramMap map<string, string>, defaultParamMap map<string, string>",
        )

        def get_param(name: str, data_type: str):
            explicit = metadata["paramMap"][name]
            default = metadata["defaultParamMap"][name]
            return coalesce(explicit, default).try_cast(data_type)

        weight_counts_df = (
            self.weights().groupBy("model_name").agg(count("*").alias("n_weights"))
        )
        return (
            self.models()
            .join(weight_counts_df, "model_name", "left")
            .select(
                "model_name",
                "saved_at",
                coalesce("n_weights", lit(0)).alias("n_weights"),
                get_param("maxIter", "int").alias("max_iterations"),
                get_param("regParam", "double").alias("penalty"),
                get_param("threshold", "double").alias("threshold"),
            )
        )

    def newest_name(self, prefix: str = "") -> str | None:
        """Return the name of the latest usable model that starts with ``prefix``, or None."""
        usable_df = self._models_by_weights("semi").filter(
            col("model_name").startswith(prefix)
        )
        return usable_df.agg(
            F.max(struct("saved_at", "model_name"))["model_name"]
        ).first()[0]

    def load(self, name: str) -> LinearModel:
        """Load a model by name. Missing buckets get a weight of zero."""
        df = (
            self.models()
            .drop("saved_at")
            .unionByName(self.weights(), allowMissingColumns=True)
        )
        rows = df.filter(col("model_name") == name).toArrow()
        model_rows = rows.filter(rows["bucket"].is_null()).to_pylist()
        weights = rows.filter(rows["bucket"].is_valid())
        if not model_rows:
            raise ModelUnavailable(f"no model named {name!r} has been saved")
        if not weights.num_rows:
            raise ModelUnavailable(f"the model {name!r} has no weights")

        def to_dense(column: str) -> np.ndarray:
            values = np.zeros(NUM_BUCKETS)
            values[weights["bucket"].to_numpy()] = weights[column].to_numpy()
            return values

        try:
            metadata = json.loads(model_rows[0]["metadata_json"] or "{}")
        except json.JSONDecodeError:
            metadata = {}
        intercept = model_rows[0]["intercept"]
        return LinearModel(
            intercept, to_dense("idf"), to_dense("coefficient"), metadata
        )

    def require_unused(self, name: str) -> None:
        """Raise if the name is already registered, since published models are immutable."""
        if not self.models().filter(col("model_name") == name).isEmpty():
            raise OutputExists(f"a model named {name!r} has been published already")

    def publish(self, name: str, model: LinearModel) -> None:
        """Register a model under a new name.

        The ``saved_models`` row is written last, so readers never see a partially written model.
        Retrying after a failure overwrites any partial output.
        """
        if model.num_buckets != NUM_BUCKETS:
            raise BarbwatchError(
                f"the registry holds models of {NUM_BUCKETS} buckets only"
            )
        for path in (self._weights_path, self._models_path):
            entries = filesystem.list_names(self._spark, path)
            if not all(
                entry.startswith(("model_name=", "_", ".")) for entry in entries
            ):
                raise OutputExists(
                    f"{path} is not partitioned by model, so it can only be read"
                )
        self.require_unused(name)
        weights_df = model.weight_table(self._spark).filter(
            col("bucket") != RECORD_BUCKET
        )
        model_df = self._spark.range(1).select(
            current_timestamp().alias("saved_at"),
            lit(float(model.intercept)).alias("intercept"),
            lit(json.dumps(model.metadata)).alias("metadata_json"),
        )
        for df, path in (
            (weights_df, self._weights_path),
            (model_df, self._models_path),
        ):
            writer = df.withColumn("model_name", lit(name)).coalesce(1).write
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                path, mode="overwrite", partitionBy="model_name"
            )
