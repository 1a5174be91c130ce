"""The parameters of a trained classifier, as stored in the model registry."""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

# The default feature vector size.
NUM_BUCKETS = 10_000

# Sentinel bucket outside the hash range. It represents the record itself and holds the intercept.
RECORD_BUCKET = -1


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A model whose margin is the intercept plus ``idf * coefficient`` of each token's bucket."""

    intercept: float
    idf: np.ndarray
    coefficients: np.ndarray
    metadata: dict = field(default_factory=dict)

    @classmethod
    def untrained(cls) -> "LinearModel":
        """Return an all-zero model, which predicts a probability of 0.5 for every text."""
        return cls(0.0, np.zeros(NUM_BUCKETS), np.zeros(NUM_BUCKETS))

    @classmethod
    def from_mllib(cls, model: PipelineModel) -> "LinearModel":
        """Extract weights and params from a pipeline that ends with IDF and classifier stages."""
        idf_stage, classifier = model.stages[-2:]
        metadata = {"paramMap": {}, "defaultParamMap": {}}
        for param, value in classifier.extractParamMap().items():
            section = "paramMap" if classifier.isSet(param) else "defaultParamMap"
            metadata[section][param.name] = value
        idf = idf_stage.getScalingVec().toArray()
        coefficients = classifier.coefficients.toArray()
        return cls(classifier.intercept, idf, coefficients, metadata)

    @property
    def num_buckets(self) -> int:
        return len(self.idf)

    @property
    def effects(self) -> np.ndarray:
        """The change in margin per additional token, for each bucket."""
        return self.idf * self.coefficients

    def weight_table(self, spark: SparkSession) -> DataFrame:
        """Return ``idf`` and ``coefficient`` per ``bucket``; `RECORD_BUCKET` has the intercept."""
        columns = {
            "bucket": pa.array([RECORD_BUCKET, *range(self.num_buckets)], pa.int32()),
            "idf": pa.array([None, *self.idf], pa.float64()),
            "coefficient": pa.array([self.intercept, *self.coefficients], pa.float64()),
        }
        return spark.createDataFrame(pa.table(columns))
