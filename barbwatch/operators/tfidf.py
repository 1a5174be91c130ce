"""Hashed TF-IDF features, as MLlib vectors for training and as rows for analysis.

Feature hashing needs no vocabulary, so the only shared state is one IDF weight per bucket.
"""

from dataclasses import dataclass

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, SQLTransformer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    sqrt,
    try_divide,
    var_pop,
)

from barbwatch.functions import text
from barbwatch.functions.numeric import inverse_document_frequency
from barbwatch.functions.vectors import explode_vector, vector_indices
from barbwatch.model import NUM_BUCKETS, RECORD_BUCKET
from barbwatch.scratch import materialize


def _build_hashing_tf(tokens_col: str, num_buckets: int) -> HashingTF:
    return HashingTF(
        numFeatures=num_buckets, inputCol=tokens_col, outputCol="term_counts"
    )


def with_term_counts(
    tokenized: DataFrame, tokens_col: str = "tokens", num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Add ``term_counts``, a sparse vector of token counts per bucket. Collisions are summed."""
    return _build_hashing_tf(tokens_col, num_buckets).transform(tokenized)


def with_bucket(tokens: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Add the HashingTF ``bucket`` of each ``token``. SQL's ``hash`` gives different buckets."""
    hashed = with_term_counts(
        tokens.withColumn("alone", array("token")), "alone", num_buckets
    )
    bucket = explode(vector_indices("term_counts"))
    return hashed.withColumn("bucket", bucket).drop("alone", "term_counts")


def build_scaler(
    factors: np.ndarray, input_col: str, output_col: str
) -> ElementwiseProduct:
    """Build a stage that multiplies a vector element-wise by ``factors``, preserving sparsity."""
    scaler = ElementwiseProduct().setScalingVec(Vectors.dense(factors))
    return scaler.setInputCol(input_col).setOutputCol(output_col)


def fit_idf(term_counts: DataFrame, num_buckets: int = NUM_BUCKETS) -> np.ndarray:
    """Compute the inverse document frequency of each bucket in ``term_counts``."""
    try:
        return IDF(inputCol="term_counts").fit(term_counts).idf.toArray()
    except Py4JJavaError:
        if not term_counts.isEmpty():
            raise
    # MLlib fails on an empty corpus, where every weight is ln(1 / 1) = 0.
    return np.zeros(num_buckets)


@dataclass(frozen=True, eq=False)
class Featurizer:
    """IDF weights and tokenizer settings for converting raw text to TF-IDF ``features``."""

    idf: np.ndarray
    separator: str = text.SPACE
    text_col: str = "body"

    def _weighting(self) -> ElementwiseProduct:
        return build_scaler(self.idf, "term_counts", "features")

    def weigh(self, term_counts: DataFrame) -> DataFrame:
        """Add ``features`` by applying the IDF weights to the existing ``term_counts`` column."""
        return self._weighting().transform(term_counts)

    def recount(self, features: DataFrame) -> DataFrame:
        """Reconstruct ``term_counts`` from stored ``features``, up to floating-point error."""
        if self.idf.all():
            return build_scaler(1 / self.idf, "features", "term_counts").transform(
                features
            )
        # A zero IDF weight cannot be inverted, so rehash the stored text instead.
        tokenized = features.withColumn(
            "tokens", text.split_tokens("clean_text", self.separator)
        )
        return with_term_counts(tokenized, num_buckets=len(self.idf)).drop("tokens")

    def tokenizer_sql(self) -> str:
        """Return SQL that cleans and tokenizes the text, dropping rows with no letters."""
        normalized_sql = text.normalize_sql(self.text_col)
        cleaned_sql = (
            f"SELECT *, explode(array({normalized_sql})) clean_text FROM __THIS__"
        )
        tokens_sql = f"split(clean_text, r'{self.separator}')"
        return (
            f"SELECT *, {tokens_sql} tokens FROM ({cleaned_sql}) WHERE clean_text <> ''"
        )

    def as_mllib(self, *extra_stages: Transformer) -> PipelineModel:
        """Build a pipeline that featurizes raw text and then applies ``extra_stages``.

        Featurization uses only built-in MLlib stages, which can be loaded without this library.
        """
        tokenizer = SQLTransformer().setStatement(self.tokenizer_sql())
        hasher = _build_hashing_tf("tokens", len(self.idf))
        return PipelineModel([tokenizer, hasher, self._weighting(), *extra_stages])


def explode_term_counts(term_counts: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per record and non-zero ``bucket``, with ``tf`` and ``keep_cols``."""
    exploded = term_counts.select(
        *keep_cols, explode_vector("term_counts").alias("bucket", "tf")
    )
    return exploded.withColumn("tf", col("tf").cast("int"))


def with_idf(frequencies: DataFrame) -> DataFrame:
    """Add ``idf`` from ``n_records`` and ``doc_freq``."""
    idf = inverse_document_frequency(col("n_records"), col("doc_freq"))
    return frequencies.withColumn("idf", idf)


def compute_document_frequencies(
    term_counts: DataFrame, num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Compute ``n_records``, ``doc_freq`` and ``idf`` in a single pass.

    Returns exactly one row per ``bucket``, including empty buckets.
    """
    buckets = array_append(vector_indices("term_counts"), RECORD_BUCKET)
    observed = term_counts.select(
        explode(buckets).alias("bucket"), lit(1).alias("records")
    )
    all_buckets = term_counts.sparkSession.range(
        RECORD_BUCKET, num_buckets, numPartitions=1
    ).select(col("id").cast("int").alias("bucket"), lit(0).alias("records"))
    counts = (
        observed.union(all_buckets)
        .groupBy("bucket")
        .agg(F.sum("records").alias("doc_freq"))
    )
    # Every record includes RECORD_BUCKET, so the maximum doc_freq is the total record count.
    # The unpartitioned window is small: one row per bucket.
    with_total = counts.withColumn(
        "n_records", F.max("doc_freq").over(Window.partitionBy())
    )
    term_buckets = with_total.filter(col("bucket") != RECORD_BUCKET)
    return with_idf(term_buckets.select("bucket", "n_records", "doc_freq"))


def compute_tfidf_weights(
    term_counts: DataFrame,
    fitted_on: DataFrame,
    id_col: str = "record_id",
    num_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Compute ``tf`` and ``weight`` per record and bucket, using the IDF of ``fitted_on``.

    The IDF table always has ``num_buckets`` rows, so it is broadcast to avoid shuffling records.
    """
    idf = materialize(
        compute_document_frequencies(fitted_on, num_buckets).select("bucket", "idf")
    )
    joined = explode_term_counts(term_counts, id_col).join(broadcast(idf), "bucket")
    return joined.select(
        id_col, "bucket", "tf", (col("tf") * col("idf")).alias("weight")
    )


def summarize_features(features: DataFrame) -> DataFrame:
    """Compute each observed bucket's weight statistics across all records and per label.

    Only stored sparse entries are read; implicit zeros are accounted for analytically.
    """
    is_toxic = col("label") == 1
    weight = col("weight")
    n_records, n_toxic = features.agg(count("*"), count_if(is_toxic)).first()
    n_stored = count("*")
    # Sum of squared deviations of two pooled samples: the stored weights and the implicit zeros.
    squared_deviations = n_stored * (
        var_pop(weight) + avg(weight) ** 2 * (n_records - n_stored) / max(n_records, 1)
    )

    def compute_mean(weights, record_count: int):
        return try_divide(F.sum(weights), lit(record_count))

    return (
        features.select("label", explode_vector("features").alias("bucket", "weight"))
        .groupBy("bucket")
        .agg(
            count_if(weight > 0).alias("n_nonzero"),
            compute_mean(weight, n_records).alias("mean_weight"),
            sqrt(try_divide(squared_deviations, lit(n_records - 1))).alias(
                "stddev_weight"
            ),
            F.max(weight).alias("max_weight"),
            compute_mean(weight * col("label"), n_toxic).alias("mean_toxic"),
            compute_mean(weight * (1 - col("label")), n_records - n_toxic).alias(
                "mean_non_toxic"
            ),
        )
    )
