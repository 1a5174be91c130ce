"""Hashed TF-IDF features in long format, with one row per record and bucket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, avg, col, count, inline, rint, size

from barbwatch.functions.vectors import (
    explode_vector,
    vector_indices,
    vector_values,
    vector_sum,
)
from barbwatch.operators import tfidf
from barbwatch.operators.cleaning import with_content_words
from barbwatch.operators.layout import repartition_small_scan
from barbwatch.plans.features import build_features
from barbwatch.plans.preprocess import clean_raw_table
from barbwatch.queries import inputs
from barbwatch.queries import sql_parts as sql
from barbwatch.scratch import scratch_path, stash
from barbwatch.sources.feature_store import read_features, read_featurizer


def _term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.with_term_counts(inputs.read_tokenized_comments(spark, data_dir))


HASHED_TF_SQL = f"WITH {sql.TERMS} SELECT record_id, bucket, tf FROM terms"


def hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each comment's tokens in 10,000 hash buckets."""
    return tfidf.explode_term_counts(_term_counts(spark, data_dir), "record_id")


IDF_FIT_SQL = f"""
WITH {sql.TERMS}
SELECT bucket::INT AS bucket, count(record_id) AS doc_freq,
       ln(((SELECT count(*) FROM labelled) + 1) / (doc_freq + 1)) AS idf
FROM range(10000) AS every(bucket) LEFT JOIN terms USING (bucket) GROUP BY bucket"""


def idf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the inverse document frequency of every hash bucket over the whole corpus."""
    return tfidf.compute_document_frequencies(_term_counts(spark, data_dir)).drop(
        "n_records"
    )


TFIDF_FEATURES_SQL = f"""
WITH {sql.TERMS}, {sql.WEIGHTS}
SELECT record_id, bucket, weight FROM weights"""


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the featurizer used by saved models and apply it to the raw comments."""
    featurizer = tfidf.Featurizer(tfidf.fit_idf(_term_counts(spark, data_dir)))
    features_df = featurizer.as_mllib().transform(
        repartition_small_scan(inputs.comments(spark, data_dir))
    )
    return features_df.select(
        "record_id", explode_vector("features").alias("bucket", "weight")
    )


FEATURE_JOB_SQL = f"""
WITH {sql.TERMS}, {sql.WEIGHTS}
SELECT record_id, bucket, label, tf, weight FROM weights JOIN labelled USING (record_id)"""


def feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training feature table from cleaned text and return its weights."""
    cleaned_path = scratch_path(spark, "cleaned")
    feature_path = scratch_path(spark, "features")
    clean_raw_table(spark, inputs.comments_path(data_dir), cleaned_path)
    build_features(spark, cleaned_path, feature_path)
    df = read_featurizer(spark, feature_path).recount(
        read_features(spark, feature_path)
    )
    entries = arrays_zip(
        vector_indices("features"),
        vector_values("term_counts"),
        vector_values("features"),
    )
    exploded_df = df.select(
        "record_id", "label", inline(entries).alias("bucket", "tf", "weight")
    )
    tf = rint("tf").cast("int").alias("tf")
    return exploded_df.select("record_id", "bucket", "label", tf, "weight")


FEATURE_PARQUET_SCAN_SQL = f"""
WITH {sql.TERMS}, {sql.WEIGHTS}
SELECT record_id, clean_text, label, count(*)::INT AS n_buckets, sum(weight) AS total_weight
FROM weights JOIN labelled USING (record_id) GROUP BY ALL"""


def feature_parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back the feature table and return each comment's bucket count and total weight."""
    return read_features(spark, inputs.build_feature_table(spark, data_dir)).select(
        "record_id",
        "clean_text",
        "label",
        size(vector_indices("features")).alias("n_buckets"),
        vector_sum("features").alias("total_weight"),
    )


FEATURE_PARQUET_SINK_SQL = f"""
SELECT label, count(*) AS n_records, sum(n_buckets)::BIGINT AS n_weights,
       avg(total_weight) AS mean_total_weight
FROM ({FEATURE_PARQUET_SCAN_SQL}) GROUP BY label"""


def feature_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table and summarize its vectors and weights per label."""
    return (
        feature_parquet_scan(spark, data_dir)
        .groupBy("label")
        .agg(
            count("*").alias("n_records"),
            F.sum("n_buckets").alias("n_weights"),
            avg("total_weight").alias("mean_total_weight"),
        )
    )


FEATURE_TABLE_SUMMARY_SQL = f"""
WITH {sql.TERMS}, {sql.WEIGHTS},
sums AS (
    SELECT bucket, count(*) FILTER (weight > 0) AS n_nonzero, max(weight) AS max_weight,
           sum(weight) AS total, sum(weight * weight) AS squares,
           sum(weight * label) AS toxic_total, sum(weight * (1 - label)) AS non_toxic_total,
           (SELECT count(*) FROM labelled) AS n, (SELECT sum(label) FROM labelled) AS n_toxic
    FROM weights JOIN labelled USING (record_id) GROUP BY bucket)
SELECT bucket, n_nonzero, total / n AS mean_weight,
       sqrt((squares - total * total / n) / nullif(n - 1, 0)) AS stddev_weight, max_weight,
       toxic_total / nullif(n_toxic, 0) AS mean_toxic,
       non_toxic_total / nullif(n - n_toxic, 0) AS mean_non_toxic
FROM sums"""


def feature_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each bucket's weights in the stored feature table, overall and per label."""
    return tfidf.summarize_features(
        read_features(spark, inputs.build_feature_table(spark, data_dir))
    )


FROZEN_IDF_FEATURES_SQL = f"""
WITH {sql.TERMS},
earlier AS (
    SELECT record_id FROM labelled WHERE dump_file < (SELECT max(dump_file) FROM raw_comments)),
frequencies AS (
    SELECT bucket, count(*) AS doc_freq FROM terms JOIN earlier USING (record_id) GROUP BY bucket)
SELECT record_id, bucket, tf,
       tf * ln(((SELECT count(*) FROM earlier) + 1) / (coalesce(doc_freq, 0) + 1)) AS weight
FROM terms ANTI JOIN earlier USING (record_id) LEFT JOIN frequencies USING (bucket)"""


def frozen_idf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featurize the latest dump using IDF weights fitted only on earlier dumps."""
    dump_col = col("dump_file")
    (latest_dump,) = inputs.comments(spark, data_dir).agg(F.max(dump_col)).first()
    tf_df = _term_counts(spark, data_dir)
    return tfidf.compute_tfidf_weights(
        tf_df.filter(dump_col == latest_dump),
        fitted_on=tf_df.filter(dump_col < latest_dump),
    )


STOPWORD_FREE_TFIDF_SQL = f"""
WITH {sql.LABELLED}, {sql.CONTENT_WORDS}, {sql.BUCKETS}, {sql.WEIGHTS}
SELECT record_id, bucket, tf, weight FROM weights"""


def stopword_free_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hashed TF-IDF features after removing stop words."""
    words_df = with_content_words(inputs.read_tokenized_comments(spark, data_dir))
    tf_df = tfidf.with_term_counts(words_df, "content_words")
    tf_df = stash(tf_df.select("record_id", "term_counts"))
    return tfidf.compute_tfidf_weights(tf_df, fitted_on=tf_df)
