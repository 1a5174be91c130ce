"""Queries that run each streaming job until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from barbwatch.operators.sampling import held_out_rows, with_split
from barbwatch.plans.scoring import evaluate_registry
from barbwatch.queries import inputs
from barbwatch.queries import sql_parts as sql
from barbwatch.queries.inputs import CURRENT_MODEL, empty_if_model_unavailable
from barbwatch.scratch import scratch_path
from barbwatch.sources.model_store import ModelRegistry
from barbwatch.sources.tables import stream_table
from barbwatch.streaming import (
    counters,
    flareups,
    model_refresh,
    preprocess,
    review_join,
    scoring,
)

STREAM_PREPROCESS_FILES_SQL = f"""
WITH {sql.SAMPLE_VALUES}, {sql.labelled("sample_values")}
SELECT file_id, clean_text, label FROM labelled"""


def stream_preprocess_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and label a stream of raw CSV files, quarantining invalid files."""
    files = inputs.read_repartitioned_stream(spark, data_dir, "sample_files")
    output_dir = scratch_path(spark, "intake")
    preprocess.start_from_archive(files, output_dir).awaitTermination()
    return preprocess.read_labelled(spark, output_dir)


STREAM_SCORE_COMMENTS_SQL = f"""
WITH {sql.TERMS}, {sql.SCORED}
SELECT record_id, comment_id, community, probability
FROM scored WHERE model_name = '{CURRENT_MODEL}' AND probability > 0.5"""


@empty_if_model_unavailable(
    "record_id bigint, comment_id bigint, community string, probability double"
)
def stream_score_comments(
    spark: SparkSession, data_dir: str, *, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Score the comment stream and append flagged comments to a moderation table."""
    comments = inputs.read_repartitioned_stream(spark, data_dir, "raw_comments")
    registry = ModelRegistry(spark, data_dir)
    output_dir = scratch_path(spark, "flags")
    scoring.start_scoring(comments, registry, model_name, output_dir).awaitTermination()
    return scoring.read_flagged(spark, output_dir).drop("model_name")


STREAM_HOURLY_TOXICITY_SQL = f"""
WITH {sql.LABELLED}
SELECT community, to_timestamp(epoch(date_trunc('hour', {sql.to_utc("created_at")}))) AS hour_start,
       count(DISTINCT comment_id) AS n_comments,
       count(DISTINCT comment_id) FILTER (label = 1) AS n_toxic, n_toxic / n_comments AS toxic_rate
FROM labelled WHERE community IS NOT NULL AND created_at IS NOT NULL
GROUP BY community, hour_start"""


def stream_hourly_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate hourly total and toxic comment counts per community."""
    comments = stream_table(spark, data_dir, "raw_comments")
    output_dir = scratch_path(spark, "hourly")
    counters.start_hourly_toxicity(comments, output_dir).awaitTermination()
    return counters.hourly_table(spark, output_dir).read()


STREAM_THREAD_FLAREUPS_SQL = f"""
WITH {sql.LABELLED},
posts AS (
    SELECT thread_id, created_at, comment_id, epoch_us(created_at)
           - lag(epoch_us(created_at)) OVER (PARTITION BY thread_id ORDER BY created_at) AS pause
    FROM labelled WHERE label = 1 AND thread_id IS NOT NULL AND created_at IS NOT NULL),
runs AS (
    SELECT *, count(*) FILTER (pause > 3600000000)
              OVER (PARTITION BY thread_id ORDER BY created_at) AS run
    FROM posts)
SELECT thread_id, min(created_at) AS first_at, max(created_at) AS last_at,
       count(DISTINCT comment_id) AS n_comments
FROM runs GROUP BY thread_id, run HAVING n_comments >= 2"""


def stream_thread_flareups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect flare-ups by sessionizing incoming toxic comments per thread with a one-hour gap."""
    comments = stream_table(spark, data_dir, "raw_comments")
    output_dir = scratch_path(spark, "threads")
    flareups.start_flareups(comments, output_dir).awaitTermination()
    return flareups.flareup_table(spark, output_dir).read()


STREAM_REVIEW_JOIN_SQL = f"""
WITH {sql.LABELLED}
SELECT DISTINCT review_id, record_id, toxic, label, toxic = (label = 1) AS agrees
FROM reviews JOIN labelled USING (record_id) WHERE toxic IS NOT NULL"""


def stream_review_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the comment and review streams to monitor keyword label agreement with verdicts."""
    comments = stream_table(spark, data_dir, "raw_comments")
    output_dir = scratch_path(spark, "pairs")
    reviews = stream_table(spark, data_dir, "reviews")
    review_join.start_review_join(comments, reviews, output_dir).awaitTermination()
    return review_join.read_agreement(spark, output_dir)


STREAM_DAILY_METRICS_SQL = f"""
WITH {sql.PREDICTIONS}
SELECT run_name, {sql.to_utc("scored_at")}::DATE AS scored_date,
       {sql.confusion_counts_sql("label = 1", "score > 0.5")}, (tn + tp) / count(*) AS accuracy,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS toxic_f1
FROM predictions GROUP BY run_name, scored_date"""


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each model's daily confusion matrix, accuracy and toxic-class F1."""
    predictions = stream_table(spark, data_dir, "prediction_log")
    output_dir = scratch_path(spark, "daily")
    counters.start_daily_metrics(predictions, output_dir).awaitTermination()
    return counters.daily_table(spark, output_dir).read()


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train incrementally on incoming verdicts and evaluate published versions on held-out data."""
    comments = stream_table(spark, data_dir, "raw_comments")
    output_dir = scratch_path(spark, "refresh")
    reviews = stream_table(spark, data_dir, "reviews")
    registry = ModelRegistry(spark, output_dir)
    model_refresh.start_model_refresh(
        comments, reviews, registry, output_dir
    ).awaitTermination()
    held_out = held_out_rows(with_split(inputs.read_reviewed_comments(spark, data_dir)))
    metrics = evaluate_registry(registry, held_out)
    return model_refresh.published_versions(registry).join(metrics, "model_name")
