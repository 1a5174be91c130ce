"""Inference and monitoring queries. Models are loaded from the registry, never trained here."""

from pyspark.sql import DataFrame, SparkSession

from barbwatch.functions.numeric import safe_divide
from barbwatch.operators import monitoring, scoring
from barbwatch.operators.cleaning import tokenize
from barbwatch.operators.layout import repartition_small_scan
from barbwatch.operators.ranking import with_bodies
from barbwatch.operators.vocabulary import summarize_buckets
from barbwatch.plans.scoring import evaluate_registry, score_corpus
from barbwatch.queries import inputs
from barbwatch.queries import sql_parts as sql
from barbwatch.queries.inputs import (
    CURRENT_MODEL,
    PREVIOUS_MODEL,
    empty_if_model_unavailable,
)
from barbwatch.queries.words import HASH_COLLISION_REPORT_SQL
from barbwatch.scratch import scratch_path
from barbwatch.sources.model_store import ModelRegistry
from barbwatch.sources.tables import read_table

_SCORED = f"{sql.TERMS}, {sql.SCORED}"
_IN_USE = f"model_name = '{CURRENT_MODEL}'"


def _scored_comments(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    model = ModelRegistry(spark, data_dir).load(model_name)
    return scoring.score(inputs.read_tokenized_comments(spark, data_dir), model)


SCORE_COMMENTS_SQL = f"""
WITH {_SCORED}
SELECT record_id, margin, probability, (probability > 0.5)::DOUBLE AS prediction
FROM scored WHERE {_IN_USE}"""


@empty_if_model_unavailable(
    "record_id bigint, margin double, probability double, prediction double"
)
def score_comments(
    spark: SparkSession, data_dir: str, *, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Score the full corpus with a saved model and write the scores."""
    output_path = scratch_path(spark, "scores")
    return score_corpus(
        spark, data_dir, model_name, inputs.comments_path(data_dir), output_path
    )


SCORE_CONVERSATIONS_SQL = f"""
WITH turns AS MATERIALIZED (SELECT *, row_number() OVER () AS record_id FROM conversations),
{sql.labelled("turns", "text")}, {sql.TOKENS}, {sql.BUCKETS}, {sql.SCORED}
SELECT conv_id, count(*) AS n_turns, count(*) FILTER (probability > 0.5) AS n_flagged,
       max(probability) AS max_probability, avg(probability) AS mean_probability,
       min(turn) FILTER (probability > 0.5) AS first_flagged_turn
FROM scored WHERE {_IN_USE} GROUP BY conv_id"""


@empty_if_model_unavailable(
    "conv_id bigint, n_turns bigint, n_flagged bigint, max_probability double, "
    "mean_probability double, first_flagged_turn bigint"
)
def score_conversations(
    spark: SparkSession, data_dir: str, *, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Score chat turns with the comment classifier and summarize toxicity per conversation."""
    model = ModelRegistry(spark, data_dir).load(model_name)
    turns = tokenize(
        repartition_small_scan(read_table(spark, data_dir, "conversations")), "text"
    )
    return monitoring.summarize_conversations(scoring.score(turns, model))


SAVED_MODEL_EVALUATION_SQL = f"""
WITH {_SCORED}, {sql.VERDICTS},
decided AS (
    SELECT model_name, verdict::INT AS label, round(margin, 6) AS score,
           probability > 0.5 AS flagged
    FROM scored JOIN verdicts USING (record_id)),
{sql.auc_cte("decided", "model_name")}
SELECT model_name, coalesce(tn, 0) AS tn, coalesce(fp, 0) AS fp, coalesce(fn, 0) AS fn,
       coalesce(tp, 0) AS tp, (tn + tp) / (tn + fp + fn + tp) AS accuracy, auc
FROM saved_models SEMI JOIN model_weights USING (model_name) LEFT JOIN areas USING (model_name)"""


def saved_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved model against moderator verdicts."""
    return evaluate_registry(
        ModelRegistry(spark, data_dir), inputs.read_reviewed_comments(spark, data_dir)
    )


MODEL_DISAGREEMENT_SQL = f"""
WITH {_SCORED},
paired AS (
    SELECT a.community, a.probability AS was, b.probability AS now
    FROM scored AS a JOIN scored AS b USING (record_id)
    WHERE a.model_name = '{PREVIOUS_MODEL}' AND b.model_name = '{CURRENT_MODEL}')
SELECT community, count(*) FILTER (was > 0.5 AND now > 0.5) AS n_both,
       count(*) FILTER (was > 0.5 AND now <= 0.5) AS n_only_old,
       count(*) FILTER (was <= 0.5 AND now > 0.5) AS n_only_new,
       count(*) FILTER (was <= 0.5 AND now <= 0.5) AS n_neither,
       avg(abs(was - now)) AS mean_abs_change
FROM paired GROUP BY community"""


@empty_if_model_unavailable(
    "community string, n_both bigint, n_only_old bigint, n_only_new bigint, n_neither bigint, "
    "mean_abs_change double"
)
def model_disagreement(
    spark: SparkSession,
    data_dir: str,
    *,
    old: str = PREVIOUS_MODEL,
    new: str = CURRENT_MODEL,
) -> DataFrame:
    """Compare the predictions of two saved models by community."""
    models = map(ModelRegistry(spark, data_dir).load, (old, new))
    return scoring.compare_models(
        inputs.read_tokenized_comments(spark, data_dir), *models, ["community"]
    )


EXPLAIN_FLAGS_SQL = f"""
WITH {_SCORED},
contributions AS (
    SELECT record_id, token, count(*)::INT AS n_occurrences,
           count(*) * idf * coefficient AS contribution
    FROM occurrences JOIN buckets USING (token) JOIN model_weights USING (bucket)
    WHERE {_IN_USE}
      AND record_id IN (SELECT record_id FROM scored WHERE {_IN_USE} AND probability > 0.5)
    GROUP BY record_id, token, idf, coefficient)
SELECT record_id, row_number() OVER (
           PARTITION BY record_id ORDER BY round(contribution, 6) DESC, token)::INT AS rank,
       token, n_occurrences, contribution
FROM contributions WHERE contribution > 0 QUALIFY rank <= 3"""


@empty_if_model_unavailable(
    "record_id bigint, rank int, token string, n_occurrences int, contribution double"
)
def explain_flags(
    spark: SparkSession, data_dir: str, *, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Return the top three tokens by positive score contribution for each flagged comment."""
    model = ModelRegistry(spark, data_dir).load(model_name)
    flagged = scoring.filter_flagged(
        scoring.score(inputs.read_tokenized_comments(spark, data_dir), model)
    )
    return scoring.top_contributions(flagged, model)


MODEL_TOP_BUCKETS_SQL = f"""
SELECT model_name, if(effect > 0, 'toxic', 'non_toxic') AS direction,
       row_number() OVER (
           PARTITION BY model_name, effect > 0 ORDER BY abs(effect) DESC, bucket)::INT AS rank,
       bucket, effect, top_token, top_occurrences / n_occurrences AS top_share
FROM (SELECT *, idf * coefficient AS effect FROM model_weights)
LEFT JOIN ({HASH_COLLISION_REPORT_SQL}) USING (bucket)
WHERE effect <> 0 QUALIFY rank <= 50"""


def model_top_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's most influential hash buckets with the most frequent token in each."""
    top_buckets = scoring.get_top_buckets(ModelRegistry(spark, data_dir).weights())
    return top_buckets.join(
        summarize_buckets(inputs.read_tokenized_comments(spark, data_dir)),
        "bucket",
        "left",
    ).select(
        "model_name",
        "direction",
        "rank",
        "bucket",
        "effect",
        "top_token",
        safe_divide("top_occurrences", "n_occurrences").alias("top_share"),
    )


REVIEW_QUEUE_SQL = f"""
WITH {_SCORED}
SELECT community, row_number() OVER (
           PARTITION BY community ORDER BY round(margin, 6) DESC, record_id)::INT AS rank,
       record_id, margin, body
FROM scored
WHERE {_IN_USE} AND probability > 0.5 AND community IS NOT NULL
  AND record_id NOT IN (SELECT record_id FROM reviews WHERE toxic IS NOT NULL)
QUALIFY rank <= 20"""


@empty_if_model_unavailable(
    "community string, rank int, record_id bigint, margin double, body string"
)
def review_queue(
    spark: SparkSession, data_dir: str, *, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Return each community's 20 highest-scoring flagged comments that have no verdict yet."""
    scored = _scored_comments(spark, data_dir, model_name)
    predictions = scored.select("community", "record_id", "margin", "prediction")
    ranked = monitoring.queue_for_review(predictions, inputs.reviews(spark, data_dir))
    queue = with_bodies(ranked, inputs.comments(spark, data_dir))
    return queue.select("community", "rank", "record_id", "margin", "body")


SCORE_DRIFT_SQL = f"""
WITH {_SCORED},
in_use AS (SELECT dump_file, probability FROM scored WHERE {_IN_USE}),
shares AS (
    SELECT dump_file, bin,
           (count(*) FILTER (least(floor(probability * 10), 9) = bin) + 1) / (count(*) + 10) AS p
    FROM (SELECT *, unnest(range(10)) AS bin FROM in_use) GROUP BY ALL),
stability AS (
    SELECT dump_file, sum((p - q) * ln(p / q)) AS psi
    FROM (SELECT *, first(p) OVER (PARTITION BY bin ORDER BY dump_file) AS q FROM shares)
    GROUP BY dump_file)
SELECT dump_file, count(*) AS n_records, avg(probability) AS mean_probability,
       avg((probability > 0.5)::INT) AS flagged_rate, psi
FROM in_use JOIN stability USING (dump_file) GROUP BY dump_file, psi"""


@empty_if_model_unavailable(
    "dump_file string, n_records bigint, mean_probability double, flagged_rate double, psi double"
)
def score_drift(
    spark: SparkSession, data_dir: str, *, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Measure score distribution drift (PSI) across dump files as a retraining signal."""
    return monitoring.compute_score_drift(
        _scored_comments(spark, data_dir, model_name), "dump_file"
    )
