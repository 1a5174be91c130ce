"""Evaluation metrics for the classifiers in the prediction log, identified by ``run_name``."""

from pyspark.sql import DataFrame, SparkSession

from barbwatch.operators import bootstrap, metrics, prediction_log, roc
from barbwatch.plans import calibration
from barbwatch.queries import inputs
from barbwatch.queries import sql_parts as sql
from barbwatch.scratch import scratch_path
from barbwatch.sources.tables import read_table, table_path

_RUN = ["run_name"]

CONFUSION_MATRIX_SQL = f"""
WITH {sql.PREDICTIONS}
SELECT run_name, {sql.confusion_counts_sql("label = 1", "score > 0.5")}
FROM predictions GROUP BY run_name"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each classifier's true and false negatives and positives."""
    return metrics.confusion_matrix(inputs.read_predictions(spark, data_dir), _RUN)


PER_CLASS_METRICS_SQL = f"""
WITH {sql.PREDICTIONS}
SELECT run_name, class_label,
       count(*) FILTER (label = class_label) AS n_actual,
       count(*) FILTER (predicted = class_label) AS n_predicted,
       count(*) FILTER (label = class_label AND predicted = class_label) AS n_correct,
       coalesce(n_correct / nullif(n_predicted, 0), 0) AS "precision",
       coalesce(n_correct / nullif(n_actual, 0), 0) AS recall,
       coalesce(2 * n_correct / nullif(n_actual + n_predicted, 0), 0) AS f1
FROM (SELECT *, (score > 0.5)::INT AS predicted, unnest([0, 1]) AS class_label FROM predictions)
GROUP BY run_name, class_label"""


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1, which weighted averages can mask."""
    return metrics.per_class_metrics(confusion_matrix(spark, data_dir), _RUN)


CLASSIFICATION_REPORT_SQL = f"""
SELECT * FROM ({CONFUSION_MATRIX_SQL}) JOIN (
    SELECT run_name, sum(n_correct) / sum(n_actual) AS accuracy,
           sum(n_actual * "precision") / sum(n_actual) AS weighted_precision,
           sum(n_actual * recall) / sum(n_actual) AS weighted_recall,
           sum(n_actual * f1) / sum(n_actual) AS weighted_f1
    FROM ({PER_CLASS_METRICS_SQL}) GROUP BY run_name) USING (run_name)"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's confusion matrix, accuracy and weighted precision, recall and F1."""
    return metrics.with_report_metrics(confusion_matrix(spark, data_dir))


ACCURACY_SQL = f"SELECT run_name, accuracy FROM ({CLASSIFICATION_REPORT_SQL})"


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's fraction of correct predictions."""
    return classification_report(spark, data_dir).select(*_RUN, "accuracy")


WEIGHTED_PRECISION_SQL = (
    f"SELECT run_name, weighted_precision FROM ({CLASSIFICATION_REPORT_SQL})"
)


def weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's precision, weighted by class support."""
    return classification_report(spark, data_dir).select(*_RUN, "weighted_precision")


WEIGHTED_RECALL_SQL = (
    f"SELECT run_name, weighted_recall FROM ({CLASSIFICATION_REPORT_SQL})"
)


def weighted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's recall, weighted by class support."""
    return classification_report(spark, data_dir).select(*_RUN, "weighted_recall")


WEIGHTED_F1_SQL = f"SELECT run_name, weighted_f1 FROM ({CLASSIFICATION_REPORT_SQL})"


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's F1, weighted by class support."""
    return classification_report(spark, data_dir).select(*_RUN, "weighted_f1")


ROC_AUC_SQL = f"""
WITH {sql.PREDICTIONS},
{sql.auc_cte("(SELECT *, score > 0.5 AS flagged FROM predictions)", "run_name")}
SELECT run_name, n_toxic, n_non_toxic, auc FROM areas"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's exact ROC AUC, counting tied pairs as 0.5."""
    return roc.evaluate(inputs.read_predictions(spark, data_dir), _RUN).drop(
        *metrics.CELLS
    )


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each classifier's AUC from a ROC curve downsampled to about 1,000 points."""
    return roc.binned_auc(inputs.read_predictions(spark, data_dir), _RUN)


def auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each classifier's AUC to quantify sampling noise."""
    return bootstrap.auc_interval(inputs.read_predictions(spark, data_dir), _RUN)


ROC_PR_CURVE_SQL = f"""
WITH {sql.PREDICTIONS}
SELECT DISTINCT run_name, dense_rank() OVER so_far AS point, score,
       (sum(label) OVER so_far)::BIGINT AS tp, (sum(1 - label) OVER so_far)::BIGINT AS fp,
       tp / nullif(sum(label) OVER run, 0) AS recall,
       fp / nullif(sum(1 - label) OVER run, 0) AS false_positive_rate,
       tp / (tp + fp) AS "precision"
FROM predictions
WINDOW run AS (PARTITION BY run_name), so_far AS (PARTITION BY run_name ORDER BY score DESC)"""


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's full ROC and precision-recall curves."""
    return roc.curve_points(inputs.read_predictions(spark, data_dir), _RUN)


THRESHOLD_SWEEP_SQL = f"""
WITH {sql.PREDICTIONS},
cells AS (
    SELECT run_name, threshold_pct,
           {sql.confusion_counts_sql("label = 1", "score > threshold_pct / 100")},
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM predictions)
    GROUP BY run_name, threshold_pct)
SELECT *, row_number() OVER (
    PARTITION BY run_name ORDER BY f1 DESC, threshold_pct DESC) = 1 AS is_best
FROM cells"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare decision thresholds per classifier, and mark the one with the best toxic-class F1."""
    return metrics.sweep_thresholds(inputs.read_predictions(spark, data_dir), _RUN)


CALIBRATION_BINS_SQL = f"""
WITH {sql.PREDICTIONS}
SELECT run_name, least(floor(score * 10), 9)::INT AS score_bin, count(*) AS n_predictions,
       avg(score) AS mean_score, avg(label) AS toxic_rate, avg((score - label) ** 2) AS brier
FROM predictions GROUP BY ALL"""


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each classifier's probabilities with the observed toxic rate per score bin."""
    return metrics.calibration_curve(inputs.read_predictions(spark, data_dir), _RUN)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each classifier's score quantiles for use as review thresholds."""
    valid_df = prediction_log.filter_valid_scores(
        read_table(spark, data_dir, "prediction_log")
    )
    return metrics.score_quantiles(
        prediction_log.deduplicate_deliveries(valid_df, *_RUN, "score"), _RUN
    )


METRICS_BY_COMMUNITY_SQL = f"""
WITH {sql.PREDICTIONS},
located AS (
    SELECT run_name, community, label, score, score > 0.5 AS flagged
    FROM predictions LEFT JOIN raw_comments USING (record_id)),
{sql.auc_cte("located", "run_name, community")}
SELECT run_name, community, n_toxic + n_non_toxic AS n_predictions, n_toxic,
       fp / nullif(n_non_toxic, 0) AS false_positive_rate,
       fn / nullif(n_toxic, 0) AS false_negative_rate, auc
FROM areas"""


def metrics_by_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's error rates and AUC by community to find where it underperforms."""
    predictions_df = inputs.read_predictions(spark, data_dir, keep=["record_id"])
    return prediction_log.error_rates_by(
        predictions_df, inputs.comments(spark, data_dir), "community"
    )


WORST_ERRORS_SQL = f"""
WITH {sql.PREDICTIONS}
SELECT run_name, if(label = 1, 'false_negative', 'false_positive') AS error_kind,
       row_number() OVER (PARTITION BY run_name, label
                          ORDER BY if(label = 1, score, -score), prediction_id)::INT AS rank,
       prediction_id, score, body
FROM predictions LEFT JOIN raw_comments USING (record_id)
WHERE (label = 1) <> (score > 0.5) QUALIFY rank <= 20"""


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each classifier's most confident misclassifications with the comment text."""
    predictions_df = inputs.read_predictions(spark, data_dir, keep=["record_id"])
    errors_df = prediction_log.most_confident_errors(
        predictions_df, inputs.comments(spark, data_dir)
    )
    return errors_df.select(
        *_RUN, "error_kind", "rank", "prediction_id", "score", "body"
    )


def score_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each classifier's scores with a stored monotonic map to observed toxic rates."""
    log_path = table_path(data_dir, "prediction_log")
    job_dir = scratch_path(spark, "calibration")
    calibration.fit_calibration_maps(spark, log_path, f"{job_dir}/maps")
    return calibration.calibrate_scores(
        spark, log_path, f"{job_dir}/maps", f"{job_dir}/scores"
    )
