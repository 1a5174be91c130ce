"""Train the classifier on a stored feature table and evaluate it on the test split."""

import logging

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LinearSVC, NaiveBayes
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barbwatch.operators import roc
from barbwatch.operators.classifier import (
    DEFAULT_FIT_SETTINGS,
    FitSettings,
    fit_classifier,
    predict,
    require_both_classes,
)
from barbwatch.operators.labelling import class_balance
from barbwatch.operators.layout import run_concurrently
from barbwatch.operators.metrics import CELLS, REPORT_METRICS, with_report_metrics
from barbwatch.operators.sampling import (
    TEST,
    TRAIN,
    held_out_rows,
    train_rows,
    with_random_split,
    with_split,
)
from barbwatch.operators.scoring import score_vectors
from barbwatch.sources.feature_store import read_features, read_featurizer
from barbwatch.sources.filesystem import require_input_outside_output
from barbwatch.sources.model_store import (
    load_model,
    require_model_path_available,
    save_model,
)
from barbwatch.sources.tables import replace_table

log = logging.getLogger(__name__)


def _read_split(spark: SparkSession, feature_path: str) -> DataFrame:
    df = read_features(spark, feature_path)
    return with_split(df) if "record_id" in df.columns else with_random_split(df)


def _count_and_validate_splits(split_df: DataFrame) -> dict[str, int]:
    """Count the splits in one pass and validate that the train split contains both classes."""
    rows = class_balance(split_df, ["split"]).collect()
    class_counts = {row.split: (row.toxic, row.non_toxic) for row in rows}
    train_counts, test_counts = (
        class_counts.get(name, (0, 0)) for name in (TRAIN, TEST)
    )
    require_both_classes(*train_counts)
    return {
        "n_records": sum(train_counts) + sum(test_counts),
        "n_toxic": train_counts[0] + test_counts[0],
        "n_train": sum(train_counts),
        "n_test": sum(test_counts),
    }


def _evaluate_held_out(classifier: Transformer, split_df: DataFrame) -> DataFrame:
    return roc.evaluate(
        predict(classifier, held_out_rows(split_df)), score_col="margin"
    )


def _build_report(metrics_df: DataFrame, n_records: int, *group_cols: str) -> DataFrame:
    return with_report_metrics(metrics_df).select(
        *group_cols,
        lit(n_records).cast("long").alias("n_records"),
        (col("n_toxic") + col("n_non_toxic")).alias("n_test"),
        *CELLS,
        "auc",
        *REPORT_METRICS,
    )


def _fit_save_and_count(
    spark: SparkSession,
    feature_path: str,
    model_path: str,
    replace: bool,
    settings: FitSettings,
) -> tuple[PipelineModel, dict[str, int]]:
    require_model_path_available(spark, model_path, replace)
    split_df = _read_split(spark, feature_path)
    has_ids = "record_id" in split_df.columns
    feature_stages = (
        read_featurizer(spark, feature_path).as_mllib().stages if has_ids else []
    )
    sizes = _count_and_validate_splits(split_df)
    classifier = fit_classifier(train_rows(split_df), settings, classes_checked=True)
    model = PipelineModel([*feature_stages, classifier])
    save_model(spark, model, model_path, replace)
    return model, sizes


def fit_and_save(
    spark: SparkSession,
    feature_path: str,
    model_path: str,
    replace: bool = False,
    settings: FitSettings = DEFAULT_FIT_SETTINGS,
) -> PipelineModel:
    """Fit on the train split and save an end-to-end pipeline that scores raw text.

    Nothing is saved if the train split is missing a class, or if the path exists and ``replace``
    is False. For an external feature table without IDs or IDF weights, the pipeline contains
    only the classifier.
    """
    return _fit_save_and_count(spark, feature_path, model_path, replace, settings)[0]


def train(
    spark: SparkSession,
    feature_path: str,
    model_path: str,
    replace: bool = False,
    settings: FitSettings = DEFAULT_FIT_SETTINGS,
) -> DataFrame:
    """Like `fit_and_save`, but return one row with split sizes, iteration count and test AUC."""
    model, sizes = _fit_save_and_count(
        spark, feature_path, model_path, replace, settings
    )
    classifier = model.stages[-1]
    split_df = _read_split(spark, feature_path)
    log.info("saved a model at %s: %s", model_path, sizes)
    return _evaluate_held_out(classifier, split_df).select(
        *[lit(size).cast("long").alias(name) for name, size in sizes.items()],
        lit(classifier.summary.totalIterations).alias("iterations"),
        "auc",
    )


def evaluate(
    spark: SparkSession, feature_path: str, model_path: str | None = None
) -> DataFrame:
    """Return one row with the test split's confusion matrix, AUC, accuracy and weighted metrics.

    The split is derived from the record IDs, so it matches the one held out in training. The
    model at ``model_path`` must have been trained on this feature table. If no path is given, a
    model is fitted with the default settings.
    """
    split_df = _read_split(spark, feature_path)
    if model_path is None:
        n_records = _count_and_validate_splits(split_df)["n_records"]
        classifier = fit_classifier(train_rows(split_df), classes_checked=True)
    else:
        n_records = split_df.count()
        classifier = load_model(spark, model_path).stages[-1]
    return _build_report(_evaluate_held_out(classifier, split_df), n_records)


def compare_classifiers(
    spark: SparkSession, feature_path: str, report_path: str
) -> DataFrame:
    """Fit logistic regression, naive Bayes and a linear SVM on the same train split.

    Writes the `evaluate` metrics for each ``classifier``, overwriting any existing report. Returns
    each record with the three margins, where a positive margin predicts toxic.
    """
    require_input_outside_output(spark, feature_path, report_path)
    df = _read_split(spark, feature_path)
    n_records = _count_and_validate_splits(df)["n_records"]
    train_df = train_rows(df)

    def logistic():
        model = fit_classifier(train_df, classes_checked=True)
        return model.coefficients.toArray(), model.intercept

    def bayes():
        model = NaiveBayes(smoothing=1.0).fit(train_df)
        non_toxic_log_probs, toxic_log_probs = model.theta.toArray()
        return toxic_log_probs - non_toxic_log_probs, float(model.pi[1] - model.pi[0])

    def svm():
        model = LinearSVC(maxIter=30, regParam=0.01).fit(train_df)
        return model.coefficients.toArray(), model.intercept

    fit_fns = (logistic, bayes, svm)
    for fit_fn, model_params in zip(
        fit_fns, run_concurrently(spark, lambda fn: fn(), fit_fns)
    ):
        df = score_vectors(df, "features", *model_params).drop(
            "probability", "prediction"
        )
        df = df.withColumnRenamed("margin", f"{fit_fn.__name__}_margin")

    margin_cols = [
        col(f"{fit_fn.__name__}_margin").alias(fit_fn.__name__) for fit_fn in fit_fns
    ]
    unpivoted_df = held_out_rows(df).unpivot(
        "label", margin_cols, "classifier", "margin"
    )
    predictions_df = unpivoted_df.withColumn(
        "prediction", (col("margin") > 0).cast("double")
    )
    metrics_df = roc.evaluate(predictions_df, ["classifier"], "margin")
    replace_table(_build_report(metrics_df, n_records, "classifier"), report_path)
    return df.drop("clean_text", "features")
