"""Training queries for the default classifier and its label, feature and estimator variants."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from barbwatch.functions.keywords import remove_keywords
from barbwatch.model import LinearModel
from barbwatch.operators import experiments
from barbwatch.operators.classifier import fit_classifier, predict
from barbwatch.operators.keyword_weights import keyword_odds
from barbwatch.operators.labelling import get_latest_verdicts, with_hits, with_label
from barbwatch.operators.layout import repartition_small_scan
from barbwatch.operators.ridge import fit_ridge
from barbwatch.operators.sampling import held_out_rows, train_rows, with_split
from barbwatch.plans import end_to_end, release, training
from barbwatch.queries import inputs
from barbwatch.scratch import scratch_path
from barbwatch.sources.feature_store import read_features
from barbwatch.sources.model_store import load_model
from barbwatch.sources.tables import table_path

_SCORES = ("split", "probability", "prediction")


def _train_and_save_default_model(spark: SparkSession, data_dir: str) -> str:
    model_path = scratch_path(spark, "model")
    training.fit_and_save(
        spark, inputs.build_feature_table(spark, data_dir), model_path
    )
    return model_path


def training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the feature table and save the model; report split sizes and held-out AUC."""
    features_path = inputs.build_feature_table(spark, data_dir)
    return training.train(spark, features_path, scratch_path(spark, "model"))


def evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the classifier's held-out confusion matrix, AUC, accuracy and weighted metrics."""
    return training.evaluate(spark, inputs.build_feature_table(spark, data_dir))


def classifier_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression with naive Bayes and a linear SVM on the same split."""
    features_path = inputs.build_feature_table(spark, data_dir)
    return training.compare_classifiers(
        spark, features_path, scratch_path(spark, "comparison")
    )


def dumps_to_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from the monthly dumps to a saved model and its report."""
    return end_to_end.run_all(
        spark, [inputs.comments_path(data_dir)], scratch_path(spark, "run")
    )


def logreg_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier on the train split and return the mean log loss per iteration."""
    features = read_features(spark, inputs.build_feature_table(spark, data_dir))
    loss_history = fit_classifier(
        train_rows(with_split(features))
    ).summary.objectiveHistory
    return spark.tvf.posexplode(lit(loss_history)).toDF("iteration", "objective")


def logreg_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test split using a classifier and IDF weights fitted on the train split only."""
    scored = held_out_rows(
        experiments.holdout_predictions(inputs.labelled(spark, data_dir))
    )
    return scored.select("record_id", "label", "margin", "probability", "prediction")


def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the classifier, then return the reloaded weights."""
    model = load_model(spark, _train_and_save_default_model(spark, data_dir))
    return LinearModel.from_mllib(model).weight_table(spark)


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, then score the raw comments using only the reloaded model."""
    model = load_model(spark, _train_and_save_default_model(spark, data_dir))
    scored = with_split(
        with_label(
            predict(model, repartition_small_scan(inputs.comments(spark, data_dir)))
        )
    )
    return scored.select(
        "record_id", "label", "split", "margin", "probability", "prediction"
    )


def final_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the release model on the full corpus, publish it and return its weights."""
    registry_path = scratch_path(spark, "registry")
    return release.release_keyword_model(
        spark, inputs.comments_path(data_dir), registry_path, "release"
    )


def ridge_logreg_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit to convergence with an L2 penalty, so the model doesn't depend on the iteration limit."""
    fit_fn = partial(fit_ridge, penalty=0.01)
    model = experiments.fit_on_all(inputs.labelled(spark, data_dir), fit_fn)
    objective = lit(model.metadata["objective"]).alias("objective")
    return model.weight_table(spark).select("bucket", "coefficient", objective)


def train_on_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on moderator verdicts to capture toxicity that keyword labels miss."""
    scored = experiments.holdout_predictions(
        inputs.read_reviewed_comments(spark, data_dir), keep=["verdict"]
    )
    return scored.select("record_id", "verdict", *_SCORES)


def class_weighted_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on verdicts with balanced class weights to compensate for class imbalance."""
    fit_fn = partial(fit_ridge, penalty=0.1, balance_classes=True)
    reviewed = inputs.read_reviewed_comments(spark, data_dir)
    scored = experiments.holdout_predictions(reviewed, fit_fn, keep=["verdict"])
    return scored.select("record_id", "verdict", *_SCORES)


def train_on_document_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the default classifier on the pre-labelled document corpus and score the documents."""
    documents = inputs.read_labelled_documents(spark, data_dir)
    labelled = documents.withColumn("label", col("toxic").cast("double"))
    scored = experiments.holdout_predictions(labelled, id_col="doc_id", keep=["toxic"])
    return scored.select("doc_id", "toxic", *_SCORES)


def keyword_masked_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with keywords removed from the features to assess the model without label leakage."""
    masked = (
        inputs.labelled(spark, data_dir)
        .withColumn("tokens", remove_keywords("tokens"))
        .withColumn("n_tokens_left", size("tokens"))
    )
    scored = experiments.holdout_predictions(masked, keep=["n_tokens_left"])
    return scored.select("record_id", "label", "n_tokens_left", *_SCORES)


def next_dump_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining by testing on each dump after training on the earlier dumps."""
    return experiments.backtest(inputs.labelled(spark, data_dir), "dump_file")


def cross_validated_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the L2 penalty with three-fold cross-validation on verdicts and save the best model."""
    input_paths = inputs.comments_path(data_dir), table_path(data_dir, "reviews")
    return release.tune_verdict_model(spark, *input_paths, scratch_path(spark, "model"))


def keyword_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each keyword's effect on the odds of toxicity from moderator verdicts."""
    hits = with_hits(inputs.read_tokenized_comments(spark, data_dir)).select(
        "record_id", "hits"
    )
    reviewed = hits.join(
        get_latest_verdicts(inputs.reviews(spark, data_dir)), "record_id"
    )
    return keyword_odds(
        reviewed.selectExpr("hits AS tokens", "CAST(verdict AS double) AS label")
    )
