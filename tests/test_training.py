"""Training tests covering holdout metrics, optimality conditions and save/load round trips."""

import random
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql.functions import col, lit, when

from barbwatch.errors import (
    BarbwatchError,
    MissingClassError,
    ConvergenceError,
    OutputExists,
)
from barbwatch.functions.keywords import DEFAULT_KEYWORDS
from barbwatch.operators import experiments, ridge
from barbwatch.operators.classifier import FitSettings, predict
from barbwatch.operators.sampling import with_split
from barbwatch.operators.scoring import score
from barbwatch.plans import training as jobs
from barbwatch.plans.features import featurize_comments
from barbwatch.plans.scoring import publish_saved_model
from barbwatch.queries import inputs, training
from barbwatch.queries.features import FEATURE_JOB_SQL, IDF_FIT_SQL
from barbwatch.queries.labels import TRAIN_TEST_SPLIT_SQL
from barbwatch.sources.model_store import ModelRegistry
from tests.comparison import (
    assert_tables_equal,
    pairwise_auc,
    collect_sorted_rows,
    run_sql,
)
from tests.made_up import make_comment, make_review, write_tables


class FeatureMatrix:
    """Reference feature matrix computed in DuckDB, for checks independent of Spark."""

    def __init__(self, data_dir: str):
        features = run_sql(FEATURE_JOB_SQL, data_dir).to_pandas()
        _, first, self.row = np.unique(
            features.record_id, return_index=True, return_inverse=True
        )
        self.bucket = features.bucket.to_numpy()
        self.weight = features.weight.to_numpy()
        self.labels = features.label.to_numpy()[first]

    def margins(self, intercept: float, coefficients: np.ndarray) -> np.ndarray:
        return intercept + np.bincount(
            self.row, self.weight * coefficients[self.bucket]
        )

    def gradient(self, residuals: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.bucket, self.weight * residuals[self.row], 10_000
        ) / len(residuals)


def sigmoid(margins):
    return np.exp(-np.logaddexp(0, -margins))


def log_loss(labels, margins) -> float:
    return float(np.mean(np.logaddexp(0, margins) - labels * margins))


def constant_loss(labels) -> float:
    positive_rate = np.mean(labels)
    return log_loss(positive_rate, np.log(positive_rate / (1 - positive_rate)))


def extract_weights(weights_df) -> tuple[float, np.ndarray]:
    buckets, values = zip(*collect_sorted_rows(weights_df, "bucket", "coefficient"))
    assert buckets == tuple(range(-1, 10_000))
    return values[0], np.array(values[1:])


def held_out_auc(scored, label_col: str) -> float:
    test = scored[scored.split == "test"]
    assert ((scored.probability > 0.5) == scored.prediction).all()
    return pairwise_auc(test[label_col], test.probability)


@pytest.fixture(scope="module")
def feature_path(spark, awkward_dir) -> str:
    return inputs.build_feature_table(spark, awkward_dir)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def calm_dir(tmp_path_factory) -> str:
    """Write a single-class dataset with no toxic comments and return its directory."""
    return write_tables(
        tmp_path_factory.mktemp("calm"),
        raw_comments=[make_comment(n, "nice", dump_file=f"{n % 2}") for n in range(30)],
        reviews=[make_review(n, n, False) for n in range(30)],
    )


def test_training_and_evaluation_match_mllib_scoring(
    spark, awkward_dir, feature_path, tmp_path
):
    model_path = str(tmp_path / "model")
    run = jobs.train(spark, feature_path, model_path).first()
    report = jobs.evaluate(spark, feature_path, model_path).first()

    comments = with_split(inputs.comments(spark, awkward_dir))
    scored = PipelineModel.load(model_path).transform(comments)
    test = (
        scored.where("split = 'test'")
        .select("tokens", "rawPrediction", "prediction")
        .collect()
    )
    labels = np.array([bool(set(row.tokens) & set(DEFAULT_KEYWORDS)) for row in test])
    predictions = np.array([row.prediction == 1 for row in test])
    assert (
        run.n_train + run.n_test == run.n_records == report.n_records == scored.count()
    )
    assert run.n_test == report.n_test == len(test) and run.iterations == 10
    assert (report.tp, report.fp) == (
        (labels & predictions).sum(),
        (~labels & predictions).sum(),
    )
    auc = pairwise_auc(labels, [row.rawPrediction[1] for row in test])
    assert (run.auc, report.auc) == pytest.approx((auc, auc))
    assert auc > 0.9 and report.accuracy > 0.9


def test_training_evaluation_and_end_to_end_jobs_report_same_metrics(spark, data_dir):
    run = training.training_job(spark, data_dir).first()
    report = training.evaluation_job(spark, data_dir).first()
    e2e_report = training.dumps_to_report_job(spark, data_dir).first()
    split = run_sql(TRAIN_TEST_SPLIT_SQL, data_dir).to_pandas()
    raw = run_sql("SELECT body FROM raw_comments", data_dir)["body"]
    counts = (
        len(split),
        split.label.sum(),
        *split.split.value_counts()[["train", "test"]],
    )
    assert run[:4] == counts and e2e_report[:6] == (
        len(raw),
        len(raw) - raw.null_count,
        *counts,
    )
    assert report.tn + report.fp + report.fn + report.tp == report.n_test == run.n_test
    assert (run.auc, e2e_report.auc) == pytest.approx((report.auc, report.auc))
    assert (e2e_report.accuracy, report.weighted_recall) == pytest.approx(
        (report.accuracy,) * 2
    )
    assert min(report.auc, report.accuracy) > 0.9


def test_fitted_loaded_and_published_scores_match(
    spark, awkward_dir, feature_path, tmp_path
):
    model_path = str(tmp_path / "model")
    comments = inputs.comments(spark, awkward_dir)
    fitted_model = jobs.fit_and_save(spark, feature_path, model_path)
    margins = collect_sorted_rows(
        predict(fitted_model, comments), "record_id", "margin"
    )
    loaded_predictions = predict(PipelineModel.load(model_path), comments)
    assert collect_sorted_rows(loaded_predictions, "record_id", "margin") == margins

    publish_saved_model(spark, model_path, str(tmp_path), "first")
    published_model = ModelRegistry(spark, str(tmp_path)).load("first")
    assert published_model.metadata["paramMap"]["maxIter"] == 10
    published_margins = collect_sorted_rows(
        score(inputs.read_tokenized_comments(spark, awkward_dir), published_model),
        "record_id",
        "margin",
    )
    assert published_margins == [pytest.approx(row) for row in margins]

    with pytest.raises(OutputExists):
        jobs.fit_and_save(spark, feature_path, model_path)
    jobs.fit_and_save(
        spark, feature_path, model_path, True, FitSettings(max_iterations=2)
    )
    assert PipelineModel.load(model_path).stages[-1].getMaxIter() == 2


def test_plain_mllib_tables_and_models_reproduce_mllib_results(
    spark, feature_path, tmp_path
):
    table_path = str(tmp_path / "table")
    classifier_path = str(tmp_path / "lone")
    noisy_label = (col("label") + (col("record_id") % 5 == 0).cast("double")) % 2
    noisy_df = (
        spark.read.parquet(feature_path)
        .withColumn("label", noisy_label)
        .drop("record_id")
    )
    noisy_df.write.parquet(table_path)
    train, test = spark.read.parquet(table_path).randomSplit([0.8, 0.2], 42)
    classifier = LogisticRegression(maxIter=10).fit(train)
    classifier.save(classifier_path)
    auc = BinaryClassificationEvaluator(numBins=0).evaluate(classifier.transform(test))

    run = jobs.train(spark, table_path, str(tmp_path / "model")).first()
    report = jobs.evaluate(spark, table_path, classifier_path).first()
    assert (run.n_train, run.n_test, report.n_test) == (
        train.count(),
        test.count(),
        test.count(),
    )
    assert (run.auc, report.auc) == pytest.approx((auc, auc)) and auc < 1
    with pytest.raises(BarbwatchError, match="no IDF weights"):
        publish_saved_model(spark, classifier_path, str(tmp_path), "lone")


def test_single_class_training_raises_without_saving_model(spark, calm_dir, tmp_path):
    featurize_comments(inputs.comments(spark, calm_dir), f"{tmp_path}/features")
    with pytest.raises(MissingClassError, match="0 toxic"):
        jobs.train(spark, f"{tmp_path}/features", f"{tmp_path}/model")
    assert not Path(tmp_path, "model").exists()


@pytest.mark.parametrize(
    "query",
    [
        training.evaluation_job,
        training.final_model_fit,
        training.ridge_logreg_converged,
        training.train_on_reviews,
        training.class_weighted_training,
        training.train_on_document_labels,
        training.keyword_masked_training,
        training.cross_validated_tuning,
        training.keyword_weight_fit,
    ],
)
def test_training_queries_reject_single_class_data(spark, calm_dir, query):
    with pytest.raises(MissingClassError):
        query(spark, calm_dir)


def test_saved_model_scoring_covers_every_labelled_record(spark, data_dir):
    scored = training.saved_model_scoring(spark, data_dir).toArrow()
    expected = run_sql(TRAIN_TEST_SPLIT_SQL, data_dir)
    assert_tables_equal(scored.select(expected.column_names), expected)
    scored = scored.to_pandas()
    np.testing.assert_allclose(scored.probability, sigmoid(scored.margin), atol=1e-12)
    assert held_out_auc(scored, "label") > 0.9


def test_loss_decreases_from_intercept_only_baseline(spark, awkward_dir):
    split = run_sql(TRAIN_TEST_SPLIT_SQL, awkward_dir).to_pandas()
    iterations, losses = zip(
        *collect_sorted_rows(training.logreg_train(spark, awkward_dir))
    )
    assert iterations == tuple(range(11)) and list(losses) == sorted(
        losses, reverse=True
    )
    assert losses[0] == pytest.approx(
        constant_loss(split.label[split.split == "train"])
    )
    predictions = training.logreg_predict(spark, awkward_dir).toPandas()
    assert set(predictions.record_id) == set(split.record_id[split.split == "test"])


def test_predictions_match_mllib_pipeline(spark, medium_dir):
    records = with_split(inputs.labelled(spark, medium_dir))
    stages = [
        HashingTF(inputCol="tokens", outputCol="counts", numFeatures=10_000),
        IDF(inputCol="counts", outputCol="features"),
        LogisticRegression(maxIter=10),
    ]
    *feature_stages, model = (
        Pipeline(stages=stages).fit(records.where("split = 'train'")).stages
    )
    test = PipelineModel(feature_stages).transform(records.where("split = 'test'"))
    vectors = test.orderBy("record_id").select("features").collect()
    coefficients = model.coefficients.toArray()
    margins = np.array([row[0].dot(coefficients) for row in vectors]) + model.intercept
    predictions = (
        training.logreg_predict(spark, medium_dir).orderBy("record_id").toPandas()
    )
    np.testing.assert_allclose(predictions.margin, margins, atol=1e-6)
    np.testing.assert_allclose(predictions.probability, sigmoid(margins), atol=1e-6)


@pytest.mark.parametrize("query", [training.final_model_fit, training.model_save])
def test_exported_weights_fit_training_labels(spark, awkward_dir, query):
    weights_df = query(spark, awkward_dir)
    matrix = FeatureMatrix(awkward_dir)
    expected_idf = run_sql(IDF_FIT_SQL, awkward_dir).select(["bucket", "idf"])
    assert_tables_equal(
        weights_df.where("bucket >= 0").select("bucket", "idf").toArrow(), expected_idf
    )
    intercept, coefficients = extract_weights(weights_df)
    loss = log_loss(matrix.labels, matrix.margins(intercept, coefficients))
    assert loss < constant_loss(matrix.labels) / 2
    assert not np.delete(coefficients, matrix.bucket).any()


def assert_ridge_optimum(spark, data_dir: str) -> None:
    weights_df = training.ridge_logreg_converged(spark, data_dir)
    matrix = FeatureMatrix(data_dir)
    intercept, coefficients = extract_weights(weights_df)
    margins = matrix.margins(intercept, coefficients)
    objective = log_loss(matrix.labels, margins) + 0.005 * coefficients @ coefficients
    assert weights_df.first().objective == pytest.approx(objective, rel=1e-8)
    assert not np.delete(coefficients, matrix.bucket).any()
    # With an L2 penalty of 0.01, the optimality gap is at most ||gradient||^2 / 0.02.
    residuals = sigmoid(margins) - matrix.labels
    gradient = matrix.gradient(residuals) + 0.01 * coefficients
    assert (
        gradient @ gradient / 0.02 < 1e-5 * objective and abs(residuals.mean()) < 1e-4
    )


def test_ridge_fit_converges_to_optimum(spark, data_dir, caplog):
    with caplog.at_level("INFO", "barbwatch"):
        assert_ridge_optimum(spark, data_dir)
    assert "iteration 3: objective" in caplog.text


@pytest.mark.parametrize("ending", ["idiot", "fine"])
def test_ridge_fit_converges_with_very_long_comment(spark, tmp_path, ending):
    rng = random.Random(0)
    vocab = ["".join(rng.choices("bcdfg", k=5)) for _ in range(400)]
    bodies = [
        rng.choices(vocab[n % 2 * 100 :], k=9) + ["idiot"] * (n % 2) for n in range(600)
    ]
    bodies.append(
        [*rng.choices(vocab, [1 / (n + 1) for n in range(400)], k=500_000), ending]
    )
    rows = [make_comment(n, " ".join(body)) for n, body in enumerate(bodies)]
    assert_ridge_optimum(spark, write_tables(tmp_path, raw_comments=rows))


def test_ridge_fit_needs_no_corrections_on_typical_data(spark, medium_dir):
    fit_fn = partial(ridge.fit_ridge, penalty=0.01)
    model = experiments.fit_on_all(inputs.labelled(spark, medium_dir), fit_fn)
    assert model.metadata["corrections"] == 0


def test_classifiers_are_compared_on_same_split(spark, medium_dir, tmp_path):
    table_path = inputs.build_feature_table(spark, medium_dir)
    margins = jobs.compare_classifiers(spark, table_path, str(tmp_path))
    scored = margins.orderBy("record_id").toPandas()
    matrix = FeatureMatrix(medium_dir)
    class_masks = [
        ((scored.split == "train") & (scored.label == n)).to_numpy() for n in (0, 1)
    ]
    neg_counts, pos_counts = (
        matrix.gradient(mask) * len(mask) + 1 for mask in class_masks
    )
    prior_log_odds = np.log((class_masks[1].sum() + 1) / (class_masks[0].sum() + 1))
    expected = matrix.margins(
        prior_log_odds,
        np.log(pos_counts / pos_counts.sum()) - np.log(neg_counts / neg_counts.sum()),
    )
    np.testing.assert_allclose(scored.bayes_margin, expected, atol=1e-6)

    test = scored[scored.split == "test"]
    report = spark.read.parquet(str(tmp_path)).collect()
    aucs = {row.classifier: row.auc for row in report}
    for name in ("logistic", "bayes", "svm"):
        assert aucs[name] == pytest.approx(
            pairwise_auc(test.label, test[f"{name}_margin"])
        )
    assert min(aucs["logistic"], aucs["svm"]) > 0.85


def test_ridge_fit_raises_when_max_iterations_exceeded(spark, awkward_dir):
    fit_fn = partial(ridge.fit_ridge, penalty=0.01, max_iterations=2)
    with pytest.raises(ConvergenceError):
        experiments.fit_on_all(inputs.labelled(spark, awkward_dir), fit_fn)


def test_gradient_is_zero_at_fitted_keyword_weights(spark, data_dir):
    records = (
        inputs.read_reviewed_comments(spark, data_dir)
        .select("tokens", "label")
        .collect()
    )
    features = np.array(
        [[word in r.tokens for word in DEFAULT_KEYWORDS] + [True] for r in records]
    )
    rows_by_term = {
        row.term: row for row in training.keyword_weight_fit(spark, data_dir).collect()
    }
    rows = [rows_by_term[term] for term in (*DEFAULT_KEYWORDS, "(intercept)")]
    assert [row.n_records for row in rows] == list(features.sum(axis=0))
    weights = np.log([row.odds_ratio for row in rows])
    residuals = sigmoid(features @ weights) - [record.label for record in records]
    np.testing.assert_allclose(
        features.T @ residuals + [*weights[:-1], 0], 0, atol=1e-8
    )


def test_training_on_verdicts_generalizes(spark, data_dir):
    assert (
        held_out_auc(training.train_on_reviews(spark, data_dir).toPandas(), "verdict")
        > 0.8
    )


def test_holdout_rows_do_not_leak_into_training(spark, awkward_dir):
    records = with_split(inputs.labelled(spark, awkward_dir))
    is_test = col("split") == "test"
    perturbed_records = records.withColumns(
        {
            "label": when(is_test, 1.0).otherwise(col("label")),
            "tokens": when(is_test, lit(["nice"])).otherwise(col("tokens")),
        }
    )
    before, after = (
        collect_sorted_rows(experiments.holdout_predictions(df).where(~is_test))
        for df in (records, perturbed_records)
    )
    assert after == [pytest.approx(row) for row in before]


def test_class_weights_balance_mean_probabilities(spark, data_dir):
    scored = training.class_weighted_training(spark, data_dir).toPandas()
    means = scored[scored.split == "train"].groupby("verdict").probability.mean()
    assert means.sum() == pytest.approx(1, abs=1e-3)
    assert held_out_auc(scored, "verdict") > 0.85


def test_training_on_document_labels_generalizes(spark, large_dir, awkward_dir):
    for data_dir in (large_dir, awkward_dir):
        scored = training.train_on_document_labels(spark, data_dir).toPandas()
        assert set(scored.toxic) == {0, 1} and held_out_auc(scored, "toxic") > 0.75


def test_keyword_masking_prevents_label_leakage(spark, data_dir):
    scored = training.keyword_masked_training(spark, data_dir).toPandas()
    assert 0.55 < held_out_auc(scored, "label") < 0.9
    remaining_tokens = {
        row.record_id: tuple(
            token for token in row.tokens if token not in DEFAULT_KEYWORDS
        )
        for row in inputs.read_tokenized_comments(spark, data_dir)
        .select("record_id", "tokens")
        .collect()
    }
    tokens = scored.record_id.map(remaining_tokens)
    assert (
        len(scored) == len(remaining_tokens)
        and (tokens.map(len) == scored.n_tokens_left).all()
    )
    assert scored.groupby(tokens).probability.nunique().max() == 1


def test_backtest_trains_on_earlier_dumps_and_evaluates_on_next(spark, tmp_path):
    # Synthetic dumps: a and e are non-toxic, b has no letters, and c and d contain both classes.
    mixed = ["nice game", "you idiot"] * 5
    dumps = {
        "a": ["nice"] * 3,
        "b": ["?"],
        "c": mixed,
        "d": mixed[:4],
        "e": ["nice game"],
    }
    bodies = [(dump, body) for dump in dumps for body in dumps[dump]]
    rows = [
        make_comment(n, body, dump_file=dump) for n, (dump, body) in enumerate(bodies)
    ]
    data_dir = write_tables(tmp_path, raw_comments=rows)
    assert collect_sorted_rows(training.next_dump_backtest(spark, data_dir)) == [
        ("c", 3, 10, 5, None, None),
        ("d", 13, 4, 2, 1.0, 1.0),
        ("e", 17, 1, 0, None, 1.0),
    ]


def test_backtest_auc_on_large_corpus(spark, large_dir):
    assert min(
        collect_sorted_rows(training.next_dump_backtest(spark, large_dir), "auc")
    ) > (0.85,)


def test_backtest_handles_single_class_and_empty_data(spark, calm_dir, empty_dir):
    assert collect_sorted_rows(training.next_dump_backtest(spark, calm_dir)) == [
        ("1", 15, 15, 0, None, None)
    ]
    assert training.next_dump_backtest(spark, empty_dir).isEmpty()


def test_tuning_selects_nonzero_penalty_and_refits(spark, medium_dir):
    reviewed_df = inputs.read_reviewed_comments(spark, medium_dir)
    report, best_model = experiments.tune_penalty(reviewed_df)
    rows = report.orderBy("candidate").collect()
    assert [row.penalty for row in rows] == [0, 0.01, 0.1, 1]
    assert {row.n_records for row in rows} == {reviewed_df.count()}
    assert all(row.min_auc < row.mean_auc < row.max_auc for row in rows)
    (best,) = (row for row in rows if row.is_best)
    assert best.mean_auc == max(row.mean_auc for row in rows) > 0.85
    assert best_model.stages[-1].getRegParam() == best.penalty > 0
    assert not predict(best_model, inputs.comments(spark, medium_dir)).isEmpty()


def test_tuning_handles_edge_case_rows(spark, awkward_dir):
    (best,) = (
        training.cross_validated_tuning(spark, awkward_dir).where("is_best").collect()
    )
    assert (
        best.n_records == inputs.read_reviewed_comments(spark, awkward_dir).count()
        and best.mean_auc > 0.85
    )
