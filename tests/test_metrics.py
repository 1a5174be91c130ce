"""Tests for evaluation metrics against worked examples, MLlib and brute-force references."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql.functions import col

from barbwatch.operators import bootstrap, metrics, roc
from barbwatch.queries import evaluation
from tests.comparison import pairwise_auc, collect_sorted_rows, run_sql
from tests.made_up import make_dataframe

LABELS = [1, 1, 0, 0, 1, 0, 0, 0, 0, 0]
SCORES = [0.9, 0.8, 0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.2, 0.1]


def make_predictions(spark, runs: dict):
    tables = [
        pa.table(
            {
                "run": pa.array([run] * len(labels), pa.string()),
                "label": np.asarray(labels, float),
                "score": np.asarray(scores, float),
                "prediction": (np.asarray(scores) > 0.5).astype(float),
            }
        )
        for run, (labels, scores) in runs.items()
    ]
    return spark.createDataFrame(pa.concat_tables(tables))


@pytest.fixture(scope="module")
def runs() -> dict:
    """Return score distributions that equal-width or equal-frequency binning handles poorly."""
    rng = np.random.default_rng(0)
    labels = rng.random(4_000) < 0.2
    smooth_scores = 1 / (1 + np.exp(-rng.normal(1.5 * labels - 1)))
    rare_labels = np.arange(40_000) >= 39_990
    return {
        "smooth": (labels, smooth_scores),
        "tied": (
            labels,
            np.where(rng.random(4_000) < 0.5, 0.25, smooth_scores.round(1)),
        ),
        None: (labels, 0.5 + smooth_scores * 1e-9),
        "rare": (
            rare_labels,
            np.where(rare_labels, 0.3 + rng.random(40_000) * 1e-6, 0.3),
        ),
    }


@pytest.mark.parametrize(
    ("scores", "expected"),
    [
        (SCORES, (5, 2, 1, 2, 0.7, 0.733333, 0.7, 0.709890)),
        ([0] * 10, (7, 0, 3, 0, 0.7, 0.49, 0.7, 0.576471)),
    ],
)
def test_report_matches_worked_example_and_mllib(spark, scores, expected):
    predictions_df = make_predictions(spark, {"a": (LABELS, scores)})
    report = metrics.with_report_metrics(
        metrics.confusion_matrix(predictions_df)
    ).first()
    assert tuple(report) == pytest.approx(expected, abs=1e-6)
    metric_names = ("accuracy", "weightedPrecision", "weightedRecall", "f1")
    mllib_metrics = [
        MulticlassClassificationEvaluator(metricName=n).evaluate(predictions_df)
        for n in metric_names
    ]
    assert report[4:] == pytest.approx(mllib_metrics)


def test_auc_matches_worked_example_and_mllib(spark):
    predictions_df = make_predictions(spark, {"a": (LABELS, SCORES)})
    assert roc.evaluate(predictions_df).first().auc == pytest.approx(18.5 / 21)
    mllib_auc = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(predictions_df)
    assert mllib_auc == pytest.approx(18.5 / 21)


def test_missing_class_yields_null_auc_and_full_confusion_matrix(spark):
    predictions_df = make_predictions(spark, {"a": ([1, 1], [0.2, 0.9])})
    assert tuple(roc.evaluate(predictions_df).first()) == (0, 0, 1, 1, 2, 0, None)
    assert tuple(roc.evaluate(predictions_df.limit(0)).first()) == (
        0,
        0,
        0,
        0,
        0,
        0,
        None,
    )


@pytest.mark.parametrize("partitions", [1, 37])
def test_auc_is_exact_regardless_of_partition_count(spark, configure, runs, partitions):
    configure({"spark.sql.shuffle.partitions": partitions})
    auc_by_run = dict(
        roc.evaluate(make_predictions(spark, runs), ["run"])
        .select("run", "auc")
        .collect()
    )
    assert auc_by_run == {
        run: pytest.approx(pairwise_auc(*runs[run]), abs=1e-12) for run in runs
    }


def test_pair_counts_do_not_overflow(spark):
    count = 10**12
    rows = [(0, count, 3 * count, 1.5 * count**2), (1, count, count, 0.5 * count**2)]
    ranges_df = make_dataframe(
        spark, rows, "rank int, n_toxic long, n_non_toxic long, pairs_won double"
    )
    assert roc.with_auc(
        roc.merge_ranges(ranges_df, [], "rank")
    ).first().auc == pytest.approx(5 / 8)


def test_binned_auc_is_within_tolerance_for_ties_and_rare_classes(spark, runs):
    binned_rows = roc.binned_auc(make_predictions(spark, runs), ["run"]).collect()
    assert len(binned_rows) == len(runs)
    for row in binned_rows:
        labels, scores = runs[row.run]
        assert (row.n_toxic, row.n_non_toxic) == (labels.sum(), (~labels).sum())
        assert row.n_bins <= min(1_001, len(set(scores)))
        assert row.auc == pytest.approx(pairwise_auc(labels, scores), abs=0.002)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_prediction_log_auc_estimates_match_exact_auc(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    auc_table = run_sql(evaluation.ROC_AUC_SQL, data_dir)
    exact_rows = sorted(tuple(row.values()) for row in auc_table.to_pylist())
    binned_df = evaluation.roc_auc_binned(spark, data_dir).drop("n_bins")
    assert collect_sorted_rows(binned_df) == [
        pytest.approx(row, abs=0.002) for row in exact_rows
    ]
    intervals = collect_sorted_rows(evaluation.auc_interval(spark, data_dir))
    expected = [
        (run, n_pos + n_neg, pytest.approx(auc))
        for run, n_pos, n_neg, auc in exact_rows
        if auc
    ]
    assert [row[:3] for row in intervals] == expected
    assert all(0 <= low < auc < high <= 1 for *_, auc, low, high in intervals)


def delong_standard_error(labels: np.ndarray, scores: np.ndarray) -> float:
    concordance = (np.sign(scores[labels, None] - scores[None, ~labels]) + 1) / 2
    return (
        sum(
            concordance.mean(axis).var(ddof=1) / concordance.shape[1 - axis]
            for axis in (0, 1)
        )
        ** 0.5
    )


def test_bootstrap_interval_matches_delong_and_is_independent_of_partitioning(
    spark, configure, runs
):
    predictions_df = make_predictions(spark, runs)
    intervals = collect_sorted_rows(
        bootstrap.auc_interval(predictions_df, ["run"], scores_per_block=500)
    )
    assert len(intervals) == len(runs)
    for run, sample_size, auc, low, high in intervals:
        std_error = delong_standard_error(*runs[run])
        assert (sample_size, auc) == (
            len(runs[run][0]),
            pytest.approx(pairwise_auc(*runs[run])),
        )
        assert (low, high) == pytest.approx(
            (auc - 1.96 * std_error, auc + 1.96 * std_error), abs=std_error
        )
    configure({"spark.sql.shuffle.partitions": 3})
    recomputed_df = bootstrap.auc_interval(
        predictions_df.repartition(5), ["run"], scores_per_block=500
    )
    assert collect_sorted_rows(recomputed_df) == intervals


def test_score_equal_to_threshold_is_not_flagged(spark):
    thresholds = np.arange(101) / 100
    scores = np.clip(
        [*thresholds, *np.nextafter(thresholds, 2), *np.nextafter(thresholds, -1)], 0, 1
    )
    sweep_df = metrics.sweep_thresholds(
        make_predictions(spark, {"a": ([1] * 303, scores)}), ["run"]
    )
    expected = [(percent, (scores > percent / 100).sum()) for percent in range(101)]
    assert collect_sorted_rows(sweep_df, "threshold_pct", "tp") == expected
    assert collect_sorted_rows(sweep_df.where(col("is_best")), "threshold_pct") == [
        (0,)
    ]


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_score_quantiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    valid_scores_sql = "SELECT DISTINCT * FROM prediction_log WHERE score BETWEEN 0 AND 1 AND NOT isnan(score)"
    scores_by_run = (
        run_sql(valid_scores_sql, data_dir).to_pandas().groupby("run_name").score
    )
    cutoffs = evaluation.approx_score_quantiles(spark, data_dir).collect()
    assert len(cutoffs) == 5 * len(scores_by_run)
    for row in cutoffs:
        scores = scores_by_run.get_group(row.run_name).to_numpy()
        quantile = row.quantile_pct / 100
        assert row.n_scores == len(scores) and row.cutoff in scores
        assert (scores < row.cutoff).mean() <= quantile + 0.001
        assert (scores <= row.cutoff).mean() >= quantile - 0.001
