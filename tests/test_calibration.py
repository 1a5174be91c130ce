"""Test isotonic calibration against a brute-force reference implementation."""

import numpy as np
import pytest

from barbwatch.queries.evaluation import score_calibration_job
from tests.comparison import collect_sorted_rows, run_sql
from tests.made_up import timestamp_at, write_tables


def reference_isotonic_regression(
    counts: np.ndarray, toxic_counts: np.ndarray
) -> np.ndarray:
    """Compute each fitted value as the max over interval starts of the min mean over interval ends."""
    fitted = np.zeros(len(counts))
    for start in range(len(counts)):
        means = np.cumsum(toxic_counts[start:]) / np.cumsum(counts[start:])
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return fitted


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_calibration_matches_brute_force(spark, request, configure, tables):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    data_dir = request.getfixturevalue(tables)
    predictions = run_sql("SELECT DISTINCT * FROM prediction_log", data_dir).to_pandas()
    expected = {}
    for _, run in predictions[predictions.score.between(0, 1)].groupby("run_name"):
        score_stats = (
            run[run.label.isin([0, 1])].groupby("score").label.agg(["size", "sum"])
        )
        calibrated_scores = [None] * len(run)
        if len(score_stats):
            calibrated_scores = np.interp(
                run.score,
                score_stats.index,
                reference_isotonic_regression(*score_stats.to_numpy().T),
            )
        expected.update(zip(run.prediction_id, calibrated_scores))
    actual = collect_sorted_rows(
        score_calibration_job(spark, data_dir), "prediction_id", "calibrated"
    )
    assert len(actual) == len(expected) and dict(actual) == pytest.approx(expected)


def test_calibration_matches_hand_computed_values(spark, tmp_path):
    cases = [
        (0.1, 0),
        (0.2, 1),
        (0.3, 0),
        (0.4, 1),
        (0.0, None),
        (0.35, -1),
        (0.9, None),
    ]
    predictions = [
        {
            "prediction_id": i,
            "run_name": "a",
            "scored_at": timestamp_at(0),
            "score": score,
            "label": label,
        }
        for i, (score, label) in enumerate(cases)
    ]
    calibrated_df = score_calibration_job(
        spark, write_tables(tmp_path, prediction_log=predictions + predictions[:2])
    )
    assert [row[-1] for row in collect_sorted_rows(calibrated_df)] == pytest.approx(
        [0, 0.5, 0.5, 1, 0, 0.75, 1]
    )
