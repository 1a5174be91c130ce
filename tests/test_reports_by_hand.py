"""Tests for reports on a small synthetic dataset, against hand-calculated expected values."""

import math
from datetime import date

import pytest
from pyspark.ml.feature import HashingTF

from barbwatch.queries.catalog import all_queries
from tests.comparison import collect_sorted_rows
from tests.made_up import timestamp_at, make_comment, make_review, write_tables

JANUARY = date(2021, 1, 1)
FEBRUARY = date(2021, 2, 1)


def mean_probability(*margins: float) -> float:
    return sum(1 / (1 + math.exp(-margin)) for margin in margins) / len(margins)


# Records 1 to 4 have margins 1, -1, 4 and -1, which map to bins 7, 2, 9 and 2.
EXPECTED = {
    "toxicity_by_community": [
        ("main", JANUARY, 2, 1, 0.5, 1),
        ("main", FEBRUARY, 2, 1, 0.5, 0),
    ],
    "toxicity_daily_trend": [
        (date(2021, 1, 31), 2, 1, 0.5, 0.5),
        (date(2021, 2, 6), 1, 1, 1.0, 2 / 3),
        (date(2021, 2, 7), 1, 0, 0.0, 0.5),
    ],
    "top_toxic_authors": [(1, "ann", 3, 1, 1)],
    "weak_label_audit": [
        ("a", 0, 0, 1, 1, 1.0, 0.5, 0.5),
        ("b", 0, 1, 0, 0, 0.0, 0.0, 0.0),
    ],
    "keyword_errors_by_language": [("de", 0, 1, 0, 0, "die"), ("en", 0, 0, 1, 1, None)],
    "lexicon_comparison": [("own", 2, 2, 1, 1)],
    "calibration_bins": [
        ("run", 2, 1, 0.25, 1.0, 0.5625),
        ("run", 9, 2, 0.95, 0.5, 0.405),
    ],
    "worst_errors": [
        ("run", "false_negative", 1, 3, 0.25, None),
        ("run", "false_positive", 1, 1, 0.9, "nice"),
    ],
    "explain_flags": [
        (1, 1, "idiot", 1, 2.0),
        (3, 1, "idiot", 2, 4.0),
        (3, 2, "trash", 1, 1.0),
    ],
    "score_drift": [
        ("a", 2, mean_probability(1, -1), 0.5, 0.0),
        ("b", 2, mean_probability(4, -1), 0.5, 2 * math.log(2) / 12),
    ],
}


@pytest.fixture(scope="module")
def tables(spark) -> dict[str, list[dict]]:
    get_bucket = HashingTF(numFeatures=10_000).indexOf
    day_minutes, deleted_author = 1_440, "[deleted]"
    documents = [
        ("de", "Die Katze", 0),
        ("en", "idiot", 1),
        ("en", "zorp", 1),
        ("en", "123", 1),
    ]
    decisions = [(1, False), (1, True), (2, True), (3, False)]
    predictions = [(1, 4, 0, 0.9), (1, 4, 0, 0.9), (2, 1, 1, 1.0), (3, 99, 1, 0.25)]
    return {
        "raw_comments": [
            make_comment(1, "You idiot!", dump_file="a"),
            make_comment(2, "zorp", dump_file="a"),
            make_comment(
                3,
                "idiot idiot trash",
                dump_file="b",
                author=deleted_author,
                created_at=timestamp_at(6 * day_minutes),
            ),
            make_comment(
                4, "nice", dump_file="b", created_at=timestamp_at(7 * day_minutes)
            ),
            make_comment(5, "?!", dump_file="b"),
        ],
        "reviews": [make_review(n, *decision) for n, decision in enumerate(decisions)],
        "lexicons": [
            {"lexicon": "own", "term": term} for term in (" Zorp", "trash", "you idiot")
        ],
        "documents": [
            dict(doc_id=n, lang=d[0], text=d[1]) for n, d in enumerate(documents)
        ],
        "labels": [dict(doc_id=n, toxic=d[2]) for n, d in enumerate(documents)],
        "prediction_log": [
            dict(
                zip(("prediction_id", "record_id", "label", "score"), row),
                run_name="run",
            )
            for row in predictions
        ],
        "saved_models": [
            {"model_name": "lr_v3", "saved_at": timestamp_at(0), "intercept": -1.0}
        ],
        "model_weights": [
            {
                "model_name": "lr_v3",
                "bucket": get_bucket(word),
                "idf": 2.0,
                "coefficient": coefficient,
            }
            for word, coefficient in (("idiot", 1.0), ("trash", 0.5))
        ],
    }


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("by_hand"), **tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, data_dir, name):
    actual = collect_sorted_rows(all_queries()[name](spark, data_dir))
    assert actual == [pytest.approx(row) for row in EXPECTED[name]]


def test_keyword_report(spark, data_dir):
    report_df = all_queries()["keyword_report"](spark, data_dir)
    matched_keywords = collect_sorted_rows(report_df.filter("n_records > 0"))
    assert matched_keywords == [
        ("idiot", 3, 2, 1, 2, 1, 0.5),
        ("trash", 1, 1, 0, 1, 0, 0.0),
    ]
    assert report_df.count() == 19


def test_review_queue(spark, tables, tmp_path):
    reviews = [make_review(1, 1, False), make_review(2, 3, None)]
    data_dir = write_tables(tmp_path, **{**tables, "reviews": reviews})
    queue_df = all_queries()["review_queue"](spark, data_dir)
    assert collect_sorted_rows(queue_df) == [("main", 1, 3, 4.0, "idiot idiot trash")]
