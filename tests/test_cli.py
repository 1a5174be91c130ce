"""End-to-end CLI tests, from ingestion through scoring."""

import re

import pytest

from barbwatch.cli import main
from barbwatch.queries.streams import STREAM_DAILY_METRICS_SQL
from barbwatch.streaming.counters import daily_table
from tests.comparison import assert_tables_equal, run_sql


@pytest.fixture
def run(spark, capsys):
    def invoke_cli(*args, status: int = 0) -> str:
        assert main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr())

    return invoke_cli


def test_batch_pipeline_end_to_end(spark, run, small_dir, tmp_path):
    raw, sample, cleaned, features, model, registry, scores = (
        tmp_path / name for name in "abcdefg"
    )
    assert "n_null_bodies" in run("ingest", raw, f"{small_dir}/raw_comments.parquet")
    run("sample", raw, sample, "--limit", 900)
    run("preprocess", sample, cleaned)
    label_counts = re.findall(r"=(\d+)", run("features", cleaned, features))[:3]
    assert (
        re.findall(r" *(\d+)\|", run("label-folders", cleaned))[-4:-1] == label_counts
    )
    assert "n_train" in run("train", features, model)
    assert "exists" in run("train", features, model, status=1)
    assert "weighted_f1" in run("evaluate", features, "--model", model)
    run("publish", model, registry, "first")
    assert "first" in run("models", registry)
    assert "no model named" in run("score", registry, "second", raw, scores, status=1)
    run("score", registry, "first", raw, scores)
    n_scored = spark.read.parquet(str(scores)).count()
    assert f" {n_scored}|" in run("query", "label_counts", small_dir)


def test_stream_scoring_uses_released_model(spark, run, small_dir, tmp_path):
    comments = f"{small_dir}/raw_comments.parquet"
    registry = tmp_path / "registry"
    run("release", comments, registry, "v1")
    assert "published already" in run("release", comments, registry, "v1", status=1)
    run("stream-score", registry, "v", comments, tmp_path / "live", "--newest")
    assert (
        spark.read.parquet(str(tmp_path / "live" / "flagged")).first().model_name
        == "v1"
    )
    assert "exists" in run(
        "tune", comments, f"{small_dir}/reviews.parquet", registry, status=1
    )


def test_maintenance_commands(run, small_dir, tmp_path):
    comments = f"{small_dir}/raw_comments.parquet"
    lexicons = f"{small_dir}/lexicons.parquet"
    run("merge", tmp_path / "latest", comments)
    run("update-idf", tmp_path / "idf", comments)
    run("label", comments, tmp_path / "corpus")
    assert "no lexicon" in run(
        "relabel", tmp_path / "corpus", lexicons, "typo", status=1
    )
    assert "new_label" in run("relabel", tmp_path / "corpus", lexicons, "insults_only")


def test_streaming_metrics_match_reference_sql(spark, run, small_dir, tmp_path):
    prediction_log_path = f"{small_dir}/prediction_log.parquet"
    run("stream-metrics", prediction_log_path, tmp_path)
    actual = daily_table(spark, str(tmp_path)).read().toArrow()
    assert_tables_equal(actual, run_sql(STREAM_DAILY_METRICS_SQL, small_dir))


@pytest.mark.parametrize(
    ("command", "tables", "output"),
    [
        ("stream-hourly", ["raw_comments"], "hourly"),
        ("stream-flareups", ["raw_comments"], "flareups"),
        ("stream-reviews", ["raw_comments", "reviews"], "pairs"),
        ("validate --archived", ["sample_files"], "_SUCCESS"),
        ("export", ["raw_comments"], "_SUCCESS"),
        ("clean", ["raw_comments"], "_SUCCESS"),
    ],
)
def test_commands_write_expected_output(
    run, small_dir, tmp_path, command, tables, output
):
    run(
        *command.split(),
        *(f"{small_dir}/{table}.parquet" for table in tables),
        tmp_path,
    )
    assert (tmp_path / output).exists()
