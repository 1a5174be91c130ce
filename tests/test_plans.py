"""Tests for the physical plan properties required to run at scale."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit, timestamp_micros

from barbwatch import scratch
from barbwatch.errors import BarbwatchError
from barbwatch.operators import (
    cleaning,
    labelling,
    layout,
    lexicons,
    prediction_log,
    roc,
    scoring,
    vocabulary,
)
from barbwatch.operators.trends import find_flareups
from barbwatch.queries import inputs
from barbwatch.queries.catalog import all_queries
from barbwatch.scratch import materialize, scratch_path, get_checkpoint_dir
from barbwatch.sources.model_store import ModelRegistry
from tests.comparison import collect_sorted_rows

QUERIES = all_queries()


def get_executed_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": 1_000})


@pytest.fixture
def all_plans(spark, monkeypatch):
    """Return a function that gathers the plans of a result and all its materialized intermediates."""
    plans = []

    def with_plan_capture(func):
        def wrapper(df, *args):
            result = func(df, *args)
            plans.append(get_executed_plan(df))
            return result

        return wrapper

    for target, name in (
        (type(spark.range(0)), "checkpoint"),
        (scratch, "_write_and_reopen"),
    ):
        monkeypatch.setattr(target, name, with_plan_capture(getattr(target, name)))
    return lambda df: "\n".join([get_executed_plan(df), *plans])


@pytest.fixture
def eager_skew_splitting(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )


def test_scoring_avoids_shuffle_and_cleans_and_hashes_once(spark, small_dir):
    model = ModelRegistry(spark, small_dir).load("lr_v3")
    labelled_df = labelling.label_comments(inputs.comments(spark, small_dir))
    plan = get_executed_plan(
        scoring.filter_flagged(scoring.score(labelled_df, model)).select(
            "record_id", "label"
        )
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert (plan.count("lower("), plan.count("split("), plan.count("UDF(")) == (1, 1, 2)
    assert "PushedFilters: [IsNotNull(body)]" in plan
    assert "ReadSchema: struct<record_id:bigint,body:string>" in plan


def test_word_counts_tokenize_each_text_once(spark, small_dir):
    labelled_df = labelling.label_comments(inputs.comments(spark, small_dir))
    assert (
        get_executed_plan(vocabulary.word_counts(labelled_df)).count(
            "regexp_extract_all("
        )
        == 1
    )
    assert (
        get_executed_plan(vocabulary.summarize_buckets(labelled_df)).count("split(")
        == 1
    )


def test_head_sample_uses_predicate_pushdown(spark, large_dir):
    plan = get_executed_plan(QUERIES["head_sample"](spark, large_dir))
    assert (
        "LessThanOrEqual(record_id," in plan
        and "Exchange" not in plan
        and "Take" not in plan
    )


def test_reading_one_ingested_dump_prunes_partitions(spark, small_dir):
    dump_df = inputs.ingest_comments(spark, small_dir).filter(col("dump_file") == "x")
    assert re.search(
        r"PartitionFilters: \[[^\]]*dump_file",
        get_executed_plan(cleaning.tokenize(dump_df)),
    )


@pytest.mark.parametrize(
    "name", ["review_queue", "community_top_words", "model_top_buckets"]
)
def test_top_k_applies_partial_limit_before_shuffle(spark, small_dir, all_plans, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", all_plans(QUERIES[name](spark, small_dir))
    )


@pytest.mark.parametrize("name", ["roc_auc", "roc_pr_curve", "metrics_by_community"])
def test_no_window_sorts_all_classifier_scores_in_one_partition(spark, small_dir, name):
    sorts = re.findall(
        r"Sort \[(.*score#.*)\]", get_executed_plan(QUERIES[name](spark, small_dir))
    )
    assert sorts and all("slice#" in keys or "part#" in keys for keys in sorts)


@pytest.mark.parametrize(
    "name",
    [
        "community_top_words",
        "frozen_idf_features",
        "keyword_report",
        "lexicon_comparison",
        "per_class_metrics",
        "saved_model_evaluation",
        "score_drift",
        "threshold_sweep",
    ],
)
def test_no_cross_joins_or_python_udfs(spark, small_dir, all_plans, name):
    plans = all_plans(QUERIES[name](spark, small_dir))
    assert "FileScan" in plans and not re.search(
        "CartesianProduct|NestedLoop|Python", plans
    )


@pytest.mark.parametrize("name", ["keyword_weight_fit", "review_queue"])
def test_text_columns_are_pruned_before_reviews_join(
    spark, small_dir, monkeypatch, name
):
    dataframe_cls = type(spark.range(0))
    left_columns = []
    original_join = dataframe_cls.join

    def join_spy(left, right, *args):
        if any("reviews" in file for file in right.inputFiles()):
            left_columns.extend(left.columns)
        return original_join(left, right, *args)

    monkeypatch.setattr(dataframe_cls, "join", join_spy)
    QUERIES[name](spark, small_dir)
    assert left_columns and not {"body", "clean_text", "tokens"} & set(left_columns)


def test_unreviewed_comments_are_filtered_before_shuffle(spark, small_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    comments_df = inputs.comments(spark, small_dir)
    reviews_df = inputs.reviews(spark, small_dir)
    labelled_df = labelling.label_by_verdict(comments_df, reviews_df).select(
        "record_id", "verdict"
    )
    plan_above_scan = get_executed_plan(labelled_df).split("FileScan")[0]
    assert (
        "Exchange" in plan_above_scan
        and "LeftSemi" in plan_above_scan.split("Exchange")[-1]
    )
    expected_df = cleaning.tokenize(
        comments_df.join(labelling.get_latest_verdicts(reviews_df), "record_id")
    )
    assert (
        collect_sorted_rows(labelled_df)
        == collect_sorted_rows(expected_df, "record_id", "verdict")
        != []
    )


@pytest.mark.parametrize("n_words, at_most", [(1 << 21, 1_010), (1, 10_000)])
def test_join_prefilter_has_no_false_negatives_even_with_saturated_bitmap(
    spark, monkeypatch, n_words, at_most
):
    monkeypatch.setattr(layout, "_BITMAP_WORDS", n_words)
    join_keys_df = spark.range(-5_000, 5_000, 10).selectExpr(
        "CAST(nullif(id, 0) AS int) AS id"
    )
    filtered_df = layout.prefilter_for_join(
        spark.range(-5_000, 5_000), join_keys_df.union(join_keys_df), "id"
    )
    ids = [row.id for row in filtered_df.collect()]
    assert set(range(-5_000, 5_000, 10)) - {0} <= set(ids)
    assert len(set(ids)) == len(ids) <= at_most


@pytest.mark.parametrize("join", ["records", "buckets", "terms", "edges"])
def test_skewed_join_key_is_split_across_tasks(
    spark, eager_skew_splitting, all_plans, monkeypatch, join
):
    monkeypatch.setattr(roc, "_MAX_BROADCAST_EDGES", 0)
    large_df = spark.range(50_000, numPartitions=8)
    single_row_df = spark.range(1)
    score_exprs = ["id % 2D AS label", "id / 50000 AS score", "0D AS prediction"]
    predictions_df = materialize(
        large_df.selectExpr("'run' AS run_name", "0L AS record_id", *score_exprs)
    )
    comments_df = large_df.selectExpr(
        "id AS record_id", "0D AS label", "array('same') AS tokens"
    )
    effects_df = single_row_df.selectExpr(
        "'model' AS model_name", "-1 AS bucket", "id + 1D AS effect"
    )
    query_by_join = {
        "records": lambda: prediction_log.error_rates_by(
            predictions_df,
            single_row_df.selectExpr("id AS record_id", "'main' AS community"),
            "community",
        ),
        "buckets": lambda: scoring.score_with_effects_table(
            comments_df, materialize(effects_df), ["record_id"]
        ),
        "terms": lambda: lexicons.compare_lexicons(
            comments_df,
            materialize(
                single_row_df.selectExpr("'list' AS lexicon", "'same' AS term")
            ),
        ),
        "edges": lambda: roc.binned_auc(predictions_df, ["run_name"]),
    }
    (result_df := query_by_join[join]()).collect()
    assert "skew=true" in all_plans(result_df)


def test_skewed_thread_hour_is_split_across_tasks(spark, eager_skew_splitting):
    posts_df = spark.range(50_000, numPartitions=8).select(
        lit(1).alias("thread_id"),
        timestamp_micros("id").alias("created_at"),
        col("id").alias("comment_id"),
    )
    flareups_df = find_flareups(posts_df)
    assert [row.n_comments for row in flareups_df.collect()] == [50_000]
    assert "skew=true" in get_executed_plan(flareups_df)


def test_scan_with_enough_splits_is_not_repartitioned(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    spark.range(1_000, numPartitions=parallelism).write.parquet(str(tmp_path / "wide"))
    assert "Exchange" not in get_executed_plan(
        layout.repartition_small_scan(spark.read.parquet(str(tmp_path / "wide")))
    )


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark)
    assert checkpoint_dir == spark.conf.get(
        "spark.checkpoint.dir", checkpoint_dir
    ).rstrip("/")
    assert scratch_path(spark, "a").startswith(checkpoint_dir)
    assert scratch_path(spark, "a") != scratch_path(spark, "a")
    assert b"ReliableCheckpointRDD" in materialize(spark.range(3)).rdd.toDebugString()


def test_workspace_cleans_up_only_its_own_tables(spark):
    original_setting = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    with scratch.workspace(spark) as store:
        intermediate_df = store(spark.range(10).repartition(2))
        result_df = scratch.stash(intermediate_df)
    assert not any(
        Path(file.removeprefix("file:")).exists()
        for file in intermediate_df.inputFiles()
    )
    assert result_df.count() == 10
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_setting
    )


def mock_session_without_checkpoint_dir(master: str) -> Mock:
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    return session


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_explicit_checkpoint_dir(master):
    with pytest.raises(BarbwatchError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_session_without_checkpoint_dir(master))


def test_local_session_defaults_to_temp_checkpoint_dir():
    session = mock_session_without_checkpoint_dir("local[2]")
    checkpoint_dir = get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
