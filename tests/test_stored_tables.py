"""Tests for jobs with persistent state: reruns, late data and crashes. Comments are synthetic."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from barbwatch.errors import ModelUnavailable, OutputExists
from barbwatch.model import NUM_BUCKETS, LinearModel
from barbwatch.plans import end_to_end, relabel
from barbwatch.plans.scoring import score_corpus
from barbwatch.queries import inputs, scoring, streams
from barbwatch.sources import schemas, versioned
from barbwatch.sources.journal import Journal
from barbwatch.sources.model_store import ModelRegistry
from barbwatch.sources.tables import read_table
from barbwatch.sources.versioned import VersionedTable
from tests.comparison import collect_sorted_rows
from tests.made_up import make_comment, make_dataframe, write_rows

DUMP_SCHEMA = StructType(
    [field for field in schemas.RAW_COMMENTS if field.name != "dump_file"]
)
KEY_VALUE_SCHEMA = schemas.build_schema(key=schemas.BIGINT, value=schemas.STRING)


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def stop(*_):
    raise SimulatedCrash


def get_file_mtimes(directory) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_run_resumed_after_crash_at_each_stage_matches_uninterrupted_run(
    spark, small_dir, tmp_path, monkeypatch
):
    dumps = [inputs.comments_path(small_dir)]
    work_dir = tmp_path / "stopped"
    baseline = end_to_end.run_all(spark, dumps, str(tmp_path / "unbroken")).first()
    original_add, committed_mtimes = Journal.add, {}
    for stage in ("raw", "cleaned", "features", "model", "report"):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(
                Journal,
                "add",
                lambda self, entry: (
                    stop() if stage in entry["finished"] else original_add(self, entry)
                ),
            )
            end_to_end.run_all(spark, dumps, str(work_dir))
        assert committed_mtimes.items() <= get_file_mtimes(work_dir).items()
        uncommitted_mtimes = get_file_mtimes(work_dir / stage)
        committed_mtimes = dict(
            get_file_mtimes(work_dir).items() - uncommitted_mtimes.items()
        )
        for path in uncommitted_mtimes:
            path.write_bytes(b"")
    assert tuple(
        end_to_end.run_all(spark, dumps, str(work_dir)).first()
    ) == pytest.approx(baseline)
    final_mtimes = get_file_mtimes(work_dir)
    assert tuple(
        end_to_end.run_all(spark, dumps, str(work_dir)).first()
    ) == pytest.approx(baseline)
    assert get_file_mtimes(work_dir) == final_mtimes

    new_dump = write_rows(
        tmp_path / "may.parquet",
        [make_comment(1, "idiot"), make_comment(2, None)],
        DUMP_SCHEMA,
    )
    updated = end_to_end.run_all(spark, [*dumps, new_dump], str(work_dir)).first()
    assert list(np.subtract(updated[:4], baseline[:4])) == [2, 1, 1, 1]
    assert tuple(
        end_to_end.run_all(spark, dumps, str(work_dir)).first()
    ) == pytest.approx(baseline)


def test_upsert_rewrites_only_overlapping_files_as_table_grows(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key")
    assert table.read().isEmpty()
    replaced_files = set()
    for step in range(10):
        keys_df = spark.range(100 * step, 100 * step + 100, 2)
        table.append(keys_df.selectExpr("id AS key", "'old' AS value"))
        if step in (0, 9):
            batch_df = make_dataframe(spark, [(4, f"new {step}")], KEY_VALUE_SCHEMA)
            files_before = table.read().inputFiles()
            assert table.read(near=batch_df).count() == 50
            table.upsert(batch_df, ["key"])
            replaced_files |= set(files_before) - set(table.read().inputFiles())
    table.upsert(
        make_dataframe(
            spark, [(-(2**63), "least"), (301, "between")], KEY_VALUE_SCHEMA
        ),
        ["key"],
    )
    assert (
        len(replaced_files) == 2
        and {f"file://{path}" for path in table.superseded()} == replaced_files
    )
    for path in table.superseded():
        Path(path).unlink()
    changed_rows = collect_sorted_rows(table.read().filter("value <> 'old'"))
    assert changed_rows == [(-(2**63), "least"), (4, "new 9"), (301, "between")]
    assert table.read().count() == 502
    assert (
        table.read(
            near=make_dataframe(spark, [(-(2**63), "")], KEY_VALUE_SCHEMA)
        ).count()
        == 2
    )


def test_rows_per_file_limit_holds_for_skewed_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "ROWS_PER_FILE", 100)
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key")
    table.append(
        spark.range(1_000).selectExpr("least(id, 500) AS key", "string(id) AS value")
    )
    assert len(table.read().inputFiles()) == 10
    assert (
        table.read(
            near=make_dataframe(spark, [(500, ""), (9_999, "")], KEY_VALUE_SCHEMA)
        ).count()
        == 500
    )


def test_appends_are_compacted_and_replays_are_skipped(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key")
    for batch_id in [*range(35), 34, 3]:
        table.append(
            make_dataframe(spark, [(batch_id, "x")], KEY_VALUE_SCHEMA), batch_id
        )
    assert collect_sorted_rows(table.read()) == [(key, "x") for key in range(35)]
    assert len(table.read().inputFiles()) < 5


def test_journal_rejects_concurrent_writer(spark, tmp_path):
    first_writer = Journal(spark, str(tmp_path))
    second_writer = Journal(spark, str(tmp_path))
    first_writer.add({"by": 1})
    with pytest.raises(OutputExists):
        second_writer.add({"by": 2})
    assert second_writer.latest() == {"by": 1}


def test_relabel_applies_label_changes_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch, caplog
):
    path = str(tmp_path)
    lexicon_df = read_table(spark, awkward_dir, "lexicons")
    lexicon_df = lexicon_df.filter(col("lexicon") == "insults_only")
    relabel.store_corpus(inputs.labelled(spark, awkward_dir), path)
    table = relabel.corpus_table(spark, path)
    rows_before = collect_sorted_rows(table.read())
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Journal, "add", stop)
        relabel.relabel(spark, path, lexicon_df)

    label_changes = collect_sorted_rows(relabel.relabel(spark, path, lexicon_df))
    new_labels = {record_id: new for record_id, _, new in label_changes}
    assert (
        set(new_labels.values()) == {0.0, 1.0} and "'two words' (phrase)" in caplog.text
    )
    assert collect_sorted_rows(table.read()) == [
        (i, text, new_labels.get(i, old)) for i, text, old in rows_before
    ]
    assert (
        collect_sorted_rows(
            spark.read.parquet(relabel.changes_path(path, table.version()))
        )
        == label_changes
    )

    mtimes = get_file_mtimes(path)
    assert (
        relabel.relabel(spark, path, lexicon_df).isEmpty()
        and get_file_mtimes(path) == mtimes
    )


def test_registry_round_trip(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    rng = np.random.default_rng(0)
    assert registry.newest_name() is None
    model = LinearModel(
        -1.5, rng.random(NUM_BUCKETS), rng.normal(size=NUM_BUCKETS), {"a": 1}
    )
    for name in ("007", "beta/2"):
        registry.publish(name, model)
    loaded = registry.load("007")
    assert (loaded.intercept, loaded.metadata) == (-1.5, {"a": 1})
    np.testing.assert_array_equal(loaded.effects, model.effects)
    assert (registry.newest_name(), registry.newest_name("0")) == ("beta/2", "007")
    with pytest.raises(OutputExists):
        registry.publish("007", model)


def test_registry_backed_by_plain_tables_is_read_only(spark, awkward_dir):
    mtimes = get_file_mtimes(awkward_dir)
    with pytest.raises(OutputExists, match="only be read"):
        ModelRegistry(spark, awkward_dir).publish("new", LinearModel.untrained())
    assert get_file_mtimes(awkward_dir) == mtimes


def test_inventory_tolerates_malformed_metadata(spark, awkward_dir):
    inventory_df = ModelRegistry(spark, awkward_dir).inventory()
    assert collect_sorted_rows(
        inventory_df, "model_name", "n_weights", "max_iterations", "penalty"
    ) == [
        ("hollow", 0, 10, 0.0),
        ("lr_v2", 3_334, None, None),
        ("lr_v3", 10_000, 10, 0.0),
        ("wild", 5_000, None, None),
    ]


@pytest.mark.parametrize(
    ("name", "why"), [("hollow", "no weights"), ("never saved", "no model")]
)
def test_unavailable_model_preserves_existing_scores(
    spark, awkward_dir, tmp_path, name, why
):
    paths = inputs.comments_path(awkward_dir), str(tmp_path)
    score_corpus(spark, awkward_dir, "wild", *paths)
    mtimes = get_file_mtimes(tmp_path)
    with pytest.raises(ModelUnavailable, match=why):
        score_corpus(spark, awkward_dir, name, *paths)
    assert get_file_mtimes(tmp_path) == mtimes


@pytest.mark.parametrize(
    "query", [scoring.score_comments, streams.stream_score_comments]
)
def test_scoring_queries_log_unavailable_model(spark, awkward_dir, caplog, query):
    assert query(spark, awkward_dir, model_name="hollow").isEmpty()
    assert "'hollow' has no weights" in caplog.text


def test_evaluation_logs_skipped_models(spark, awkward_dir, caplog):
    scoring.saved_model_evaluation(spark, awkward_dir)
    assert "skipping the model 'hollow'" in caplog.text
