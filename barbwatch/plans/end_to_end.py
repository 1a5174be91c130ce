"""Resumable end-to-end pipeline from monthly dumps to a saved model and evaluation report."""

import functools
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barbwatch.plans import features, ingest, preprocess, training
from barbwatch.sources import filesystem
from barbwatch.sources.journal import Journal
from barbwatch.sources.tables import replace_table

log = logging.getLogger(__name__)

_COUNT_COLUMNS = ("n_raw", "n_cleaned", "n_labelled", "n_toxic", "n_train", "n_test")


def _run_stages(
    spark: SparkSession,
    work_dir: str,
    fingerprints: list[str],
    stages: dict[str, Callable[[], dict[str, int]]],
) -> dict[str, int]:
    """Run the stages, keyed by output folder, resuming from the first unfinished one.

    A stage is finished only if the journal records it for the same input fingerprints. It and
    all later stages are removed from the journal before its output is modified, and each is
    recorded again on success, so partial or stale output is never treated as finished.

    Returns the merged counts from all stages.
    """
    journal = Journal(spark, f"{work_dir}/_journal")
    state = journal.latest()
    recorded = state["finished"] if state.get("inputs") == fingerprints else {}
    finished = {}
    for name in stages:
        if name not in recorded or not filesystem.exists(spark, f"{work_dir}/{name}"):
            journal.add({"inputs": fingerprints, "finished": finished})
            break
        log.info("stage %s is finished already", name)
        finished[name] = recorded[name]
    for name, stage in stages.items():
        if name not in finished:
            finished[name] = stage()
            journal.add({"inputs": fingerprints, "finished": finished})
    return {
        name: count for counts in finished.values() for name, count in counts.items()
    }


def run_all(spark: SparkSession, dump_paths: Sequence[str], work_dir: str) -> DataFrame:
    """Ingest, clean, featurize, train and evaluate; return one row of counts, AUC and accuracy.

    Writes ``raw``, ``cleaned``, ``features``, ``model`` and ``report`` folders under
    ``work_dir``. Each stage reads the stored output of upstream stages and validates its schema.
    A rerun skips finished stages unless a dump has been added, removed or redelivered.
    A dump removed from ``dump_paths`` stays in ``raw`` but is not read.
    """
    raw_path, cleaned_path, features_path, model_path, report_path = (
        f"{work_dir}/{name}"
        for name in ("raw", "cleaned", "features", "model", "report")
    )

    @functools.cache
    def get_dump_names() -> list[str]:
        dumps = (ingest.read_dump(spark, path) for path in dump_paths)
        return [name for dump in dumps for name in ingest.dump_names(dump)]

    def ingest_dumps() -> dict[str, int]:
        ingest.land_dumps(spark, dump_paths, raw_path)
        return {"n_raw": ingest.read_raw(spark, raw_path, get_dump_names()).count()}

    def clean() -> dict[str, int]:
        return {
            "n_cleaned": preprocess.clean_raw_table(
                spark, raw_path, cleaned_path, get_dump_names()
            ).count()
        }

    def featurize() -> dict[str, int]:
        label_counts = features.build_features(spark, cleaned_path, features_path)
        return {"n_labelled": label_counts.total, "n_toxic": label_counts.toxic}

    def train() -> dict[str, int]:
        run = training.train(spark, features_path, model_path, replace=True).first()
        return {"n_train": run.n_train, "n_test": run.n_test}

    def evaluate() -> dict[str, int]:
        replace_table(training.evaluate(spark, features_path, model_path), report_path)
        return {}

    fingerprints = sorted({filesystem.fingerprint(spark, path) for path in dump_paths})
    stages = dict(
        raw=ingest_dumps,
        cleaned=clean,
        features=featurize,
        model=train,
        report=evaluate,
    )
    counts = _run_stages(spark, work_dir, fingerprints, stages)
    count_cols = [lit(counts[name]).cast("long").alias(name) for name in _COUNT_COLUMNS]
    return spark.read.parquet(report_path).select(*count_cols, "auc", "accuracy")
