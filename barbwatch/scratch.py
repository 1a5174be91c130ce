"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import itertools
import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barbwatch.errors import BarbwatchError
from barbwatch.sources import filesystem

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Writes a DataFrame to the checkpoint directory and reads it back.
Store = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder, which goes with it.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise BarbwatchError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="barbwatch-")
        _remove_at_exit(spark, checkpoint_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    path = f"{get_checkpoint_dir(spark)}/barbwatch/{purpose}-{uuid.uuid4().hex}"
    log.info("working in %s", path)
    return path


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that it can be reused without recomputation."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def _remove_at_exit(spark: SparkSession, made_here: str) -> None:
    fs, hadoop_path = filesystem.resolve(spark, made_here)
    fs.deleteOnExit(hadoop_path)


def _write_and_reopen(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path, mode="errorifexists")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stash(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, for corpus-sized data that is only partially read.

    Only the directory created by this call is deleted when the application exits.
    """
    path = scratch_path(frame.sparkSession, "stash")
    materialized_df = _write_and_reopen(frame, path)
    _remove_at_exit(frame.sparkSession, path)
    return materialized_df


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a `stash`-like function for the steps of a long job, freeing disk space early.

    A step's shuffle files are deleted once its table is written. The tables are stored in a new
    directory that is deleted when the context exits; use `stash` for results needed after that.
    """
    scratch_dir = scratch_path(spark, "steps")
    step_ids = itertools.count()
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield lambda frame: _write_and_reopen(frame, f"{scratch_dir}/{next(step_ids)}")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
        fs, hadoop_path = filesystem.resolve(spark, scratch_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Blocks lost with an executor are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
