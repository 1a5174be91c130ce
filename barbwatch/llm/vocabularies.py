"""Locate public tokenizer files, which are read once and distributed with the job."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from barbwatch.errors import BarbwatchError


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise BarbwatchError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory, name))


def create_worker_cache(spark: SparkSession) -> Broadcast:
    """Broadcast an empty dict for each Python worker to use as a local cache across a job's tasks."""
    return spark.sparkContext.broadcast({})
