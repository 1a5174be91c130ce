"""Retrain the classifier as new comments and moderator verdicts arrive.

A table stores the current verdict for each reviewed record in the train split. Reviews older than
the stored verdict are ignored, and newer ones replace it. Whenever a verdict is added or changed,
the classifier is refitted on the table, so that overturned verdicts no longer affect the model.
Each fitted model is published to a registry as the next version, where
`barbwatch.streaming.scoring.start_scoring_with_newest` picks it up. Records in the test split are
never used for training, so that all versions can be compared on them.
"""

import logging
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from barbwatch.model import LinearModel
from barbwatch.operators.classifier import FitSettings, fit_text_classifier
from barbwatch.operators.cleaning import drop_null_text, tokenize, tokenize_cleaned
from barbwatch.operators.labelling import class_balance
from barbwatch.operators.ranking import latest_per_key
from barbwatch.operators.sampling import train_rows, with_split
from barbwatch.operators.tfidf import with_term_counts
from barbwatch.scratch import cached, materialize
from barbwatch.sources.model_store import ModelRegistry
from barbwatch.sources.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, build_schema
from barbwatch.sources.versioned import VersionedTable
from barbwatch.streaming.review_join import ReviewJoinState
from barbwatch.streaming.runtime import start_foreach_batch

log = logging.getLogger(__name__)

_RECORDS_SCHEMA = build_schema(record_id=BIGINT, dump_file=STRING, body=STRING)
_VERDICTS_SCHEMA = build_schema(
    record_id=BIGINT,
    dump_file=STRING,
    clean_text=STRING,
    label=DOUBLE,
    reviewed_at=TIMESTAMP,
    review_id=BIGINT,
    since_batch=BIGINT,
)
_REVIEW_ORDER = ("reviewed_at", "review_id")


@dataclass(frozen=True)
class RefreshSettings:
    """Retraining settings: model name prefix, minimum verdicts per class and fit parameters."""

    name_prefix: str = "live_"
    min_per_class: int = 25
    fit: FitSettings = FitSettings.penalized(0.01)


@dataclass(frozen=True)
class TrainingProgress:
    """Training state, published with each model version so that the two stay in sync.

    Verdicts from ``first_open_batch`` onwards are still pending. If the job stopped between two
    training steps on them, ``lessons_done`` is the number of completed steps to skip on restart.
    """

    version: int = 0
    n_trained: int = 0
    newest_dump: str | None = None
    first_open_batch: int = 0
    lessons_done: int = 0


def verdict_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of reviewed train records, their ``label`` and the batch that set it."""
    return VersionedTable(spark, f"{folder}/verdicts", _VERDICTS_SCHEMA, "record_id")


def _upsert_verdicts(pairs: DataFrame, table: VersionedTable, batch_id: int) -> None:
    latest = latest_per_key(train_rows(with_split(pairs)), ["record_id"], _REVIEW_ORDER)
    incoming = tokenize(latest).withColumn("label", col("toxic").cast("double"))
    existing = table.read(near=pairs).select(
        "record_id",
        struct(*_REVIEW_ORDER).alias("old_review"),
        col("label").alias("old_label"),
        "since_batch",
    )
    same_label = col("label") == col("old_label")
    updates = (
        incoming.join(existing, "record_id", "left")
        .filter(isnull("old_review") | (struct(*_REVIEW_ORDER) > col("old_review")))
        .withColumn(
            "since_batch", when(same_label, col("since_batch")).otherwise(batch_id)
        )
    )
    table.upsert(
        materialize(updates.select(*_VERDICTS_SCHEMA.names)), ["record_id"], batch_id
    )


def _plan_training_steps(
    verdicts: DataFrame, min_per_class: int
) -> list[tuple[str, int]]:
    """Return (dump, cumulative record count) per step, adding pending verdicts dump by dump."""
    steps = []
    n_toxic = 0
    n_non_toxic = 0
    n_pending = 0
    for counts in class_balance(verdicts, ["open_dump"]).orderBy("open_dump").collect():
        n_toxic = n_toxic + counts.toxic
        n_non_toxic = n_non_toxic + counts.non_toxic
        if counts.open_dump is not None:
            n_pending += counts.total
            if min(n_toxic, n_non_toxic) >= max(min_per_class, 1):
                steps.append((counts.open_dump, n_toxic + n_non_toxic))
                n_pending = 0
    if n_pending:
        log.warning(
            "%d verdicts are waiting: a version needs %d of each kind, and there are %d toxic "
            "and %d non-toxic",
            *(n_pending, min_per_class, n_toxic, n_non_toxic),
        )
    return steps


def _train_and_publish(
    verdicts: DataFrame,
    batch_id: int,
    registry: ModelRegistry,
    settings: RefreshSettings,
) -> None:
    name = registry.newest_name(settings.name_prefix)
    progress = (
        TrainingProgress(**registry.load(name).metadata.get("progress", {}))
        if name
        else TrainingProgress()
    )
    is_pending = col("since_batch") >= progress.first_open_batch
    verdicts = verdicts.withColumn("open_dump", when(is_pending, col("dump_file")))
    steps = _plan_training_steps(verdicts, settings.min_per_class)
    features = with_term_counts(tokenize_cleaned(verdicts))
    with cached(features.select("open_dump", "label", "term_counts")) as examples:
        for dump, n_records in steps[progress.lessons_done :]:
            train_df = examples.filter(isnull("open_dump") | (col("open_dump") <= dump))
            model = LinearModel.from_mllib(fit_text_classifier(train_df, settings.fit))
            is_last = dump == steps[-1][0]
            progress = TrainingProgress(
                version=progress.version + 1,
                n_trained=n_records,
                newest_dump=max(dump, progress.newest_dump or ""),
                first_open_batch=batch_id + 1 if is_last else progress.first_open_batch,
                lessons_done=0 if is_last else progress.lessons_done + 1,
            )
            model = replace(
                model, metadata={**model.metadata, "progress": asdict(progress)}
            )
            registry.publish(f"{settings.name_prefix}{progress.version:06d}", model)


def start_model_refresh(
    comments: DataFrame,
    reviews: DataFrame,
    registry: ModelRegistry,
    folder: str,
    interval: str | None = None,
    settings: RefreshSettings = RefreshSettings(),
) -> StreamingQuery:
    """Retrain on incoming verdicts and publish each new model version to ``registry``.

    Each fit reads all verdicts so far, so choose ``interval`` with that cost in mind. While either
    class has too few verdicts, nothing is published and a warning reports how many are pending.
    A model series is tied to one ``folder``: a job with a new folder also needs a new name prefix.
    """
    join_state = ReviewJoinState(comments.sparkSession, folder, _RECORDS_SCHEMA)
    verdicts = verdict_table(comments.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        join_state.absorb(batch_df, batch_id)
        _upsert_verdicts(join_state.pairs(batch_id), verdicts, batch_id)
        _train_and_publish(verdicts.read(), batch_id, registry, settings)

    combined_stream = join_state.arrivals(drop_null_text(comments), reviews)
    return start_foreach_batch(combined_stream, process_batch, folder, interval)


def published_versions(registry: ModelRegistry) -> DataFrame:
    """Return the version number and training progress of each model published by this job."""
    progress = from_json(
        "metadata_json",
        "progress struct<version int, newest_dump string, n_trained bigint>",
    )["progress"]
    versions = registry.models().select("model_name", progress.alias("progress"))
    return versions.filter(col("progress").isNotNull()).select(
        "model_name", "progress.*"
    )
