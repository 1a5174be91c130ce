"""Score comments as they arrive, and append the flagged ones to a moderation table."""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from barbwatch.errors import ModelUnavailable
from barbwatch.model import LinearModel
from barbwatch.operators.cleaning import tokenize
from barbwatch.operators.scoring import filter_flagged, score
from barbwatch.sources.model_store import ModelRegistry
from barbwatch.sources.schemas import BIGINT, DOUBLE, STRING, build_schema
from barbwatch.sources.tables import read_if_present
from barbwatch.streaming.runtime import start, write_batch

SCHEMA = build_schema(
    record_id=BIGINT,
    comment_id=BIGINT,
    community=STRING,
    probability=DOUBLE,
    model_name=STRING,
)


def _flag_comments(
    comments: DataFrame, model: LinearModel, model_name: str
) -> DataFrame:
    scored = score(tokenize(comments), model).withColumn("model_name", lit(model_name))
    return filter_flagged(scored).select(*SCHEMA.names)


def start_scoring(
    comments: DataFrame,
    registry: ModelRegistry,
    model_name: str,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Flag comments with a fixed model. If it is unavailable, fail before consuming any input."""
    flagged = _flag_comments(comments, registry.load(model_name), model_name)
    writer = flagged.writeStream.format("parquet").option("path", f"{folder}/flagged")
    return start(comments.sparkSession, writer, folder, interval)


def start_scoring_with_newest(
    comments: DataFrame,
    registry: ModelRegistry,
    name_prefix: str,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each micro-batch with the latest model in a series, hot-reloading new versions."""
    load_model = lru_cache(maxsize=1)(registry.load)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        name = registry.newest_name(name_prefix)
        if name is None:
            raise ModelUnavailable(
                f"no model whose name starts with {name_prefix!r} has weights"
            )
        write_batch(
            _flag_comments(batch_df, load_model(name), name),
            f"{folder}/flagged",
            batch_id,
        )

    return start(
        comments.sparkSession,
        comments.writeStream.foreachBatch(score_batch),
        folder,
        interval,
    )


def read_flagged(spark: SparkSession, folder: str) -> DataFrame:
    """Read the moderation table: every flagged record so far, and the model that flagged it."""
    return read_if_present(spark, f"{folder}/flagged", SCHEMA)
