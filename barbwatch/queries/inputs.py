"""The views of a data folder from which most queries start."""

import functools
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from barbwatch.errors import ModelUnavailable
from barbwatch.operators import cleaning, labelling, prediction_log
from barbwatch.operators.layout import repartition_small_scan
from barbwatch.plans.features import featurize_comments
from barbwatch.plans.ingest import land_dumps
from barbwatch.scratch import scratch_path
from barbwatch.sources.tables import empty_table, read_table, stream_table, table_path

log = logging.getLogger(__name__)

# The registry's model that is in use, and the one that came before it.
CURRENT_MODEL = "lr_v3"
PREVIOUS_MODEL = "lr_v2"


def comments_path(data_dir: str) -> str:
    return table_path(data_dir, "raw_comments")


def comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_comments")


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def read_repartitioned_stream(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """A table as a stream, shared out over the cores if its files have too few splits."""
    return repartition_small_scan(
        stream_table(spark, data_dir, name), scan=read_table(spark, data_dir, name)
    )


def read_tokenized_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comments that have a letter, with cleaned text and tokens."""
    return cleaning.tokenize(repartition_small_scan(comments(spark, data_dir)))


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """`tokenized`, labelled by the default keywords."""
    return labelling.with_label(read_tokenized_comments(spark, data_dir))


def read_reviewed_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokenized comments that have a moderator's verdict, labelled by it."""
    return labelling.label_by_verdict(
        repartition_small_scan(comments(spark, data_dir)), reviews(spark, data_dir)
    )


def read_labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokenized documents that have their own ``toxic`` label of 0 or 1."""
    labels = read_table(spark, data_dir, "labels").filter(col("toxic").isin(0, 1))
    documents = repartition_small_scan(read_table(spark, data_dir, "documents"))
    return cleaning.tokenize(documents.join(labels, "doc_id"), "text")


def read_predictions(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """The valid predictions of the log, each once."""
    return prediction_log.get_valid_predictions(
        read_table(spark, data_dir, "prediction_log"), keep
    )


def ingest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the comments in a raw table, where each dump can be read without the others."""
    return land_dumps(spark, [comments_path(data_dir)], scratch_path(spark, "raw"))


def build_feature_table(spark: SparkSession, data_dir: str) -> str:
    """Build the feature table of the comments, and return its path."""
    path = scratch_path(spark, "features")
    featurize_comments(repartition_small_scan(comments(spark, data_dir)), path)
    return path


def empty_if_model_unavailable(columns: str) -> Callable:
    """Make a report warn of an unavailable model and come back empty, with these columns."""

    def decorate(report: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(report)
        def guarded(spark: SparkSession, data_dir: str, **options) -> DataFrame:
            try:
                return report(spark, data_dir, **options)
            except ModelUnavailable as problem:
                log.warning("%s has no rows: %s", report.__name__, problem)
                return empty_table(spark, StructType.fromDDL(columns))

        return guarded

    return decorate
