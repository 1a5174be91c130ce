"""Clean and label raw CSV files as they arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barbwatch.operators.labelling import label_comments
from barbwatch.sources import filesystem, schemas
from barbwatch.sources.csv_archive import unpack_raw_files
from barbwatch.sources.csv_format import Intake
from barbwatch.sources.csv_intake import read_raw_files
from barbwatch.sources.schemas import BIGINT, DOUBLE, STRING, build_schema
from barbwatch.sources.tables import file_stream_reader, read_if_present
from barbwatch.streaming.runtime import start_foreach_batch, write_batch

SCHEMA = build_schema(file_id=BIGINT, clean_text=STRING, label=DOUBLE)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def _start(
    files: DataFrame,
    ingest: Callable[[DataFrame], Intake],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        intake = ingest(batch_df)
        labelled = label_comments(intake.values).select(*SCHEMA.names)
        write_batch(labelled, f"{folder}/labelled", batch_id)
        write_batch(intake.rejected.hint("rebalance"), f"{folder}/rejected", batch_id)

    return start_foreach_batch(files, process_batch, folder, interval)


def start_from_folder(
    spark: SparkSession, input_dir: str, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Watch ``input_dir`` and ingest each raw CSV file once. Move files in only when complete."""

    def read_listed_files(listing: DataFrame) -> Intake:
        # Safe to collect: the stream holds only paths, bounded by the micro-batch size.
        paths = [filesystem.escape_glob(row.path) for row in listing.collect()]
        return read_raw_files(spark, paths)

    listing = (
        file_stream_reader(spark)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(input_dir)
    )
    return _start(listing.select("path"), read_listed_files, folder, interval)


def start_from_archive(
    files: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Clean and label a stream of raw CSV files that are packed one per row."""
    return _start(files, unpack_raw_files, folder, interval)


def read_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Read the cleaned, labelled comments from all valid files processed so far."""
    return read_if_present(spark, f"{folder}/labelled", SCHEMA)


def read_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table of rejected files and their status."""
    return read_if_present(spark, f"{folder}/rejected", schemas.REJECTED_FILES)
