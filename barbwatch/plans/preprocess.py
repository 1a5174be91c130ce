"""Clean raw comments from CSV files or a raw table and write the cleaned text to a folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barbwatch.operators.cleaning import clean_comments, remove_stop_words, with_words
from barbwatch.operators.identity import with_content_id
from barbwatch.operators.layout import repartition_small_scan
from barbwatch.operators.sampling import take_lowest_ids
from barbwatch.plans.ingest import read_raw
from barbwatch.scratch import materialize, stash
from barbwatch.sources import schemas
from barbwatch.sources.csv_archive import inspect_raw_files, unpack_raw_files
from barbwatch.sources.csv_files import read_csv, write_csv
from barbwatch.sources.csv_format import OK
from barbwatch.sources.csv_intake import (
    Columns,
    check_raw_files,
    read_raw_files,
    rejected_files,
)
from barbwatch.sources.filesystem import require_input_outside_output
from barbwatch.sources.tables import read_validated, replace_table, require_schema


def _rejected_path(output_path: str) -> str:
    """Return the rejected-files path. Its underscore prefix hides it from cleaned-text readers."""
    return f"{output_path}/_intake/rejected"


def read_rejected(spark: SparkSession, output_path: str) -> DataFrame:
    """List the files rejected by the `preprocess` run for ``output_path``, with their status."""
    return spark.read.schema(schemas.REJECTED_FILES).parquet(
        _rejected_path(output_path)
    )


def validate_archive(
    spark: SparkSession, archive_path: str, rejected_output: str
) -> DataFrame:
    """Validate each raw CSV file in an archive table and quarantine invalid ones with their status.

    Returns the status and record counts of every file.
    """
    require_input_outside_output(spark, archive_path, rejected_output)
    report = materialize(
        inspect_raw_files(read_validated(spark, archive_path, schemas.SAMPLE_FILES))
    )
    rejected = report.filter(col("status") != OK).select(*schemas.REJECTED_FILES.names)
    replace_table(rejected.hint("rebalance"), rejected_output)
    return report.drop("content")


def validate_folder(
    spark: SparkSession, input_path: str, rejected_output: str
) -> DataFrame:
    """Validate unarchived CSV files, as `validate_archive` does for archived ones.

    Returns the ``uri`` and ``status`` of every file.
    """
    require_input_outside_output(spark, input_path, rejected_output)
    report = check_raw_files(spark, input_path)
    replace_table(rejected_files(report).hint("rebalance"), rejected_output)
    return report.select("uri", "status")


def preprocess(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    row_cap: int | None = None,
    archived: bool = False,
    columns: Columns | None = None,
) -> DataFrame:
    """Clean the comments in raw CSV files and write them as CSV, overwriting existing output.

    ``input_path`` is a CSV file or folder or, if ``archived``, a Parquet table of such files.
    Files that are unreadable, malformed or have an invalid header are skipped and listed by
    `read_rejected`. A multiline comment stays one record. ``row_cap`` limits the output to a
    deterministic sample of that size. With ``columns``, unarchived files may contain other
    columns besides the text, and their ids are written as ``record_id``.

    Returns the comments with ``clean_text``, ``words`` and ``filtered`` (stop words removed).
    """
    require_input_outside_output(spark, input_path, output_path)
    if archived:
        intake = unpack_raw_files(
            repartition_small_scan(
                read_validated(spark, input_path, schemas.SAMPLE_FILES)
            )
        )
    else:
        intake = read_raw_files(spark, input_path, columns)
    comments = intake.values
    if row_cap is not None:
        keyed_comments = stash(with_content_id(comments, "draw"))
        comments = repartition_small_scan(
            take_lowest_ids(keyed_comments, row_cap, "draw").drop("draw")
        )
    cleaned = clean_comments(comments)
    schema = (
        schemas.KEYED_CLEANED_TEXT
        if "record_id" in cleaned.columns
        else schemas.CLEANED_TEXT
    )
    write_csv(cleaned.select(*schema.names), output_path)
    intake.rejected.hint("rebalance").write.parquet(_rejected_path(output_path))
    return remove_stop_words(with_words(cleaned), "words", "filtered")


def clean_raw_table(
    spark: SparkSession,
    raw_path: str,
    output_path: str,
    dump_names: Sequence[str] | None = None,
) -> DataFrame:
    """Write the id and cleaned text of every raw record with text as CSV, then read it back.

    If ``dump_names`` is given, only records from those dumps are read.
    """
    require_input_outside_output(spark, raw_path, output_path)
    raw = (
        spark.read.parquet(raw_path)
        if dump_names is None
        else read_raw(spark, raw_path, dump_names)
    )
    comments = repartition_small_scan(
        require_schema(raw, schemas.KEYED_RAW_TEXT, raw_path)
    )
    write_csv(
        clean_comments(comments).select(*schemas.KEYED_CLEANED_TEXT.names), output_path
    )
    return read_csv(spark, output_path, schemas.KEYED_CLEANED_TEXT)
