"""Parsing of CSV files packed into a table, with one row and one ``content`` string per file.

Packing avoids the small files problem. Each file is parsed within its own row, so no shuffle is
needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    col,
    explode,
    explode_outer,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from barbwatch.functions.text import is_multiline
from barbwatch.operators.layout import with_computed
from barbwatch.sources.csv_format import (
    OK,
    RAW_HEADER,
    RECORD,
    Intake,
    file_status,
    unquote,
)


def _raw_status() -> Column:
    content = col("content")
    return file_status(
        readable=content.isNotNull(),
        headed=content.rlike(rf"\A{RAW_HEADER}(?:\r?\n|\z)"),
        well_formed=content.rlike(rf"\A{RECORD}(?:\r?\n{RECORD})*+\z"),
    )


def _parse_values() -> Column:
    """Parse the non-empty values of a valid file. Every record except the header follows an LF."""
    records = regexp_extract_all("content", lit(rf"\n({RECORD})"), 1)
    return array_remove(transform(records, unquote), "")


def _is_data_file() -> Column:
    """Exclude marker and temporary files, whose names start with an underscore or a dot."""
    return ~col("file_name").rlike(r"\A[_.]")


def inspect_raw_files(files: DataFrame) -> DataFrame:
    """Return each raw file's ``status``, with counts if it is 'ok' and ``content`` otherwise."""
    status_df = with_computed(files, "status", _raw_status())
    parsed_df = with_computed(
        status_df, "values", when(col("status") == OK, _parse_values())
    )
    return parsed_df.select(
        "file_id",
        "file_name",
        "status",
        array_size("values").cast("long").alias("n_values"),
        array_size(F.filter("values", is_multiline)).cast("long").alias("n_multiline"),
        length(array_join("values", "")).cast("long").alias("n_chars"),
        when(col("status") != OK, col("content")).alias("content"),
    )


def unpack_raw_files(files: DataFrame) -> Intake:
    """Return the values parsed from valid raw files, along with the rejected files."""
    status_df = with_computed(files, "status", _raw_status())
    is_valid = col("status") == OK
    return Intake(
        values=status_df.filter(is_valid).select(
            "file_id", explode(_parse_values()).alias("body")
        ),
        rejected=status_df.filter(~is_valid).select(
            "file_id", "file_name", "status", "content"
        ),
    )


def unpack_cleaned_files(files: DataFrame) -> DataFrame:
    """Return one row per non-empty ``clean_text`` value, keeping multiline values intact.

    A file without values yields one row with null text, so every folder still appears in counts.
    """
    values = explode_outer(when(_is_data_file(), _parse_values()))
    return files.withColumn("clean_text", values).drop("content")


def unpack_cleaned_lines(files: DataFrame) -> DataFrame:
    """Return one row per non-blank line after the header, like a non-multiline CSV reader.

    A quoted multiline comment is split across rows, and its last line keeps the closing quote.
    """
    lines = F.filter(split("content", r"[\r\n]"), lambda line: line.rlike(r"\S"))
    lines_df = files.filter(_is_data_file()).select(
        "*", posexplode(lines).alias("number", "line")
    )
    value = nullif(regexp_replace("line", r'(?s)\A"(.*?)"?\z', "$1"), lit(""))
    records_df = lines_df.filter(col("number") > 0).withColumn("clean_text", value)
    return records_df.drop("content", "number", "line")
