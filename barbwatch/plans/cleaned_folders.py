"""Inspect the cleaned-text folders written by previous runs.

``path`` is a folder or a glob pattern matching several. If ``archived`` is set, it is a Parquet
table containing their files. Marker and hidden files are ignored in both cases.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, nullif

from barbwatch.functions.keywords import has_keyword
from barbwatch.functions.text import is_multiline, split_tokens, trim
from barbwatch.sources import csv_archive, csv_files, filesystem, schemas
from barbwatch.sources.tables import read_validated


def scan_lines(spark: SparkSession, path: str, archived: bool = False) -> DataFrame:
    """Return ``folder``, ``file_id`` and ``clean_text`` for each physical line, except headers."""
    if archived:
        lines = csv_archive.unpack_cleaned_lines(
            read_validated(spark, path, schemas.CLEANED_FILES)
        )
    else:
        lines = csv_files.with_origin(
            csv_files.read_csv_lines(spark, path, schemas.CLEANED_TEXT)
        )
    return lines.select("folder", "file_id", "clean_text")


def summarize_folder_labels(
    spark: SparkSession, path: str, archived: bool = False
) -> DataFrame:
    """Return each folder's class balance and count of multiline comments.

    Multiline comments are those that `scan_lines` would split across rows.
    """
    if archived:
        comments = csv_archive.unpack_cleaned_files(
            read_validated(spark, path, schemas.CLEANED_FILES)
        )
    else:
        comments = csv_files.with_origin(
            csv_files.read_csv(spark, path, schemas.CLEANED_TEXT)
        )
        # Add a null-text row per folder so that folders with no comments get zero counts.
        folders = pa.table(
            {"folder": pa.array(filesystem.glob_folders(spark, path), "string")}
        )
        comments = comments.unionByName(
            spark.createDataFrame(folders), allowMissingColumns=True
        )
    # Match the feature job: trim surrounding whitespace and exclude blank values.
    trimmed = comments.withColumn("clean_text", nullif(trim("clean_text"), lit("")))
    return (
        trimmed.withColumn("is_toxic", has_keyword(split_tokens("clean_text")))
        .groupBy("folder")
        .agg(
            count("clean_text").alias("total"),
            count_if("is_toxic").alias("toxic"),
            count_if(~col("is_toxic")).alias("non_toxic"),
            count_if(is_multiline("clean_text")).alias("n_multiline"),
        )
    )
