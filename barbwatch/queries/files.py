"""Ingest, export, validate and read comment files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, size

from barbwatch.operators.labelling import class_balance
from barbwatch.plans import cleaned_folders, export, ingest, preprocess
from barbwatch.plans.features import build_features
from barbwatch.queries import inputs
from barbwatch.queries import sql_parts as sql
from barbwatch.scratch import scratch_path
from barbwatch.sources import csv_archive
from barbwatch.sources.feature_store import read_features
from barbwatch.sources.tables import read_table, table_path

INGEST_DUMPS_SQL = """
SELECT dump_file, count(*) AS n_records, count(DISTINCT comment_id) AS n_comments,
       count(*) FILTER (body IS NULL) AS n_null_bodies,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
       min(created_at) AS first_created, max(created_at) AS last_created
FROM raw_comments GROUP BY dump_file"""


def ingest_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the monthly dumps into one raw table and return summary statistics per dump."""
    return ingest.describe_dumps(inputs.ingest_comments(spark, data_dir))


SAMPLE_EXPORT_JOB_SQL = """
SELECT * FROM (SELECT record_id, body FROM raw_comments ORDER BY record_id LIMIT 50000)
WHERE body IS NOT NULL"""


def sample_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the first 50,000 records as the raw CSV sample and return the exported records."""
    output_path = scratch_path(spark, "sample")
    return export.export_sample(spark, inputs.comments_path(data_dir), output_path)


CSV_RAW_EXPORT_SQL = """
SELECT record_id, nullif(body, '') AS body FROM raw_comments WHERE body IS NOT NULL"""


def csv_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw corpus through CSV; the only change is that empty bodies become null."""
    output_path = scratch_path(spark, "export")
    return export.export_corpus(spark, inputs.comments_path(data_dir), output_path)


SAMPLE_FILE_VALIDATION_SQL = rf"""
WITH {sql.SAMPLE_VALUES}
SELECT file_id, status,
       CASE WHEN status = 'ok' THEN count(body) END AS n_values,
       CASE WHEN status = 'ok' THEN count(*) FILTER (regexp_matches(body, '[\r\n]'))
           END AS n_multiline,
       CASE WHEN status = 'ok' THEN coalesce(sum(length(body)), 0)::BIGINT END AS n_chars
FROM checked_files LEFT JOIN sample_values USING (file_id) GROUP BY file_id, status"""


def sample_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw CSV files, quarantine invalid ones, and count the values in valid ones."""
    archive_path = table_path(data_dir, "sample_files")
    report_df = preprocess.validate_archive(
        spark, archive_path, scratch_path(spark, "rejected")
    )
    return report_df.drop("file_name")


CSV_MULTILINE_SCAN_SQL = (
    f"WITH {sql.SAMPLE_VALUES} SELECT file_id, body FROM sample_values"
)


def csv_multiline_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid raw CSV files, preserving embedded line breaks, commas and quotes."""
    return csv_archive.unpack_raw_files(
        read_table(spark, data_dir, "sample_files")
    ).values


PREPROCESS_JOB_SQL = f"""
WITH {sql.SAMPLE_VALUES},
cleaned AS (SELECT *, {sql.clean_text_sql("body")} AS clean_text FROM sample_values),
worded AS (SELECT *, {sql.split_on_whitespace("clean_text")} AS words FROM cleaned),
filtered AS (SELECT *, {sql.remove_stop_words("words")} AS kept FROM worded)
SELECT file_id, body, clean_text, len(words)::INT AS n_words, len(kept)::INT AS n_filtered,
       coalesce(array_to_string(kept, ' '), '') AS filtered_text
FROM filtered"""


def preprocess_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the text in the raw CSV files and return each comment with stop words removed."""
    archive_path = table_path(data_dir, "sample_files")
    output_path = scratch_path(spark, "cleaned")
    return preprocess.preprocess(
        spark, archive_path, output_path, archived=True
    ).select(
        "file_id",
        "body",
        "clean_text",
        size("words").alias("n_words"),
        size("filtered").alias("n_filtered"),
        concat_ws(" ", "filtered").alias("filtered_text"),
    )


CSV_CLEAN_SINK_SQL = f"""
SELECT record_id, nullif({sql.clean_text_sql("body")}, '') AS clean_text
FROM raw_comments WHERE body IS NOT NULL"""


def csv_clean_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned text of the corpus as CSV, and read it back as the feature job does."""
    output_path = scratch_path(spark, "cleaned")
    return preprocess.clean_raw_table(
        spark, inputs.comments_path(data_dir), output_path
    )


CSV_HANDOFF_JOB_SQL = f"""
WITH {sql.LABELLED}
SELECT count(*) AS total, count(*) FILTER (label = 1) AS toxic,
       count(*) FILTER (label = 0) AS non_toxic, avg(label) AS toxic_rate
FROM labelled"""


def csv_handoff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export, preprocess and featurize the whole corpus, using CSV directories between stages.

    The resulting class balance matches the source corpus only if no stage corrupted a comment.
    """
    job_dir = scratch_path(spark, "handoff")
    export.export_sample(
        spark, inputs.comments_path(data_dir), f"{job_dir}/sample", limit=None
    )
    preprocess.preprocess(spark, f"{job_dir}/sample", f"{job_dir}/cleaned")
    build_features(spark, f"{job_dir}/cleaned", f"{job_dir}/features")
    return class_balance(read_features(spark, f"{job_dir}/features"))


CSV_DIRECTORY_SCAN_SQL = rf"""
WITH lines AS (
    SELECT folder, file_id, unnest(list_filter(
        regexp_split_to_array(content, '\r\n|\r|\n'),
        lambda l: regexp_matches(l, '[^{sql.WHITESPACE_CHARS}]'))[2:]) AS line
    FROM cleaned_files WHERE file_name[1] NOT IN ('_', '.'))
SELECT folder, file_id, nullif(
    CASE WHEN line LIKE '"%' THEN regexp_replace(line[2:], '"$', '') ELSE line END,
    '') AS clean_text
FROM lines"""


def csv_directory_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned-text folders of earlier runs with one record per physical line."""
    return cleaned_folders.scan_lines(
        spark, table_path(data_dir, "cleaned_files"), archived=True
    )


CLEANED_FOLDER_LABELS_SQL = rf"""
WITH texts AS (
    SELECT folder, unnest({sql.CSV_VALUES}) AS clean_text
    FROM cleaned_files WHERE file_name[1] NOT IN ('_', '.'))
SELECT folder, count(clean_text) AS total,
       count(*) FILTER (list_has_any(string_split(clean_text, ' '), {sql.KEYWORDS})) AS toxic,
       total - toxic AS non_toxic,
       count(*) FILTER (regexp_matches(clean_text, '[\r\n]')) AS n_multiline
FROM (SELECT DISTINCT folder FROM cleaned_files) LEFT JOIN texts USING (folder) GROUP BY folder"""


def cleaned_folder_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class balance and multiline comment count for each earlier run.

    A line-based reader would split these multiline comments into separate records.
    """
    archive_path = table_path(data_dir, "cleaned_files")
    return cleaned_folders.summarize_folder_labels(spark, archive_path, archived=True)
