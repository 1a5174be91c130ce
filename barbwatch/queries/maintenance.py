"""Incremental updates to stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barbwatch.plans import idf_history, latest_comments, relabel
from barbwatch.plans.ingest import dumps_in_order
from barbwatch.queries import inputs
from barbwatch.queries import sql_parts as sql
from barbwatch.scratch import scratch_path
from barbwatch.sources.tables import read_table

UPSERT_LABELLED_COMMENTS_SQL = f"""
WITH {sql.LABELLED}
SELECT raw.comment_id, record_id, raw.retrieved_at, clean_text, label
FROM raw_comments AS raw LEFT JOIN labelled USING (record_id)
QUALIFY row_number() OVER (
    PARTITION BY raw.comment_id ORDER BY raw.retrieved_at DESC, record_id DESC) = 1"""


def upsert_labelled_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dumps in order into a table of each comment's latest text and label."""
    table_path = scratch_path(spark, "latest-comments")
    for _, dump_df in dumps_in_order(inputs.ingest_comments(spark, data_dir)):
        latest_comments.merge_dump(dump_df, table_path)
    return latest_comments.comment_table(spark, table_path).read()


INCREMENTAL_IDF_SQL = f"""
WITH {sql.TERMS},
sizes AS (
    SELECT dump_file, count(record_id) AS records, unnest(range(10000))::INT AS bucket
    FROM (SELECT DISTINCT dump_file FROM raw_comments) LEFT JOIN labelled USING (dump_file)
    GROUP BY dump_file),
reach AS (
    SELECT dump_file, bucket, count(*) AS reached
    FROM terms JOIN labelled USING (record_id) GROUP BY ALL)
SELECT dump_file, bucket, (sum(records) OVER so_far)::BIGINT AS n_records,
       coalesce(sum(reached) OVER so_far, 0)::BIGINT AS doc_freq,
       ln((n_records + 1) / (doc_freq + 1)) AS idf
FROM sizes LEFT JOIN reach USING (dump_file, bucket)
WINDOW so_far AS (PARTITION BY bucket ORDER BY dump_file)"""


def incremental_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the IDF weights incrementally, reading each dump once, and return all versions."""
    table_path = scratch_path(spark, "idf-history")
    for dump_name, dump_df in dumps_in_order(inputs.ingest_comments(spark, data_dir)):
        idf_history.add_dump(dump_name, dump_df, table_path)
    return idf_history.idf_table(spark, table_path).read()


RELABEL_WITH_LEXICON_SQL = f"""
WITH {sql.LABELLED}, {sql.TOKENS}, {sql.USABLE_TERMS},
hit AS (
    SELECT record_id FROM occurrences JOIN usable_terms USING (token)
    WHERE lexicon = 'insults_only')
SELECT record_id, label AS old_label, 1 - label AS new_label
FROM labelled WHERE (label = 1) <> (record_id IN (FROM hit))"""


def relabel_with_lexicon(
    spark: SparkSession, data_dir: str, *, lexicon: str = "insults_only"
) -> DataFrame:
    """Relabel the stored corpus with another lexicon and return the label changes."""
    table_path = scratch_path(spark, "corpus")
    relabel.store_corpus(inputs.labelled(spark, data_dir), table_path)
    lexicon_df = read_table(spark, data_dir, "lexicons").filter(
        col("lexicon") == lexicon
    )
    return relabel.relabel(spark, table_path, lexicon_df)
