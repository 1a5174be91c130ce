"""Store a labelled corpus and update its labels when the keyword list changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barbwatch.functions.text import split_tokens
from barbwatch.operators.lexicons import (
    label_with_terms,
    report_ignored_terms,
    get_valid_terms,
)
from barbwatch.scratch import materialize
from barbwatch.sources import schemas
from barbwatch.sources.tables import replace_table
from barbwatch.sources.versioned import VersionedTable


def corpus_table(spark: SparkSession, table_path: str) -> VersionedTable:
    """Return the versioned corpus table of record IDs, cleaned text and labels."""
    return VersionedTable(spark, table_path, schemas.LABELLED_TEXT, "record_id")


def changes_path(table_path: str, version: int) -> str:
    """Return the path of the label changes introduced by the given corpus version."""
    return f"{table_path}/changes/version={version}"


def store_corpus(labelled_df: DataFrame, table_path: str) -> None:
    """Overwrite the corpus table with the labelled records."""
    corpus_table(labelled_df.sparkSession, table_path).rewrite(
        None, lambda _: labelled_df
    )


def relabel(spark: SparkSession, table_path: str, lexicon_df: DataFrame) -> DataFrame:
    """Relabel the stored corpus using the given lexicon entries and return the label changes.

    Reuses the cleaned text and rewrites only files that contain a changed label. The changes are
    also written to `changes_path`. If no labels change, as when the same lexicon is applied
    twice, nothing is written.
    """
    table = corpus_table(spark, table_path)
    terms = get_valid_terms(lexicon_df)
    report_ignored_terms(lexicon_df)

    def with_new_label(corpus_df: DataFrame) -> DataFrame:
        columns = {"old_label": col("label"), "tokens": split_tokens("clean_text")}
        return label_with_terms(corpus_df.withColumns(columns), terms)

    changes_df = materialize(
        with_new_label(table.read())
        .filter(col("label") != col("old_label"))
        .select("record_id", "old_label", col("label").alias("new_label"))
    )
    if not changes_df.isEmpty():
        # Write the changes first: a rerun cannot recompute them once the corpus is updated.
        replace_table(changes_df, changes_path(table_path, table.version() + 1))
        table.rewrite(changes_df, with_new_label)
    return changes_df
