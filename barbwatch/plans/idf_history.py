"""Incrementally update IDF weights for each monthly dump, retaining every version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from barbwatch.operators.cleaning import tokenize
from barbwatch.operators.layout import repartition_small_scan
from barbwatch.operators.tfidf import (
    compute_document_frequencies,
    with_idf,
    with_term_counts,
)
from barbwatch.sources.schemas import BIGINT, DOUBLE, INT, STRING, build_schema
from barbwatch.sources.versioned import VersionedTable

SCHEMA = build_schema(
    dump_file=STRING, bucket=INT, n_records=BIGINT, doc_freq=BIGINT, idf=DOUBLE
)


def idf_table(spark: SparkSession, table_path: str) -> VersionedTable:
    """Return the table of counts and IDF per dump and bucket, cumulative in dump-name order."""
    return VersionedTable(spark, table_path, SCHEMA, "bucket")


def add_dump(dump_name: str, dump: DataFrame, table_path: str) -> bool:
    """Add an IDF version for a dump, reading only its records and the stored counts.

    A late-arriving dump is also backfilled into all later versions. A dump that has already
    been processed is skipped. Returns whether the table changed.
    """
    spark = dump.sparkSession
    version = col("dump_file")
    table = idf_table(spark, table_path)
    processed_dumps = [
        row.dump_file for row in table.read().filter(col("bucket") == 0).collect()
    ]
    if dump_name in processed_dumps:
        return False
    previous_version = max(
        (name for name in processed_dumps if name < dump_name), default=None
    )
    affected_versions = [
        dump_name,
        *(name for name in processed_dumps if name > dump_name),
    ]
    frequencies = compute_document_frequencies(
        with_term_counts(tokenize(repartition_small_scan(dump)))
    )
    increments = frequencies.withColumn("dump_file", explode(lit(affected_versions)))

    def add_counts(existing: DataFrame) -> DataFrame:
        baseline = existing.filter(version == previous_version).withColumn(
            "dump_file", lit(dump_name)
        )
        return with_idf(
            existing.unionByName(baseline)
            .unionByName(increments)
            .groupBy(version, "bucket")
            .agg(
                F.sum("n_records").alias("n_records"),
                F.sum("doc_freq").alias("doc_freq"),
            )
        )

    table.rewrite(None, add_counts)
    return True
