"""Export raw comments as CSV, for preprocessing or for tools that don't read Parquet."""

from pyspark.sql import DataFrame, SparkSession

from barbwatch.operators.cleaning import drop_null_text
from barbwatch.operators.sampling import SAMPLE_SIZE, head_sample
from barbwatch.sources import schemas
from barbwatch.sources.csv_files import read_csv, write_csv
from barbwatch.sources.filesystem import require_input_outside_output
from barbwatch.sources.tables import read_validated


def export_sample(
    spark: SparkSession,
    raw_path: str,
    output_path: str,
    limit: int | None = SAMPLE_SIZE,
) -> DataFrame:
    """Write the bodies of the first ``limit`` records (all if None) as a single-column CSV sample.

    Overwrites any existing export and returns the exported records with their ids.
    """
    require_input_outside_output(spark, raw_path, output_path)
    comments = read_validated(spark, raw_path, schemas.KEYED_RAW_TEXT)
    sample = drop_null_text(comments) if limit is None else head_sample(comments, limit)
    # Sorting compacts a sample spread across many input splits into a few output files.
    output = sample if limit is None else sample.orderBy("record_id")
    write_csv(output.select(*schemas.RAW_TEXT.names), output_path)
    return sample


def export_corpus(spark: SparkSession, raw_path: str, output_path: str) -> DataFrame:
    """Write the id and body of every record with non-null text as CSV, then read it back."""
    require_input_outside_output(spark, raw_path, output_path)
    write_csv(
        drop_null_text(read_validated(spark, raw_path, schemas.KEYED_RAW_TEXT)),
        output_path,
    )
    return read_csv(spark, output_path, schemas.KEYED_RAW_TEXT)
