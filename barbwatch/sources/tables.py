"""Parquet table readers and writers. Reads always use an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from barbwatch.errors import SchemaMismatchError
from barbwatch.sources import filesystem
from barbwatch.sources.schemas import STANDARD_TABLES

# Maximum files per micro-batch, so that a backlog is processed in batches of bounded size.
FILES_PER_BATCH = 1_000

# Text tables use small row groups: text is expensive to process and each group goes to one task.
SMALL_ROW_GROUPS = {"parquet.block.size": str(8 << 20)}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table, either a single file or a directory of part files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read a standard table from ``data_dir``, without triggering a Spark job."""
    return spark.read.schema(STANDARD_TABLES[name]).parquet(table_path(data_dir, name))


def require_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select the schema's columns from ``df``; raise if any is missing or has the wrong type."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaMismatchError(f"{source}: {'; '.join(errors)}")
    return df.select(*schema.names)


def read_validated(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read and validate job input, failing fast instead of filling missing columns with nulls."""
    return require_schema(spark.read.parquet(path), schema, path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if the path does not exist."""
    if not filesystem.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def replace_table(df: DataFrame, path: str) -> None:
    """Write a table, overwriting previous output."""
    filesystem.require_replaceable(df.sparkSession, path)
    df.write.parquet(path, mode="overwrite")


def file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Return a stream reader that ingests every new file, up to ``files_per_batch`` per trigger."""
    # By default Spark ignores files over a week older than the newest, which would drop backfills.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read existing and newly arriving Parquet files at ``path`` as a stream."""
    if filesystem.is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, separator, name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{name}}}"
    return file_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table from ``data_dir`` as a stream."""
    return stream_parquet(spark, table_path(data_dir, name), STANDARD_TABLES[name])
