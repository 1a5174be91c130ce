"""SparkSession configuration for the CLI. Library functions use the caller's session instead."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def session_builder(app_name: str = "barbwatch") -> SparkSession.Builder:
    """Return a builder with recommended settings. The launcher sets master, memory and paths."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
