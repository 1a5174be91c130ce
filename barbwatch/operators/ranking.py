"""Top-k selection, overall or per group. Rows are pruned early to reduce shuffle size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, struct, xxhash64

from barbwatch.operators.layout import broadcast_if_small
from barbwatch.scratch import materialize

_MAX_BROADCAST_IDS = 1_000_000


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Each input partition keeps only its local top ``k`` per group, so a skewed group is never
    sent to a single task in full. Spark applies this optimization automatically for small ``k``;
    for larger values, a salted first pass has the same effect.
    """

    def take_top_k(input_df: DataFrame, *keys: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn("rank", rank).filter(col("rank") <= k)

    conf = df.sparkSession.conf
    if k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        n_salts = int(conf.get("spark.sql.shuffle.partitions"))
        df = take_top_k(df, *by, pmod(xxhash64(*df.columns), lit(n_salts)))
    return take_top_k(df, *by)


def top_overall(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows overall, with a 1-based ``rank`` computed after the limit."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn("rank", row_number().over(Window.orderBy(*order_by)))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, using partial aggregation."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("winner")
    )
    return latest.select(*keys, "winner.*").select(*df.columns)


def with_bodies(ranked: DataFrame, comments: DataFrame) -> DataFrame:
    """Add the comment ``body`` to ranked records; the corpus is scanned but not shuffled."""
    ranked = materialize(ranked)
    record_ids = broadcast_if_small(ranked.select("record_id"), _MAX_BROADCAST_IDS)
    bodies = comments.select("record_id", "body").join(record_ids, "record_id", "semi")
    return ranked.join(bodies, "record_id", "left")
