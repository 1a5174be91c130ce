"""Calibrate each classifier's scores by isotonic regression on the observed labels.

A calibration map is a table of steps: score ranges from ``low`` to ``high`` with increasing toxic
rates. MLlib fits one map per job and finishes it on the driver; here all are fitted at once.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
)

from barbwatch.functions.numeric import count_below
from barbwatch.sources.schemas import BIGINT, DOUBLE, STRING, build_schema

STEPS_SCHEMA = build_schema(
    run_name=STRING, low=DOUBLE, high=DOUBLE, n_predictions=BIGINT, n_toxic=BIGINT
)

_MAX_BROADCAST_STEPS = 1_000_000


def _pool_adjacent_violators(steps: DataFrame) -> DataFrame:
    """Within each partition, merge adjacent steps until each run's rates strictly increase."""

    def pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack = []
        for batch in batches:
            columns = (
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
            for run, low, high, size, n_toxic in zip(*columns):
                while stack:
                    prev_run, prev_low, _, prev_size, prev_n_toxic = stack[-1]
                    if prev_run != run or prev_n_toxic * size < n_toxic * prev_size:
                        break
                    low = prev_low
                    size = size + prev_size
                    n_toxic = n_toxic + prev_n_toxic
                    stack.pop()
                stack.append((run, low, high, size, n_toxic))
        if stack:
            yield pa.record_batch(list(map(list, zip(*stack))), schema=batch.schema)

    return steps.sortWithinPartitions("run_name", "low").mapInArrow(
        pool_partition, STEPS_SCHEMA
    )


def fit_isotonic_calibration(predictions: DataFrame) -> DataFrame:
    """Fit a least-squares isotonic map from ``score`` to ``label`` per run, and return its steps.

    Adjacent steps can be merged in any order, so score ranges are pooled in parallel first.
    Rates are distinct fractions, so n rows produce at most about n ** (2 / 3) steps.
    """
    score = col("score")
    score_counts = predictions.groupBy(
        "run_name", score.alias("low"), score.alias("high")
    ).agg(
        count("*").alias("n_predictions"), count_if(col("label") == 1).alias("n_toxic")
    )
    return _pool_adjacent_violators(
        _pool_adjacent_violators(
            score_counts.repartitionByRange("run_name", "low")
        ).repartition("run_name")
    )


def apply_calibration(scored: DataFrame, steps: DataFrame) -> DataFrame:
    """Add a ``calibrated`` score using the stored calibration maps.

    Values are interpolated linearly between steps, clamped outside the fitted range, and null for
    runs without a map.
    """
    rate = (col("n_toxic") / col("n_predictions")).alias("rate")
    endpoints = steps.select(
        "run_name", explode(array("low", "high")).alias("end"), rate
    )
    calibration_maps = (
        endpoints.groupBy("run_name")
        .agg(sort_array(collect_set(struct("end", "rate"))).alias("knots"))
        .select(
            "run_name", col("knots.end").alias("ends"), col("knots.rate").alias("rates")
        )
    )
    n_steps, score = steps.count(), col("score")
    joined = scored.join(
        (
            broadcast(calibration_maps)
            if n_steps <= _MAX_BROADCAST_STEPS
            else calibration_maps
        ),
        "run_name",
        "left",
    )

    def interpolate(n_below):
        left = greatest(n_below - 1, lit(0))
        right = least(n_below, F.size("ends") - 1)
        start = get("ends", left)
        end = get("ends", right)
        weight = coalesce(try_divide(score - start, end - start), lit(0.0))
        return (1 - weight) * get("rates", left) + weight * get("rates", right)

    calibrated = transform(
        array(count_below("ends", score, 2 * n_steps + 1)), interpolate
    )[0]
    return joined.select(*scored.columns, calibrated.alias("calibrated"))
