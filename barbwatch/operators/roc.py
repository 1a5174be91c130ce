"""Rank-based metrics: ROC curves and the area under them (AUC).

These need cumulative sums in score order, which a plain window would compute in one task per
classifier. Instead, rows are first counted per distinct score, which handles ties, and the
scores are split into equal-frequency buckets (the ``slice`` column). Buckets are aggregated in
parallel, so the final sort covers only one row per bucket.

Inputs have a true ``label`` and a ``prediction``, both 0 or 1, and a non-null score.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    desc_nulls_first,
    expr,
    first,
    flatten,
    lit,
    percentile_approx,
    sort_array,
    struct,
)

from barbwatch.functions.numeric import count_below, safe_divide, total
from barbwatch.operators.layout import broadcast_if_small
from barbwatch.operators.metrics import CELLS, confusion_cells
from barbwatch.scratch import materialize

# Maximum number of bin edges to broadcast across all groups (about 32 MB).
_MAX_BROADCAST_EDGES = 4_000_000


def _preceding_rows_window(by: Sequence[str], order_by: Column | str) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _sum_over(column: str, window: WindowSpec) -> Column:
    return coalesce(F.sum(column).over(window), lit(0))


def _count_per_score(
    predictions: DataFrame, by: Sequence[str], score: Column
) -> DataFrame:
    """Compute confusion counts, class counts and half-weighted tied pairs per group and score."""
    confusion = predictions.groupBy(*by, score.alias("score")).agg(*confusion_cells())
    n_toxic = col("fn") + col("tp")
    n_non_toxic = col("tn") + col("fp")
    return confusion.withColumns(
        {
            "n_toxic": n_toxic,
            "n_non_toxic": n_non_toxic,
            "pairs_won": 0.5 * n_toxic * n_non_toxic,
        }
    )


def _bucket_score_counts(
    predictions: DataFrame, by: Sequence[str], score_col: str
) -> DataFrame:
    """Return `_count_per_score` with a bucket index, ``slice``, that increases with the score.

    The approximate quantiles only balance the tasks; results don't depend on the boundaries.
    """
    counts = materialize(
        _count_per_score(predictions, by, col(score_col).cast("double"))
    )
    n_buckets = 2 * int(
        predictions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    edges = counts.approxQuantile(
        "score", [i / n_buckets for i in range(1, n_buckets)], 0.25 / n_buckets
    )
    splits = sorted({-math.inf, 0.0, *edges, math.inf})
    return Bucketizer(splits=splits, inputCol="score", outputCol="slice").transform(
        counts
    )


def merge_ranges(
    ranges: DataFrame,
    by: Sequence[str],
    order_by: Column | str,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge each group's score ranges into one. ``order_by`` must sort them by ascending score.

    ``pairs_won`` is the Mann-Whitney U statistic: the number of (toxic, non-toxic) pairs in which
    the toxic row scores higher, with ties counting half. A toxic row outranks every non-toxic row
    in lower ranges. The count is a double because it overflows 64-bit integers at a few billion
    rows.
    """
    non_toxic_below = _sum_over(
        "n_non_toxic", _preceding_rows_window(by, order_by)
    ).cast("double")
    pair_counts = ranges.withColumn(
        "pairs_won", col("pairs_won") + col("n_toxic") * non_toxic_below
    )
    sums = [
        total(name).alias(name)
        for name in (*sum_cols, "n_toxic", "n_non_toxic", "pairs_won")
    ]
    return pair_counts.groupBy(*by).agg(*sums)


def with_auc(merged: DataFrame) -> DataFrame:
    """Replace ``pairs_won`` with ``auc``, which is null unless both classes are present."""
    n_pairs = col("n_toxic").cast("double") * col("n_non_toxic")
    return merged.withColumn("auc", safe_divide("pairs_won", n_pairs)).drop("pairs_won")


def evaluate(
    predictions: DataFrame, by: Sequence[str] = (), score_col: str = "score"
) -> DataFrame:
    """Compute confusion counts, ``n_toxic``, ``n_non_toxic`` and the exact ``auc`` per group.

    The predictions are read once.
    """
    counts = _bucket_score_counts(predictions, by, score_col)
    bucket_totals = merge_ranges(counts, [*by, "slice"], "score", CELLS)
    return with_auc(merge_ranges(bucket_totals, by, "slice", CELLS))


def cumulative_counts(
    predictions: DataFrame, by: Sequence[str] = (), score_col: str = "score"
) -> DataFrame:
    """Return one row per group and distinct score, numbered by ``point`` in descending order.

    ``n_toxic`` and ``n_non_toxic`` count the rows at that score, ``tp`` and ``fp`` those at or
    above it, and ``all_toxic`` and ``all_non_toxic`` those in the whole group.
    """
    counts = _bucket_score_counts(predictions, by, score_col).select(
        struct(*by, "slice").alias("part"), "score", "n_toxic", "n_non_toxic"
    )
    counts = counts.withColumn("n_points", lit(1))
    cumsum_cols = {"point": "n_points", "tp": "n_toxic", "fp": "n_non_toxic"}
    group_cols = [f"part.{name}" for name in by]

    bucket_totals = counts.groupBy("part").agg(
        *[F.sum(name).alias(name) for name in cumsum_cols.values()]
    )
    higher_buckets = _preceding_rows_window(group_cols, desc("part.slice"))
    offsets = bucket_totals.select(
        "part",
        *[_sum_over(name, higher_buckets).alias(name) for name in cumsum_cols.values()],
        F.sum("n_toxic").over(Window.partitionBy(*group_cols)).alias("all_toxic"),
        F.sum("n_non_toxic")
        .over(Window.partitionBy(*group_cols))
        .alias("all_non_toxic"),
    )

    # Offset rows have a null score, so they sort first and initialize each bucket's running sums.
    with_offsets = counts.unionByName(offsets, allowMissingColumns=True)
    window = (
        Window.partitionBy("part")
        .orderBy(desc_nulls_first("score"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return with_offsets.select(
        *group_cols,
        "score",
        "n_toxic",
        "n_non_toxic",
        *[
            F.sum(source).over(window).alias(name)
            for name, source in cumsum_cols.items()
        ],
        *[
            first(name).over(window).alias(name)
            for name in ("all_toxic", "all_non_toxic")
        ],
    ).filter(col("score").isNotNull())


def curve_points(
    predictions: DataFrame, by: Sequence[str] = (), score_col: str = "score"
) -> DataFrame:
    """Compute the full ROC and precision-recall curves: one point per group and distinct score."""
    return cumulative_counts(predictions, by, score_col).select(
        *by,
        "point",
        "score",
        "tp",
        "fp",
        safe_divide("tp", "all_toxic").alias("recall"),
        safe_divide("fp", "all_non_toxic").alias("false_positive_rate"),
        safe_divide("tp", col("tp") + col("fp")).alias("precision"),
    )


def binned_auc(
    predictions: DataFrame, by: Sequence[str], bins: int = 1_000
) -> DataFrame:
    """Approximate the ``auc`` per group from about ``bins`` score bins, avoiding a large sort.

    Each class's quantiles supply half of the bin edges, so no bin loses the ordering of more than
    a small fraction of either class, however rare. The worst-case error is about ``2 / bins``.
    """
    scores = materialize(
        predictions.select(struct(*by).alias("group"), "label", "prediction", "score")
    )
    edges_per_class = max(1, bins // 2)
    probabilities = expr(
        f"array({', '.join(f'{(i + 1) / edges_per_class}D' for i in range(edges_per_class))})"
    )
    edges = materialize(
        scores.groupBy("group", "label")
        .agg(
            percentile_approx("score", probabilities, 10 * edges_per_class).alias(
                "edges"
            )
        )
        .groupBy("group")
        .agg(sort_array(flatten(collect_list("edges"))).alias("edges"))
    )
    with_edges = scores.join(
        broadcast_if_small(edges, _MAX_BROADCAST_EDGES // bins), "group"
    )
    score_bin = count_below("edges", col("score"), 2 * edges_per_class)
    counts = _count_per_score(with_edges, ["group"], score_bin).withColumn(
        "n_bins", lit(1)
    )
    merged = with_auc(merge_ranges(counts, ["group"], "score", ["n_bins"]))
    return merged.select(
        "group.*", "n_toxic", "n_non_toxic", col("n_bins").cast("int"), "auc"
    )
