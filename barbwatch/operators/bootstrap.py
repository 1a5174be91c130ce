"""Bootstrap confidence intervals for the area under the ROC curve.

A resample draws each row a Poisson(1) number of times, so the ``n`` rows that share a score
and a label are drawn Poisson(``n``) times, independently of all others. Blocks of adjacent
scores can therefore be resampled independently, for all resamples at once, and the data is never
copied or shuffled per resample.
"""

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, percentile, when

from barbwatch.operators.roc import merge_ranges, cumulative_counts, with_auc
from barbwatch.operators.sampling import SEED

SCORES_PER_BLOCK = 16_384


def _make_block_resampler(group_cols: Sequence[str], n_resamples: int, seed: int):
    """Build a UDF that aggregates a block to one range per resample; resample 0 is the original."""

    def resample(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by("score")
        observed = np.stack(
            [block["n_toxic"].to_numpy(), block["n_non_toxic"].to_numpy()]
        )
        *group_key, block_id = (part.as_py() for part in key)
        rng = np.random.default_rng(
            [seed, zlib.crc32(repr(group_key).encode()), block_id]
        )
        ranges = []
        for resample_id in range(n_resamples + 1):
            n_toxic, n_non_toxic = rng.poisson(observed) if resample_id else observed
            negatives_below = np.cumsum(n_non_toxic) - 0.5 * n_non_toxic
            ranges.append(
                (
                    resample_id,
                    n_toxic.sum(),
                    n_non_toxic.sum(),
                    (n_toxic * negatives_below).sum(),
                )
            )
        columns = [pa.repeat(part, len(ranges)) for part in key]
        columns += [pa.array(values) for values in zip(*ranges)]
        return pa.table(
            columns,
            [*group_cols, "block", "resample", "n_toxic", "n_non_toxic", "pairs_won"],
        )

    return resample


def auc_interval(
    predictions: DataFrame,
    group_cols: Sequence[str],
    n_resamples: int = 200,
    confidence: float = 0.95,
    seed: int = SEED,
    scores_per_block: int = SCORES_PER_BLOCK,
) -> DataFrame:
    """Compute the exact ``auc`` and its percentile interval for each group with both classes.

    Blocks are assigned by exact rank and seeded by block id, so the draws depend only on the data
    and not on partitioning or retries. Resamples that lack a class are ignored.
    """
    block_id = floor((col("point") - 1) / scores_per_block).alias("block")
    blocks = cumulative_counts(predictions, group_cols).select(
        *group_cols, block_id, "score", "n_toxic", "n_non_toxic"
    )
    key_ddl = blocks.select(*group_cols, "block").schema.toNullable().toDDL()
    ranges = blocks.groupBy(*group_cols, "block").applyInArrow(
        _make_block_resampler(list(group_cols), n_resamples, seed),
        f"{key_ddl}, resample long, n_toxic long, n_non_toxic long, pairs_won double",
    )
    auc_by_resample = with_auc(
        merge_ranges(ranges, [*group_cols, "resample"], desc("block"))
    )

    is_original = col("resample") == 0
    tail_probability = (1 - confidence) / 2
    resampled_auc = when(~is_original, col("auc"))
    intervals = auc_by_resample.groupBy(*group_cols).agg(
        F.max(when(is_original, col("n_toxic") + col("n_non_toxic"))).alias(
            "n_predictions"
        ),
        F.max(when(is_original, col("auc"))).alias("auc"),
        percentile(resampled_auc, tail_probability).alias("auc_low"),
        percentile(resampled_auc, 1 - tail_probability).alias("auc_high"),
    )
    return intervals.filter(col("auc").isNotNull())
