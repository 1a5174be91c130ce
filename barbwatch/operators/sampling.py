"""Deterministic row limits and dataset splits that are independent of the file layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count_if,
    lit,
    md5,
    pmod,
    shiftright,
    substring,
    when,
)

from barbwatch.operators.cleaning import drop_null_text

# Defaults for the raw sample size, corpus row limit, split seed and test fraction.
SAMPLE_SIZE = 50_000
ROW_CAP = 200_000
SEED = 42
TEST_SHARE = 0.2

TRAIN = "train"
TEST = "test"

_SPLIT_BUCKETS = 10_000
_HISTOGRAM_BITS = 13


def _find_cutoff_id(ids: DataFrame, n: int, low: int, high: int) -> int:
    """Find an inclusive upper bound that selects the ``n`` lowest ids, by histogram refinement.

    Each pass counts at most about 8,000 buckets and narrows to the one where the cumulative count
    reaches ``n``. Five passes cover all 64-bit ids, and later passes skip most files using their
    min/max statistics.
    """
    while low < high:
        shift = max(0, (high - low).bit_length() - _HISTOGRAM_BITS)
        in_range = ids.filter(col("id").between(low, high))
        for prefix, count in sorted(
            in_range.groupBy(shiftright("id", shift)).count().collect()
        ):
            if count >= n:
                break
            n -= count
        low = max(low, prefix << shift)
        high = min(high, ((prefix + 1) << shift) - 1)
        if count == n:
            break
    return high


def take_lowest_ids(df: DataFrame, n: int, id_col: str = "record_id") -> DataFrame:
    """Return up to ``n`` rows with the lowest values of a unique integer id.

    The cutoff id is computed from the id column alone and applied as a filter on the scan. A sort
    with a limit would instead send ``n`` full rows from every partition to a single task.
    """
    if n <= 0:
        return df.limit(0)
    ids = df.select(col(id_col).cast("long").alias("id"))
    n_rows, low, high = ids.agg(F.count("*"), F.min("id"), F.max("id")).first()
    return (
        df
        if n_rows <= n
        else df.filter(col(id_col) <= _find_cutoff_id(ids, n, low, high))
    )


def head_sample(
    comments: DataFrame,
    size: int = SAMPLE_SIZE,
    text_col: str = "body",
    id_col: str = "record_id",
) -> DataFrame:
    """Take the first ``size`` records by id, then drop those with null text."""
    return drop_null_text(take_lowest_ids(comments, size, id_col), text_col)


def cap_rows(
    comments: DataFrame,
    max_rows: int = ROW_CAP,
    text_col: str = "body",
    id_col: str = "record_id",
) -> DataFrame:
    """Drop records with null text, then take the first ``max_rows`` by id."""
    return take_lowest_ids(drop_null_text(comments, text_col), max_rows, id_col)


def _hash_key(key_col: str, seed: int) -> Column:
    """Hash the seed and key to a uniform 32-bit value. MD5 makes it reproducible in other tools."""
    digest = md5(concat_ws(":", lit(str(seed)), col(key_col).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("long")


def with_split(
    df: DataFrame,
    key_col: str = "record_id",
    test_fraction: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` ('train' or 'test') based on a hash of the key.

    The assignment is deterministic across runs and task retries after executor loss. Using the
    text as the key keeps duplicate texts in the same split.
    """
    in_train = pmod(_hash_key(key_col, seed), lit(_SPLIT_BUCKETS)) < round(
        (1 - test_fraction) * _SPLIT_BUCKETS
    )
    return df.withColumn("split", when(in_train, TRAIN).otherwise(TEST))


def with_random_split(
    df: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``split`` to a stored table without ids. Reproducible only with the same file splits."""
    train, test = df.randomSplit([1 - test_fraction, test_fraction], seed)
    return train.withColumn("split", lit(TRAIN)).union(
        test.withColumn("split", lit(TEST))
    )


def train_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("split") == TRAIN)


def held_out_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("split") == TEST)


def split_sizes(df: DataFrame) -> DataFrame:
    """Return one row with the total, toxic, train and test record counts."""
    return df.agg(
        F.count("*").alias("n_records"),
        count_if(col("label") == 1).alias("n_toxic"),
        count_if(col("split") == TRAIN).alias("n_train"),
        count_if(col("split") == TEST).alias("n_test"),
    )


def with_fold(
    df: DataFrame, n_folds: int, key_col: str = "record_id", seed: int = SEED
) -> DataFrame:
    """Add a 0-based cross-validation ``fold`` based on a hash of the key."""
    return df.withColumn(
        "fold", pmod(_hash_key(key_col, seed), lit(n_folds)).cast("int")
    )
