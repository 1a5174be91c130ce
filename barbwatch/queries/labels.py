"""Keyword labels, class balance and the train/test split."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from barbwatch.functions.keywords import has_keyword, format_keyword_hits
from barbwatch.operators import labelling, sampling
from barbwatch.queries import inputs
from barbwatch.queries import sql_parts as sql
from barbwatch.scratch import materialize

log = logging.getLogger(__name__)

KEYWORD_MATCH_SQL = (
    f"WITH {sql.LABELLED} SELECT record_id, label = 1 AS matched FROM labelled"
)


def keyword_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each comment has a token that matches a default keyword."""
    matched = has_keyword("tokens").alias("matched")
    return inputs.read_tokenized_comments(spark, data_dir).select("record_id", matched)


WEAK_LABEL_SQL = f"""
WITH {sql.LABELLED}
SELECT record_id, clean_text, len(tokens)::INT AS n_tokens, label FROM labelled"""


def weak_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label comments containing a letter as toxic (1.0) or not (0.0) using the default keywords."""
    n_tokens = size("tokens").alias("n_tokens")
    return inputs.labelled(spark, data_dir).select(
        "record_id", "clean_text", n_tokens, "label"
    )


LABEL_COUNTS_SQL = f"""
WITH {sql.LABELLED}
SELECT count(*) AS total, count(*) FILTER (label = 1) AS toxic,
       count(*) FILTER (label = 0) AS non_toxic, avg(label) AS toxic_rate
FROM labelled"""


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class balance of the corpus, with total, toxic and non-toxic counts."""
    return labelling.class_balance(inputs.labelled(spark, data_dir))


FILTER_TOXIC_SQL = f"""
WITH {sql.LABELLED}
SELECT record_id, community, author, body,
       array_to_string(list_sort(list_intersect(tokens, {sql.KEYWORDS})), ',') AS keywords,
       len(list_filter(tokens, lambda t: list_contains({sql.KEYWORDS}, t)))::INT AS n_hits
FROM labelled WHERE label = 1"""


def filter_toxic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comments labelled toxic, with their raw text and matched keywords."""
    return labelling.keep_toxic(inputs.read_tokenized_comments(spark, data_dir)).select(
        "record_id",
        "community",
        "author",
        "body",
        format_keyword_hits("hits").alias("keywords"),
        size("hits").alias("n_hits"),
    )


TOKEN_SPLIT_GAP_SQL = f"""
WITH {sql.LABELLED}
SELECT record_id, array_to_string(list_sort(missed), ',') AS missed_keywords
FROM (SELECT *, list_intersect(regexp_extract_all(clean_text, '[a-z]+'), {sql.KEYWORDS}) AS missed
      FROM labelled)
WHERE label = 0 AND len(missed) > 0"""


def token_split_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find comments labelled non-toxic because a keyword is adjacent to a tab or line break."""
    missed_df = labelling.missed_by_split(
        inputs.read_tokenized_comments(spark, data_dir)
    )
    return missed_df.select("record_id", "missed_keywords")


TRAIN_TEST_SPLIT_SQL = f"""
WITH {sql.LABELLED}
SELECT record_id, label,
       CASE WHEN ('0x' || md5('42:' || record_id)[:8])::BIGINT % 10000 < 8000
            THEN 'train' ELSE 'test' END AS split
FROM labelled"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically split the labelled comments about 80/20 and log the split sizes."""
    labels_df = inputs.labelled(spark, data_dir).select("record_id", "label")
    split_df = materialize(sampling.with_split(labels_df))
    log.info("split sizes: %s", sampling.split_sizes(split_df).first().asDict())
    return split_df


SPLIT_COUNTS_SQL = f"""
SELECT split, count(*) AS total, count(*) FILTER (label = 1) AS toxic,
       count(*) FILTER (label = 0) AS non_toxic, avg(label) AS toxic_rate
FROM ({TRAIN_TEST_SPLIT_SQL}) GROUP BY split"""


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and class balance of the train and test splits."""
    return labelling.class_balance(
        sampling.with_split(inputs.labelled(spark, data_dir)), ["split"]
    )
