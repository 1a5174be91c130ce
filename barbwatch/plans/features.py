"""Build the training table from cleaned text: a keyword label and a TF-IDF vector per comment."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barbwatch.functions import text
from barbwatch.functions.keywords import DEFAULT_KEYWORDS
from barbwatch.model import NUM_BUCKETS
from barbwatch.operators.cleaning import tokenize, tokenize_cleaned
from barbwatch.operators.labelling import class_balance, with_label
from barbwatch.operators.layout import repartition_small_scan
from barbwatch.operators.tfidf import Featurizer, fit_idf, with_term_counts
from barbwatch.scratch import stash
from barbwatch.sources.csv_files import read_cleaned_text
from barbwatch.sources.feature_store import write_features
from barbwatch.sources.filesystem import require_input_outside_output

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureSettings:
    """Labelling keywords, token separator pattern and number of hash buckets."""

    keywords: Sequence[str] = DEFAULT_KEYWORDS
    separator: str = text.SPACE
    num_buckets: int = NUM_BUCKETS


@dataclass(frozen=True)
class LabelCounts:
    total: int
    toxic: int
    non_toxic: int


DEFAULT_FEATURE_SETTINGS = FeatureSettings()


def _store_features(
    tokenized: DataFrame, path: str, settings: FeatureSettings
) -> LabelCounts:
    labelled = with_label(tokenized, settings.keywords)
    term_counts = with_term_counts(labelled, num_buckets=settings.num_buckets)
    # Stage in a columnar format so that class counting and IDF fitting can prune the text column.
    term_counts = stash(
        term_counts.select("record_id", "clean_text", "label", "term_counts")
    )
    balance = class_balance(term_counts).first()
    featurizer = Featurizer(
        fit_idf(term_counts, settings.num_buckets), settings.separator
    )
    write_features(featurizer.weigh(term_counts), featurizer, path)
    label_counts = LabelCounts(balance.total, balance.toxic, balance.non_toxic)
    log.info("wrote features to %s: %s", path, label_counts)
    return label_counts


def build_features(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> LabelCounts:
    """Label and featurize a folder of cleaned text, overwriting any existing feature table.

    Comments with no letters are skipped. The fitted IDF weights are stored with the table, so
    that models trained on it can score new text. Returns the class balance.
    """
    require_input_outside_output(spark, input_path, output_path)
    cleaned = repartition_small_scan(read_cleaned_text(spark, input_path))
    return _store_features(
        tokenize_cleaned(cleaned, settings.separator), output_path, settings
    )


def featurize_comments(
    comments: DataFrame,
    output_path: str,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> LabelCounts:
    """Like `build_features`, but from ``record_id`` and raw ``body``, with no intermediate CSV."""
    return _store_features(
        tokenize(comments, "body", settings.separator), output_path, settings
    )
