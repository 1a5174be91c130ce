"""Tests for feature hashing, IDF and the stored feature table, using synthetic comments."""

import math

import numpy as np
import pytest

from barbwatch.errors import SchemaMismatchError
from barbwatch.functions.text import ANY_WHITE_SPACE
from barbwatch.operators import tfidf
from barbwatch.plans.features import FeatureSettings, LabelCounts, build_features
from barbwatch.queries.catalog import all_queries, get_reference_sql
from barbwatch.sources.feature_store import read_features, read_featurizer
from tests.comparison import assert_tables_equal, collect_sorted_rows, run_sql
from tests.made_up import make_comment, make_csv_text, make_dataframe, write_tables

KNOWN_BUCKETS = {
    "": 3372,
    "a": 6467,
    "you": 4338,
    "nice": 3370,
    "idiot": 5096,
    "stupid": 4000,
}


def test_tokens_hash_to_known_buckets(spark):
    tokens_df = make_dataframe(spark, zip(KNOWN_BUCKETS), "token string")
    assert dict(tfidf.with_bucket(tokens_df).collect()) == KNOWN_BUCKETS


def test_tfidf_weights_on_small_corpus(spark):
    corpus = [["you", "idiot", "idiot"], ["you", "nice"], ["you", "", "nice"]]
    tokenized_df = make_dataframe(
        spark, enumerate(corpus), "record_id long, tokens array<string>"
    )
    counts_df = tfidf.with_term_counts(tokenized_df)
    idf_one_doc = pytest.approx(math.log(4 / 2))
    idf_two_docs = pytest.approx(math.log(4 / 3))
    assert collect_sorted_rows(tfidf.compute_tfidf_weights(counts_df, counts_df)) == [
        (0, 4338, 1, 0.0),
        (0, 5096, 2, pytest.approx(2 * math.log(2))),
        (1, 3370, 1, idf_two_docs),
        (1, 4338, 1, 0.0),
        (2, 3370, 1, idf_two_docs),
        (2, 3372, 1, idf_one_doc),
        (2, 4338, 1, 0.0),
    ]
    idfs = [
        idf
        for _, idf in collect_sorted_rows(
            tfidf.compute_document_frequencies(counts_df), "bucket", "idf"
        )
    ]
    assert idfs[0] == pytest.approx(math.log(4))
    np.testing.assert_allclose(tfidf.fit_idf(counts_df), idfs)


def test_saved_featurizer_reproduces_features_with_custom_settings(spark, tmp_path):
    cleaned_dir = tmp_path / "cleaned"
    table_path = str(tmp_path / "table")
    cleaned_dir.mkdir()
    texts = ["such a\nzorp", "nice\tgame", "", "  ", " nice idiot "]
    (cleaned_dir / "part-0.csv").write_text(make_csv_text("clean_text", texts))
    assert build_features(spark, str(cleaned_dir), table_path) == LabelCounts(3, 1, 2)

    settings = FeatureSettings(["zorp", "game"], ANY_WHITE_SPACE, num_buckets=64)
    assert build_features(spark, str(cleaned_dir), table_path, settings) == LabelCounts(
        3, 2, 1
    )
    raw_df = make_dataframe(
        spark, zip(["Such a\nZORP!", "Nice\tgame", "nice, idiot", None]), "body string"
    )
    recomputed_df = read_featurizer(spark, table_path).as_mllib().transform(raw_df)
    stored_rows = collect_sorted_rows(
        read_features(spark, table_path), "clean_text", "features"
    )
    assert collect_sorted_rows(recomputed_df, "clean_text", "features") == stored_rows
    assert {features.size for _, features in stored_rows} == {64}


@pytest.mark.parametrize("bodies", [["you you idiot", "you"], ["you you"]])
@pytest.mark.parametrize(
    "name", ["feature_job", "feature_table_summary", "frozen_idf_features"]
)
def test_single_dump_with_token_in_every_record_matches_sql(
    spark, tmp_path, name, bodies
):
    data_dir = write_tables(
        tmp_path, raw_comments=[make_comment(*row) for row in enumerate(bodies)]
    )
    query = all_queries()[name]
    assert_tables_equal(
        query(spark, data_dir).toArrow(), run_sql(get_reference_sql(query), data_dir)
    )


def test_read_features_rejects_mismatched_schema(spark, small_dir):
    with pytest.raises(SchemaMismatchError, match="features is missing"):
        read_features(spark, f"{small_dir}/raw_comments.parquet")
