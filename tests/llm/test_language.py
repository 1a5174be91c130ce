import pytest
from pyspark.sql.functions import col, lit, reverse

from barbwatch.llm.language import (
    LanguageDictionaries,
    drop_unidentified,
    fit_dictionaries,
    identify_language,
)
from barbwatch.llm.queries import document_languages, read_documents
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows


@pytest.fixture(scope="module")
def corpus(spark, medium_dir):
    return read_documents(spark, medium_dir)


@pytest.fixture(scope="module")
def model(corpus):
    return fit_dictionaries(corpus)


def test_held_out_accuracy_and_rejection(spark, large_dir):
    predictions_df = document_languages(spark, large_dir).join(
        read_documents(spark, large_dir), "doc_id"
    )
    held_out = predictions_df.where("held_out").drop("text").toPandas()
    is_correct = held_out.lang == held_out.lang_pred
    assert 1_800 < len(held_out) < 2_200 and held_out.score.between(0, 1).all()
    assert is_correct.mean() > 0.98 and is_correct[~held_out.rejected].mean() > 0.995
    assert held_out[held_out.n_chars > 200].rejected.mean() < 0.005


def test_sample_is_bounded_and_ignores_partitioning_duplicates_and_nulls(corpus):
    baseline = fit_dictionaries(corpus, sample_rows=10, excerpt_chars=100)
    assert list(baseline.contents)[0] == "en"
    assert all(
        len(content.decode()) <= 10 * 101 + 1 for content in baseline.contents.values()
    )
    null_lang_df = corpus.withColumns({"lang": lit(None), "text": reverse("text")})
    null_text_df = corpus.withColumns({"lang": lit("xx"), "text": lit(None)})
    noisy_df = (
        corpus.union(corpus).union(null_lang_df).union(null_text_df).repartition(5)
    )
    assert fit_dictionaries(noisy_df, sample_rows=10, excerpt_chars=100) == baseline


def test_prediction_uses_full_text_of_long_document(spark, corpus, model):
    def concat_texts(lang, n_docs):
        return " ".join(
            row.text for row in corpus.where(col("lang") == lang).take(n_docs)
        )

    mixed_df = documents(spark, [(1, concat_texts("en", 10) + concat_texts("de", 100))])
    assert collect_sorted_rows(
        identify_language(mixed_df, model), "lang_pred", "rejected"
    ) == [("de", False)]


def test_edge_case_rows(spark, model):
    rows = [*make_edge_case_rows(), (1, "12 + 3 = 15 😀"), (2, "ภาษาไทยไม่ได้เรียน")]
    docs = documents(spark, rows)
    predictions = collect_sorted_rows(identify_language(docs, model))
    assert len(predictions) == len(rows)
    undetermined = [row for row in predictions if row[1] == "und"]
    assert undetermined == [
        (doc_id, "und", 0.0, True) for doc_id in (1, 1_000, 1_001, 1_002, None)
    ]
    assert (2, "en", 0.0, True) in predictions

    filtered_df = drop_unidentified(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        row[:1] for row in predictions if not row[3]
    ]


def test_empty_table_empty_model_and_single_language_model(spark, corpus, model):
    docs = documents(spark, [(1, "some words")])
    assert identify_language(documents(spark, []), model).collect() == []
    empty_model = fit_dictionaries(corpus.limit(0))
    assert collect_sorted_rows(identify_language(docs, empty_model)) == [
        (1, "und", 0.0, True)
    ]
    single_language_model = LanguageDictionaries({"en": b" a "})
    assert collect_sorted_rows(identify_language(docs, single_language_model)) == [
        (1, "en", 1.0, False)
    ]
