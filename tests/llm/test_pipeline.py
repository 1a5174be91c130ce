import random

import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from barbwatch.llm.queries import read_documents
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, make_random_words


def write_tables(spark, folder, rows, benchmark_items) -> str:
    doc_id = col("doc_id")
    lang = when(doc_id.between(0, 19), "aa").when(doc_id.between(20, 39), "bb")
    documents(spark, rows).withColumn("lang", lang).write.parquet(
        f"{folder}/documents.parquet"
    )
    documents(spark, benchmark_items, "item_id").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def collect_doc_ids(docs) -> list:
    return [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    # Two synthetic languages with different alphabets, plus one text in an unknown language.
    translation_table = str.maketrans("waeioubdkmt", "zyxvsrqpnlh")
    aa_texts = [" ".join(make_random_words(10 + i, 200, 300)) for i in range(20)]
    bb_texts = [text.translate(translation_table) for text in aa_texts]
    rng = random.Random(0)
    unknown_lang_text = " ".join(
        "".join(rng.choices("กขคงจฉชซญดตถ", k=5)) for _ in range(60)
    )
    benchmark_text = " ".join(make_random_words(900, 30, 300))
    injected_rows = [
        (100, aa_texts[0].upper()),
        (101, unknown_lang_text),
        (102, aa_texts[1]),
        (103, f"{bb_texts[2]} with a footer"),
        (104, " ".join([*make_random_words(901, 100, 300), benchmark_text])),
    ]
    rows = [*enumerate(aa_texts + bb_texts), *injected_rows, *make_edge_case_rows()]
    data_dir = write_tables(
        spark, tmp_path, rows, [(1, benchmark_text), (2, None), (None, "")]
    )

    expected_ids_by_stage = [
        [101, 102, 103, 104, 2_000, 2_001, 2_001, 2_001, None],
        [102, 103, 104, 2_000, 2_001, 2_001, 2_001, None],
        [104, 2_000, 2_001, 2_001, None],
        [2_000, 2_001, 2_001, None],
        [2_000, 2_001, 2_001, None],
    ]
    docs = source_df = read_documents(spark, data_dir)
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage, strict=True
    ):
        assert docs.dtypes == source_df.dtypes and docs.exceptAll(source_df).isEmpty()
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert collect_doc_ids(docs) == [*range(40), *expected], name
    assert docs.filter("NOT round_trips").isEmpty()


def test_run_keeps_most_of_a_real_corpus(spark, small_dir):
    encoded = corpus_pipeline.run(spark, small_dir).collect()
    assert 100 < len({row.doc_id for row in encoded}) == len(encoded) < 180
    assert all(row.round_trips and row.n_tokens >= 20 for row in encoded)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_input_returns_no_rows(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows, [])).collect()
        == []
    )
