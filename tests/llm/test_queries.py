import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from barbwatch.llm import queries
from barbwatch.llm.vocabularies import resolve_tokenizer_path
from barbwatch.queries.catalog import get_reference_sql
from tests.comparison import assert_tables_equal, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def texts(spark, medium_dir):
    return dict(
        collect_sorted_rows(queries.read_documents(spark, medium_dir), "doc_id", "text")
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_components,
        queries.quality_verdicts,
        queries.benchmark_contamination,
    ],
)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_tables_equal(
        query(spark, medium_dir).toArrow(),
        run_sql(get_reference_sql(query), medium_dir),
    )


def test_packed_token_files(spark, medium_dir, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    expected, start = [], 0
    for doc_id, encoding in zip(texts, encodings):
        ids = np.array([*encoding.ids, 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        collect_sorted_rows(queries.packed_token_files(spark, medium_dir)) == expected
    )


def test_document_shards(spark, medium_dir, texts):
    actual = queries.document_shards(spark, medium_dir).orderBy("doc_id").collect()
    contents = [text.encode() for text in texts.values()]
    assert [row[1:3] for row in actual] == [
        (len(content) + 1, zlib.crc32(content)) for content in contents
    ]
    assert {row.grown_shard for row in actual if row.grown_shard != row.shard} == {16}
    for shard in range(16):
        slots = [row.slot for row in actual if row.shard == shard]
        assert slots and slots == list(range(len(slots)))


@pytest.mark.parametrize(
    "query",
    [
        queries.likeness_to_good_documents,
        queries.word_piece_counts,
        queries.sentence_piece_ids,
    ],
)
def test_every_document_has_at_least_one_token_per_word(
    spark, medium_dir, texts, query
):
    token_counts = collect_sorted_rows(query(spark, medium_dir), "doc_id", "n_tokens")
    assert [doc_id for doc_id, _ in token_counts] == list(texts)
    assert all(
        n_tokens >= len(texts[doc_id].split()) for doc_id, n_tokens in token_counts
    )
