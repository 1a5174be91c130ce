import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barbwatch.errors import OutputExists
from barbwatch.llm.simple8b import BLOCK, pack, unpack
from barbwatch.llm.token_files import read_manifest, read_token_files, write_token_files
from barbwatch.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    sort_rows,
    make_random_words,
)

RUNS = st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=8)


@settings(deadline=None, database=None)
@given(RUNS, st.data())
def test_simple8b_round_trips_arbitrary_values_and_slices(runs, data):
    random_ints = np.random.default_rng(0).integers(0, 2**64, 700, np.uint64).tolist()
    values = [
        value >> (64 - bit_width)
        for bit_width, count in runs
        for value in random_ints[:count]
    ]
    packed = pack(np.array(values, np.uint64))
    assert unpack(packed).tolist() == values
    start = data.draw(st.integers(0, len(values)))
    stop = data.draw(st.integers(start, len(values)))
    assert unpack(packed, start, stop).tolist() == values[start:stop]


def test_simple8b_word_escape_and_block_layout():
    packed_5x12_bits = 0xB_005_004_003_002_FFF
    escaped = [0xF000_0000_0000_0007, 0x9]
    values = np.array([0xFFF, 2, 3, 4, 5, 0x9000_0000_0000_0007], np.uint64)
    assert pack(values).tolist() == [6, 0, 3, packed_5x12_bits, *escaped]
    assert pack(np.full(BLOCK + 4, 30_000))[:4].tolist() == [BLOCK + 4, 0, 256, 257]


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_stored_ids_match_reference_tokenizer_in_doc_id_order(
    spark, tmp_path, configure, name, by_word
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        *make_edge_case_rows(),
        *((i, " ".join(make_random_words(i, i)) + ".") for i in range(200)),
    ]
    path = str(tmp_path / "token ids")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    write_token_files(
        documents(spark, rows), path, resolve_tokenizer_path(name), 1, by_word
    )
    assert read_manifest(spark, path).count() > 4

    stored = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        for doc_id, text in rows
    ]
    assert sort_rows((row.doc_id, row.ids) for row in stored) == sort_rows(expected)
    sorted_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored] == [None, None, *sorted_doc_ids]
    lengths = [len(row.ids) for row in stored]
    assert [row.n_tokens for row in stored] == lengths
    assert [row.start for row in stored] == [0, *np.cumsum(lengths)[:-1]]
    assert all(row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4")) for row in stored)

    rows_in_range = (
        read_token_files(spark, path, between=(130, 1_003)).orderBy("start").collect()
    )
    assert rows_in_range == [row for row in stored if 130 <= (row.doc_id or 0) <= 1_003]


def test_ignores_orphan_files_and_detects_corruption(spark, tmp_path):
    docs = documents(spark, [(1, "some words")])
    path = tmp_path / "tokens"
    write_token_files(docs, str(path), resolve_tokenizer_path("word_bpe_49k.json"), 1)
    with pytest.raises(OutputExists):
        write_token_files(
            docs, str(path), resolve_tokenizer_path("word_bpe_49k.json"), 1
        )

    [token_file] = path.glob("*.s8b")
    # Simulate a partially written file left by a lost executor.
    truncated = token_file.read_bytes()[:-5]
    (path / "part-0000000-lost.s8b").write_bytes(truncated)
    assert read_token_files(spark, str(path)).count() == 1
    token_file.write_bytes(truncated)
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(spark, str(path)).collect()


def test_empty_table(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path("word_bpe_49k.json"),
        1,
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
