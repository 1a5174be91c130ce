import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from barbwatch.llm.double_array import NO_VALUE, ROOT, build_double_array
from barbwatch.llm.queries import read_documents
from barbwatch.llm.unigram import (
    MARKER,
    UnigramModel,
    decode_pieces,
    encode_pieces,
    load_model,
)
from barbwatch.llm.vocabularies import resolve_tokenizer_path
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, sort_rows


@pytest.fixture(scope="module")
def model():
    return load_model(resolve_tokenizer_path("piece_bpe_32k.model"))


def unigram_model_file(scores: dict[str, float]) -> bytes:
    """Build a serialized SentencePiece model protobuf with byte fallback and no normalization."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    normal_type, unknown_type, byte_type = 1, 2, 6
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(f"<0x{b:02X}>", 0, byte_type) for b in range(256)),
    ]
    pieces += [encode_piece(text, score, normal_type) for text, score in scores.items()]
    unigram_with_byte_fallback = b"\x18\x01\x98\x02\x01"
    preserve_whitespace = b"\x20\x00"
    return (
        b"".join(pieces)
        + encode_field(2, unigram_with_byte_fallback)
        + encode_field(3, preserve_whitespace)
    )


@settings(deadline=None, database=None)
@given(st.sets(st.binary(min_size=1, max_size=4)), st.lists(st.binary(max_size=4)))
def test_double_array_lookup_matches_dict(keys, probes):
    entries = {key: i for i, key in enumerate(keys)}
    trie = build_double_array(entries)

    def lookup(key):
        node = ROOT
        for byte in key:
            if trie.check[trie.base[node] + byte] != node:
                return NO_VALUE
            node = trie.base[node] + byte
        return trie.value[node]

    for key in [*keys, *probes, *(key[:-1] for key in keys)]:
        assert lookup(key) == entries.get(key, NO_VALUE)


def test_unigram_ids_match_sentencepiece(spark, tmp_path):
    rng = random.Random(0)
    multi_char_pieces = (
        "".join(rng.choices("abé語" + MARKER, k=rng.randint(2, 5))) for _ in range(200)
    )
    path = tmp_path / "made_up.model"
    pieces = [*"abé" + MARKER, *multi_char_pieces]
    path.write_bytes(
        unigram_model_file({piece: -rng.uniform(2, 12) for piece in pieces})
    )
    reference = SentencePieceProcessor(model_file=str(path))
    unigram_model = load_model(str(path))
    texts = [
        "".join(rng.choices("aabbé  語\n😀", k=length % 60)) for length in range(300)
    ]
    actual = collect_sorted_rows(
        encode_pieces(documents(spark, list(enumerate(texts))), unigram_model),
        "doc_id",
        "ids",
    )
    # Compare sorted IDs: a repeated character can yield the same pieces in a different order with an equal score.
    assert [sorted(ids) for _, ids in actual] == [
        sorted(ids) for ids in reference.encode(texts)
    ]
    assert [reference.decode(ids) for _, ids in actual] == texts


def test_viterbi_beats_greedy_and_breaks_ties_by_last_piece():
    scored_pieces = [
        ("a", -2.0),
        ("b", -2.0),
        ("c", -9.0),
        ("ab", -1.0),
        ("bc", -1.0),
        ("aa", -1.0),
    ]
    model = UnigramModel.from_pieces(
        dict(enumerate(scored_pieces, 256)), range(256), 262
    )
    assert model.best_split(b"abc") == [256, 260]
    assert model.best_split(b"aaa") == [256, 261]
    assert model.best_split("aéb".encode()) == [256, 0xC3, 0xA9, 257]


def test_encode_decode_round_trip(spark, small_dir, model):
    rows = [
        *make_edge_case_rows(),
        *read_documents(spark, small_dir).select("doc_id", "text").collect(),
    ]
    encoded = encode_pieces(documents(spark, rows), model)
    assert collect_sorted_rows(decode_pieces(encoded, model)) == sort_rows(rows)

    reference = SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )
    expected = []
    for doc_id, text in rows:
        ids = model.best_split(f" {text}".encode()) if text else []
        assert reference.decode(ids) == (text or "")
        n_bytes = sum(map(reference.is_byte, ids))
        expected.append(
            (doc_id, None if text is None else ids, len(ids), n_bytes, True)
        )
    assert collect_sorted_rows(encoded) == sort_rows(expected)


def test_decodes_externally_generated_ids(spark, model):
    reference = SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )
    ids = [1, *reference.encode("  Hello, wörld\n"), None, 2]
    rows = [(1, ids), (2, [model.byte_ids[0xFF]]), (3, []), (4, None)]
    decoded = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), model
    )
    assert collect_sorted_rows(decoded) == [
        (1, "  Hello, wörld\n"),
        (2, "�"),
        (3, ""),
        (4, None),
    ]


def test_empty_table(spark, model):
    assert (
        decode_pieces(encode_pieces(documents(spark, []), model), model).collect() == []
    )
