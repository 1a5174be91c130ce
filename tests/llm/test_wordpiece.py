from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from barbwatch.llm.queries import read_documents
from barbwatch.llm.vocabularies import resolve_tokenizer_path
from barbwatch.llm.wordpiece import PieceAutomaton, count_tokens, load_word_pieces
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, sort_rows

PIECE = st.builds(
    str.__add__, st.sampled_from(["", "##"]), st.text("abc", min_size=1, max_size=4)
)


def greedy_count(word, pieces):
    start = count = 0
    while start < len(word):
        prefix = "##" if start else ""
        ends = [
            end
            for end in range(start + 1, len(word) + 1)
            if prefix + word[start:end] in pieces
        ]
        if not ends:
            return None
        start, count = max(ends), count + 1
    return count


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.sets(PIECE, max_size=30),
    st.lists(st.text("abc", min_size=1, max_size=12), max_size=30),
)
def test_automaton_counts_equal_greedy_longest_match(pieces, words):
    automaton = PieceAutomaton.build(pieces)
    assert list(map(automaton.count, words)) == [
        greedy_count(word, pieces) for word in words
    ]


def test_counts_match_the_tokenizers_library(spark, small_dir):
    pieces = load_word_pieces(resolve_tokenizer_path("piece_bpe_32k.model"))
    vocab = {piece: token_id for token_id, piece in enumerate(["[UNK]", *pieces])}
    reference = Tokenizer(models.WordPiece(vocab, max_input_chars_per_word=10**6))
    reference.pre_tokenizer = pre_tokenizers.BertPreTokenizer()

    def make_expected_row(doc_id, text):
        encoding = reference.encode(text or "")
        return doc_id, len(set(encoding.word_ids)), len(encoding), encoding.ids.count(0)

    # The reference tokenizer takes cubic time on very long words, so they are tested separately.
    rows = [
        row for row in make_edge_case_rows() if not (row[1] or "").startswith("xxx")
    ]
    rows += read_documents(spark, small_dir).select("doc_id", "text").collect()
    result_df = count_tokens(documents(spark, rows), pieces)
    assert collect_sorted_rows(result_df) == sort_rows(
        make_expected_row(*row) for row in rows
    )


def test_very_long_words_with_vocabulary_file(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\n##a\n##aaa\n##aaaaaaab\n")
    pieces = load_word_pieces(str(tmp_path / "vocab.txt"))
    docs = documents(spark, [(1, "a" * 3_000_002), (2, "a" * 1_000_000 + "c a")])
    assert collect_sorted_rows(count_tokens(docs, pieces)) == [
        (1, 1, 1_000_002, 0),
        (2, 2, 2, 1),
    ]


def test_empty_table(spark):
    assert count_tokens(documents(spark, []), ["a"]).collect() == []
