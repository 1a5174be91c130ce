"""WordPiece token counts in linear time (after Song et al., "Fast WordPiece Tokenization", 2021).

Greedy longest-match tokenization normally backtracks after each piece. Here each node of the
vocabulary trie stores a failure link to the node where matching resumes once the matched pieces
are popped, along with the number of those pieces. Counting therefore reads each character once
and never materializes a piece.
"""

import json
import string
import struct
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from barbwatch.llm.batches import (
    ASCII_SPACE,
    SegmentEncoder,
    sum_segments,
    slice_text_batches,
)
from barbwatch.llm.vocabularies import create_worker_cache

CONTINUATION_PREFIX = "##"

# As in BERT, a word is a single punctuation mark or a run of other non-whitespace characters.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(rf"[{_PUNCTUATION}]|[^\p{{White_Space}}{_PUNCTUATION}]+")

_WORD_START, _INSIDE_WORD, _NO_LINK = 0, 1, -1


class PieceAutomaton:
    """A vocabulary trie with separate roots for word-initial and continuation pieces."""

    def __init__(
        self, children: list[dict[str, int]], links: list[int], pops: list[int]
    ):
        self.children = children
        self.links = links
        self.pops = pops

    @classmethod
    def build(cls, pieces: Iterable[str]) -> "PieceAutomaton":
        children, terminal_nodes = [{}, {}], set()
        for piece in pieces:
            unprefixed = piece.removeprefix(CONTINUATION_PREFIX) or piece
            node = _WORD_START if unprefixed == piece else _INSIDE_WORD
            for character in unprefixed:
                node = children[node].setdefault(character, len(children))
                if node == len(children):
                    children.append({})
            terminal_nodes.add(node)

        links = [_NO_LINK] * len(children)
        pops = [0] * len(children)
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    links[node], pops[node] = _INSIDE_WORD, 1
                    continue
                fallback, n_popped = links[parent], pops[parent]
                while fallback != _NO_LINK and character not in children[fallback]:
                    fallback, n_popped = links[fallback], n_popped + pops[fallback]
                if fallback != _NO_LINK:
                    links[node], pops[node] = children[fallback][character], n_popped
        return cls(children, links, pops)

    def count(self, word: str) -> int | None:
        """Return the number of pieces in a word, or None if greedy matching cannot tokenize it."""
        children = self.children
        links = self.links
        pops = self.pops
        node, total = _WORD_START, 0
        for character in word:
            while character not in children[node]:
                node, total = links[node], total + pops[node]
                if node == _NO_LINK:
                    return None
            node = children[node][character]
        while node != _INSIDE_WORD:
            node, total = links[node], total + pops[node]
            if node == _NO_LINK:
                return None
        return total


def load_word_pieces(path: str) -> list[str]:
    """Load the pieces from a ``vocab.txt``, a WordPiece ``.json`` or a SentencePiece ``.model``.

    A SentencePiece piece is word-initial if it has the whitespace marker, and a continuation
    otherwise. Single-character pieces can be both.
    """
    if path.endswith(".json"):
        return list(
            json.loads(Path(path).read_text(encoding="utf-8"))["model"]["vocab"]
        )
    if not path.endswith(".model"):
        return [
            line for line in Path(path).read_text(encoding="utf-8").split("\n") if line
        ]
    model = SentencePieceProcessor(model_file=path)
    pieces = set()
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id)
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        if not piece.startswith("▁"):
            pieces.add(CONTINUATION_PREFIX + piece)
        if piece.startswith("▁") or len(piece) == 1:
            pieces.add(piece.lstrip("▁"))
    return sorted(pieces - {""})


def count_tokens(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` per row, without a shuffle.

    Text is split on whitespace and around punctuation, preserving case. A word that cannot be
    tokenized is unknown and counts as one token. There is no limit on word or text length. Null or
    blank text has counts of 0. Rows are counted independently, even if they share an id.
    """
    spark = docs.sparkSession
    broadcast_tables = spark.sparkContext.broadcast(vars(PieceAutomaton.build(pieces)))
    cache = create_worker_cache(spark)
    boundary_mask = np.zeros((256, 256), bool)
    boundary_mask[:, list(ASCII_SPACE + string.punctuation.encode())] = True
    count_cols = ["n_words", "n_tokens", "n_unknown"]

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = PieceAutomaton(**broadcast_tables.value)

        def count_segments(segments: list[bytes]) -> Iterator[bytes]:
            for segment in segments:
                counts = list(
                    map(
                        automaton.count,
                        _WORD_PATTERN.findall(segment.decode(errors="replace")),
                    )
                )
                n_tokens = sum(count or 1 for count in counts)
                yield struct.pack("3i", len(counts), n_tokens, counts.count(None))

        encode = SegmentEncoder(boundary_mask, count_segments, cache.value)
        for batch in slice_text_batches(batches):
            segment_counts = encode(batch["text"])
            offsets = segment_counts.offsets.to_numpy() // len(count_cols)
            columns = segment_counts.values.to_numpy().reshape(-1, len(count_cols)).T
            totals = [sum_segments(column, offsets) for column in columns]
            yield pa.record_batch(
                [batch["doc_id"], *totals], names=["doc_id", *count_cols]
            )

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(
        count_batches, "doc_id long, n_words long, n_tokens long, n_unknown long"
    )
