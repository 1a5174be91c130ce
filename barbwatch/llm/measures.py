"""Text statistics used by the quality rules, computed lazily for a whole Arrow batch.

Words are split on ASCII whitespace and lines on line feeds. Null texts are treated as empty.
"""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barbwatch.llm.batches import to_byte_buffer, sum_segments, split_words

SYMBOLS = "#*$%&|<>"

# Word n-gram size for repetition detection. Must be a power of two.
REPEAT_WINDOW = 8


class Measures:
    """Lazy, cached statistics for a batch of texts. ``measures[name]`` has one count per text."""

    def __init__(self, texts: pa.Array, cache: dict[str, np.ndarray] | None = None):
        self.texts = texts
        self._known = cache or {}
        self._words = None

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known[name] = MEASURES[name](self)
        return self._known[name]

    def words(self) -> tuple[pa.Array, np.ndarray]:
        self._words = self._words or split_words(self.texts)
        return self._words

    def subset(self, mask: np.ndarray) -> "Measures":
        """Filter the batch by a boolean ``mask``, preserving cached counts."""
        if mask.all():
            return self
        cache = {name: counts[mask] for name, counts in self._known.items()}
        return Measures(self.texts.filter(mask), cache)


def _make_char_counter(ascii_chars: str) -> Callable[[Measures], np.ndarray]:
    is_member = np.isin(np.arange(256), list(ascii_chars.encode()))

    def count_chars(batch: Measures) -> np.ndarray:
        data, offsets = to_byte_buffer(batch.texts)
        return np.diff(np.searchsorted(np.flatnonzero(is_member.take(data)), offsets))

    return count_chars


def _codes(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode the values, so that equal values get the same small integer code."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _count_word_chars(batch: Measures) -> np.ndarray:
    words, offsets = batch.words()
    return sum_segments(pc.utf8_length(words).to_numpy(), offsets)


def _split_non_blank_lines(batch: Measures) -> tuple[pa.Array, np.ndarray]:
    """Return the non-blank lines and the index of the text each one belongs to."""
    lines_per_text = pc.split_pattern(batch.texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines), "")
    return (
        lines.filter(has_word),
        pc.list_parent_indices(lines_per_text).filter(has_word).to_numpy(),
    )


def _count_duplicate_lines(batch: Measures) -> np.ndarray:
    lines, text_indices = _split_non_blank_lines(batch)
    keys = np.sort(text_indices << 32 | _codes(lines))
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(batch.texts)
    )


def _count_repeated_ngram_words(batch: Measures) -> np.ndarray:
    """Count words covered by n-grams that repeat within their text, using prefix doubling."""
    words, offsets = batch.words()
    text_indices = np.repeat(np.arange(len(batch.texts)), np.diff(offsets))
    starts = np.arange(len(words))
    keys = text_indices << 32 | _codes(words)
    width = 1
    while True:
        # Codes are scoped to a single text, so an n-gram spanning two texts never repeats.
        codes = _codes(keys)
        is_repeated = np.bincount(codes)[codes] > 1
        starts = starts[is_repeated]
        codes = codes[is_repeated]
        if width == REPEAT_WINDOW:
            break
        code_by_position = np.full(len(words) + width, -1)
        code_by_position[starts] = codes
        second_half = code_by_position[starts + width]
        both_repeat = second_half >= 0
        starts = starts[both_repeat]
        keys = codes[both_repeat] << 32 | second_half[both_repeat]
        width = 2 * width
    covered_counts = np.minimum(np.diff(starts, append=len(words)), REPEAT_WINDOW)
    return sum_segments(covered_counts, np.searchsorted(starts, offsets))


def _count_consecutive_repeats(batch: Measures) -> np.ndarray:
    """Count words that equal the immediately preceding word in the same text."""
    words, offsets = batch.words()
    is_repeat = np.zeros(len(words) + 1, bool)
    is_repeat[1:-1] = pc.equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)
    is_repeat[offsets] = False
    return np.diff(np.searchsorted(np.flatnonzero(is_repeat), offsets))


MEASURES: dict[str, Callable[[Measures], np.ndarray]] = {
    "n_words": lambda batch: np.diff(batch.words()[1]),
    "word_chars": _count_word_chars,
    "n_lines": lambda batch: np.bincount(
        _split_non_blank_lines(batch)[1], minlength=len(batch.texts)
    ),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_ngram_words,
    "n_echo_words": _count_consecutive_repeats,
    "n_symbols": _make_char_counter(SYMBOLS),
    "n_capitals": _make_char_counter(string.ascii_uppercase),
    "n_non_letters": _make_char_counter(string.digits + string.punctuation),
}
