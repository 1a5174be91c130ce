"""Simple-8b encoding: pack as many integers as fit into each 64-bit word (Anh and Moffat, 2010).

A word's top four bits select the count and bit width of the values in its other 60 bits, packed
low bits first. Selector 0 is an escape: it holds the top four bits of the previous word's value,
so any 64-bit value can be stored. Words never span two blocks of `BLOCK` values, and the stream
stores each block's offset, so any range can be decoded without reading the preceding blocks.

Stream layout: the value count, the word offset of each block, the end offset, then the words.
"""

import numpy as np

BLOCK = 1024
WORD = np.dtype("<u8")

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], WORD)

ESCAPE, WIDEST = 0, 15
_PAYLOAD_BITS = WIDTHS[WIDEST]
_MASKS = (WORD.type(1) << WIDTHS) - WORD.type(1)


def _n_blocks(n_values: int) -> int:
    return -(-n_values // BLOCK)


def _choose_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values into a word starting at each position."""
    sentinel = WIDEST + 1
    required = np.full(_n_blocks(len(values)) * BLOCK, sentinel, np.uint8)
    required[: len(values)] = sum(
        (values > mask for mask in _MASKS[1:WIDEST]), np.uint8(1)
    )
    required = np.pad(
        required.reshape(-1, BLOCK), ((0, 0), (0, COUNTS[1])), constant_values=sentinel
    )
    max_required = required[:, :BLOCK].copy()
    selectors = np.full(max_required.shape, WIDEST, np.uint8)
    for selector in range(WIDEST - 1, ESCAPE, -1):
        for offset in range(COUNTS[selector + 1], COUNTS[selector]):
            np.maximum(
                max_required, required[:, offset : offset + BLOCK], out=max_required
            )
        fits = max_required <= selector
        if not fits.any():
            break
        selectors -= fits
    return selectors.ravel()


def _find_word_starts(selectors: np.ndarray, n_values: int) -> np.ndarray:
    """Return the index of each word's first value, using a scan vectorized across blocks."""
    is_start = np.zeros(n_values, bool)
    positions = np.arange(0, n_values, BLOCK)
    while len(positions):
        is_start[positions] = True
        positions += COUNTS[selectors[positions]]
        positions = positions[(positions % BLOCK != 0) & (positions < n_values)]
    return np.flatnonzero(is_start)


def pack(values: np.ndarray) -> np.ndarray:
    """Encode integers as a Simple-8b stream, treating them as unsigned 64-bit values."""
    values = np.asarray(values).astype(WORD)
    selectors = _choose_selectors(values)
    starts = _find_word_starts(selectors, len(values))
    selectors = selectors[starts]
    words = selectors.astype(WORD) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        value_starts = starts[word_indices]
        payload = np.zeros(len(word_indices), WORD)
        for slot in range(COUNTS[selector]):
            payload |= values[slot:].take(value_starts) << WIDTHS[selector] * WORD.type(
                slot
            )
        words[word_indices] |= payload & _MASKS[WIDEST]

    overflow_indices = np.flatnonzero(values > _MASKS[WIDEST])
    escaped_indices = np.searchsorted(starts, overflow_indices)
    words = np.insert(
        words, escaped_indices + 1, values[overflow_indices] >> _PAYLOAD_BITS
    )
    offsets = np.searchsorted(starts, np.arange(_n_blocks(len(values)) + 1) * BLOCK)
    offsets += np.searchsorted(escaped_indices, offsets)
    return np.concatenate([np.array([len(values)], WORD), offsets.astype(WORD), words])


def unpack(stream: np.ndarray, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Return the values in ``[start, stop)``, decoding only the blocks that contain them."""
    n_values = int(stream[0])
    stop = n_values if stop is None else min(stop, n_values)
    offsets, words = np.split(stream[1:], [_n_blocks(n_values) + 1])
    words = words[offsets[start // BLOCK] : offsets[_n_blocks(stop)]]

    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    counts = COUNTS.take(selectors)
    starts = np.cumsum(counts) - counts
    values = np.empty(counts.sum(), WORD)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        value_starts = starts[word_indices]
        payload = words[word_indices]
        for slot in range(COUNTS[selector]):
            values[slot:][value_starts] = payload & _MASKS[selector]
            payload >>= WIDTHS[selector]
    escape_indices = np.flatnonzero(selectors == ESCAPE)
    values[starts[escape_indices] - 1] |= words[escape_indices] << _PAYLOAD_BITS
    return values[start % BLOCK :][: stop - start]
