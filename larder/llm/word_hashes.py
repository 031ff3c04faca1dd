"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(7)
_BYTE_CODES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Flags of the 256 byte values: true inside any of the inclusive ranges."""
    flags = np.zeros(256, bool)
    for low, high in ranges:
        flags[low : high + 1] = True
    return flags


# Words between white space, and words of ASCII letters, digits and non-ASCII characters.
BETWEEN_SPACES = ~byte_set((0x20, 0x20), (0x09, 0x0D))
LETTERS_AND_DIGITS = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(count: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(count, _BASE, np.uint64))


def slices(batch: pa.RecordBatch, text: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``most_bytes`` of text each; a longer text is a part of its own."""
    sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch.column(text)), 0), np.int64)
    groups = np.cumsum(sizes) // most_bytes
    starts = [0, *(np.flatnonzero(np.diff(groups)) + 1), batch.num_rows]
    for start, end in zip(starts, starts[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def word_hashes(texts: pa.Array, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and the position where each text's words begin (and the last end).

    ``in_word`` flags the byte values that words are made of. A-Z count as
    lower case. Null texts have no words.
    """
    texts = pa.compute.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = in_word[data]
    after_gap = np.empty(len(data), bool)
    after_gap[0] = True
    np.logical_not(inside[:-1], out=after_gap[1:])
    after_gap[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(inside & after_gap)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    # Only bytes of words are hashed: each byte's code times a power of the base for its place in the word.
    letters = np.flatnonzero(inside)
    first = np.searchsorted(letters, starts)
    lengths = np.diff(np.append(first, len(letters)))
    places = np.arange(len(letters)) - np.repeat(first, lengths)
    codes = _BYTE_CODES_LOWER[data[letters]] * _powers(int(lengths.max()))[places]
    return mixed(np.add.reduceat(codes, first)), bounds


_BYTE_CODES_LOWER = _BYTE_CODES.copy()
_BYTE_CODES_LOWER[65:91] = _BYTE_CODES[97:123]


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, whatever texts they lie in."""
    count = max(len(words) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    for place, power in enumerate(_powers(size)):
        total += words[place : place + count] * power
    return mixed(total)
