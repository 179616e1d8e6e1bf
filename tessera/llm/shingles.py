"""Word shingles of whole batches of texts as 64-bit hashes, in NumPy.

A batch of texts is one byte buffer, so words, their hashes and the distinct
shingles of every text are found with array operations, without a Python loop
over words. Words are maximal runs of bytes other than ASCII white space;
A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    return mix64(codes + np.uint64(1))


_CODES = _byte_codes()
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts in a row, offsets) of a string array, NULL as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None and len(raw) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def text_batches(batches, max_bytes: int = 500_000):
    """Cut record batches so that their ``text`` column holds few bytes at a time, one row at least.

    The array operations here need some fifty bytes of memory for a byte of text.
    """
    for batch in batches:
        ends = buffers(batch.column("text"))[1]
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + max_bytes, side="right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
    up, down = np.full(count, _MULTIPLIER), np.full(count, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, ...]:
    """(bytes with a space behind every text, word starts, word ends, words per text).

    ``offsets`` has one more entry than there are texts; ``breaks`` marks the bytes
    between words.
    """
    texts = len(offsets) - 1
    # a space behind every text keeps a word from running into the next text
    size = len(data) + texts
    padded = np.full(size, 32, dtype=np.uint8)
    lengths = np.diff(offsets)
    padded[np.arange(len(data)) + np.repeat(np.arange(texts), lengths)] = data
    word = ~breaks[padded]
    edge = np.flatnonzero(np.diff(np.concatenate([[False], word])))
    starts, ends = edge[0::2], edge[1::2]
    owner = np.searchsorted(offsets[1:] + np.arange(1, texts + 1), starts, side="right")
    return padded, starts, ends, np.bincount(owner, minlength=texts)


def hash_spans(padded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every span: the difference of two prefix sums of a polynomial, scaled back to position 0."""
    size = len(padded)
    up, down = _powers(size + 1)
    terms = _CODES[padded] * up[:size]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
    return mix64((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, number of words of every text) for texts lying in ``data``."""
    padded, starts, ends, counts = word_spans(data, offsets)
    return hash_spans(padded, starts, ends), counts


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``width`` words per text: (flat sorted hashes, one more offset than texts).

    A text with fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    hashes, counts = word_hashes(data, offsets)
    texts = len(counts)
    first = np.concatenate([[0], np.cumsum(counts)])
    windows = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    owner = np.repeat(np.arange(texts), windows)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    start = first[owner] + inside
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    left = counts[owner] - inside
    value = np.zeros(len(start), np.uint64)
    for i in range(width):
        value = np.where(i < left, mix64(value * _MULTIPLIER + padded[start + i] + np.uint64(1)), value)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    fresh = np.ones(len(value), dtype=bool)
    fresh[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    value, owner = value[fresh], owner[fresh]
    return value, np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=texts))])
