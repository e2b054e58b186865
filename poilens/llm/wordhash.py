"""Words of whole texts as NumPy arrays, straight from Arrow buffers.

A word is a run of characters other than space and the control characters
``\\t \\n \\v \\f \\r``. These separators are single bytes in UTF-8 and never part
of another character, so the bytes of a text can be cut without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SEPARATORS)] = False
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
_CODES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_SLICE = 1 << 17  # bytes hashed at a time, which bounds the temporary arrays


class Words(NamedTuple):
    """Words of a run of documents. Word i is ``data[start[i]:end[i]]``; the words
    of the document at position d are ``first[d]`` to ``first[d + 1]``, its bytes
    ``bounds[d]`` to ``bounds[d + 1]``."""

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_chunks(column: pa.Array | pa.ChunkedArray, max_bytes: int = 4 << 20) -> Iterator[tuple[int, int, Words]]:
    """The words of a text column in runs of whole documents of about `max_bytes`
    (one longer document is a run of its own): (from row, to row, words). A null
    is a text without words."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    texts = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        to = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        to = min(max(row + 1, to), len(texts))
        yield row, to, _words(data[offsets[row] : offsets[to]], offsets[row : to + 1] - offsets[row])
        row = to


def _words(data: np.ndarray, bounds: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.take(_IS_WORD, data, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    # Where one document ends and the next begins inside a run of word bytes, the run is two words.
    cuts = np.unique(bounds[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    if len(cuts):
        start, end = np.sort(np.concatenate([start, cuts])), np.sort(np.concatenate([end, cuts]))
    return Words(data, bounds, start, end, np.searchsorted(start, bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(base: int) -> np.ndarray:
    out = np.full(_SLICE + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out, out=out)


def hash_runs(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for each pair, independent of its
    place. Both `start` and `end` ascend. `data` holds bytes or 64-bit hashes;
    `lower` takes the bytes A-Z as a-z."""
    codes = _LOWER_CODES if lower else _CODES
    powers, inverses = _powers(_BASE), _powers(_INVERSE)
    before, upto, shift = (np.empty(len(start), dtype=np.uint64) for _ in range(3))
    sums = np.zeros(_SLICE + 1, dtype=np.uint64)
    carry, scale, unscale = np.zeros(1, np.uint64), np.ones(1, np.uint64), np.ones(1, np.uint64)
    s = e = 0
    for at in range(0, len(data) + 1, _SLICE):
        part = data[at : at + _SLICE]
        np.cumsum((codes[part] if data.dtype == np.uint8 else part) * powers[: len(part)], out=sums[1 : len(part) + 1])
        s_to, e_to = np.searchsorted(start, at + _SLICE), np.searchsorted(end, at + _SLICE)
        places = start[s:s_to] - at
        before[s:s_to] = sums[places] * scale + carry
        shift[s:s_to] = inverses[places] * unscale
        upto[e:e_to] = sums[end[e:e_to] - at] * scale + carry
        carry = carry + sums[len(part)] * scale
        scale, unscale, s, e = scale * powers[-1], unscale * inverses[-1], s_to, e_to
    return mix((upto - before) * shift + (end - start).astype(np.uint64))


def hash_words(words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word."""
    return hash_runs(words.data, words.start, words.end, lower)


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of `size` values; there are len - size + 1.

    Hashes of runs of 1, 2, 4, ... values are combined, so the cost grows with
    the logarithm of `size`."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total, covered, block, span = np.zeros(n, dtype=np.uint64), 0, hashes, 1
    while True:
        power = np.uint64(pow(_BASE, span, 2**64))
        if size & span:
            total = total * power + block[covered : covered + n]
            covered += span
        if covered == size:
            return mix(total)
        block, span = block[:-span] * power + block[span:], span * 2


def per_document(values: np.ndarray, words: Words) -> np.ndarray:
    """The sum of one value per word over each document."""
    sums = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[words.first[1:]] - sums[words.first[:-1]]


def owners(words: Words) -> np.ndarray:
    """The position of each word's document."""
    return np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))


def whole_windows(words: Words, size: int) -> np.ndarray:
    """For each run of `size` words: does it lie within one document?"""
    owner = owners(words)
    return owner[size - 1 :] == owner[: max(0, len(owner) - size + 1)]
