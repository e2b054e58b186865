"""Fingerprints of texts from their least probable features.

A feature is a window of 32 bytes. How rare it is follows from its entropy: over
all texts it is counted how many windows have about the same, and the fewer there
are, the more one says about its text. Of each 32 neighbouring windows the rarest
wins, the first of equals, and a window that wins often enough is put into the
text's Bloom filter, and into further ones as they fill up. Two fingerprints are
alike as far as their filters share more bits than chance would have it.

A change moves only the features around it, so texts that share a part have a
likeness near the share of that part, whatever its place. Texts of under 32 bytes
are one feature. Nulls and empty texts have an empty fingerprint, which is like
another empty one and no other. Tables without rows give none.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poilens.llm.tables import free_name
from poilens.llm.wordhash import hash_runs
from poilens.session import ship_package

WINDOW = 32  # bytes of a feature, and windows that compete
LEAST_WINS = 8  # of a feature
PER_FILTER = 160  # features
BITS, HASHES = 2048, 5  # of a filter

CLASSES = 1000  # of entropy
WEAK = 0.2  # share of the highest entropy; windows with less, such as lines of dashes, win last
_SLICE = 1 << 20  # bytes worked on at a time
_NEVER = np.int64(2**62)

#: What the k-th equal byte of a window adds to the sum of n * log2(n) over its bytes, times 1024.
_SUMS = np.array([0, *(round(n * np.log2(n) * 1024) for n in range(1, WINDOW + 1))])
_GAINS = np.diff(_SUMS, prepend=0)


def _entropy_classes(data: np.ndarray) -> np.ndarray:
    """The class of each window of `data`, 0 for the highest entropy."""
    ahead, behind = np.zeros(len(data), dtype=np.uint8), np.zeros(len(data), dtype=np.uint8)
    for k in range(1, WINDOW):
        equal = (data[k:] == data[:-k]).view(np.uint8)
        ahead[:-k] += equal
        behind[k:] += equal
    enter, leave = np.cumsum(_GAINS[behind + 1]), np.cumsum(_GAINS[ahead + 1])
    sums = enter[WINDOW - 1 :].copy()
    sums[1:] -= leave[: len(sums) - 1]
    return sums * (CLASSES - 1) // _SUMS[WINDOW]


def _slices(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts: the first one's index, their bytes and bounds."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= _SLICE or i == len(texts) - 1:
            part = texts[first : i + 1]
            yield first, np.frombuffer(b"".join(part), dtype=np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in part])]).astype(np.int64)
            first, size = i + 1, 0


def _inside(bounds: np.ndarray) -> np.ndarray:
    """For each window of a run of texts: does it lie in one text?"""
    edges = np.zeros(bounds[-1] + 1, dtype=np.int64)
    np.add.at(edges, np.maximum(bounds[:-1], bounds[1:] - WINDOW + 1), 1)
    np.add.at(edges, bounds[1:], -1)
    return np.cumsum(edges)[: max(0, bounds[-1] - WINDOW + 1)] == 0


def window_ranks(df: DataFrame, text: str = "text") -> tuple[int, ...]:
    """The rank of each entropy class, 0 for the one with the fewest windows in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES, dtype=np.int64)
        for batch in batches:
            for _, data, bounds in _slices([t or b"" for t in batch.column(0).cast(pa.large_binary()).to_pylist()]):
                if len(data) >= WINDOW:
                    total += np.bincount(_entropy_classes(data)[_inside(bounds)], minlength=CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(total)], names=["entropy", "n"])

    ship_package(df.sparkSession)
    counts = df.select(F.col(f"`{text}`")).mapInArrow(count, "entropy long, n long").groupBy("entropy").agg(F.sum("n").alias("n"))
    found = dict(counts.collect())  # one row per class
    order = sorted(range(CLASSES), key=lambda c: (c > (1 - WEAK) * CLASSES, found.get(c, 0), c))
    return tuple(int(r) for r in np.argsort(order))


def _features(data: np.ndarray, bounds: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the selected features of a run of texts."""
    short = np.flatnonzero((np.diff(bounds) < WINDOW) & (np.diff(bounds) > 0))
    start = np.empty(0, dtype=np.int64)
    if len(data) >= WINDOW:
        places = np.flatnonzero(_inside(bounds))
        keys = np.full(len(data) + WINDOW, _NEVER)
        keys[places + WINDOW - 1] = (ranks[_entropy_classes(data)[places]].astype(np.int64) << 40) + places
        span = 1
        while span < WINDOW:  # the least key of 1, 2, 4, ... windows in a row
            keys = np.minimum(keys[:-span], keys[span:])
            span *= 2
        wins = np.bincount(keys[keys < _NEVER] & ((1 << 40) - 1), minlength=1)
        start = np.flatnonzero(wins >= LEAST_WINS)
    both = np.concatenate([start, bounds[short]]), np.concatenate([start + WINDOW, bounds[short + 1]])
    order = np.argsort(both[0])
    return both[0][order], both[1][order]


def fingerprints(texts: list[bytes], ranks: Sequence[int]) -> list[bytes]:
    """The Bloom filters of each text, one after another."""
    ranks, out = np.asarray(ranks), []
    for _, data, bounds in _slices(texts):
        start, end = _features(data, bounds, ranks)
        owner = np.searchsorted(bounds, start, side="right") - 1
        hashes = hash_runs(data, start, end)
        # A feature that a text repeats counts once.
        _, first = np.unique(np.stack([owner.astype(np.uint64), hashes]), axis=1, return_index=True)
        first.sort()
        owner, hashes = owner[first], hashes[first]
        counts = np.bincount(owner, minlength=len(bounds) - 1)
        filters = -(-counts // PER_FILTER)
        upto = np.concatenate([[0], np.cumsum(filters)])
        place = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
        bits = np.zeros((upto[-1], BITS), dtype=bool)
        for k in range(HASHES):
            bits[upto[owner] + place // PER_FILTER, (hashes >> np.uint64(11 * k)) % np.uint64(BITS)] = True
        packed = np.packbits(bits, axis=1).tobytes()
        out += [packed[a * BITS // 8 : b * BITS // 8] for a, b in zip(upto[:-1].tolist(), upto[1:].tolist(), strict=True)]
    return out


def _filters(fingerprint: bytes) -> list[tuple[int, int]]:
    """Each filter as a number, and how many bits are set."""
    size = BITS // 8
    numbers = [int.from_bytes(fingerprint[i : i + size]) for i in range(0, len(fingerprint), size)]
    return [(n, n.bit_count()) for n in numbers]


def likeness(one: bytes, other: bytes) -> float:
    """From 0 to 1: how far each filter of the shorter fingerprint is found in its
    best match of the other, by bits shared beyond what chance makes likely."""
    if one == other:
        return 1.0
    few, many = sorted((_filters(one), _filters(other)), key=len)
    found = total = 0.0
    for x, n in few:
        best = 0.0
        for y, m in many:
            chance = n * m / BITS
            chance += 2 * chance**0.5
            if min(n, m) > chance:
                best = max(best, ((x & y).bit_count() - chance) / (min(n, m) - chance))
        found, total = found + n * best, total + n
    return found / total if total else 0.0


def add_fingerprints(df: DataFrame, texts: dict[str, str], ranks: Sequence[int], near: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replace text columns by their fingerprints, in base64, under the names that
    `texts` gives them, and add the likeness of pairs of text columns: `near` has
    their names by that of the new column.

    A text that occurs again in a batch of rows is worked on once."""
    near = near or {}
    keep = [c for c in df.columns if c not in texts]
    names, taken = [], set(keep)
    for name in (*texts.values(), *near):
        names.append(free_name(taken, name))
        taken.add(names[-1])
    schema = T.StructType([df.schema[c] for c in keep] + [T.StructField(n, T.StringType()) for n in names[: len(texts)]]
                          + [T.StructField(n, T.DoubleType()) for n in names[len(texts) :]])
    pairs = [tuple(list(texts).index(c) for c in pair) for pair in near.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [pc.fill_null(c.cast(pa.large_binary()), b"") for c in batch.columns[: len(texts)]]
            unique = pa.concat_arrays(columns).dictionary_encode()
            found = fingerprints(unique.dictionary.to_pylist(), ranks)
            codes = unique.indices.to_numpy().reshape(len(texts), -1)
            shown = pa.array([base64.b64encode(f).decode() for f in found], pa.string())
            likes = [[likeness(found[a], found[b]) for a, b in zip(codes[i].tolist(), codes[j].tolist(), strict=True)] for i, j in pairs]
            arrays = [*batch.columns[len(texts) :], *(shown.take(pa.array(c)) for c in codes), *(pa.array(x, pa.float64()) for x in likes)]
            yield pa.RecordBatch.from_arrays(arrays, names=[f"c{i}" for i in range(len(arrays))])

    ship_package(df.sparkSession)
    plain = T.StructType([T.StructField(f"c{i}", f.dataType) for i, f in enumerate(schema)])
    return df.select([F.col(f"`{c}`") for c in (*texts, *keep)]).toDF(*[f"c{i}" for i in range(len(df.columns))]).mapInArrow(run, plain).toDF(*schema.names)
