"""Text quality from how well a text compresses against good and bad examples.

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad. A text that looks like good ones is smaller with the first,
a bad one with the second. The difference of the two sizes, divided by their
sum, becomes a probability by a logistic curve fitted on labelled texts that
the dictionaries have not seen. The curve also takes the share of its bytes
that a text keeps when compressed: text that repeats itself shrinks to so
little with either dictionary that the difference says nothing.

Texts are compressed whole, in blocks, so that a dictionary counts as much at
the end of a long text as at its start. The fit uses at most `SAMPLE` labelled
documents of each class, chosen by a hash of their id.

Nulls and empty texts compress to nothing and score like a difference of zero.
Labels without a quality or a document are left out. With only one class, or
none, every score is 0.5. Tables without rows give none.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poilens.llm.tables import free_name, map_texts
from poilens.sources.tables import load_table

SAMPLE = 3000  # labelled documents of each class that the fit reads at most
EXCERPT = 3000  # characters of each that enter a dictionary
DICTIONARY_BYTES = 112 << 10
BLOCK = 2048  # bytes compressed at a time
LEVEL = 3
MOST_KEPT = 0.35  # ordinary text keeps this share or more
THRESHOLD = 0.3
SIZES = ("size_difference", "kept_share")


class Model(NamedTuple):
    """Two dictionaries and the weights of the logistic curve: for the size
    difference, for the kept share, and the constant."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float]


@cache
def _compressors(good: bytes, bad: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
    def one(content: bytes) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_AUTO)
        dictionary.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False)

    return one(good), one(bad)


def compressed_sizes(texts: pa.Array, good: bytes, bad: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Of each text: (bad - good) / (bad + good) of its compressed sizes, and the
    smaller size as a share of its bytes, at most `MOST_KEPT`."""
    with_good, with_bad = _compressors(good, bad)
    difference, kept = np.zeros(len(texts)), np.full(len(texts), MOST_KEPT)
    for i, text in enumerate(pc.fill_null(texts.cast(pa.large_binary()), b"")):
        data = memoryview(text.as_buffer())
        if len(data):
            blocks = [data[at : at + BLOCK] for at in range(0, len(data), BLOCK)]
            a = sum(len(with_good.compress(b)) for b in blocks)
            b = sum(len(with_bad.compress(b)) for b in blocks)
            difference[i], kept[i] = (b - a) / (a + b), min(min(a, b) / len(data), MOST_KEPT)
    return difference, kept


def _dictionary(excerpts: list[str]) -> bytes:
    samples = [part for e in excerpts for part in (e.encode()[at : at + BLOCK] for at in range(0, len(e.encode()), BLOCK)) if len(part) > 7]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too few samples to choose from: take them all
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"\0" * 8


def _logistic_fit(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Newton steps for logistic regression with a slight pull of the weights to zero."""
    scale = np.append(np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0), 1.0)
    design, weights = np.column_stack([x, np.ones(len(x))]) / scale, np.zeros(x.shape[1] + 1)
    pull = np.append(np.full(x.shape[1], 0.1), 1e-6)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (p - y) + pull * weights
        change = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + np.diag(pull), slope)
        weights -= np.clip(change, -3, 3)
        if np.abs(change).max() < 1e-9:
            break
    return tuple((weights / scale).tolist())


def train(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality", sample: int = SAMPLE) -> Model:
    """Fit the dictionaries and the curve on a bounded sample of labelled texts."""
    chosen = None
    for value in (0, 1):
        one = (labels.where(F.col(label) == value).select(F.col(key).alias("key_"), F.col(label).cast("int").alias("label_")).distinct()
               .orderBy(F.xxhash64("key_"), "key_").limit(sample))
        chosen = one if chosen is None else chosen.unionByName(one)
    used = docs.join(F.broadcast(chosen), F.col(key) == F.col("key_")).select("key_", "label_", F.col(text).alias("text_"))
    for_fit = F.pmod(F.xxhash64("key_", F.lit(1)), F.lit(2)) == 0
    start = F.pmod(F.xxhash64("key_", F.lit(2)), F.greatest(F.length("text_") - EXCERPT, F.lit(0)) + 1).cast("int") + 1
    excerpts = used.where(~for_fit).select("label_", F.substring("text_", start, F.lit(EXCERPT)).alias("e")).where("e != ''").toPandas()
    if excerpts["label_"].nunique() < 2:
        return Model(b"\0" * 8, b"\0" * 8, (0.0, 0.0, 0.0))
    ordered = excerpts.sort_values(["label_", "e"])
    bad, good = (_dictionary(list(ordered.loc[ordered["label_"] == v, "e"])) for v in (0, 1))
    seen = with_sizes(used.where(for_fit), "text_", good, bad, ["key_", "label_"]).toPandas()
    if seen["label_"].nunique() < 2:
        return Model(good, bad, (0.0, 0.0, 0.0))
    return Model(good, bad, _logistic_fit(seen[list(SIZES)].to_numpy(), seen["label_"].to_numpy()))


def with_sizes(docs: DataFrame, text: str, good: bytes, bad: bytes, keep: list[str] | None = None) -> DataFrame:
    """Add the size difference and the kept share of each text as the last columns,
    named as in `SIZES`; names that the table has already get underscores."""
    names = [free_name(docs if keep is None else keep, name) for name in SIZES]
    return map_texts(docs, text, ", ".join(f"`{name}` double" for name in names),
                     lambda texts: dict(zip(names, compressed_sizes(texts, good, bad), strict=True)), keep)


def score(model: Model, sizes: Sequence[str] = SIZES) -> Column:
    """Probability, from 0 to 1, that a text is good, from the columns that `with_sizes` adds."""
    *weights, constant = model.weights
    return 1 / (1 + F.exp(-(sum(F.col(name) * w for name, w in zip(sizes, weights, strict=True)) + constant)))


def held_out(key: str | Column) -> Column:
    """True for the fifth of ids whose labels are kept for testing."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from labels that are not held out."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = load_table(spark, data_dir, "labels").where(~held_out("doc_id"))
    model = train(docs, labels)
    scored = with_sizes(docs, "text", model.good, model.bad, ["doc_id"]).withColumn("score", score(model))
    return scored.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
