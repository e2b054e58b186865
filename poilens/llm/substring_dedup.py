"""Removal of passages that occur elsewhere: seed and extend.

A passage of `length` words is repeated if the same words also start anywhere
else, in the same document or another. Every copy of it is removed, the first
one included.

Seeds: in each window of `length` words the run of `SEED` words with the lowest
hash is its anchor (winnowing). Equal windows have equal anchors at equal
places, so two copies always meet at an anchor, and only one anchor in about a
dozen words has to be joined.

Extension: the text around an anchor, as far as windows that hold it reach, is
compared by hash. Where another anchor has the same surroundings, every window
there is repeated, and the whole stretch is marked at once. Only anchors whose
surroundings differ, as at the ends of a shared passage, list their windows one
by one, once for each different surrounding. No pairs of copies are formed, so
a passage in a third of all documents costs as much as its copies are long.
What is marked in a document is merged into maximal stretches and cut out.

Nulls and texts shorter than `length` words keep all their words. Equal rows are
copies of each other. Tables without rows give none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poilens.llm.tables import BROADCAST_BYTES, free_name, map_texts, stored
from poilens.llm.wordhash import hash_runs, hash_windows, hash_words, text_chunks
from poilens.session import ship_package
from poilens.sources.tables import load_table

LENGTH = 35
SEED = 12


def _text_key(text: str) -> list[F.Column]:
    """Two hashes that tell texts apart; equal texts have the same repeated passages."""
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return [F.xxhash64(whole).alias("text_a"), F.hash(whole).alias("text_b")]


def find_anchors(column: pa.Array, length: int = LENGTH) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchors of the texts in a column, as arrays: row, hash of the anchor, hash of
    its surroundings, and the first and last window (by first word) that it anchors."""
    seed = min(SEED, length)
    for row, _, words in text_chunks(column):
        hashes = hash_words(words)
        if len(hashes) < length:
            continue
        grams = hash_windows(hashes, seed)
        lowest = np.lib.stride_tricks.sliding_window_view(grams, length - seed + 1).argmin(axis=1)
        owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        inside = np.flatnonzero(owner[: len(lowest)] == owner[length - 1 :])
        if not len(inside):
            continue
        anchor = inside + lowest[inside]
        new = np.append(True, (np.diff(anchor) != 0) | (np.diff(inside) != 1))
        first, last = inside[new], inside[np.append(new[1:], True)]
        around = hash_runs(hashes, first, last + length)
        begin = words.first[owner[first]]
        yield row + owner[first], grams[anchor[new]], around, first - begin, last - begin


def _anchor_table(texts: DataFrame, length: int) -> DataFrame:
    """One row per anchor of each text: what `find_anchors` gives, with the text's key."""
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(1).to_numpy(), batch.column(2).to_numpy()]
            for row, anchor, around, first, last in find_anchors(batch.column(0), length):
                arrays = [anchor.view(np.int64), around.view(np.int64), keys[0][row], keys[1][row], first.astype(np.int32), last.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=["anchor", "around", "text_a", "text_b", "first", "last"])

    return texts.mapInArrow(run, "anchor bigint, around bigint, text_a bigint, text_b int, first int, last int")


def _window_table(texts: DataFrame, length: int) -> DataFrame:
    """The windows that anchors hold, one by one. `texts` has the text, its key and
    `wanted`, a list of anchors; a window of an anchor is named by both hashes."""
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(1).to_numpy(), batch.column(2).to_numpy()]
            wanted = batch.column(3)
            items = wanted.flatten()
            anchor, first, last, alone = (items.field(i).to_numpy(zero_copy_only=False) for i in range(4))
            ends = np.append(0, np.cumsum(wanted.value_lengths().to_numpy()))
            for row, to, words in text_chunks(batch.column(0)):
                windows = hash_windows(hash_words(words), length)
                part = slice(ends[row], ends[to])
                owner = np.repeat(np.arange(row, to), np.diff(ends[row : to + 1]))
                many = last[part] - first[part] + 1
                which = np.repeat(np.arange(len(many)), many)
                at = np.arange(len(which)) - np.repeat(np.cumsum(many) - many, many) + first[part][which]
                arrays = [anchor[part][which], windows[at + words.first[owner[which] - row]].view(np.int64), keys[0][owner[which]],
                          keys[1][owner[which]], at.astype(np.int32), alone[part][which]]
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=["anchor", "window", "text_a", "text_b", "first", "alone"])

    return texts.mapInArrow(run, "anchor bigint, window bigint, text_a bigint, text_b int, first int, alone boolean")


def _by_text(lists: DataFrame, name: str, item_bytes: int) -> DataFrame:
    """A stored list of items per text. It is sent to all tasks if it is known to be
    small; else the texts are shuffled to it."""
    lists = stored(lists, f"passages-{name}")
    size = lists.agg(F.coalesce(F.sum(F.size(name) * item_bytes + 64), F.lit(0))).first()[0]
    return F.broadcast(lists) if size <= BROADCAST_BYTES else lists


def _merged(stretches: F.Column) -> F.Column:
    """Maximal stretches of a list that may overlap or touch."""
    def add(done: F.Column, new: F.Column) -> F.Column:
        last = F.element_at(done, -1)
        longer = last.withField("past", F.greatest(last["past"], new["past"]))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["past"] >= new["first"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(new)))

    return F.aggregate(F.array_sort(stretches), F.slice(stretches, 1, 0), add)


def repeated_passages(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """Stretches of words that repeated windows cover: `text_a`, `text_b` (the key of
    the text), `first` word and `past`, the word after the last. They may overlap."""
    texts = docs.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), *_text_key(text))
    anchors = _anchor_table(texts, length)
    again = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = stored(anchors.join(again, "anchor", "left_semi"), "passages-anchors")

    place = F.struct("text_a", "text_b", "first", "last")
    kinds = stored(shared.groupBy("anchor", "around").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("one")), "passages-kinds")
    whole = shared.join(kinds.where("n > 1").select("anchor", "around"), ["anchor", "around"], "left_semi")
    whole = whole.select("text_a", "text_b", "first", (F.col("last") + length).alias("past"))

    mixed = kinds.groupBy("anchor").count().where("count > 1").select("anchor")
    listed = kinds.join(mixed, "anchor", "left_semi").select("one.*", "anchor", (F.col("n") == 1).alias("alone"))
    anchor = F.struct("anchor", "first", "last", "alone")
    # Shuffled at every size: the list grows with the documents.
    wanted = stored(listed.groupBy("text_a", "text_b").agg(F.collect_list(anchor).alias("wanted")), "passages-wanted").hint("merge")
    one_each = texts.join(wanted, ["text_a", "text_b"]).select("text", "text_a", "text_b", "wanted")
    windows = stored(_window_table(one_each, length).distinct(), "passages-windows")
    twice = windows.groupBy("anchor", "window").count().where("count > 1").select("anchor", "window")
    single = windows.where("alone").join(twice, ["anchor", "window"], "left_semi")
    return whole.unionByName(single.select("text_a", "text_b", "first", (F.col("first") + length).alias("past")))


def cut_passages(text: bytes, first: np.ndarray, past: np.ndarray) -> tuple[int, list[bytes]]:
    """The number of words of a text, and the words outside the given stretches."""
    words = text.split()
    if not len(first):
        return len(words), words
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, first, 1)
    np.subtract.at(change, past, 1)
    return len(words), [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def remove_passages(docs: DataFrame, text: str = "text", length: int = LENGTH, keep: list[str] | None = None) -> DataFrame:
    """`docs` without repeated passages: added are `kept_text` (the remaining words,
    joined by single spaces), `n_words` and `n_removed`."""
    keep = docs.columns if keep is None else keep
    cuts = (repeated_passages(docs, text, length).groupBy("text_a", "text_b")
            .agg(_merged(F.collect_set(F.struct("first", "past"))).alias("cuts")))
    cuts = _by_text(cuts, "cuts", 32)
    names = {c: f"c{i}" for i, c in enumerate(keep)}
    keyed = docs.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), *_text_key(text), *[F.col(f"`{c}`").alias(n) for c, n in names.items()])
    joined = keyed.join(cuts, ["text_a", "text_b"], "left").select(F.struct("text", "cuts").alias("both"), *names.values())

    def cut(both: pa.Array) -> dict[str, object]:
        texts, lists = both.field(0), both.field(1)
        lengths = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False).astype(float)).astype(int)
        ends, items = np.append(0, np.cumsum(lengths)), lists.flatten()
        first, past = items.field(0).to_numpy(), items.field(1).to_numpy()
        n_words, n_removed, kept = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts), dtype=np.int64), []
        for i, value in enumerate(texts):
            part = slice(ends[i], ends[i + 1])
            n_words[i], words = cut_passages(value.as_buffer().to_pybytes(), first[part], past[part])
            n_removed[i] = n_words[i] - len(words)
            kept.append(b" ".join(words).decode("utf-8", "replace"))
        return {added[0]: pa.array(kept, pa.string()), added[1]: n_words, added[2]: n_removed}

    added = [free_name(keep, c) for c in ("kept_text", "n_words", "n_removed")]
    result = map_texts(joined, "both", f"`{added[0]}` string, `{added[1]}` bigint, `{added[2]}` bigint", cut, list(names.values()))
    return result.toDF(*keep, *added)


def dedup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document of the `documents` table, and a digest of the rest."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    result = remove_passages(docs, keep=["doc_id"])
    return result.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
