"""Rule-based document filter whose cutoffs follow the data.

Each text gets a few counts (words, symbols, repeated lines and passages,
capitals, marks). Fixed rules reject what is too short or mostly repetition.
The other cutoffs are not fixed: quantile sketches of each measure are built
per language and source, small groups borrow the merged sketch of their
language or of everything, and a document is rejected where it lies far beyond
what is usual in its group.

Nulls: a null text has no words and is rejected as too short; null languages
and sources form groups of their own. Tables without rows give none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poilens.llm.tables import free_name, map_texts, small_table, stored
from poilens.llm.wordhash import hash_runs, hash_windows, hash_words, mix, owners, per_document, text_chunks, whole_windows
from poilens.sources.tables import load_table

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Measure: the least distance above its group's median at which a text is rejected.
#: It decides only in groups where at least three quarters of the texts are alike.
MEASURES = {
    "symbols": 0.06,
    "dup_lines": 0.35,
    "repeats": 0.30,
    "capitals": 0.03,
    "marks": 0.10,
}
#: Distances from the median to the upper quartile that a text may lie above the median.
SPREADS = 20.0
#: Groups with fewer texts take the limits of their language, then of all texts.
MIN_GROUP = 100
SKETCH_K = 200


def _table(characters: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(characters)] = True
    return out


_SYMBOL, _MARK, _CAPITAL = _table(SYMBOLS), _table(MARKS), _table(bytes(range(65, 91)))
_CHARACTER = np.ones(256, dtype=bool)  # every byte but separators and continuation bytes
_CHARACTER[[0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)]] = False


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of each whole text."""
    out = {name: np.zeros(len(texts), dtype=np.int64) for name in COUNTS}
    for row, to, words in text_chunks(texts):
        n, data, bounds = to - row, words.data, words.bounds

        def bytes_in(table: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(np.flatnonzero(table[data]), bounds))

        part = {"n_words": np.diff(words.first), "word_chars": bytes_in(_CHARACTER), "n_symbols": bytes_in(_SYMBOL),
                "n_capitals": bytes_in(_CAPITAL), "n_marks": bytes_in(_MARK)}

        # Lines that hold a word, told apart by document and content.
        breaks = np.flatnonzero(data == 10)
        start = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
        end = np.sort(np.concatenate([breaks, bounds[1:]]))
        owner = np.repeat(np.arange(n), np.diff(np.searchsorted(breaks, bounds)) + 1)
        full = np.searchsorted(words.start, start) < np.searchsorted(words.start, end)
        start, end, owner = start[full], end[full], owner[full]
        _, first = np.unique(mix(hash_runs(data, start, end)) + owner.astype(np.uint64), return_index=True)
        part["n_lines"] = np.bincount(owner, minlength=n)
        part["n_dup_lines"] = part["n_lines"] - np.bincount(owner[first], minlength=n)

        # Words covered by a run of three that occurs again in the same document.
        runs = mix(hash_windows(hash_words(words), 3))
        covered = np.zeros(len(words.start) + 1, dtype=np.int64)
        if len(runs):
            runs = runs + owners(words)[: len(runs)].astype(np.uint64)
            place = np.flatnonzero(whole_windows(words, 3))
            ordered = np.sort(runs[place])
            twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
            if len(twice):
                at = np.minimum(np.searchsorted(twice, runs[place]), len(twice) - 1)
                again = place[twice[at] == runs[place]]
                covered[again] += 1
                np.subtract.at(covered, again + 3, 1)
        part["n_repeat_words"] = per_document(np.cumsum(covered)[:-1] > 0, words)
        for name, values in part.items():
            out[name][row:to] = values
    return out


def measures(counts: F.Column) -> dict[str, F.Column]:
    """The rates that are held against a group's limits, of a struct of counts."""
    def rate(part: str, whole: str) -> F.Column:
        return counts[part] / F.greatest(counts[whole], F.lit(1))

    return {"symbols": rate("n_symbols", "word_chars"), "dup_lines": rate("n_dup_lines", "n_lines"),
            "repeats": rate("n_repeat_words", "n_words"), "capitals": rate("n_capitals", "word_chars"),
            "marks": rate("n_marks", "n_words")}


def base_failed(counts: F.Column) -> F.Column:
    """Too short, or mostly repetition."""
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])


def count_texts(docs: DataFrame, text: str = "text", counts: str = "counts", keep: list[str] | None = None) -> DataFrame:
    """`docs` with a struct column of the counts of each text."""
    names = {c: free_name(keep if keep is not None else docs, f"{c}_") for c in COUNTS}
    wide = map_texts(docs, text, ", ".join(f"`{n}` bigint" for n in names.values()),
                     lambda texts: {names[c]: v for c, v in text_counts(texts).items()}, keep)
    packed = F.struct(*[F.col(n).alias(c) for c, n in names.items()]).alias(counts)
    return wide.select(*[F.col(f"`{c}`") for c in wide.columns if c not in names.values()], packed)


def group_limits(counted: DataFrame, lang: str, source: str, counts: str = "counts") -> DataFrame:
    """Upper limits of each measure per language and source: columns `lang_`,
    `source_`, and `limits` (a struct). One row per group."""
    usable = counted.where(~base_failed(F.col(counts)))
    by_group = stored(usable.groupBy(F.col(f"`{lang}`").alias("lang_"), F.col(f"`{source}`").alias("source_")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.kll_sketch_agg_double(m, F.lit(SKETCH_K)).alias(k) for k, m in measures(F.col(counts)).items()]), "quality-sketches")

    def limits(least: int = MIN_GROUP) -> F.Column:
        def limit(k: str, slack: float) -> F.Column:
            middle, high = (F.kll_sketch_get_quantile_double(k, F.lit(q)) for q in (0.5, 0.75))
            return (middle + F.greatest(F.lit(slack), SPREADS * (high - middle))).alias(k)

        return F.when(F.col("n") >= least, F.struct(*[limit(k, s) for k, s in MEASURES.items()]))

    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(k).alias(k) for k in MEASURES]]
    by_lang = by_group.groupBy("lang_").agg(*merged).select(F.col("lang_").alias("lang__"), limits().alias("of_lang"))
    overall = by_group.agg(*merged).select(limits(least=1).alias("of_all"))
    groups = by_group.select("lang_", "source_", limits().alias("of_group"))
    return (groups.join(by_lang, F.col("lang_").eqNullSafe(F.col("lang__")), "left").join(F.broadcast(overall))
            .select("lang_", "source_", F.coalesce("of_group", "of_lang", "of_all").alias("limits")))


def judge(counted: DataFrame, limits: DataFrame, lang: str, source: str, counts: str = "counts", verdict: str = "kept") -> DataFrame:
    """Add the verdict: kept unless a fixed rule or a limit of the group rejects the text."""
    table = small_table(stored(limits, "quality-limits").withColumnRenamed("limits", "limits_"), 1024)
    within = F.lit(True)
    for k, m in measures(F.col(counts)).items():
        within &= m <= F.col(f"limits_.{k}")
    joined = counted.join(table, F.col(f"`{lang}`").eqNullSafe(F.col("lang_")) & F.col(f"`{source}`").eqNullSafe(F.col("source_")), "left")
    return joined.withColumn(verdict, ~base_failed(F.col(counts)) & F.coalesce(within, F.lit(True))).drop("lang_", "source_", "limits_")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document of the `documents` table."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    counted = stored(count_texts(docs, keep=["doc_id", "lang", "source"]), "quality-counts")
    judged = judge(counted, group_limits(counted, "lang", "source"), "lang", "source")
    return judged.select("doc_id", *[F.col(f"counts.{c}") for c in COUNTS[:5]], base_failed(F.col("counts")).alias("base_failed"), "kept")


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The rows of `docs` that the rules keep, with the columns of `docs`."""
    renamed = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    at = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    narrow = count_texts(renamed, at[text], keep=[at[lang], at[source]])
    limits = group_limits(stored(narrow, "quality-counts"), at[lang], at[source])
    judged = judge(count_texts(renamed, at[text]), limits, at[lang], at[source])
    return judged.where("kept").select(renamed.columns).toDF(*docs.columns)
