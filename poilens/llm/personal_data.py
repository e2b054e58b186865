"""Personal data in texts, and the words that give it away.

Addresses, card and phone numbers are found by their form. Taking them out is not
enough where other words still reveal them, so the corpus is asked which do: for
every word near an entity, in how many different surroundings does it come with
this entity, and in how many does it occur at all? A word that mostly occurs with
one entity (its disclosure, the pointwise mutual information of word and entity,
is then close to the information of the entity itself) is a span of kind `term`
wherever it stands, also in texts without the entity, as it discloses it there.
Copies of a passage in other texts count once, on both sides of the share.

Words are compared without the punctuation around them, and A-Z as a-z.
Null and empty texts have no spans. Equal texts have equal spans. Tables without
rows give none. `sanitize` returns the texts with all spans generalised or removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poilens.llm.tables import free_name, map_texts, small_table, stored
from poilens.llm.wordhash import Words, hash_runs, owners, text_chunks
from poilens.session import ship_package
from poilens.sources.tables import load_table

KINDS = ("email", "ip", "card", "phone")
REACH = 4  # words on each side of an entity that may give it away
LEAST_SURROUNDINGS = 3  # different surroundings of an entity in which a word must be found
LEAST_SHARE = 0.5  # of a word's occurrences that come with the entity
FILTER_BITS = 1 << 23  # size of the filter that sorts out most other words early

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_IN_TERM = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ to both sides, so long runs of letters are read once."""
    past, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > past and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        past = domain.end() if domain else at + 1
        if domain:
            yield start, past
        at = text.find("@", past)


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_entities(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end of each entity, by kind and then by start."""
    if not text:
        return []
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    for kind, pattern, least, most in (("card", _CARD, 16, 19), ("phone", _PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if least <= len(digits) <= most and (kind != "card" or _luhn(digits)):
                found.append((kind, *m.span()))
    return found


def locate_terms(words: Words) -> dict[str, np.ndarray]:
    """Of each word: `word`, the hash of its term, `around`, the hash of the terms in
    reach, and `start` and `end` of the term in code points of its text."""
    inner = np.append(np.flatnonzero(_IN_TERM[words.data]), len(words.data))
    first, past = np.searchsorted(inner, words.start), np.searchsorted(inner, words.end)
    some = past > first  # a word of punctuation alone stays as it is
    start = np.where(some, inner[first], words.start)
    end = np.where(some, inner[past - 1] + 1, words.end)
    word = hash_runs(words.data, start, end, lower=True)
    owner, place = owners(words), np.arange(len(word))
    around = hash_runs(word, np.maximum(place - REACH, words.first[owner]), np.minimum(place + REACH + 1, words.first[owner + 1]))
    points = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
    before = points[words.bounds[owner]]
    return {"word": word.view(np.int64), "around": around.view(np.int64), "start": points[start] - before, "end": points[end] - before}


def neighbours(start: np.ndarray, end: np.ndarray, entities: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Pairs of an entity and a word in its reach, both by position. `start` and `end`
    are those of the text's words; words that touch an entity are no neighbours."""
    first = np.searchsorted(end, [a for _, a, _ in entities], side="right")
    past = np.searchsorted(start, [b for _, _, b in entities])
    taken = {i for a, b in zip(first, past, strict=True) for i in range(a, b)}
    for entity, (a, b) in enumerate(zip(first, past, strict=True)):
        for i in (*range(max(0, a - REACH), a), *range(b, min(len(start), b + REACH))):
            if i not in taken:
                yield entity, i


def add_entities(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `n_email`, `n_ip`, `n_card`, `n_phone`, `entities` (spans as text) and
    `near`, the words in reach of each entity."""
    def find(texts: pa.Array) -> dict[str, object]:
        values = texts.to_pylist()
        found = [find_entities(t) for t in values]
        counts = {f"n_{k}": pa.array([sum(e[0] == k for e in f) for f in found], pa.int64()) for k in KINDS}
        near: list[list[dict[str, object]]] = [[] for _ in found]
        for row in (i for i, f in enumerate(found) if f):
            for _, _, words in text_chunks(texts.slice(row, 1)):
                at = locate_terms(words)
                near[row] = [{"entity": values[row][slice(*found[row][e][1:])].lower(), "term": values[row][at["start"][i] : at["end"][i]].lower(),
                              "word": at["word"][i], "around": at["around"][i], "start": at["start"][i]} for e, i in neighbours(at["start"], at["end"], found[row])]
        kind = pa.struct([("entity", pa.string()), ("term", pa.string()), ("word", pa.int64()), ("around", pa.int64()), ("start", pa.int64())])
        return {**counts, "entities": pa.array([",".join(f"{k}:{a}:{b}" for k, a, b in f) for f in found], pa.string()), "near": pa.array(near, pa.list_(kind))}

    fields = ", ".join(f"n_{k} bigint" for k in KINDS)
    return map_texts(docs, text, f"{fields}, entities string, near array<struct<entity:string,term:string,word:bigint,around:bigint,start:bigint>>", find, keep)


def find_terms(texts: DataFrame, terms: DataFrame, columns: str) -> DataFrame:
    """Where the words of `terms` (`word`, a hash) stand in `texts` (`text`, `text_a`,
    `text_b`): `columns` of those that `locate_terms` gives and the text's key.

    A filter of fixed size sorts out most other words before they leave the
    Python worker; the join after it is exact."""
    ship_package(texts.sparkSession)
    terms = stored(terms.select("word").distinct(), "terms-wanted")
    bit = F.pmod("word", F.lit(FILTER_BITS)) + 1
    parts = terms.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    packed = {row["part"]: bytes(row["bits"]) for row in parts}
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(next(iter(packed.values()), b"\0"))
        bits = b"".join(packed.get(i + 1, bytes(size)) for i in range(-(-FILTER_BITS // (8 * size)) if packed else 0))
        wanted = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), bitorder="little").astype(bool)
        for batch in batches:
            keys = {"text_a": batch.column(1).to_numpy(), "text_b": batch.column(2).to_numpy()}
            for row, _, words in text_chunks(batch.column(0)) if packed else ():
                at = locate_terms(words)
                chosen = np.flatnonzero(wanted[at["word"] & (FILTER_BITS - 1)])
                owner = row + owners(words)[chosen]
                yield pa.RecordBatch.from_arrays([pa.array(keys[c][owner] if c in keys else at[c][chosen]) for c in names], names=names)

    return texts.select("text", "text_a", "text_b").mapInArrow(run, columns).join(small_table(terms, 16), "word", "left_semi")


def _without_copies(places: DataFrame, *by: str) -> DataFrame:
    """How often a word stands in each of its surroundings: `n`, the most that one text
    has. `places` are told apart by text and start."""
    once = places.select(*by, "around", "text_a", "text_b", "start").distinct()
    return once.groupBy(*by, "around", "text_a", "text_b").agg(F.count(F.lit(1)).alias("n")).groupBy(*by, "around").agg(F.max("n").alias("n"))


def revealing_terms(near: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Words that disclose an entity (`entity`, `term`, its hash `word`, `disclosure` in bits), and a
    table of places that holds all of theirs.

    A first pass over the texts estimates in how many surroundings each word near an
    entity occurs, which rules out common words without a shuffle of their places.
    The few that are left are counted exactly."""
    near = stored(_without_copies(near, "entity", "term", "word"), "terms-near")
    pairs = near.groupBy("entity", "term", "word").agg(F.count(F.lit(1)).alias("surroundings"), F.sum("n").alias("together"))
    pairs = stored(pairs.where(F.col("surroundings") >= LEAST_SURROUNDINGS), "terms-pairs")
    rough = find_terms(texts, pairs, "word bigint, around bigint").groupBy("word").agg(F.approx_count_distinct("around").alias("rough"))
    # The estimate is off by 5 percent; a margin of half keeps every word that may pass.
    likely = stored(pairs.join(rough, "word").where(F.col("together") * 1.5 >= F.col("rough") * LEAST_SHARE), "terms-likely")
    places = stored(find_terms(texts, likely, "word bigint, around bigint, text_a bigint, text_b int, start bigint, end bigint").distinct(), "terms-places")
    counts = _without_copies(places, "word").groupBy("word").agg(F.sum("n").alias("occurs"))
    entities = near.groupBy("entity").agg(F.sum("n").alias("seen"))
    total = near.agg(F.sum("n").alias("all"))
    share = F.col("together") / F.col("occurs")
    terms = (likely.join(counts, "word").where(share >= LEAST_SHARE).join(entities, "entity").join(F.broadcast(total))
             .select("entity", "term", "word", F.log2(share / (F.col("seen") / F.col("all"))).alias("disclosure")))
    return terms, places


def find_spans(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the counts, the `entities` and all `spans` of each text, revealing terms last."""
    keep = docs.columns if keep is None else keep
    names = {c: f"c{i}" for i, c in enumerate(keep)}
    key = [F.xxhash64(F.col(f"`{text}`")).alias("text_a"), F.hash(F.col(f"`{text}`")).alias("text_b")]
    plain = docs.select(F.col(f"`{text}`").alias("text"), *key, *[F.col(f"`{c}`").alias(n) for c, n in names.items()])
    found = stored(add_entities(plain, "text", ["text_a", "text_b", *names.values()]), "personal-entities")
    near = found.where(F.size("near") > 0).select("text_a", "text_b", F.explode("near").alias("near")).select("text_a", "text_b", "near.*")
    terms, places = revealing_terms(near, plain)
    terms = small_table(stored(terms.select("word").distinct(), "personal-terms"), 16)
    spans = places.join(terms, "word", "left_semi").groupBy("text_a", "text_b").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("terms"))
    more = F.transform("terms", lambda t: F.concat_ws(":", F.lit("term"), t["start"], t["end"]))
    spans = small_table(stored(spans.select("text_a", "text_b", F.concat_ws(",", more).alias("terms")), "personal-spans"), 64)
    every = F.concat_ws(",", F.when(F.col("entities") != "", F.col("entities")), "terms")
    added = [f"n_{k}" for k in KINDS] + ["entities"]
    result = found.join(spans, ["text_a", "text_b"], "left").select(*names.values(), *added, every.alias("spans"))
    return result.toDF(*keep, *[free_name(keep, c) for c in [*added, "spans"]])


def redact(text: str | None, spans: str, remove_terms: bool = False) -> str | None:
    """A text with the kind of each span in its place, such as ``[email]``. With
    `remove_terms`, nothing stands in the place of words that give an entity away."""
    if not text or not spans:
        return text
    past, parts = 0, []
    for start, end, kind in sorted((int(a), int(b), k) for k, a, b in (s.split(":") for s in spans.split(","))):
        if start >= past:
            parts += [text[past:start], "" if remove_terms and kind == "term" else f"[{kind}]"]
        past = max(past, end)
    return "".join(parts) + text[past:]


def sanitize(docs: DataFrame, text: str = "text", remove_terms: bool = False) -> DataFrame:
    """`docs` with personal data, and what gives it away, taken out of its texts.

    Entities and revealing words are generalised to their kind; with `remove_terms`
    the latter are removed. Columns and rows stay; a null text stays null."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    own = names[docs.columns.index(text)]
    found = find_spans(docs.toDF(*names), own).withColumn("both", F.struct(F.col(own).alias("text"), "spans"))

    def clean(both: pa.Array) -> dict[str, object]:
        pairs = zip(both.field("text").to_pylist(), both.field("spans").to_pylist(), strict=True)
        return {"clean": pa.array([redact(t, s, remove_terms) for t, s in pairs], pa.string())}

    cleaned = map_texts(found, "both", "clean string", clean, [c for c in names if c != own])
    return cleaned.select(*["clean" if c == own else c for c in names]).toDF(*docs.columns)


def report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and spans of the personal data in every row of `documents`."""
    found = find_spans(load_table(spark, data_dir, "documents").select("doc_id", "text"), keep=["doc_id"])
    return found.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2("entities", 256).alias("base_sha256"), "spans")
