"""Near-duplicate documents: an exact Jaccard join on word shingles.

Documents are sets of shingles, and two are linked when their sets overlap by at
least a given percentage. Documents with equal sets are one node from the start.

Candidates come from prefixes. Shingles have one order for all sets: rare ones
first, then frequent ones. Two linked sets share a shingle within the first few
of each. Rare shingles are indexed alone. If the first one shared is frequent,
then so are the next ones, and a prefix that is longer by g holds g + 1 of them.
Frequent shingles fall into g classes, so two shared ones are in the same class:
pairs within a class are indexed, about two for each shingle of the prefix. A
boilerplate line is then no key, and no link is lost whatever counts as frequent.

Groups of near copies would still make all pairs. So each key's sets are first
held against one of them, the one with the fewest rare shingles, and what is
linked becomes a component. Only sets of different components are then paired,
if their sizes and counts of shingles by bin allow the overlap. All
candidates are verified on the shingles themselves.

Nulls and texts without words are linked with nothing. A text with fewer words
than a shingle is one shingle. Sets are told apart by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poilens.llm.tables import map_texts, row_hash, small_table, stored
from poilens.llm.wordhash import hash_windows, hash_words, mix, text_chunks
from poilens.session import ship_package
from poilens.sources.tables import load_table

FREQUENT = 50  # sets with a shingle from which on it counts as frequent
MOST_FREQUENT = 100_000  # shingles in the table of frequent ones; any others count as rare
BINS = 64  # into which the shingles of a set are counted, eight to a column
BIN_COLUMNS = [f"bins{i}" for i in range(BINS // 8)]
PARITIES = 512  # finer bins, of which only odd or even is kept, 64 to a column
PARITY_COLUMNS = [f"odd{i}" for i in range(PARITIES // 64)]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z taken as a-z."""
    for _, _, words in text_chunks(texts):
        hashes = hash_words(words, lower=True)
        runs = hash_windows(hashes, size)
        for first, past in zip(words.first[:-1], words.first[1:], strict=True):
            if past - first >= size:
                yield np.unique(runs[first : past - size + 1])
            elif past > first:
                yield hash_windows(hashes[first:past], past - first)
            else:
                yield hashes[:0]


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _bins(shingles: np.ndarray) -> np.ndarray:
    """Shingles by bin, a byte each. Two sets differ by at least as many shingles as
    their bins do in total."""
    counts = np.bincount(((shingles >> np.uint64(40)) % np.uint64(BINS)).astype(np.int64), minlength=BINS)
    return np.minimum(counts, 255).astype(np.uint8).view(np.int64)


def _parities(shingles: np.ndarray) -> np.ndarray:
    """Which bins hold an odd number of shingles, a bit each. Two sets differ by at
    least as many shingles as they have bits that differ."""
    counts = np.bincount(((shingles >> np.uint64(20)) % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def add_sets(docs: DataFrame, text: str, size: int, keep: list[str] | None = None, bins: bool = False) -> DataFrame:
    """Add `n_shingles` and `set_id` (null for an empty set), and the bins."""
    def sets(texts: pa.Array) -> dict[str, object]:
        count, ids, counts = [], [], []
        for shingles in shingle_sets(texts, size):
            count.append(len(shingles))
            ids.append(_set_id(shingles) if len(shingles) else None)
            counts.append(np.concatenate([_bins(shingles), _parities(shingles)]) if bins else None)
        columns = {c: np.array([b[i] for b in counts], dtype=np.int64) for i, c in enumerate(BIN_COLUMNS + PARITY_COLUMNS)} if bins else {}
        return {"n_shingles": np.array(count, dtype=np.int64), "set_id": pa.array(ids, pa.int64()), **columns}

    fields = "n_shingles bigint, set_id bigint" + "".join(f", {c} bigint" for c in BIN_COLUMNS + PARITY_COLUMNS) * bins
    return map_texts(docs, text, fields, sets, keep)


def _frequent_shingles(texts: DataFrame, size: int) -> np.ndarray:
    """The shingles of most sets, no more than `MOST_FREQUENT`. Each task counts its
    texts and passes on what it has met twice."""
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for s in shingle_sets(batch.column(0), size) if len(s)]
            if sets:
                shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
                again = counts > 1
                yield pa.RecordBatch.from_arrays([pa.array(shingles[again].view(np.int64)), pa.array(counts[again])], names=["shingle", "n"])

    counted = texts.mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counted.where(F.col("n") >= FREQUENT).orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT).select("shingle").toPandas()
    return np.sort(top["shingle"].to_numpy(dtype=np.int64).view(np.uint64))


def least_overlap(n: int, percent: int) -> int:
    """Shingles that a set of n has in common with any set it is linked to."""
    return -(-n * percent // 100)


def _levels(n: int, percent: int) -> set[int]:
    """Numbers of classes that a set of n may share with a linked one."""
    return {1 << ((m - least_overlap(m, percent) + 1).bit_length() - 1) for m in (n, least_overlap(n, percent))}


def index_keys(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Keys of a set, of which linked sets have one in common, and its rare shingles."""
    n = len(shingles)
    if n * (100 - percent) < percent:  # the next larger set is too large already
        return shingles[:0], 0
    at = np.minimum(np.searchsorted(frequent, shingles), max(len(frequent) - 1, 0))
    often = frequent[at] == shingles if len(frequent) else np.zeros(n, dtype=bool)
    rare, common = shingles[~often], shingles[often]
    prefix = n - least_overlap(n, percent) + 1
    keys = [rare[:prefix]]
    if len(rare) < prefix:  # else a shared frequent shingle in the prefix comes after a rare one
        for classes in _levels(n, percent):
            part = common[: prefix + classes - len(rare)]
            kind = mix(part) % np.uint64(classes)
            order = np.argsort(kind, kind="stable")
            part, kind = part[order], kind[order]
            step = 1
            while step < len(part) and (same := kind[step:] == kind[:-step]).any():
                keys.append(mix(mix(part[:-step][same]) + part[step:][same] + np.uint64(classes)))
                step += 1
    return np.unique(np.concatenate(keys)), len(rare)


def _index(texts: DataFrame, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """One row for each key of each text's set; a task lists equal sets once."""
    ship_package(texts.sparkSession)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            keys, ids, rares, many = [np.empty(0, np.uint64)], [], [], []
            for shingles in shingle_sets(batch.column(0), size):
                if not len(shingles) or (set_id := _set_id(shingles)) in seen:
                    continue
                seen.add(set_id)
                found, rare = index_keys(shingles, frequent, percent)
                if len(found):
                    keys.append(found)
                    ids.append(set_id)
                    rares.append(rare)
                    many.append(len(found))
            arrays = [np.concatenate(keys).view(np.int64), np.repeat(np.array(ids, np.int64), many), np.repeat(np.array(rares, np.int32), many)]
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=["key", "set_id", "rare"])

    return texts.mapInArrow(index, "key bigint, set_id bigint, rare int")


def _near_enough(apart: Column, n: Column, m: Column, percent: int) -> Column:
    """May sets of n and m shingles be linked if at least `apart` shingles are in one only?"""
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (apart * (100 + percent) <= (100 - percent) * (n + m))


def _parities_allow(a: str, b: str, percent: int) -> Column:
    """Do the sizes and parities of two sets allow the overlap? Cheap enough for each pair of a key."""
    apart = sum(F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in PARITY_COLUMNS)
    return _near_enough(apart, F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles"), percent)


def _bins_allow(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """The pairs (`a`, `b`) whose sizes, parities and counts by bin allow the overlap."""
    def bin_(side: str, column: str, i: int) -> Column:
        return F.shiftright(F.col(f"{side}.{column}"), 8 * i).bitwiseAND(F.lit(255))

    apart = sum(F.abs(bin_("x", c, i) - bin_("y", c, i)) for c in BIN_COLUMNS for i in range(8))
    both = pairs.join(known.withColumnsRenamed({"set_id": "a", "facts": "x"}), "a").join(known.withColumnsRenamed({"set_id": "b", "facts": "y"}), "b")
    return both.where(_parities_allow("x", "y", percent) & _near_enough(apart, F.col("x.n_shingles"), F.col("y.n_shingles"), percent)).select("a", "b")


def sketch(shingles: np.ndarray) -> bytes:
    """Parities as above, of at least four bins for each shingle, so that they tell
    long sets apart too."""
    bins = 1 << max(9, (4 * len(shingles)).bit_length())
    counts = np.bincount(((shingles >> np.uint64(20)) & np.uint64(bins - 1)).astype(np.int64), minlength=bins)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def least_apart(x: bytes, y: bytes) -> int:
    """Shingles that are in only one of two sets, at least, by their sketches."""
    a, b = (np.frombuffer(v, dtype=np.uint64) for v in (x, y))
    while len(a) != len(b):  # half as many bins: each is the sum of two
        a, b = (a, b) if len(a) > len(b) else (b, a)
        a = a[: len(a) // 2] ^ a[len(a) // 2 :]
    return int(np.bitwise_count(a ^ b).sum())


def _sketches_allow(pairs: DataFrame, chosen: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (`a`, `b`) whose sketches allow the overlap."""
    def draw(texts: pa.Array) -> dict[str, object]:
        sets = [(len(s), sketch(s)) for s in shingle_sets(texts, size)]
        return {"n": pa.array([n for n, _ in sets], pa.int64()), "sketch": pa.array([v for _, v in sets], pa.binary())}

    def compare(both: pa.Array) -> dict[str, object]:
        n = both.field(0).to_numpy() + both.field(1).to_numpy()
        apart = [least_apart(x.as_py(), y.as_py()) for x, y in zip(both.field(2), both.field(3), strict=True)]
        return {"near": np.array(apart, dtype=np.int64) * (100 + percent) <= (100 - percent) * n}

    drawn = stored(map_texts(chosen, "text", "n bigint, sketch binary", draw, ["set_id"]), "near-sketches")
    both = (pairs.join(drawn.withColumnsRenamed({"set_id": "a", "n": "n_x", "sketch": "x"}), "a")
            .join(drawn.withColumnsRenamed({"set_id": "b", "n": "n_y", "sketch": "y"}), "b").select("a", "b", F.struct("n_x", "n_y", "x", "y").alias("both")))
    return stored(map_texts(both, "both", "near boolean", compare, ["a", "b"]).where("near").select("a", "b"), "near-pairs")


def _verified(pairs: DataFrame, texts: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (`a`, `b`) of set ids that are linked. Texts travel, not their
    shingles, which take several times the room."""
    pairs = stored(pairs, "near-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(sets.select("set_id", "text_key"), "set_id")
    wanted = small_table(stored(wanted, "near-wanted"), 64)
    chosen = stored(texts.withColumn("text_key", F.xxhash64("text")).join(wanted, "text_key").select("set_id", "text").dropDuplicates(["set_id"]), "near-texts")
    pairs = _sketches_allow(pairs, chosen, size, percent)

    def check(both: pa.Array) -> dict[str, object]:
        linked = []
        for x, y in zip(shingle_sets(both.field(0), size), shingle_sets(both.field(1), size), strict=True):
            common = len(x) + len(y) - len(np.union1d(x, y))
            linked.append(100 * common >= percent * (len(x) + len(y) - common))
        return {"linked": np.array(linked, dtype=bool)}

    both = (pairs.join(chosen.withColumnsRenamed({"set_id": "a", "text": "x"}), "a")
            .join(chosen.withColumnsRenamed({"set_id": "b", "text": "y"}), "b").select("a", "b", F.struct("x", "y").alias("both")))
    return stored(map_texts(both, "both", "linked boolean", check, ["a", "b"]).where("linked").select("a", "b"), "near-links")


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of the links (`a`, `b`): `node`, `root`.

    Each round takes the smallest root among neighbours and then the root of that
    root, so long chains shrink by halves."""
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "near-edges")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root")), "near-roots")
    while True:
        seen = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(seen, F.col("node") == F.col("a")).select("node", F.least("root", "near").alias("root"), F.col("root").alias("old"))
        lower = stored(lower, "near-roots")
        further = lower.select(F.col("node").alias("via"), F.col("root").alias("far"))
        jumped = stored(lower.join(further, F.col("root") == F.col("via")).select("node", F.col("far").alias("root"), (F.col("far") < F.col("old")).alias("moved")), "near-roots")
        if jumped.where("moved").isEmpty():
            return jumped.select("node", "root")
        roots = jumped.select("node", "root")


def link_sets(docs: DataFrame, text: str, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The set of each row of `docs` (its other columns, `n_shingles`, `set_id`), and
    the component of each set that is linked to another (`node`, `root`)."""
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    keyed = docs.withColumn("text_key", F.xxhash64(F.coalesce(F.col(text), F.lit(""))))
    members = stored(add_sets(keyed, text, size, [c for c in keyed.columns if c != text], bins=True), "near-members")
    sets = stored(members.where("set_id is not null").groupBy("set_id").agg(F.min("text_key").alias("text_key"), *[F.min(c).alias(c) for c in ["n_shingles", *BIN_COLUMNS, *PARITY_COLUMNS]]), "near-nodes")

    keys = _index(texts, size, percent, _frequent_shingles(texts, size))
    shared = keys.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high").select("key")
    index = stored(keys.join(shared, "key", "left_semi").distinct(), "near-index")

    # Each set against one set of its key.
    facts = F.struct("n_shingles", *BIN_COLUMNS, *PARITY_COLUMNS)
    known = sets.select("set_id", facts.alias("facts")).hint("merge")  # grows with the documents, so it is never sent whole
    hubs = index.groupBy("key").agg(F.min_by("set_id", F.struct("rare", "set_id")).alias("hub"))
    stars = index.join(hubs, "key").where("set_id != hub").select(F.least("set_id", "hub").alias("a"), F.greatest("set_id", "hub").alias("b")).distinct()
    links = _verified(_bins_allow(stars, known, percent), texts, sets, size, percent)

    # Then sets of different components against each other.
    found = components(links)
    rooted = stored(index.join(found, F.col("set_id") == F.col("node"), "left").select("key", "set_id", F.coalesce("root", "set_id").alias("root")), "near-rooted")
    open_keys = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key")
    left = rooted.join(open_keys, "key", "left_semi").join(known, "set_id").select("key", "set_id", "root", "facts.n_shingles", *[f"facts.{c}" for c in PARITY_COLUMNS])
    rest = (left.alias("x").join(left.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.set_id") < F.col("y.set_id"))
                                 & (F.col("x.root") != F.col("y.root")) & _parities_allow("x", "y", percent))
            .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct().join(links, ["a", "b"], "left_anti"))
    more = _verified(_bins_allow(rest, known, percent), texts, sets, size, percent)
    return members.drop("text_key", *BIN_COLUMNS, *PARITY_COLUMNS), found if more.isEmpty() else components(links.unionByName(more))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every row of the `documents` table: three-word shingles, 90 percent."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    members, roots = link_sets(docs, "text", 3, 90)
    table = small_table(stored(roots, "near-roots"), 32)
    rooted = stored(members.join(table, F.col("set_id") == F.col("node"), "left")
                    .select("doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root")), "near-rooted")
    first = small_table(stored(rooted.where("root is not null").groupBy(F.col("root").alias("root_")).agg(F.min("doc_id").alias("first")), "near-first"), 32)
    return rooted.join(first, F.col("root") == F.col("root_"), "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one row of each group of near duplicates, the one with the smallest
    key. Rows without words all stay."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    at = dict(zip(docs.columns, names, strict=True))
    plain = docs.toDF(*names)
    members, roots = link_sets(plain.select(at[key], at[text]), at[text], size, percent)
    table = small_table(stored(roots, "near-roots"), 32)
    root = F.coalesce("root", "set_id").alias("root")
    order = F.struct(F.col(at[key]).isNull().alias("none"), F.col(at[key]).alias("id"), row_hash(plain).alias("mark"))
    marked = add_sets(plain, at[text], size).join(table, F.col("set_id") == F.col("node"), "left").select(*names, root, order.alias("order"))
    first = stored(marked.groupBy("root").agg(F.min("order").alias("first")).where("root is not null").withColumnRenamed("root", "root_"), "near-first")
    best = marked.join(small_table(first, 64), F.col("root") == F.col("root_"), "left").where("root is null or order = first")
    # Equal rows are all first; one of them is left.
    twice = small_table(stored(best.where("root is not null").groupBy(F.col("root").alias("twice")).count().where("count > 1").select("twice"), "near-twice"), 16)
    marked = best.join(twice, F.col("root") == F.col("twice"), "left")
    once = marked.where("twice is null").select(names)
    return once.unionByName(marked.where("twice is not null").dropDuplicates(["root"]).select(names)).toDF(*docs.columns)

