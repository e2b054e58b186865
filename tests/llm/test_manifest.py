"""Merkle manifests, held against a plain Python version. All records are made up."""

import hashlib
import random
import zlib
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import functions as F

from poilens.llm import manifest, midstates

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _record(row: tuple, lower: bool = False) -> str:
    doc_id, text, lang, source, n_chars = row
    if lower and text is not None:
        text = text.translate({i: i + 32 for i in range(65, 91)})
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def _climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over nodes, and for each node its siblings from left to right, level by level."""
    proofs, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in spans[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        spans = [[leaf for i in run for leaf in spans[i]] for run in runs]
        nodes = [_hash(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def _expected(rows: list[tuple]) -> dict[int, tuple]:
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[3] == s), key=lambda r: r[0]) for s in sources}
    climbed = {s: _climb([_record(r) for r in trees[s]]) for s in sources}
    root, above = _climb([climbed[s][0] for s in sources])
    out = {}
    for s, top in zip(sources, above, strict=True):
        for r, proof in zip(trees[s], climbed[s][1], strict=True):
            intact = zlib.crc32(str(r[0]).encode()) % 5 != 0 or _record(r) == _record(r, lower=True)
            out[r[0]] = (_record(r), climbed[s][0], root, _hash(*proof, *top), intact)
    return out


def _records(spark, rows: list[tuple]):
    """A fifth of the texts is in lower case now."""
    docs = spark.createDataFrame(rows, SCHEMA)
    now = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))
    leaf, new_leaf = (manifest.record_digest([*map(F.col, ("doc_id", "source", "lang", "n_chars")), text]) for text in (F.col("text"), now))
    return docs.select("source", F.col("doc_id").alias("key"), leaf.alias("leaf"), new_leaf.alias("new_leaf"))


def _check(spark, rows: list[tuple]) -> None:
    got = manifest.verify_changes(_records(spark, rows)).collect()
    assert {r.key: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got} == _expected(rows)
    assert len(got) == len(rows)
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_states_equal_the_standard_hash():
    draw = random.Random(2)
    runs = [[_hash(str(draw.random())) for _ in range(n)] for n in (1, 2, 15, 16)]
    children, counts = manifest._children(manifest.pa.array(["".join(r) for r in runs]))
    kept, digests = midstates.fold(children, counts)
    assert [bytes(d).decode() for d in digests] == [_hash(*r) for r in runs]
    other = _hash("other")
    parent, slot = np.array([0, 1, 2, 3, 3]), np.array([0, 1, 7, 0, 15])
    found = midstates.refold(kept, children, counts, parent, slot, np.tile(np.frombuffer(other.encode(), dtype=np.uint8), (5, 1)))
    expected = [_hash(*runs[p][:s], other, *runs[p][s + 1 :]) for p, s in zip(parent, slot, strict=True)]
    assert [bytes(d).decode() for d in found] == expected


def test_manifest_equals_brute_force(spark):
    """Trees of different heights: one leaf, one run, 257 leaves; nulls in any column but the key."""
    sources = ["b"] * 257 + ["a", None, None, "", "é"] + ["c"] * 16 + ["d"] * 17 + [f"s{i}" for i in range(14)]
    texts = ["Some Text", None, "", "lower case", "ÉÀ Ünicode", "x" * 5000]
    rows = [(7 * i - 50, texts[i % 6], (None, "en")[i % 2], s, (None, i)[i % 3 > 0]) for i, s in enumerate(sources)]
    random.Random(1).shuffle(rows)
    _check(spark, rows)


def test_one_record_is_its_own_root(spark):
    _check(spark, [(5, "A Text", "en", None, 6)])


def test_no_records(spark):
    assert manifest.verify_changes(_records(spark, [])).count() == 0


def test_a_stored_manifest_verifies_single_records(spark, tmp_path):
    rows = [("a", i, _hash(str(i))) for i in range(40)] * 2  # every record twice
    built = manifest.build_manifest(spark.createDataFrame(rows, "source string, key int, leaf string"), f"{tmp_path}/m")
    again = manifest.load_manifest(spark, f"{tmp_path}/m")
    assert again.root == built.root is not None
    leaf = again.leaves.where("key = 7")
    same = manifest.fold_changes(again, leaf.withColumn("new_leaf", leaf.leaf)).collect()
    assert [r.folded_root for r in same] == [built.root] * 2
    other = manifest.fold_changes(again, leaf.withColumn("new_leaf", F.sha2("leaf", 256))).collect()
    assert all(r.folded_root != built.root for r in other)
