"""A Merkle manifest of a dataset: one digest that changes with any record.

Each record is a leaf. The leaves of a source, in key order, are hashed in runs
of 16, their parents again, until one digest is left, the source's subroot; the
subroots, in order of source, are hashed likewise into the root. A parent keeps
the hash states before each of its children. Whether a record still fits the root
is then found from its new digest, these states and its right siblings, without
reading other records.

Runs are formed by place, so a source with most of the rows is no load on one
task, and each level has a sixteenth of the rows of the one below.

Nulls: a null field is hashed as `-`; a null source is a source of its own, the
first; records without a key come first in their source. Records with equal keys
are ordered by digest. A table without records has no root and gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poilens.llm.midstates import BLOCK, FAN_OUT, fold, refold
from poilens.llm.tables import small_table, stored
from poilens.operators.ordering import ordered_index
from poilens.session import scratch_path, ship_package

_BITS = FAN_OUT.bit_length() - 1
_ROUTE = "array<struct<children:string,states:binary>>"
_PIECE = 512  # parents that are hashed at once, which bounds the temporary arrays


class Manifest(NamedTuple):
    """`leaves`: `tree`, `place`, `key`, `leaf`. `levels` and `top_levels`: parents of
    the sources' trees and of the tree over subroots, lowest first, with the digests
    of their `children` and the hash `states` before each. `trees`: one row per
    source. `root`: None without records."""

    leaves: DataFrame
    levels: list[DataFrame]
    trees: DataFrame
    top_levels: list[DataFrame]
    root: str | None


def record_digest(fields: list[Column]) -> Column:
    """SHA-256 of a record. Each field adds its length in bytes, a colon and its
    value, a null a hyphen."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parents(nodes: DataFrame) -> DataFrame:
    """Hash each run of nodes (`tree`, `place`, `left`, `digest`; `left` nodes are in the tree)."""
    up = F.shiftright("place", _BITS)
    run = F.array_sort(F.collect_list(F.struct("place", "digest")))  # 16 entries at most
    runs = (nodes.groupBy("tree", up.alias("up"), F.ceil(F.col("left") / FAN_OUT).alias("left"))
            .agg(F.array_join(F.transform(run, lambda n: n["digest"]), "").alias("children")).withColumnRenamed("up", "place"))

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _PIECE):
                piece = batch.slice(at, _PIECE)
                kept, digests = fold(*_children(piece.column(3)))
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array([k.tobytes() for k in kept]), _strings(digests)],
                                                 names=[*piece.schema.names, "states", "digest"])

    ship_package(nodes.sparkSession)
    return runs.mapInArrow(hash_runs, "tree string, place bigint, left bigint, children string, states binary, digest string")


def _strings(digests: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(digests).view(f"S{BLOCK}").ravel().astype(str))


def _children(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The children of parents as blocks (n, 16, 64), and how many there are."""
    texts = column.to_pylist()
    whole = FAN_OUT * BLOCK
    blocks = np.frombuffer("".join(t.ljust(whole) for t in texts).encode(), dtype=np.uint8)
    return blocks.reshape(-1, FAN_OUT, BLOCK), np.array([len(t) // BLOCK for t in texts], dtype=np.int64)


def _grow(nodes: DataFrame, path: str) -> list[DataFrame]:
    """All levels of parents over the nodes, written below `path`."""
    spark, levels = nodes.sparkSession, []
    most = nodes.agg(F.max("left")).first()[0] or 0
    while most > 1:
        parents = _parents(nodes.where("left > 1"))
        parents.write.parquet(f"{path}-{len(levels) + 1}")
        levels.append(spark.read.schema(parents.schema).parquet(f"{path}-{len(levels) + 1}"))
        nodes, most = levels[-1].select("tree", "place", "left", "digest"), -(-most // FAN_OUT)
    return levels


def build_manifest(records: DataFrame, path: str | None = None) -> Manifest:
    """The manifest of records with `source`, `key` and `leaf`, their digest. Further
    columns stay with the leaves.

    Its tables are written below `path`, a new folder (by default one in the
    shared folder), from which `load_manifest` reads them again."""
    spark = records.sparkSession
    path = path or scratch_path(spark, "manifest")
    # A null source sorts before all others, an empty one included.
    named = records.withColumn("tree", F.coalesce(F.concat(F.lit("s"), "source"), F.lit(""))).drop("source")
    ordered = ordered_index(stored(named, "manifest-records"), [], ["tree", "key", "leaf"], "at")
    counts = ordered.groupBy("tree").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("left"))
    counts = stored(ordered_index(counts, [], ["tree"], "rank"), "manifest-sources")
    placed = ordered.join(small_table(counts.select("tree", "first", "left"), 64), "tree")
    placed.withColumn("place", F.col("at") - F.col("first")).drop("at", "first").write.parquet(f"{path}/leaves")
    leaves = spark.read.parquet(f"{path}/leaves")

    levels = _grow(leaves.select("tree", "place", "left", F.col("leaf").alias("digest")), f"{path}/level")
    tops = leaves.where("left = 1").select("tree", F.col("leaf").alias("subroot"), F.lit(0).alias("depth"))
    for depth, level in enumerate(levels, 1):
        tops = tops.unionByName(level.where("left = 1").select("tree", F.col("digest").alias("subroot"), F.lit(depth).alias("depth")))
    trees = tops.join(counts.select("tree", "rank"), "tree")
    trees.write.parquet(f"{path}/trees")
    trees = spark.read.schema(trees.schema).parquet(f"{path}/trees")
    _grow(_subroots(trees), f"{path}/top-level")
    return load_manifest(spark, path)


def _subroots(trees: DataFrame) -> DataFrame:
    return trees.select(F.lit("").alias("tree"), F.col("rank").alias("place"), F.lit(trees.count()).cast("long").alias("left"), F.col("subroot").alias("digest"))


def load_manifest(spark: SparkSession, path: str) -> Manifest:
    """A manifest that `build_manifest` wrote."""
    trees = spark.read.parquet(f"{path}/trees")
    sources, depth = trees.agg(F.count(F.lit(1)), F.max("depth")).first()
    top_depth = 0
    while FAN_OUT**top_depth < sources:
        top_depth += 1
    levels = [spark.read.parquet(f"{path}/level-{k}") for k in range(1, (depth or 0) + 1)]
    top_levels = [spark.read.parquet(f"{path}/top-level-{k}") for k in range(1, top_depth + 1)]
    last = top_levels[-1].select("digest").first() if top_levels else trees.select("subroot").first()
    return Manifest(spark.read.parquet(f"{path}/leaves"), levels, trees, top_levels, last[0] if last else None)


def _with_routes(runs: DataFrame, levels: list[DataFrame], trees: DataFrame) -> DataFrame:
    """Add to runs of nodes (`tree`, `run`) the parents on their way up as `route`.

    Routes are put together from the top down, so each is built once for all that
    lies below. `trees` has what starts at the top of each tree: `depth`, `route`
    and further columns, which are passed on."""
    more = [c for c in trees.columns if c not in ("tree", "depth", "route")]
    tops = trees.withColumn("place", F.lit(0).cast("long"))
    above = tops.where(F.col("depth") == len(levels)).drop("depth")
    for depth in range(len(levels), 0, -1):
        own = levels[depth - 1].select("tree", F.col("place").alias("at"), F.shiftright("place", _BITS).alias("place"), F.array(F.struct("children", "states")).alias("own"))
        if depth == 1:  # the runs meet their parents before these get long routes
            runs = runs.join(own.select("tree", F.col("at").alias("run"), "own"), ["tree", "run"], "left")
        else:
            above = own.join(above, ["tree", "place"]).select("tree", F.concat("own", "route").alias("route"), F.col("at").alias("place"), *more)
        above = above.unionByName(tops.where(F.col("depth") == depth - 1).drop("depth"))
    if not levels:
        runs = runs.withColumn("own", F.lit(None).cast(_ROUTE))
    return (runs.withColumn("place", F.shiftright("run", _BITS)).join(above, ["tree", "place"]).drop("place")
            .withColumn("route", F.concat(F.coalesce("own", F.array().cast(_ROUTE)), "route")).drop("own"))


def fold_changes(manifest: Manifest, changed: DataFrame) -> DataFrame:
    """What the root becomes if one record alone changes, for each row of `changed`.

    `changed` has `tree` and `place` of a leaf, its `key`, `leaf` and `new_leaf`.
    Returned are `key`, `leaf`, `subroot`, `folded_root` and `proof_sha256`, the
    SHA-256 of all siblings on the way up."""
    no_route = F.array().cast(_ROUTE)
    subroots = manifest.trees.select(F.lit("").alias("tree"), F.shiftright("rank", _BITS).alias("run"), F.struct("tree", "subroot", "depth", "rank").alias("of"))
    trees = _with_routes(subroots, manifest.top_levels, manifest.trees.sparkSession.range(1).select(
        F.lit("").alias("tree"), F.lit(len(manifest.top_levels)).alias("depth"), no_route.alias("route"))).select("of.*", "route")
    runs = changed.groupBy("tree", F.shiftright("place", _BITS).alias("run")).agg(
        F.collect_list(F.struct("place", "leaf", "new_leaf", "key")).alias("records"))
    routed = _with_routes(runs, manifest.levels, trees).select("records", "route", "subroot", "rank")
    key = T.StructField("key", changed.schema["key"].dataType)
    schema = T.StructType([key, *T.StructType.fromDDL("leaf string, subroot string, folded_root string, proof_sha256 string")])
    top_depth = len(manifest.top_levels)

    def fold_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _PIECE):
                yield _refold_runs(batch.slice(at, _PIECE), top_depth)

    ship_package(changed.sparkSession)
    return routed.mapInArrow(fold_runs, schema)


def _refold_runs(batch: pa.RecordBatch, top_depth: int) -> pa.RecordBatch:
    """Fold the records of each row along the route of the row."""
    records, route = batch.column(0), batch.column(1)
    of = np.repeat(np.arange(len(batch)), pc.list_value_length(records).to_numpy())
    place, leaf, new_leaf, key = records.flatten().flatten()
    steps = pc.list_value_length(route).to_numpy()
    first = np.concatenate([[0], np.cumsum(steps)])
    texts, states = route.flatten().flatten()
    children, counts = _children(texts)
    kept = np.frombuffer(b"".join(states.to_pylist()), dtype=np.uint32).reshape(-1, FAN_OUT, 8)
    digests = np.frombuffer("".join(new_leaf.to_pylist()).encode(), dtype=np.uint8).reshape(-1, BLOCK).copy()
    place, rank = place.to_numpy(), batch.column(3).to_numpy()[of]
    proofs = [hashlib.sha256() for _ in of]
    texts = [t.encode() for t in texts.to_pylist()]
    for step in range(int(steps.max(initial=0))):
        on = np.flatnonzero(steps[of] > step)
        depth = steps[of[on]] - top_depth  # levels in the source's own tree
        slot = np.where(step < depth, place[on] >> (_BITS * step), rank[on] >> (_BITS * np.maximum(step - depth, 0))) & (FAN_OUT - 1)
        parent = first[of[on]] + step
        for i, p, s in zip(on.tolist(), parent.tolist(), (slot * BLOCK).tolist(), strict=True):
            proofs[i].update(texts[p][:s])
            proofs[i].update(texts[p][s + BLOCK :])
        digests[on] = refold(kept, children, counts, parent, slot, digests[on])
    arrays = [key, leaf, batch.column(2).take(pa.array(of)), _strings(digests), pa.array([p.hexdigest() for p in proofs])]
    return pa.RecordBatch.from_arrays(arrays, names=["key", "leaf", "subroot", "folded_root", "proof_sha256"])


def verify_changes(records: DataFrame) -> DataFrame:
    """Build the manifest of records (`source`, `key`, `leaf`) and say of each whether
    it would still fit the root with `new_leaf`, its present digest."""
    manifest = build_manifest(records)
    root = F.lit(manifest.root).cast("string")
    return fold_changes(manifest, manifest.leaves).select(
        "key", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
