"""Mixing sources to target weights by pivotal dependent rounding.

Each source has a target number of words. The target divided by the source's
size says how often each of its documents should be taken: a whole number of
times, and once more with a certain probability. Pivotal rounding settles the
fractions: two documents of a source pass words from one to the other, in a
random direction that keeps every expected count, until one of them is taken
wholly or not at all; the other goes on. The words of the pair stay the same,
so the source keeps its total. Buckets of documents are settled in parallel,
and the document that each leaves over meets those of other buckets in the
next level of a reduction tree. Of the one document per source that is left at
the end, the mix takes the words that complete the target.

Nulls: a null text has no words and is taken as often as the whole number says;
null sources form one source, the last. Equal rows are told apart by an
ordinal. Sources without words have no target. Tables without rows give none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from poilens.llm.tables import let, numbered_rows, row_hash, small_table, stored, text_words
from poilens.sources.tables import load_table

WEIGHTS = (3, 1, 2)  # of the sources in order, repeating
TOTAL = 1.5  # words of the mix, as a multiple of all words
MOST = 2.0  # words of a source in the mix, as a multiple of its words
BUCKET = 64  # documents settled one after another


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words per source: columns `source`, `source_size`, `target`.

    Sources share the total by weight. None gets more than `MOST` times its
    words, and what that leaves over goes to the others by weight. If s is the
    words per unit of weight, a source gets min(MOST * words, s * weight), and s
    follows from running sums over the sources in the order in which they fill up."""
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int"))
    weighted = by_source.withColumn("weight", weight).withColumn("most", MOST * F.col("source_size"))
    fills = [F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()]
    before = Window.orderBy(*fills).rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy()
    left = TOTAL * F.sum("source_size").over(all_rows) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weights = F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = F.when(left / weights < F.col("most") / F.col("weight"), left / weights)
    shared = weighted.withColumn("level", level).withColumn("level", F.max("level").over(all_rows))
    target = F.least(F.col("most"), F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    return shared.select("source", "source_size", target.alias("target"))


def _settle(items: Column, seed: int) -> Column:
    """Settle the documents of an array one after another: `done` holds those that
    are taken or left, `open` the one that still has a fraction.

    An item has its size and `words`, the part of it that the mix takes so far."""
    def step(state: Column, new: Column) -> Column:
        old = state["open"]
        luck = F.pmod(F.xxhash64(old["row"], new["row"], F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
        to_old = F.least(old["size"] - old["words"], new["words"])
        to_new = F.least(new["size"] - new["words"], old["words"])
        moved = let(F.struct(to_old.alias("a"), to_new.alias("b")), lambda x: F.when(luck * (x["a"] + x["b"]) < x["b"], x["a"]).otherwise(-x["b"]))

        def after(by: Column) -> Column:
            first = old.withField("words", old["words"] + by)
            second = new.withField("words", new["words"] - by)
            return let(F.struct(first.alias("x"), second.alias("y")), lambda p: F.when(
                _whole(p["x"]), F.struct(F.concat(state["done"], F.array(p["x"])).alias("done"), p["y"].alias("open"))).otherwise(
                F.struct(F.concat(state["done"], F.array(p["y"])).alias("done"), p["x"].alias("open"))))

        return let(moved, after)

    start = F.struct(F.slice(items, 1, 0).alias("done"), F.element_at(items, 1).alias("open"))
    return F.aggregate(F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0))), start, step)


def _whole(item: Column) -> Column:
    return (item["words"] < 1e-6) | (item["words"] > item["size"] - 1e-6)


def settle_fractions(items: DataFrame, seed: int = 0) -> DataFrame:
    """Pivotal rounding of each source's items over a reduction tree.

    `items` has `source`, `row` (a struct that tells rows apart), `size` (over 0)
    and `words` (between 0 and size). Returned is each item once, with `words` 0
    or its size, but for at most one item per source."""
    counts = items.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / BUCKET).alias("buckets"))
    counts = stored(counts, "mix-buckets")
    buckets = counts.agg(F.max("buckets")).first()[0]
    if buckets is None:
        return items
    table = small_table(counts.withColumnRenamed("source", "source_"), 256)
    level = (items.join(table, F.col("source").eqNullSafe(F.col("source_")))
             .select("source", F.pmod(F.xxhash64("row", F.lit(seed)), F.col("buckets")).alias("bucket"), F.struct("row", "size", "words").alias("item")))
    settled = None
    while True:
        folded = stored(level.groupBy("source", "bucket").agg(_settle(F.array_sort(F.collect_list("item")), seed).alias("s")), "mix-level")
        done = folded.select("source", F.explode("s.done").alias("item"))
        settled = done if settled is None else settled.unionByName(done)
        rest = folded.select("source", F.floor(F.col("bucket") / BUCKET).alias("bucket"), F.col("s.open").alias("item"))
        if buckets <= 1:
            break
        level, buckets = rest, -(-buckets // BUCKET)
    return settled.unionByName(rest.select("source", "item")).select("source", "item.*")


def mix_rows(rows: DataFrame, seed: int = 0) -> DataFrame:
    """Words taken of each row of `rows` (`doc_id`, `source`, `size`, `mark`, where
    `mark` tells rows with the same id apart): its columns with `ordinal` (among equal rows),
    `source_size`, `target` and `taken`."""
    targets = stored(source_targets(rows), "mix-targets")
    table = small_table(targets.withColumnRenamed("source", "source_"), 256)
    numbered = numbered_rows(rows, "ordinal").join(table, F.col("source").eqNullSafe(F.col("source_"))).drop("source_")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    shares = stored(numbered.select("*", F.floor(share).alias("times"), (share - F.floor(share)).alias("part")), "mix-rows")
    # Without words, or with a whole number of copies, nothing is left to settle.
    plain = shares.where("size = 0 or part < 1e-9").select("*", F.lit(0.0).alias("more"))
    open_items = shares.where("size > 0 and part >= 1e-9").select(
        "source", F.struct("doc_id", "ordinal", "mark").alias("row"), "size", (F.col("size") * F.col("part")).alias("words"))
    settled = settle_fractions(open_items, seed).select("source", "row.*", "size", F.col("words").alias("more"))
    times = small_table(targets.withColumnRenamed("source", "source_"), 256)
    mixed = (settled.join(times, F.col("source").eqNullSafe(F.col("source_"))).drop("source_")
             .withColumn("times", F.floor(F.col("target") / F.col("source_size"))))
    columns = ["doc_id", "source", "size", "mark", "ordinal", "source_size", "target", "times", "more"]
    return (plain.select(columns).unionByName(mixed.select(columns))
            .withColumn("taken", F.least(F.col("times") * F.col("size") + F.round("more"), MOST * F.col("size")).cast("long")))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each row of the `documents` table the mix takes."""
    rows = load_table(spark, data_dir, "documents").select("doc_id", "source", text_words("text").alias("size"), F.lit(0).cast("long").alias("mark"))
    return mix_rows(rows).select("doc_id", "size", "source_size", "target", "taken", "source")


def draw_mix(docs: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source", seed: int = 0) -> DataFrame:
    """The mix itself, with the columns of `docs`: each document as often as it is
    taken. The one document per source of which only a part is wanted is taken
    whole if that part is half of it or more."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    at = dict(zip(docs.columns, names, strict=True))
    plain = docs.toDF(*names)
    mark = row_hash(plain)
    ident = F.col(at[key]).cast("long") if isinstance(docs.schema[key].dataType, T.IntegralType) else F.xxhash64(at[key])
    rows = plain.select(ident.alias("doc_id"), F.col(at[source]).alias("source"), text_words(at[text]).alias("size"), mark.alias("mark"))
    copies = F.col("times") + F.when(F.col("size") > 0, (F.col("more") >= F.col("size") / 2).cast("int")).otherwise(0)
    taken = stored(mix_rows(rows, seed).groupBy("mark").agg(F.sum(copies).alias("copies_"), F.count(F.lit(1)).alias("rows_")), "mix-copies")
    # Equal rows share their copies: each has the whole part, and the rest falls on them evenly by chance.
    rest = (F.col("copies_") % F.col("rows_")) / F.col("rows_")
    luck = F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    times = F.floor(F.col("copies_") / F.col("rows_")) + F.when(rest > 0, (luck < rest).cast("int")).otherwise(0)
    drawn = plain.withColumn("mark_", mark).join(taken.where("copies_ > 0"), F.col("mark_") == F.col("mark")).withColumn("times_", times.cast("int")).where("times_ > 0")
    return drawn.withColumn("again_", F.explode(F.sequence(F.lit(1), F.col("times_")))).select(names).toDF(*docs.columns)
