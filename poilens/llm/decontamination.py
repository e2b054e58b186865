"""Benchmark items in training documents, also with other numbers, names and units.

Texts become templates: numbers, names and units of measure are replaced by a
placeholder of their type, punctuation and case are dropped. A capitalised word
inside a sentence is a name. One that opens a sentence may be: windows are looked
up both ways, and in an item it counts as a name unless the benchmark and the
texts in question also write it in lower case. A document is
contaminated if it shares a run of `RUN` template words with an item (or the
whole item, if that is shorter) and the placeholders are filled consistently:
where the item repeats a value, the document repeats its own. A value that breaks
this ends the run, and what stands outside the run does not matter.

Documents and items contribute a window of `WINDOW` words at every word, items
shorter than that one window of their own length, and equal hashes find what may
be common. A window is looked up by its own words and, if enough of its words are
no placeholders, as a template. What is found is then compared word by word.

Nulls and texts without words contain nothing. Equal texts have the same result.
Items of one or two words are not looked for. Without items or texts nothing is found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poilens.llm.tables import let, small_table, stored
from poilens.sources.tables import load_table

WINDOW = 8
RUN = 13
LEAST_ITEM = 3  # words of an item that is looked for; see `short_items`
LEAST_LITERAL = 4  # words of a template's window that are no placeholders

LEAST_LOWER = 0.2  # of the occurrences of an ordinary word that are in lower case

NAME, NUMBER, UNIT = "§", "¤", "¢"
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "feet", "miles", "g", "kg", "grams", "pounds", "tons", "ml", "litres", "liters",
         "seconds", "minutes", "hours", "days", "weeks", "months", "years", "degrees", "percent", "dollars", "euros", "cents")


OPENER = "¶"  # marks a capitalised word that may only open a sentence


def _marked_words(text: str | Column) -> Column:
    """Lower-case words without punctuation; a word of punctuation alone is none. A
    capitalised word begins with `NAME` inside a sentence, elsewhere with `OPENER`."""
    plain = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    for mark in (NAME, OPENER):
        plain = F.replace(plain, F.lit(mark), F.lit("s"))
    # Both patterns begin with the rare character, and only then look back.
    marked = F.regexp_replace(plain, r"\p{Lu}(?<![\p{L}\p{N}].)(?=\p{Ll})", OPENER + "$0")
    marked = F.regexp_replace(marked, rf"{OPENER}(?<=[\p{{Ll}}\p{{N}},;:] .)", NAME)
    marked = F.regexp_replace(marked, rf"[^\p{{L}}\p{{N}}{NAME}{OPENER}\x20\x09-\x0D]+", "")
    return F.array_remove(F.split(F.lower(marked), r"[\x20\x09-\x0D]+"), "")


def _is_number(word: Column) -> Column:
    """Only what begins with a digit is held against the pattern."""
    return (word >= "0") & (word < ":") & word.rlike("^[0-9]+$")


def with_forms(texts: DataFrame, text: str) -> DataFrame:
    """Add the words of a text: as they are (`raw`), as a template (`words`), where a name
    is a capitalised word inside a sentence, and as one where it may also open a
    sentence (`named`)."""
    keep = texts.columns
    marked = texts.withColumn("marked", _marked_words(text))
    raw = marked.withColumn("raw", F.transform("marked", lambda w: F.replace(F.replace(w, F.lit(NAME), F.lit("")), F.lit(OPENER), F.lit(""))))

    def slot(word: Column, i: Column) -> Column:
        is_unit = word.isin(*UNITS) & (i > 0) & F.coalesce(_is_number(F.get("raw", i - 1)), F.lit(False))
        return F.when(F.get("marked", i).startswith(NAME), NAME).when(_is_number(word), NUMBER).when(is_unit, UNIT).otherwise(word)

    words = raw.withColumn("words", F.transform("raw", slot))
    named = F.transform("words", lambda w, i: F.when(F.get("marked", i).startswith(OPENER), NAME).otherwise(w))
    return words.select(*keep, "raw", "words", named.alias("named"))


def _hashed(forms: DataFrame) -> DataFrame:
    """Add a hash of each word in each form, from which windows are put together."""
    return forms.withColumns({f"{c}_hashes": F.transform(c, lambda w: F.xxhash64(w)) for c in ("raw", "words", "named")})


def _window(form: str, at: Column, length: int) -> Column:
    """Hash of the `length` words from `at` on."""
    return F.xxhash64(F.lit(length), *[F.get(f"{form}_hashes", at + i) for i in range(length)])


def _item_windows(items: DataFrame, lengths: list[int]) -> DataFrame:
    """Hash and place of every window of the items: `item`, `n`, `window`, `item_at`, `verbatim`."""
    placed = _hashed(items).withColumn("n", F.size("words")).select("*", F.posexplode("raw").alias("item_at", "word"))
    length = F.least("n", F.lit(WINDOW))

    def literal(words: str) -> Column:
        return F.size(F.filter(F.slice(words, F.col("item_at") + 1, length), lambda w: ~w.isin(NAME, NUMBER, UNIT)))

    def window(words: str) -> Column:
        return F.coalesce(*[F.when(length == k, _window(words, F.col("item_at"), k)) for k in lengths])

    ways = F.array(F.struct(window("raw").alias("window"), F.lit(True).alias("verbatim")),
                   *[F.struct(F.when(literal(c) >= LEAST_LITERAL, window(c)).alias("window"), F.lit(False).alias("verbatim")) for c in ("words", "named")])
    return (placed.where(F.col("item_at") + length <= F.col("n")).select("item", "n", "item_at", F.inline(ways))
            .where("window is not null").distinct())


def _with_ordinary(items: DataFrame, texts: DataFrame) -> DataFrame:
    """`items` with `ordinary`: the words that open their sentences and are no names."""
    openers = items.select("item", F.inline(F.arrays_zip("raw", "words", "named"))).where(f"named = '{NAME}' and words != '{NAME}'")
    openers = stored(openers.select("item", F.col("raw").alias("word")).distinct(), "benchmark-openers")
    wanted = small_table(openers.select("word").distinct(), 64)
    seen = items.select("text").unionByName(texts.select("text")).select(F.explode(F.split(F.regexp_replace("text", r"[^\p{L}\p{N}\x20\x09-\x0D]+", ""), r"[\x20\x09-\x0D]+")).alias("written"))
    ordinary = (seen.withColumn("word", F.lower("written")).join(wanted, "word", "left_semi").groupBy("word")
                .agg(F.avg((F.col("word") == F.col("written")).cast("int")).alias("lower")).where(F.col("lower") >= LEAST_LOWER))
    found = openers.join(ordinary, "word").groupBy("item").agg(F.collect_set("word").alias("ordinary"))
    return items.join(found, "item", "left").withColumn("ordinary", F.coalesce("ordinary", F.array().cast("array<string>")))


def _text_key(text: str) -> list[Column]:
    whole = F.coalesce(F.col(text), F.lit(""))
    return [F.xxhash64(whole).alias("text_a"), F.hash(whole).alias("text_b")]


def _compare(doc: str, item: str, shift: str, least: Column) -> Column:
    """Word by word: the longest consistent `run`, and whether a value is `changed` in one of `least` words."""
    def same(words: str, i: Column) -> Column:
        at = F.col(shift) + i
        return F.coalesce((at >= 0) & (F.get(F.col(f"{doc}.{words}"), at) == F.get(F.col(f"{item}.{words}"), i)), F.lit(False))

    words = F.transform(F.col(f"{item}.named"), lambda w, i: F.struct(
        (same("named", i) | same("raw", i)).alias("same"), w.isin(NAME, NUMBER, UNIT).alias("slot"),
        F.get(F.col(f"{item}.raw"), i).alias("was"), F.get(F.col(f"{doc}.raw"), F.col(shift) + i).alias("now")))

    none = F.array().cast("array<struct<was:string,now:string>>")
    start = F.struct(F.lit(0).alias("now"), none.alias("values"), F.lit(0).alias("run"), F.lit(False).alias("changed"))

    def longer(run: Column, word: Column) -> Column:
        value = F.array(F.struct(word["was"].alias("was"), word["now"].alias("now")))
        broken = word["slot"] & F.exists(run["values"], lambda v: (v["was"] == word["was"]) & (v["now"] != word["now"]))
        now = F.when(~word["same"], 0).when(broken, 1).otherwise(run["now"] + 1)
        values = (F.when(~word["same"], none).when(broken, value)
                  .when(word["slot"], F.array_union(run["values"], value)).otherwise(run["values"]))
        return let(F.struct(now.alias("now"), values.alias("values")), lambda at: F.struct(
            at["now"].alias("now"), at["values"].alias("values"), F.greatest(run["run"], at["now"]).alias("run"),
            (run["changed"] | (at["now"] >= least) & F.exists(at["values"], lambda v: v["was"] != v["now"])).alias("changed")))

    return F.aggregate(words, start, longer)


def contaminated_texts(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text") -> DataFrame:
    """Texts that hold benchmark items: `text_a`, `text_b` (the key of the text),
    `n_items`, `longest_run` in words, and whether a value was `changed`."""
    items = benchmark.select(F.col(item_text).alias("item_text")).where("item_text is not null").distinct()
    items = with_forms(items.select(F.xxhash64("item_text").alias("item"), F.col("item_text").alias("text")), "text")
    items = stored(items.where(F.size("raw") >= LEAST_ITEM), "benchmark-items")
    lengths = [r[0] for r in items.select(F.least(F.size("raw"), F.lit(WINDOW))).distinct().collect()] or [WINDOW]
    spots = small_table(stored(_item_windows(items, lengths), "benchmark-windows"), 48)

    texts = docs.select(F.col(f"`{text}`").alias("text"))
    placed = _hashed(with_forms(texts.select(*_text_key("text"), "text"), "text").drop("text"))
    placed = placed.select("text_a", "text_b", *[f"{c}_hashes" for c in ("raw", "words", "named")], F.posexplode_outer("raw_hashes").alias("at", "word"))
    placed = placed.where("at is not null")  # an inner explode would compute the words twice, to skip texts without any
    hashes = placed.select("text_a", "text_b", "at", *[_window(c, F.col("at"), k).alias(f"{c}{k}") for k in lengths for c in ("raw", "words", "named")])
    # Most windows hold no placeholder, so their forms are equal and are looked up once.
    forms = [F.when(F.col(f"raw{k}") == F.col(f"named{k}"), F.array(f"raw{k}")).otherwise(F.array(f"raw{k}", f"words{k}", f"named{k}")) for k in lengths]
    windows = hashes.select("text_a", "text_b", "at", F.explode(F.concat(*forms) if len(forms) > 1 else forms[0]).alias("window"))
    # A short item that stands there word for word needs no second place.
    shift = F.col("at") - F.col("item_at")
    place = F.when(~(F.col("verbatim") & (F.col("n") <= WINDOW)), shift)
    found = (windows.join(spots, "window").groupBy("text_a", "text_b", "item", "n", place.alias("place")).agg(F.min(shift).alias("shift"))
             .drop("place"))
    found = stored(found, "benchmark-candidates")

    wanted = small_table(stored(found.select("text_a", "text_b").distinct(), "benchmark-texts"), 32)
    held = texts.select("text", *_text_key("text")).join(wanted, ["text_a", "text_b"]).dropDuplicates(["text_a", "text_b"])
    held = stored(held, "benchmark-held")
    judged = _with_ordinary(items, held)
    held = with_forms(held, "text").select("text_a", "text_b", "raw", "named")
    name = F.transform("raw", lambda w, i: F.when(F.array_contains("ordinary", w), F.get("words", i)).otherwise(F.get("named", i)))
    judged = stored(judged.select("item", F.struct(name.alias("named"), "raw").alias("of")), "benchmark-templates")
    start = F.greatest("shift", F.lit(0)) + 1
    parts = found.join(held, ["text_a", "text_b"]).select(
        "text_a", "text_b", "item", "n", F.least("shift", F.lit(0)).alias("shift"),
        F.struct(*[F.slice(c, start, F.col("n")).alias(c) for c in ("named", "raw")]).alias("doc"))
    both = parts.join(judged, "item")
    least = F.least(F.lit(RUN), F.col("n"))
    matches = both.select("text_a", "text_b", "item", least.alias("least"), _compare("doc", "of", "shift", least).alias("m"))
    return (matches.where(F.col("m.run") >= F.col("least"))
            .groupBy("text_a", "text_b").agg(F.count_distinct("item").alias("n_items"), F.max("m.run").alias("longest_run"), F.max("m.changed").alias("changed")))


def short_items(benchmark: DataFrame, item_text: str = "text") -> DataFrame:
    """Items of fewer than `LEAST_ITEM` words, such as "Yes". They stand in countless
    texts by chance and are not looked for."""
    return benchmark.where(F.size(_marked_words(F.col(f"`{item_text}`"))) < LEAST_ITEM)


def find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of `documents` that hold an item of `benchmark`; clean ones are not listed."""
    docs, benchmark = (load_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    found = small_table(stored(contaminated_texts(docs, benchmark), "benchmark-found"), 64)
    return docs.select("doc_id", *_text_key("text")).join(found, ["text_a", "text_b"]).select("doc_id", "n_items", "longest_run", "changed")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """`docs` without the rows that hold benchmark items, with the columns of `docs`."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names)
    at = names[docs.columns.index(text)]
    found = small_table(stored(contaminated_texts(plain, benchmark, at), "benchmark-found").select("text_a", "text_b"), 32)
    return plain.select("*", *_text_key(at)).join(found, ["text_a", "text_b"], "left_anti").select(names).toDF(*docs.columns)
