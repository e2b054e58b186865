"""Chain labels from tags, from a collected name list, and corrected by hand."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poilens.functions.labels import brand_label, has_tag_key
from poilens.functions.text import fold_name
from poilens.operators.joins import small_side

# Page headings that leak into scraped name lists.
LIST_HEADINGS = ("major chains", "see also", "references", "chain")


def label_by_tag(df: DataFrame, key: str = "brand", out: str = "is_franchise") -> DataFrame:
    """``out`` is true when the tag map holds ``key``; never null."""
    return df.withColumn(out, has_tag_key(key))


def clean_name_list(names: DataFrame, exclude: Iterable[str] = LIST_HEADINGS) -> DataFrame:
    """Distinct non-null names, headings excluded by exact comparison."""
    return (names.select("name")
                 .filter(F.col("name").isNotNull() & ~F.col("name").isin(*exclude))
                 .distinct())


def list_lookup(names: DataFrame, normalize: bool = False) -> DataFrame:
    """One row per distinct non-null list name (folded with ``normalize``),
    so that joining it never multiplies rows."""
    key = fold_name("name") if normalize else F.col("name")
    return (names.select(key.alias("_list_name"))
                 .filter(F.col("_list_name").isNotNull())
                 .distinct()
                 .withColumn("_listed", F.lit(True)))


def mark_listed(df: DataFrame, names: DataFrame, out: str = "listed",
                normalize: bool = False) -> DataFrame:
    """Add ``out``: the row's name equals a list name. Unnamed rows are false."""
    lookup = small_side(list_lookup(names, normalize))
    key = fold_name("name") if normalize else F.col("name")
    joined = df.withColumn("_key", key).join(
        lookup, F.col("_key") == F.col("_list_name"), "left")
    return (joined.withColumn(out, F.coalesce(F.col("_listed"), F.lit(False)))
                  .drop("_key", "_list_name", "_listed"))


def label_by_list(df: DataFrame, names: DataFrame, normalize: bool = False) -> DataFrame:
    """``is_franchise`` from list membership alone."""
    return mark_listed(df, names, "is_franchise", normalize)


def latest_overrides(overrides: DataFrame) -> DataFrame:
    """Per name, the correction with the latest ``changed_at``; of several at once, true."""
    w = Window.partitionBy("name").orderBy(F.col("changed_at").desc(), F.col("is_franchise").desc())
    return (overrides.filter(F.col("name").isNotNull())
                     .withColumn("_r", F.row_number().over(w))
                     .filter("_r = 1")
                     .select(F.col("name").alias("_override_name"),
                             F.col("is_franchise").alias("_override")))


def label_combined(df: DataFrame, names: DataFrame, overrides: DataFrame) -> DataFrame:
    """Tag or list, then per-name corrections; ``source`` names the deciding rule.

    ``df`` needs ``name`` and ``tags`` (or an ``is_tagged`` column).
    """
    if "is_tagged" not in df.columns:
        df = df.withColumn("is_tagged", brand_label())
    listed = mark_listed(df, names, "is_listed")
    ov = small_side(latest_overrides(overrides))
    joined = listed.join(ov, F.col("name") == F.col("_override_name"), "left")
    has_override = F.col("_override_name").isNotNull()
    return (joined
            .withColumn("is_franchise",
                        F.when(has_override, F.col("_override"))
                         .otherwise(F.col("is_tagged") | F.col("is_listed")))
            .withColumn("source",
                        F.when(has_override, F.lit("override"))
                         .when(F.col("is_tagged"), F.lit("tag"))
                         .when(F.col("is_listed"), F.lit("list"))
                         .otherwise(F.lit("none")))
            .drop("_override_name", "_override"))


def label_disagreements(df: DataFrame) -> DataFrame:
    """Names where tag and list disagree for at least one location.

    ``df`` has ``name``, ``is_tagged`` and ``is_listed``.
    """
    tagged_only = F.col("is_tagged") & ~F.col("is_listed")
    listed_only = F.col("is_listed") & ~F.col("is_tagged")
    return (df.filter(F.col("name").isNotNull())
              .groupBy("name")
              .agg(F.count(F.lit(1)).alias("locations"),
                   F.count(F.when(tagged_only, 1)).alias("tagged_only"),
                   F.count(F.when(listed_only, 1)).alias("listed_only"))
              .filter((F.col("tagged_only") + F.col("listed_only")) > 0))


def unmatched_list_names(names: DataFrame, venues: DataFrame) -> DataFrame:
    """Distinct list names that equal no venue name.

    The list is joined into the venue scan first, so only matched names (at
    most as many as the list holds) meet the list again in the anti-join.
    """
    lookup = list_lookup(names)
    matched = (venues.select(F.col("name").alias("_venue_name"))
                     .join(small_side(lookup), F.col("_venue_name") == F.col("_list_name"), "left_semi")
                     .distinct())
    return (lookup.join(matched, F.col("_list_name") == F.col("_venue_name"), "left_anti")
                  .select(F.col("_list_name").alias("name")))


def override_effect(venues: DataFrame, names: DataFrame, overrides: DataFrame) -> DataFrame:
    """Per override name: its label in force, its locations, and how many it relabels.

    ``venues`` has ``name`` and ``is_tagged``. Of corrections made at the same time,
    true is in force. List membership is looked up once per override name.
    """
    in_force = overrides.groupBy("name").agg(F.max(F.struct("changed_at", "is_franchise"))["is_franchise"].alias("is_franchise"))
    in_force = mark_listed(in_force, names, "is_listed")
    counted = (venues.join(small_side(in_force), "name")
               .groupBy("name").agg(F.count(F.lit(1)).alias("locations"),
                                    F.count_if(F.col("is_franchise") != (F.col("is_tagged") | F.col("is_listed"))).alias("changed")))
    return in_force.join(counted, "name", "left").select(
        "name", "is_franchise", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("locations", "changed")])


def compared_name(name: str) -> Column:
    """The folded name with single spaces between words and none around it."""
    return F.trim(F.regexp_replace(fold_name(name), r"[ \t\r\n]+", " "))


def listed_chains(names: DataFrame) -> DataFrame:
    """Distinct ``chain_name``, compared forms without a closing qualifier in parentheses; headings are no chains."""
    return (names.select(F.regexp_replace(compared_name("name"), r" ?\([^()]*\)$", "").alias("chain_name"))
            .filter((F.col("chain_name") != "") & ~F.col("chain_name").isin(*LIST_HEADINGS)).distinct())


def branches_of_listed_chains(venues: DataFrame, names: DataFrame) -> DataFrame:
    """Venues whose name begins with the words of a listed chain, and the longest such chain.

    ``venues`` has ``node_id`` and ``name``. List names lose a closing qualifier in
    parentheses. Each name is looked up by its beginnings, as many words long as
    the longest list name at most, so no name meets the whole list.
    """
    chains = listed_chains(names)
    longest = chains.agg(F.max(F.size(F.split("chain_name", " ")))).first()[0] or 0
    words = F.split(compared_name("name"), " ")
    begins = F.transform(F.sequence(F.lit(1), F.least(F.size("words"), F.lit(max(longest, 1)))),
                         lambda n: F.array_join(F.slice("words", 1, n), " "))
    return (venues.withColumn("words", words).select("node_id", "name", F.explode(begins).alias("chain_name"))
            .join(small_side(chains), "chain_name")
            .groupBy("node_id").agg(F.first("name").alias("name"), F.max_by("chain_name", F.length("chain_name")).alias("chain_name")))


SHORT_NAME = 8  # characters; shorter chain names allow one edit, others two


def _without_characters(name: str) -> Column:
    """The name, and what is left of it without any one or two of its characters."""
    def shorter(text: Column) -> Column:
        at = F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1)))
        return F.transform(at, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))))

    one = F.array_distinct(shorter(F.col(name)))
    return F.array_distinct(F.concat(F.array(name), one, F.flatten(F.transform(one, shorter))))


def misspelled_chains(venues: DataFrame, names: DataFrame) -> DataFrame:
    """Pairs of a venue name and a listed chain's name that differ by typing errors.

    ``venues`` has ``name``. Two names at most two edits apart are equal after
    dropping two characters from each at most, so they are joined on what is left
    and then compared; no name meets the whole list. Names too long for any chain are
    left out first.
    """
    chains = listed_chains(names)
    longest = chains.agg(F.max(F.char_length("chain_name"))).first()[0] or 0
    found = venues.groupBy(compared_name("name").alias("name")).agg(F.count(F.lit(1)).alias("locations"))
    found = found.filter((F.col("name") != "") & (F.char_length("name") <= longest + 2)).join(small_side(chains), F.col("name") == F.col("chain_name"), "left_anti")
    pairs = (found.withColumn("left", F.explode(_without_characters("name")))
             .join(small_side(chains.withColumn("left", F.explode(_without_characters("chain_name")))), "left"))
    edits = F.levenshtein("name", "chain_name")
    return (pairs.select("name", "chain_name", edits.alias("edits"), "locations").distinct()
            .filter(F.col("edits") <= F.when(F.char_length("chain_name") < SHORT_NAME, 1).otherwise(2)))
