"""Chain labels from the brand tag, the collected list and the overrides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poilens.functions.text import fold_name
from poilens.operators import labeling, summary
from poilens.operators.prepare import current_restaurants, lower_name
from poilens.functions.labels import brand_label
from poilens.plans.common import amenities
from poilens.sources.tables import load_table


def _named_restaurants(spark, data_dir, *cols) -> DataFrame:
    return current_restaurants(amenities(spark, data_dir), lower_name(), *cols)


def clean_chain_list(spark: SparkSession, data_dir: str,
                     exclude=labeling.LIST_HEADINGS) -> DataFrame:
    """The collected chain names as a lookup: repeats removed, headings excluded."""
    return labeling.clean_name_list(load_table(spark, data_dir, "chain_names"), exclude)


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct restaurant name with its plain lower-case ASCII form."""
    rest = current_restaurants(amenities(spark, data_dir), "name")
    names = rest.select("name").filter(F.col("name").isNotNull()).distinct()
    return names.select("name", fold_name("name").alias("norm_name"))


def label_by_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains are restaurants whose lower-cased name is in the collected list."""
    rest = _named_restaurants(spark, data_dir, "lat", "lon")
    out = labeling.label_by_list(rest, load_table(spark, data_dir, "chain_names"))
    return out.select("node_id", "name", "lat", "lon", "is_franchise")


def label_by_list_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """List labelling that also matches accented and typographic spellings."""
    rest = _named_restaurants(spark, data_dir)
    out = labeling.label_by_list(rest, load_table(spark, data_dir, "chain_names"), normalize=True)
    return out.select("node_id", "name", "is_franchise")


def _combined(spark, data_dir) -> DataFrame:
    rest = _named_restaurants(spark, data_dir, brand_label().alias("is_tagged"))
    return labeling.label_combined(rest, load_table(spark, data_dir, "chain_names"),
                                   load_table(spark, data_dir, "name_overrides"))


def label_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final label: brand tag or list, then per-name corrections."""
    return _combined(spark, data_dir).select("node_id", "name", "is_franchise", "source")


def branch_counts_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch counts under the final combined label."""
    return summary.branch_counts(_combined(spark, data_dir).select("name", "is_franchise"))


def label_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names whose brand tag and list membership disagree somewhere."""
    rest = _named_restaurants(spark, data_dir, brand_label().alias("is_tagged"))
    marked = labeling.mark_listed(rest, load_table(spark, data_dir, "chain_names"), "is_listed")
    return labeling.label_disagreements(marked).select("name", "locations", "tagged_only", "listed_only")


def unmatched_list_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List names that match no current restaurant."""
    rest = _named_restaurants(spark, data_dir)
    return labeling.unmatched_list_names(load_table(spark, data_dir, "chain_names"), rest)


def override_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each manual correction changes, to audit the corrections."""
    rest = _named_restaurants(spark, data_dir, brand_label().alias("is_tagged"))
    return labeling.override_effect(rest, load_table(spark, data_dir, "chain_names"), load_table(spark, data_dir, "name_overrides"))


def missed_chain_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants labelled independent whose names point to a listed chain."""
    unlabelled = _combined(spark, data_dir).filter((F.col("source") == "none") & F.col("name").isNotNull())
    return labeling.branches_of_listed_chains(unlabelled, load_table(spark, data_dir, "chain_names"))


def misspelled_chain_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of restaurants labelled independent that look like a listed chain's with typing errors."""
    unlabelled = _combined(spark, data_dir).filter((F.col("source") == "none") & F.col("name").isNotNull())
    return labeling.misspelled_chains(unlabelled, load_table(spark, data_dir, "chain_names"))
