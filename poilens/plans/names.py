"""Chain-name lists pulled from stored web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poilens.functions.text import fold_name
from poilens.operators.extract import extract_elements, extract_table_column
from poilens.session import scratch_path
from poilens.sources import files
from poilens.sources.tables import load_table


def extract_toc_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every contents entry (span of class ``toctext``) of each page."""
    return extract_elements(load_table(spark, data_dir, "name_pages"), "span", "toctext")


def extract_table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of the second cell of every table row of each page."""
    return extract_table_column(load_table(spark, data_dir, "name_pages"), 1)


def scrape_chain_names(spark: SparkSession, data_dir: str, output: str | None = None,
                       compression: str | None = "gzip") -> DataFrame:
    """Contents entries and table names of every page, folded, saved as JSON lines.

    Returns the saved list read back.
    """
    pages = load_table(spark, data_dir, "name_pages").select("page_id", "html")
    toc = extract_elements(pages, "span", "toctext").withColumn("source", F.lit("toc"))
    table = extract_table_column(pages, 1).withColumn("source", F.lit("table"))
    names = (toc.unionByName(table)
                .select("page_id", "source", "pos", fold_name("text").alias("name")))
    output = output or scratch_path(spark, "chain-names")
    files.write_name_list(names, output, compression)
    return files.read_name_list(spark, output)
