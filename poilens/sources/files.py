"""Text-file formats: JSON lines for records, headerless CSV for points.

CSV is written losslessly: white space is never trimmed, a null is written as
``\\N`` (so it differs from the empty string), a value that begins with a backslash
gets another one, and quoted values may hold commas, quotes and line breaks. Reading such files back needs ``multiLine``, which
makes each file one split; the writer therefore produces many parts by
default so that reading stays parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poilens.schemas import AMENITY, NAME_ENTRY, POINT, POINT_TEXT

NULL_TOKEN = "\\N"
# Timestamps keep their microseconds in text files.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_CSV_WRITE = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_TOKEN,
    "emptyValue": '""',
    "quoteAll": "false",
    "escape": '"',
    "header": "false",
}

_CSV_READ = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_TOKEN,
    "emptyValue": "",
    "escape": '"',
    "header": "false",
    "multiLine": "true",
    "lineSep": "\n",
    "mode": "PERMISSIVE",
    "nanValue": "NaN",
}


def read_pois(spark: SparkSession, path: str, schema: T.StructType = AMENITY) -> DataFrame:
    """Read amenity records from JSON lines (plain or gzip) with a fixed schema."""
    return spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT).json(path)


def write_pois(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Overwrite ``path`` with JSON lines, one part per partition."""
    (df.write.mode("overwrite").option("compression", compression)
       .option("timestampFormat", TIMESTAMP_FORMAT)
       .option("ignoreNullFields", "false").json(path))


def _escaped(name: str) -> Column:
    """A leading backslash doubled, so no value looks like the null token."""
    return F.when(F.col(name).startswith("\\"), F.concat(F.lit("\\"), F.col(name))).otherwise(F.col(name))


def _unescaped(name: str) -> Column:
    return F.when(F.col(name).startswith("\\"), F.expr(f"substring(`{name}`, 2)")).otherwise(F.col(name))


def write_points(df: DataFrame, path: str, single_file: bool = False, header: bool = False) -> None:
    """Overwrite ``path`` with lossless CSV, without a header row unless asked for.

    ``single_file`` funnels the rows through one task; use it only for
    outputs known to be small.
    """
    texts = {f.name: _escaped(f.name) for f in df.schema if isinstance(f.dataType, T.StringType)}
    df = df.withColumns(texts) if texts else df
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_CSV_WRITE | {"header": str(header).lower()}).csv(path)


def read_points(spark: SparkSession, path: str, schema: T.StructType = POINT, header: bool = False) -> DataFrame:
    """Read points written by :func:`write_points` with a declared schema."""
    df = spark.read.schema(schema).options(**_CSV_READ | {"header": str(header).lower()}).csv(path)
    texts = {f.name: _unescaped(f.name) for f in schema if isinstance(f.dataType, T.StringType)}
    return df.withColumns(texts) if texts else df


def read_point_text(spark: SparkSession, path: str, null_value: str = "") -> DataFrame:
    """Read older exports: four positional text fields, no header.

    Those files write null as the empty field, hence ``null_value=""``.
    """
    opts = dict(_CSV_READ, nullValue=null_value)
    return spark.read.schema(POINT_TEXT).options(**opts).csv(path)


def read_name_list(spark: SparkSession, path: str, multiline: bool = False,
                   schema: T.StructType = NAME_ENTRY) -> DataFrame:
    """Read a saved name list: JSON lines, or one JSON array with ``multiline``."""
    return spark.read.schema(schema).option("multiLine", multiline).json(path)


def write_name_list(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Overwrite ``path`` with the names as JSON lines, plain or compressed."""
    writer = df.write.mode("overwrite").option("ignoreNullFields", "false")
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read files that hold one JSON array of records each, with a declared schema.

    A file is read by one task, so large data should come in several files."""
    return spark.read.schema(schema).option("multiLine", True).json(path)
