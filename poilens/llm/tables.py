"""Helpers that the text operators share: Arrow passes over texts, tables in the
shared folder, names that clash with nothing, rows told apart by an ordinal."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poilens.session import scratch_path, ship_package

#: Tables up to this many bytes are sent whole to every task.
BROADCAST_BYTES = 64 << 20


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to the shared folder once and read it back.

    What follows reads files that every executor reaches, so a lost executor
    costs no recomputation, and Spark knows the size of the table."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_table(table: DataFrame, row_bytes: int, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a stored table for broadcast if it takes at most `max_bytes`: `row_bytes`
    a row and what its texts hold. A larger one is left to a shuffle join."""
    texts = [F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0)) for f in table.schema if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    size = table.agg(F.sum(sum(texts, F.lit(row_bytes).cast("long")))).first()[0] or 0
    return F.broadcast(table) if size <= max_bytes else table


def free_name(df: DataFrame | Iterable[str], name: str) -> str:
    """`name`, with underscores added until no column has it."""
    taken = {c.lower() for c in (df.columns if isinstance(df, DataFrame) else df)}
    while name.lower() in taken:
        name += "_"
    return name


def row_hash(df: DataFrame) -> Column:
    """A hash of all values of a row. Maps and variants, which have no hash, count as text."""
    def value(field: T.StructField) -> Column:
        column, kind = F.col(f"`{field.name}`"), field.dataType.simpleString()
        return column.cast("string") if "map<" in kind or "variant" in kind else column

    return F.xxhash64(*map(value, df.schema))


def map_texts(df: DataFrame, text: str, fields: str | T.StructType,
              function: Callable[[pa.Array], dict[str, object]], keep: list[str] | None = None) -> DataFrame:
    """Add columns that `function` computes from Arrow batches of the text column.

    `function` gets the column and returns an array for each of `fields`. `keep`
    names the columns of `df` that stay (all by default)."""
    ship_package(df.sparkSession)
    keep = df.columns if keep is None else keep
    added = T.StructType.fromDDL(fields) if isinstance(fields, str) else fields
    schema = T.StructType([df.schema[c] for c in keep] + list(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = function(batch.column(0))
            arrays = [batch.column(i + 1) for i in range(len(keep))] + [pa.array(new[f.name]) for f in added]
            yield pa.RecordBatch.from_arrays(arrays, names=[f"c{i}" for i in range(len(arrays))])

    inner = [F.col(f"`{text}`").alias("c")] + [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(keep)]
    plain = T.StructType([T.StructField(f"c{i}", f.dataType) for i, f in enumerate(schema)])
    return df.select(inner).mapInArrow(run, plain).toDF(*schema.names)


def numbered_rows(df: DataFrame, ordinal: str) -> DataFrame:
    """`df` with an ordinal from 0 among equal rows.

    Equal rows are counted before the shuffle and listed again after it, so a
    row that repeats very often is no load on one task."""
    count, block = free_name(df, "count_"), free_name(df, "block_")
    size = 1 << 16  # what one array holds at a time
    counted = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias(count))
    blocks = counted.withColumn(block, F.explode(F.sequence(F.lit(0), F.floor((F.col(count) - 1) / size))))
    first = F.col(block) * size
    last = F.least(first + size, F.col(count)) - 1
    return blocks.withColumn(ordinal, F.explode(F.sequence(first, last))).drop(count, block)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` evaluated once, for use inside lambdas."""
    return F.element_at(F.transform(F.array(value), body), 1)


def text_words(text: str | Column) -> Column:
    """Number of words of a text; a null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
