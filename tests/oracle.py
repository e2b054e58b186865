"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    return v


def _sort_key(r, digits):
    out = []
    for x in r:
        if isinstance(x, float):
            x = "NaN" if math.isnan(x) else round(x, digits)
        out.append((x is None, str(x)))
    return tuple(out)


def _rows(pdf: pd.DataFrame, digits: int) -> list[tuple]:
    for c in pdf.columns:
        if pd.api.types.is_datetime64_any_dtype(pdf[c]):
            pdf[c] = pdf[c].astype(object)
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    rows = [tuple(_plain(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: _sort_key(r, digits))


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same(df, data_dir: str, sql: str, digits: int = 6, rel: float = 1e-9) -> int:
    """Same columns and the same multiset of rows; doubles equal to ``rel``.

    Rows are ordered with doubles rounded to ``digits`` and then compared
    value by value with a relative tolerance.
    """
    got_pdf = df.toPandas()
    want_pdf = duck(data_dir).sql(sql).df()
    assert list(got_pdf.columns) == list(want_pdf.columns), (list(got_pdf.columns), list(want_pdf.columns))
    got, want = _rows(got_pdf, digits), _rows(want_pdf, digits)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(a, b) for a, b in zip(got, want)
           if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b))]
    if bad:
        raise AssertionError(f"{len(bad)} rows differ, first: {bad[:3]}")
    return len(got)
