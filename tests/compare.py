"""Compare a Spark DataFrame with a DuckDB query result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("green_trips", "yellow_trips", "raw_files", "taxi_zones", "delivery_notes")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, dt.datetime):
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        row = []
        for v in rec:
            v = _norm(v)
            if isinstance(v, int) and not isinstance(v, bool):
                v = float(v)
            row.append(v)
        out.append(tuple(row))
    return sorted(out, key=lambda r: tuple((x is None, repr(type(x)) if x is not None else "",
                                            round(x, 4) if isinstance(x, float) else (x if x is not None else 0))
                                           for x in r))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, columns: list[str] | None = None) -> None:
    got = spark_df.toPandas()
    exp = con.execute(sql).df()
    cols = columns or list(exp.columns)
    assert [c.lower() for c in got.columns[: len(cols)]] == [c.lower() for c in cols] or \
        set(c.lower() for c in cols) <= set(c.lower() for c in got.columns), (list(got.columns), cols)
    lower = {c.lower(): c for c in got.columns}
    got = got[[lower[c.lower()] for c in cols]]
    exp = exp[cols]
    assert len(got) == len(exp), f"rows: spark {len(got)} vs reference {len(exp)}"
    g, e = _rows(got), _rows(exp)
    bad = [(x, y) for x, y in zip(g, e) if not all(_close(a, b) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} differing rows, first: spark {bad[0][0]} vs reference {bad[0][1]}"
