"""Comparing a Spark result with a reference SQL result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from carelens.sources.schemas import SCHEMAS

TABLES = list(SCHEMAS)


def run_reference(data_dir: str, sql: str):
    """Run reference SQL over the extracts of a folder, registered under their table names."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(value, int):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.date() if value.time() == dt.time(0) else value
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalised(rows):
    return sorted([tuple(_norm(v) for v in row) for row in rows], key=_key)


def assert_same_rows(df, ref_cols, ref_rows, rel_tol=1e-9):
    """Same column names and the same multiset of rows, floats compared with a tolerance."""
    assert [c.lower() for c in df.columns] == [c.lower() for c in ref_cols]
    got = normalised([tuple(r) for r in df.collect()])
    want = normalised(ref_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)
