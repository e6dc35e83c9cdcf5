"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

from lodgeflow.sources.tables import TABLE_NAMES

SQL_DIR = Path(__file__).resolve().parents[1] / "lodgeflow" / "plans" / "sql"


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _same(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def _key(row):
    return tuple((v is None, str(_norm(v))) for v in row)


def compare(spark_df, sql: str, tables_dir: str, ordered: bool = False) -> None:
    """Assert the Spark rows equal the SQL rows (as multisets, or in order)."""
    cols = spark_df.columns
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    con = duck(tables_dir)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    assert names == cols, f"columns differ: spark {cols} vs sql {names}"
    want = [tuple(r) for r in rel.fetchall()]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        assert all(_same(x, y) for x, y in zip(g, w)), f"row differs:\n spark {g}\n sql   {w}"


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def compare_frames(got_df, want_df) -> None:
    """Assert two Spark results hold the same rows (as multisets)."""
    cols = got_df.columns
    assert cols == want_df.columns, f"columns differ: {cols} vs {want_df.columns}"
    got = sorted((tuple(r) for r in got_df.collect()), key=_key)
    want = sorted((tuple(r) for r in want_df.select(*cols).collect()), key=_key)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert all(_same(x, y) for x, y in zip(g, w)), f"row differs:\n got  {g}\n want {w}"
