"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "cadenza" / "plans" / "sql"


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "as_tuple"):
        return float(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(type(v).__name__), v) if not isinstance(v, (int, float)) else (1, "num", float(v)) for v in row)


def same_rows(left: list[tuple], right: list[tuple], tol: float = 1e-9) -> list[str]:
    """Differences between two row multisets (floats compared with tolerance)."""
    a = sorted([tuple(_norm(v) for v in r) for r in left], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in right], key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    for x, y in zip(a, b):
        for i, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, (int, float)) and isinstance(v, (int, float)) and not isinstance(u, bool):
                if not math.isclose(float(u), float(v), rel_tol=tol, abs_tol=tol):
                    problems.append(f"col {i}: {x} vs {y}")
                    break
            elif u != v:
                problems.append(f"col {i}: {x} vs {y}")
                break
        if len(problems) > 10:
            break
    return problems


def compare(df, name: str, data_dir: str, tol: float = 1e-9) -> list[str]:
    cols, expected = duckdb_rows(reference_sql(name), data_dir)
    assert list(df.columns) == list(cols), f"columns differ: {df.columns} vs {cols}"
    got = [tuple(r) for r in df.collect()]
    return same_rows(got, expected, tol)
