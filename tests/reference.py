"""Run a library SQL statement in DuckDB over the raw tables and compare with a Spark result."""

import math
import os

import duckdb

TABLES = ["song_catalog", "activity_log", "prior_users", "arrivals", "city_temperatures",
          "us_demographics", "label_file_lines"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, dict)):
        return tuple(_norm(x) for x in (v.values() if isinstance(v, dict) else v))
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if hasattr(v, "isoformat"):
        return (v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()).replace("+00:00", "")
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _key(row):
    """Rows in the order of their rounded values, then of the exact ones."""
    rounded = tuple((x is None, f"{x:.4g}" if isinstance(x, float) else str(x)) for x in row)
    return rounded, tuple(x if isinstance(x, float) else 0.0 for x in row)


def _same(a, b):
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def assert_matches(df, sql, folder):
    rows = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    con = duck(folder)
    ref = sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)
    assert df.columns == [d[0] for d in con.description]
    assert len(rows) == len(ref)
    bad = [(a, b) for a, b in zip(rows, ref) if not _same(a, b)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
