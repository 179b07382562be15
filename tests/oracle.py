"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("telco_customers", "telco_active", "index_responses")


def duck(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    # Written the same way as in Spark: session-local timestamps without zone.
    con.execute("CREATE OR REPLACE VIEW index_responses AS SELECT * REPLACE "
                "(CAST(fetched_at AS TIMESTAMP) AS fetched_at) FROM read_parquet("
                f"'{os.path.join(data_dir, 'index_responses.parquet')}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, tol: float = 1e-9, columns=None):
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"width differs at row {i}: {a} vs {b}"
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y, tol), (
                f"row {i} column {columns[j] if columns else j}: spark {x!r} vs sql {y!r}\n{a}\n{b}")


def check_job(spark, job, sql, data_dir, tol=1e-9, drop=()):
    df = job(spark, data_dir)
    cols = [c for c in df.columns if c not in drop]
    rows = df.select(*cols).collect()
    expected = duck(sql, data_dir)
    if drop:
        keep = [i for i, c in enumerate(df.columns) if c not in drop]
        expected = [tuple(r[i] for i in keep) for r in expected]
    assert_same_rows(rows, expected, tol, cols)
    return df
