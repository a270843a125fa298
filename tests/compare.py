"""Row-multiset comparison of a Spark result with DuckDB expected-result SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["offers", "branches", "vehicle_groups", "monitor_lists", "boards", "issues", "sprints", "outages",
          "availabilities", "offerings", "landed_files", "job_runs", "feed_pages"]


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _close(a, b) -> bool:
    """Equal, or equal but for floats that rounding put on either side of a boundary."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    return a == b


def compare(spark_df, root: str, sql: str, skip: tuple[str, ...] = ()) -> tuple[bool, str]:
    """(equal, message) comparing rows as multisets, ignoring ``skip`` columns."""
    cols, rows = duck_rows(root, sql)
    scols = spark_df.columns
    if [c for c in scols if c not in skip] != [c for c in cols if c not in skip]:
        return False, f"columns differ: spark={scols} duck={cols}"
    keep_s = [i for i, c in enumerate(scols) if c not in skip]
    keep_d = [i for i, c in enumerate(cols) if c not in skip]
    s = Counter(tuple(_norm(r[i]) for i in keep_s) for r in spark_df.collect())
    d = Counter(tuple(_norm(r[i]) for i in keep_d) for r in rows)
    if s == d:
        return True, f"{sum(s.values())} rows equal"
    rest_s, rest_d = (sorted(x.elements(), key=repr) for x in (s - d, d - s))
    if len(rest_s) == len(rest_d) and all(map(_close, rest_s, rest_d)):
        return True, f"{sum(s.values())} rows equal, {len(rest_s)} of them but for rounding"
    only_s = list((s - d).elements())[:3]
    only_d = list((d - s).elements())[:3]
    return False, (f"spark {sum(s.values())} rows, duck {sum(d.values())} rows; "
                   f"only spark: {only_s}; only duck: {only_d}")
