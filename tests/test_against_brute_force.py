"""Queries without expected SQL against brute-force versions: approximate bounds and plain-Python results."""

from __future__ import annotations

import bisect
import math

from pyspark.sql import functions as F

from lakeshore.plans import issues, prices
from lakeshore.sources.tables import read_table


def rank_ok(sorted_values, value, q, slack=0.01):
    """Some rank held by ``value`` lies within max(1, slack * n) of q * n."""
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    if lo == hi:
        return False
    target, tol = q * n, max(1.0, slack * n)
    return lo - tol <= target <= hi + tol


def test_price_quartiles_within_rank_error(spark, sf001):
    table = prices.latest_offer_prices(spark, sf001)
    exact = {}
    for r in table.where(F.col("final_price").isNotNull()).select(
            "country", "crs_mapped", "rental_days", F.col("final_price").cast("double").alias("p")).collect():
        exact.setdefault((r.country, r.crs_mapped, r.rental_days), []).append(r.p)
    got = prices.price_quantiles(table).collect()
    assert len(got) == len(exact)
    for r in got:
        values = sorted(exact[(r.country, r.crs_mapped, r.rental_days)])
        assert r.offers == len(values)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert rank_ok(values, v, q), (r, q)


def test_status_day_quantiles_within_rank_error(spark, sf001):
    intervals = issues.issue_mart_status_intervals(spark, sf001).where(F.col("days").isNotNull())
    exact = {}
    for r in intervals.select("board_id", "status", "days").collect():
        exact.setdefault((r.board_id, r.status), []).append(r.days)
    for r in issues.days_quantiles(intervals).collect():
        values = sorted(exact[(r.board_id, r.status)])
        assert r.intervals == len(values)
        assert rank_ok(values, r.p50, 0.5) and rank_ok(values, r.p90, 0.9)


def test_distinct_searches_within_two_percent(spark, sf001):
    offers = read_table(spark, sf001, "offers")
    keyed = prices.with_channel(offers)
    exact = {(r.d, r.competitor): r.n for r in keyed.select(prices.folder_date().alias("d"), "competitor",
                                                            *prices.SEARCH_KEY).distinct()
             .groupBy("d", "competitor").count().withColumnRenamed("count", "n").collect()}
    rows = {(r.d, r.competitor): r.n for r in keyed.groupBy(prices.folder_date().alias("d"), "competitor")
            .count().withColumnRenamed("count", "n").collect()}
    for r in prices.distinct_searches_per_day(offers).collect():
        key = (r.folder_date, r.competitor)
        assert r.row_count == rows[key]
        assert math.isclose(r.searches, exact[key], rel_tol=0.02), (key, r.searches, exact[key])


def _warehouse_rows(spark, root):
    import re

    rows = []
    for r in read_table(spark, root, "landed_files").where("footer is not null").collect():
        if not r.key.startswith("warehouse/"):
            continue
        m = re.search(r"year=(\d+)/month=(\d+)/day=(\d+)", r.key)
        rows.append((r.key.split("/")[1], "".join(m.groups()) if m else "", r.key,
                     [(c["column"], c["type"]) for c in r.footer]))
    return rows


def test_catalog_changes_match_python(spark, data_dir):
    import os

    from lakeshore.plans import schemas

    root = os.path.join(data_dir, "sf0.01")
    by_table = {}
    for table, date_key, key, footer in _warehouse_rows(spark, root):
        by_table.setdefault(table, []).append((date_key, key, footer))
    def merged(types):
        whole = {"int8", "int16", "int32", "int64"}
        if len(types) < 2:
            return next(iter(types), None)
        return ("int64" if "int64" in types else "int32") if types <= whole else "double" if types <= whole | {"float", "double"} else "string"

    want = set()
    for table, files in by_table.items():
        latest = max(date for date, _, _ in files)
        before, now = ({}, {})
        for date, _, footer in files:
            for c, t in footer:
                (now if date == latest else before).setdefault(c, set()).add(t)
        for c in set(before) | set(now):
            old, new = merged(before.get(c, set())), merged(before.get(c, set()) | now[c]) if c in now else None
            if old != new:
                want.add((table, c, "added" if old is None else "dropped" if new is None else "retyped", old, new))
    got = {tuple(r) for r in schemas.catalog_schema_refresh(spark, root).collect()}
    assert got == want


def test_retype_plan_matches_python(spark, data_dir):
    import os

    from lakeshore.plans import schemas

    root = os.path.join(data_dir, "sf0.01")
    rows = _warehouse_rows(spark, root)
    types = {}
    for table, _, _, footer in rows:
        for c, t in footer:
            types.setdefault((table, c), set()).add(t)
    got = {r.key: (r.cast_columns, r.rewrite) for r in schemas.parquet_column_retype(spark, root).collect()}
    for table, _, key, footer in rows:
        cast = sorted(c for c, _ in footer if len(types[(table, c)]) > 1)
        rewrite = any(c in cast and t != "string" for c, t in footer)
        assert got[key] == (cast, rewrite), key
