"""Price periods and runs of equal values against plain Python, on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from itertools import groupby

import pytest

from lakeshore.operators.runs import equal_runs
from lakeshore.plans import prices
from lakeshore.sources.tables import read_table


@pytest.mark.parametrize("ranges", [1, 3, 40])
def test_runs_do_not_depend_on_where_ranges_begin(spark, ranges):
    draw = random.Random(5)
    rows = [(key, other, at, draw.choice([1, 1, 1, 2, None]), "x") for key, other, count in
            [("hot", None, 400), (None, "hot", 60), (None, None, 9), ("a", "b", 1), ("steady", "", 0)] for at in draw.sample(range(1000), count)]
    rows += [("steady", "", at, 7, None) for at in range(150)]
    draw.shuffle(rows)
    want = []
    for key in {r[:2] for r in rows}:
        own = sorted((r for r in rows if r[:2] == key), key=lambda r: r[2])
        runs = [list(run) for _, run in groupby(own, key=lambda r: r[3:])]
        want += [(*key, run[0][2], following[0][2] if following else None, *run[0][3:], len(run))
                 for run, following in zip(runs, [*runs[1:], None], strict=True)]
    frame = spark.createDataFrame(rows, "k string, other string, at int, value int, text string")
    got = equal_runs(frame, ["k", "other"], "at", ["value", "text"], ranges)
    assert got.columns == ["k", "other", "first_at", "next_at", "value", "text", "rows"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert equal_runs(frame.where("at < 0"), ["k", "other"], "at", ["value", "text"], ranges).count() == 0


def offer(minute: int, price: float | None, currency: str | None = "EUR", shop: int | None = 0, **other) -> dict:
    start = dt.datetime(2026, 11, 1)
    return {c: None for c in prices.OFFER_COLUMNS} | {"competitor": "Velora", "created_at": start + dt.timedelta(minutes=minute), "converted_price": price,
            "converted_currency": currency, "shop_date_time": None if shop is None else start + dt.timedelta(minutes=shop)} | other


def test_price_periods(spark):
    rows = [offer(0, 10.0), offer(5, 10.0), offer(5, 12.0, shop=None), offer(7, None), offer(9, 10.004), offer(12, 11.0), offer(12, 10.5), offer(15, 10.5, "USD"),
            offer(20, 10.5, None), offer(25, 10.0), offer(3, 8.0, competitor=None), offer(4, 0.0, original_price=8.0, competitor=None)]
    frame = spark.createDataFrame(rows + rows[::-2], prices.OFFER_SCHEMA)
    got = prices.price_periods(frame).select("competitor", "valid_from", "valid_to", "final_price", "final_currency", "observations").collect()
    minute = lambda t: t and int((t - dt.datetime(2026, 11, 1)).total_seconds() // 60)
    assert sorted(((r[0], minute(r[1]), minute(r[2]), float(r[3]), r[4], r[5]) for r in got), key=str) == sorted([
        ("Velora", 0, 12, 10.0, "EUR", 3), ("Velora", 12, 15, 10.5, "EUR", 1), ("Velora", 15, 20, 10.5, "USD", 1), ("Velora", 20, 25, 10.5, None, 1),
        ("Velora", 25, None, 10.0, "EUR", 1), (None, 3, None, 8.0, "EUR", 2)], key=str)


def test_missing_shop_time_comes_last(spark):
    rows = [offer(1, 9.0, shop=None), offer(1, 12.0, shop=3), offer(1, 11.0, shop=2)]
    assert [r.converted_price for r in prices.latest_offers(spark.createDataFrame(rows, prices.OFFER_SCHEMA)).collect()] == [12.0]


def test_booking_curve_matches_the_table_of_every_day(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    tables = [read_table(spark, root, name) for name in ("offers", "branches", "vehicle_groups")]
    days = [r[0] for r in tables[0].select(prices.folder_date()).distinct().collect() if r[0] and r[0] <= prices.DEFAULT_AS_OF]
    want = defaultdict(lambda: ([], []))
    for day in days:
        table = prices.daily_price_table(*tables, as_of=day).select("country", "crs_mapped", "pickup_at", "competitor", "final_price", "rental_days")
        for r in table.where("final_price is not null and rental_days >= 1").collect():
            want[r.country, r.crs_mapped, (r.pickup_at.date() - day).days][r.competitor != "Orbis"].append(float(r.final_price) / r.rental_days)
    mean = lambda values: round(sum(values) / len(values), 6) if values else None
    got = {(r.country, r.crs_mapped, r.lead_days): (r.own_price and round(r.own_price, 6), r.competitor_price and round(r.competitor_price, 6), r.offers)
           for r in prices.offer_booking_curve(spark, root).collect()}
    assert got.keys() == want.keys() and len(days) > 5
    for key, (own, other) in want.items():
        assert got[key] == (pytest.approx(mean(own), abs=2e-6), pytest.approx(mean(other), abs=2e-6), len(own) + len(other))


def test_booking_curve_sorts_offers_once_and_lists_only_the_days_they_stand(spark):
    # Made-up offers of one search, seen in every folder of ten days: each stands for one day, the last for all that have a folder.
    pickup = dt.datetime(2026, 12, 24)
    rows = [offer(1440 * k, 10.0 + k, pickup_date_time=pickup, length_of_rent="1", year=2026, month=11, day=1 + k) for k in range(10)]
    branches = ["brnc_code int", *[f"brnc_{c} string" for c in ("name", "country_code_iso", "region_code", "region", "pool_code", "pool_name")], "sys_deleted_flg int"]
    dimensions = [spark.createDataFrame([], kinds) for kinds in (", ".join(branches), "vhgr_crs string, vhgr_type_code string, sys_deleted_flg int")]
    curve = prices.booking_curve(spark.createDataFrame(rows, prices.OFFER_SCHEMA), *dimensions)
    assert sorted((r.lead_days, r.competitor_price, r.offers) for r in curve.collect()) == [(53 - k, 10.0 + k, 1) for k in reversed(range(10))]
    plan = curve._jdf.queryExecution().executedPlan().toString().split("AdaptiveSparkPlan isFinalPlan=false")[-1]
    above = plan[:plan.index("Window [collect_list")]
    below = plan[plan.index("Window [collect_list"):plan.index("REPARTITION_BY_COL")]
    assert "max(_offer" not in above and below.count("Sort [") == 1
