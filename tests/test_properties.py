"""Column functions and ordering operators against independent Python implementations."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeshore.functions import times
from lakeshore.functions.numbers import round_half_up_exact
from lakeshore.operators.ordering import forward_fill, global_row_number

BERLIN = ZoneInfo("Europe/Berlin")


def berlin_to_utc(local: dt.datetime) -> dt.datetime:
    """First occurrence in the repeated hour; the earlier offset in the skipped hour."""
    aware = local.replace(tzinfo=BERLIN, fold=0)
    return aware.astimezone(dt.timezone.utc).replace(tzinfo=None)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.datetimes(min_value=dt.datetime(2019, 1, 1), max_value=dt.datetime(2030, 12, 31)),
                min_size=20, max_size=60))
def test_local_to_utc_matches_zoneinfo(spark, values):
    edges = [dt.datetime(2024, 3, 31, 2, 30), dt.datetime(2024, 10, 27, 2, 30), dt.datetime(2024, 10, 27, 1, 59, 59),
             dt.datetime(2024, 10, 27, 3, 0)]
    rows = [(v.replace(microsecond=0),) for v in values + edges]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = df.select("t", times.local_to_utc(F.col("t"), "Europe/Berlin").alias("u")).collect()
    for r in got:
        assert r.u == berlin_to_utc(r.t), r.t


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.dates(dt.date(1990, 1, 1), dt.date(2040, 1, 1)),
                          st.dates(dt.date(1990, 1, 1), dt.date(2040, 1, 1))), min_size=30, max_size=80))
def test_business_days_match_numpy(spark, pairs):
    rows = [(dt.datetime.combine(a, dt.time(23)), dt.datetime.combine(b, dt.time(1))) for a, b in pairs]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = df.select("a", "b", times.business_days(F.col("a"), F.col("b")).alias("n")).collect()
    for r in got:
        assert r.n == int(np.busday_count(r.a.date(), r.b.date())), (r.a, r.b)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.datetimes(dt.datetime(2000, 1, 1), dt.datetime(2030, 1, 1)),
                          st.datetimes(dt.datetime(2000, 1, 1), dt.datetime(2030, 1, 1))), min_size=20, max_size=60))
def test_elapsed_days_floor(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    for r in df.select("a", "b", times.elapsed_days(F.col("a"), F.col("b")).alias("d")).collect():
        assert r.d == (r.b - r.a) // dt.timedelta(days=1)


def exact_half_up(x: float) -> Decimal | None:
    q = Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return None if abs(q) >= Decimal("1e8") else q


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.floats(min_value=-1e7, max_value=1e7, allow_nan=False),
                          st.integers(0, 10 ** 6).map(lambda n: n / 1000 + 0.0005),
                          st.integers(0, 10 ** 6).map(lambda n: n / 200)), min_size=30, max_size=80))
def test_exact_rounding_matches_decimal(spark, values):
    values = values + [1.005, 2.675, 0.125, -1.005, 99999999.995, 1e8, 0.0, -0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", round_half_up_exact("x").alias("d")).collect():
        assert r.d == exact_half_up(r.x), r.x


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["a", "b", "c"])),
                          st.one_of(st.none(), st.integers(0, 5))), min_size=1, max_size=120))
def test_forward_fill_matches_pandas(spark, cells):
    rows = [(i, a, b) for i, (a, b) in enumerate(cells)]
    df = spark.createDataFrame(rows, "pos bigint, a string, b int")
    got = forward_fill(df, ["a", "b"], [F.col("pos")], ranges=7).orderBy("pos").collect()
    expected = pd.DataFrame(rows, columns=["pos", "a", "b"]).ffill()
    for r, (_, e) in zip(got, expected.iterrows()):
        assert r.a == (None if pd.isna(e.a) else e.a)
        assert r.b == (None if pd.isna(e.b) else int(e.b))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.text(alphabet="abcxyz", min_size=1, max_size=4), min_size=1, max_size=150, unique=True))
def test_global_row_number_is_dense_rank_of_order(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.n for r in global_row_number(df, [F.col("k")], "n", ranges=5).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["t1", "t2", "t3"]), st.integers(0, 50)), min_size=1, max_size=120,
                unique=True))
def test_next_row_matches_lead(spark, rows):
    from pyspark.sql import Window

    from lakeshore.operators.ordering import next_row

    df = spark.createDataFrame(rows, "g string, k int")
    got = {(r.g, r.k): (r.next_k, r.next_in_group) for r in next_row(df, "g", ["k"], ["k"], ranges=6).collect()}
    lead = F.lead("k").over(Window.partitionBy("g").orderBy("k"))
    want = {(r.g, r.k): (r.n, r.n is not None) for r in df.select("g", "k", lead.alias("n")).collect()}
    assert got == want


def test_union_batches_keeps_duplicates(spark):
    from lakeshore.operators.union import union_batches

    a = spark.createDataFrame([(1, "x"), (1, "x")], "id int, v string")
    b = spark.createDataFrame([("y", 2)], "v string, id int")
    c = spark.createDataFrame([(3,)], "id int")
    assert sorted(tuple(r) for r in union_batches(a, b).collect()) == [(1, "x"), (1, "x"), (2, "y")]
    assert union_batches(a, c, allow_missing_columns=True).where("v is null").count() == 1


def test_exact_rounding_never_raises_on_huge_values(spark):
    df = spark.createDataFrame([(1e20,), (-1e300,), (float("inf"),), (float("nan"),), (99999999.994,)], "x double")
    got = [r.d for r in df.select(round_half_up_exact("x").alias("d")).collect()]
    assert got[:4] == [None, None, None, None] and got[4] == Decimal("99999999.99")


def test_ranges_agree_on_tables_larger_than_a_sample(spark):
    from lakeshore.operators.ordering import next_row

    rows = spark.range(400_000).select(
        ((F.col("id") * 7919) % 400_000).alias("k"), F.lit("x").alias("extra"), F.lit(1).alias("g"))
    numbered = global_row_number(rows, [F.col("k")], "n")
    assert numbered.where("n != k + 1").count() == 0
    sparse = rows.withColumn("v", F.when(F.col("k") % 1000 == 0, F.col("k")))
    assert forward_fill(sparse, ["v"], [F.col("k")]).where("v is null or v != k - k % 1000").count() == 0
    following = next_row(rows, "g", ["k"], ["k"])
    assert following.where("next_k != k + 1").count() == 0
    assert following.where("not next_in_group").count() == 1
