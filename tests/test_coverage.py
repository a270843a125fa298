"""Time covered by overlapping intervals against marking every second, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from lakeshore.operators.coverage import covered_seconds
from lakeshore.plans import services

DAY = dt.datetime(2026, 3, 1)


def at(second: int | None) -> dt.datetime | None:
    return None if second is None else DAY + dt.timedelta(seconds=second)


@pytest.mark.parametrize("ranges", [1, 5, 60])
def test_matches_marking_every_second(spark, ranges):
    draw = random.Random(ranges)
    span = lambda longest: (lambda a: (a, a + draw.randint(-3, longest)))(draw.randint(0, 500))
    intervals = [("hot", *span(40)) for _ in range(120)] + [(draw.choice("abc"), *span(60)) for _ in range(30)] + [("a", None, 5), ("a", 5, None), (None, 0, 500)]
    intervals += intervals[:9]
    periods = [(draw.choice(["hot", "hot", "a", "b", "c", "none"]), *span(90), draw.randint(0, 2)) for _ in range(150)] + [("hot", 0, 600, 1), ("a", 40, 40, 1)]
    periods += periods[:20]
    want = []
    for key, begin, end, n in periods:
        own = [(b, e) for k, b, e in intervals if k == key and b is not None and e is not None and b < e and b < end and e > begin and begin < end]
        marked = {second for b, e in own for second in range(max(b, begin), min(e, end))}
        want.append((key, at(begin), at(end), n, len(marked), len(own)))
    schema = "k string, b timestamp_ntz, e timestamp_ntz"
    got = covered_seconds(spark.createDataFrame([(k, at(b), at(e), n) for k, b, e, n in periods], schema + ", n int"),
                          spark.createDataFrame([(k, at(b), at(e)) for k, b, e in intervals], schema), "k", "b", "e", ranges)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_reported_downtime_beside_outages(spark):
    rows = [("Mail ", "02.03.2026 00:00:00", "03.03.2026 00:00:00", 600), ("Mail ", "02.03.2026 00:00:00", "03.03.2026 00:00:00", 600),
            ("Web", "02.03.2026 00:00:00", "03.03.2026 00:00:00", 60), ("Web", "05.03.2026 00:00:00", "04.03.2026 00:00:00", 5)]
    outages = [("Mail", "02.03.2026 10:00:00", "02.03.2026 10:05:00"), (" Mail", "02.03.2026 10:03:00", "02.03.2026 10:10:00"), ("mail", "02.03.2026 10:00:00", ""),
               ("Mail", "", "02.03.2026 10:05:00"), ("Mail", "02.03.2026 12:00:00", "02.03.2026 11:00:00"), ("Web", "02.03.2026 23:00:00", "")]
    got = services.downtime_differences(spark.createDataFrame(rows, "service_offering string, start string, end string, allowed_downtime long"),
                                        spark.createDataFrame(outages, "cmdb_ci string, begin string, end string"), dt.date(2026, 3, 3))
    assert sorted((r.service_offering, r.reported_seconds, r.outage_seconds, r.outages, r.difference) for r in got.collect()) == [
        ("Mail", 600, 600, 2, 0), ("Mail", 600, 600, 2, 0), ("Web", 5, 0, 0, 5), ("Web", 60, 3600, 1, -3540)]
