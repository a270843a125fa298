"""Sprint outcomes and daily status counts against replaying every changelog in plain Python."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest

from lakeshore.plans import boards, issues
from lakeshore.sources.tables import read_table

AS_OF = issues.DEFAULT_AS_OF
END = dt.datetime(2026, 12, 1)


def parsed(text):
    found = re.fullmatch(r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,6})(Z|\+0000)", text or "")
    return dt.datetime.fromisoformat(found[1]) if found else None


def changes(doc, wanted):
    """The wanted changelog items by time, ties in changelog order."""
    found = [(parsed(h["created"]), item) for h in (doc["changelog"] and doc["changelog"]["histories"]) or [] for item in h["items"] or [] if wanted(item)]
    return sorted((f for f in found if f[0]), key=lambda f: f[0])


def ids(text):
    return {int(part) for part in (text or "").split(",") if part.strip().isdigit()}


def sprint_at(doc, time):
    moves = changes(doc, lambda i: i["field"] == "Sprint")
    past = [item for at, item in moves if at <= time]
    return ids(past[-1]["to"]) if past else ids(moves[0][1]["from"]) if moves else set()


def expected_outcomes(sprints, docs):
    rows = []
    for sprint in sprints:
        start, end = sprint["start_at"], sprint["complete_at"] or END
        if start is None or start > end:
            continue
        committed = added = removed = completed = inside = 0
        points = [0.0, 0.0]
        for doc in docs[sprint["board_id"]]:
            times = [start, *sorted({at for at, _ in changes(doc, lambda i: i["field"] == "Sprint") if start < at <= end}), end]
            states = [sprint["sprint_id"] in sprint_at(doc, time) for time in times]
            if not any(states):
                continue
            resolved = parsed(doc["fields"]["resolutiondate"])
            done = states[-1] and resolved is not None and start <= resolved <= end
            committed, added, removed = committed + states[0], added + (not states[0]), removed + (not states[-1])
            completed, inside = completed + done, inside + states[-1]
            points[0] += states[0] * (doc["fields"]["customfield_10002"] or 0)
            points[1] += done * (doc["fields"]["customfield_10002"] or 0)
        assert committed + added - removed == inside
        rows.append((sprint["board_id"], sprint["sprint_id"], sprint["name"], committed, added, removed, completed, *(round(p, 6) for p in points)))
    return Counter(rows)


def expected_days(docs):
    held, points = Counter(), defaultdict(float)
    for doc in (d for own in docs.values() for d in own):
        created = parsed(doc["fields"]["created"])
        moves = changes(doc, lambda i: i["field"] == "status" and i["fromString"] != i["toString"])
        day = created and created.date()
        while day and day <= AS_OF:
            past = [item for at, item in moves if at.date() <= day]
            status = past[-1]["toString"] if past else moves[0][1]["fromString"] if moves else (doc["fields"]["status"] or {"name": None})["name"]
            held[doc["board_id"], day, status] += 1
            points[doc["board_id"], day, status] += doc["fields"]["customfield_10002"] or 0
            day += dt.timedelta(days=1)
    return {key: (n, round(points[key], 6)) for key, n in held.items()}


def by_board(frame):
    docs = defaultdict(list)
    for row in frame.collect():
        docs[row["board_id"]].append(row.asDict(recursive=True))
    return docs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_replayed_changelogs(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    docs = by_board(issues.mart_documents(read_table(spark, root, "issues"), read_table(spark, root, "boards")))
    got = Counter((*r[:7], round(r[7], 6), round(r[8], 6)) for r in boards.sprint_report(spark, root).collect())
    assert got == expected_outcomes(issues.issue_mart_sprints(spark, root).collect(), docs)
    days = {(r.board_id, r.day, r.status): (r.issues, round(r.points, 6)) for r in boards.board_status_by_day(spark, root).collect()}
    assert days == expected_days(docs)


def made_up_issue(spark, data_dir, histories, created="2026-11-01T08:00:00.000Z", resolved=None, points=3.0):
    """One issue of board 1; ``histories`` lists (time, field, from, to), the same values as ids and names."""
    schema = read_table(spark, os.path.join(data_dir, "sf0.001"), "issues").schema
    fields = {f.name: None for f in schema["fields"].dataType} | {"created": created, "resolutiondate": resolved, "customfield_10002": points, "status": {"id": "1", "name": "New"}}
    log = [{"created": at, "author": None, "items": [{"field": f, "from": a, "to": b, "fromString": a, "toString": b}]} for at, f, a, b in histories]
    return spark.createDataFrame([{"id": "1", "board_id": 1, "key": "B-1", "fields": fields, "changelog": {"histories": log}}], schema)


@pytest.mark.parametrize(("moves", "want"), [
    ([("10", "", "5")], (1, 0, 0)),                                   # in it before the start
    ([("20", "5", "")], (1, 0, 1)),                                   # the first change says it was in it all along
    ([("15", "", "5"), ("18", "5", "6")], (0, 1, 1)),                 # entered and left
    ([("15", "", "5"), ("15", "5", "")], (0, 0, 0)),                  # entered and left at the same moment
    ([("18", "5", "4, 5"), ("14", "", "5")], (0, 1, 0)),              # changelog out of order
    ([("25", "", "5")], (0, 0, 0)),                                   # after closing
])
def test_sprint_membership_follows_time(spark, data_dir, moves, want):
    doc = made_up_issue(spark, data_dir, [(f"2026-11-{day}T09:00:00.000Z", "Sprint", a, b) for day, a, b in moves], resolved="2026-11-19T00:00:00.000Z")
    sprint = spark.createDataFrame([(1, 5, "S", dt.datetime(2026, 11, 12), dt.datetime(2026, 11, 22))],
                                   "board_id long, sprint_id long, name string, start_at timestamp_ntz, complete_at timestamp_ntz")
    row = boards.sprint_outcomes(sprint, doc).first()
    stays = want[0] + want[1] - want[2]
    assert tuple(row)[3:] == (*want, stays, 3.0 * want[0], 3.0 * stays)


def test_a_day_counts_its_last_status(spark, data_dir):
    doc = made_up_issue(spark, data_dir, [("2026-11-27T10:00:00.000Z", "status", "New", "Open"), ("2026-11-27T12:00:00.000Z", "status", "Open", None),
                                          ("not a time", "status", "Open", "Lost"), ("2026-11-29T23:59:59.999Z", "status", None, "New")], created="2026-11-26T08:00:00.000Z")
    got = boards.daily_totals(boards.status_moves(doc)).orderBy("day").collect()
    assert [(r.day.day, r.status, r.issues, r.points) for r in got] == [(26, "New", 1, 3.0), (27, None, 1, 3.0), (28, None, 1, 3.0), (29, "New", 1, 3.0), (30, "New", 1, 3.0)]
