"""Hard negatives against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest

from lakeshore.llm import hard_negatives
from lakeshore.llm.hard_negatives import mine_hard_negatives


def by_all_pairs(rows, anchors):
    valid = {i: (label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v, label in rows
             if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    found = set()
    for a in anchors:
        if a not in valid:
            continue
        label, own = valid[a]
        ranked = sorted((-sum(x * y for x, y in zip(own, v)), i) for i, (_, v) in valid.items() if i != a)
        for p, positive in [(-s, i) for s, i in ranked if valid[i][0] == label][:5]:
            fits = [(-s, i) for s, i in ranked if valid[i][0] != label and 30 * p <= -100 * s <= 90 * p][:10]
            found |= {(a, positive, k, i, p, s) for k, (s, i) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("block", [200, 16_384])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 30)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(6, 8))
    rows = []
    for k in range(900):
        v = centres[k % 6] + draw.normal(size=8) * draw.choice([0.05, 0.5, 1.5])
        v *= draw.choice([1, 1, 1, 0.1, 7]) / np.linalg.norm(v)
        rows.append((k, [float(x) for x in v], int(draw.integers(0, 4)) if k % 5 else k % 6))
    # Ties, zero and short vectors, values that cannot be scored, a label with a single row.
    rows += [(900 + k, rows[0][1], k % 3) for k in range(40)] + [(950, [0.0] * 8, 1), (951, [0.0] * 8, 2), (952, [1.0], 1), (953, [], 2), (954, None, 1)]
    rows += [(955, [float("nan")] * 8, 1), (956, [None] + [1.0] * 7, 1), (957, [float("inf")] * 8, 1), (958, rows[3][1], None), (960, rows[4][1], 77), (None, rows[4][1], 1)]
    anchors = [k for k in range(1000) if k % 7 == 0 or k >= 895]
    frame = spark.createDataFrame([(*r, "x", 0) for r in rows], "vec_id long, embedding array<float>, label int, block string, rank int")
    got = mine_hard_negatives(frame.unionByName(frame.where("vec_id < 20")), spark.createDataFrame([(a,) for a in anchors], "vec_id long")).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == by_all_pairs(rows, anchors)


def test_large_components_and_empty_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    rows = [(k, [3e4 * (k % 3 + 1), -2.5e4, float(k)], k % 2) for k in range(80)]
    anchors = spark.createDataFrame([(0,), (5,)], "vec_id long")
    got = mine_hard_negatives(spark.createDataFrame(rows, schema), anchors)
    assert set(map(tuple, got.collect())) == by_all_pairs(rows, [0, 5])
    assert mine_hard_negatives(spark.createDataFrame([], schema), anchors).count() == 0
    assert mine_hard_negatives(spark.createDataFrame(rows, schema), anchors.where("vec_id < 0")).count() == 0
