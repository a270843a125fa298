"""Filter interactions against applying the filters document by document."""

from __future__ import annotations

import re
from itertools import permutations

from lakeshore.llm.filter_audit import audit_orders, mark_documents

FIGURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def applied_one_by_one(docs, labels):
    """docs: (doc_id, text, source); every order is run over the list of documents."""
    first, fails = {}, []
    for doc, text, _ in docs:
        if doc is not None:
            first[text or ""] = min(first.get(text or "", doc), doc)
    for doc, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails.append({"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                      "D": bool(re.search(r"[#$%&*|]", text)), "E": doc is not None and first[text] < doc})
    rows, shares = {}, {}
    for part in {source or "" for _, _, source in docs}:
        own = [k for k, d in enumerate(docs) if (d[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [k for k in left if fails[k][name]]
                left = [k for k in left if not fails[k][name]]
                failing = sum(fails[k][name] for k in own)
                only = sum(fails[k][name] and sum(fails[k].values()) == 1 for k in own)
                lost = [sum(labels.get(docs[k][0], (0, 0))[i] == 1 for k in gone) for i in (0, 1)]
                rows[part, order, step] = [len(left), len(gone), sum(fails[k][name] for k in own) - len(gone) - sum(fails[k][name] for k in left), only, *lost]
                assert rows[part, order, step][2] <= failing
                shares[part, name] = shares.get((part, name), 0) + len(gone)
    return {key: [*row, shares[key[0], key[1][key[2] - 1]]] for key, row in rows.items()}


def test_every_order_matches_filtering_one_by_one(spark):
    varied = " ".join(f"word{k}" for k in range(220))
    texts = [varied, varied, varied + " #1", "same " * 250, "SAME " * 250, "", None, " \t\n", "short text", "short text", "A|B " * 300, varied.upper(), "é" * 90_000, varied]
    docs = [(k, text, ["web", "", None][k % 3]) for k, text in enumerate(texts)] + [(None, varied, "web"), (3, "same " * 250, "web")]
    labels = {0: (1, 0), 1: (1, None), 3: (0, 1), 9: (None, 1), 11: (1, 1), 77: (1, 1)}
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, source string, part string, mask int")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): [r[c] for c in FIGURES] for r in audit_orders(mark_documents(frame, marks), "ABCDE").collect()}
    assert got == applied_one_by_one(docs, labels)


def test_no_documents_give_no_rows(spark):
    frame = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_orders(mark_documents(frame, spark.createDataFrame([], "doc_id long, quality int, toxic int")), "ABCDE").count() == 0
