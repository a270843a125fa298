"""Single stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_of_any_name(spark):
    # Invented texts and credential; documents 1 and 2 are near copies that differ in one word of forty.
    words = [f"word{k}" for k in range(40)]
    texts = ["same line\npassword=madeup123", " ".join(words), " ".join(words[:-1]), "same line", None]
    extra = ["document", "n_removed", "repeated", "candidates", "component_id"]
    docs = spark.createDataFrame([(k, t, "one", len(t or "")) for k, t in enumerate(texts)], "doc_id long, text string, source string, n_chars long")
    docs = docs.select("*", *[F.lit(c).alias(c) for c in extra])
    left = {}
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates, corpus_pipeline.redact_secrets):
        rows = stage(spark, docs, "").collect()
        assert all(row[c] == c for row in rows for c in extra)
        left[stage.__name__] = {row["doc_id"]: row["text"] for row in rows}
    assert left["drop_repeated_lines"] == {k: t for k, t in enumerate(texts) if k != 3}
    assert len(left["drop_near_duplicates"].keys() & {1, 2}) == 1 and left["drop_near_duplicates"].keys() >= {0, 3, 4}
    assert left["redact_secrets"] == {**dict(enumerate(texts)), 0: "same line\n[assign]"}
