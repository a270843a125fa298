"""Removal of repeated passages against counting every window."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from lakeshore.llm import repeated_passages
from lakeshore.llm.repeated_passages import remove_repeats
from lakeshore.llm.word_index import WordIndex


def by_counting(texts, size):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    seen = Counter(tuple(w[k:k + size]) for w in words for k in range(len(w) - size + 1))
    out = []
    for w in words:
        gone = {j for k in range(len(w) - size + 1) if seen[tuple(w[k:k + size])] > 1 for j in range(k, k + size)}
        out.append((" ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone)))
    return out


def made_up_corpus(seed, count):
    """Invented texts with shared passages, near copies and periodic stretches."""
    draw = random.Random(seed)
    passages = [[f"p{draw.randrange(60)}" for _ in range(draw.randint(5, 90))] for _ in range(12)]
    texts = []
    for _ in range(count):
        words = []
        for _ in range(draw.randint(1, 5)):
            words += [f"w{draw.randrange(3000)}" for _ in range(draw.randint(0, 50))]
            words += draw.choice(passages)[draw.randint(0, 3):]
            words += draw.choice([[], [], ["la"] * draw.randint(1, 90), ["a", "b"] * draw.randint(1, 40)])
        if texts and draw.random() < 0.3:
            words = draw.choice(texts).split(" ")
            for _ in range(draw.randint(0, 3)):
                words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(("size", "frequent"), [(35, 1000), (35, 3), (10, 5), (4, 1000), (60, 1000)])
def test_matches_counting_every_window(spark, monkeypatch, size, frequent):
    monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
    monkeypatch.setattr(repeated_passages, "SHARD_WORDS", 2_000)
    texts = [*made_up_corpus(size, 250), "", None, " \t\n", "one", "x " * 34, "\x1c\x85   é\x0b日本 " * 20, " ".join(f"n{k}" for k in range(60_000)), "grün " * 3]
    rows = [(k, text, "clash", 1) for k, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, row string, spans int").repartition(5)
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeats(frame, size).collect()}
    assert got == dict(enumerate(by_counting(texts, size)))


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"w{k}" for k in range(40))
    frame = spark.createDataFrame([(1, text), (1, text), (None, text + " end"), (2, text[3:60])], "doc_id long, text string")
    assert sorted(map(tuple, remove_repeats(frame).collect()), key=str) == [(1, "", 40, 40), (1, "", 40, 40), (2, text[3:60], 17, 0), (None, "end", 41, 40)]
    assert remove_repeats(frame.where("doc_id > 5")).count() == 0


def test_index_finds_how_far_back_words_repeat():
    draw = np.random.default_rng(3)
    pieces = [draw.integers(1, 5, draw.integers(1, 60)) for _ in range(30)]
    text = np.concatenate([np.append(p, 0) for p in pieces])
    index = WordIndex(text, np.ones(len(text), np.int64))
    flat = "".join(chr(97 + w) for w in text)
    starts = np.cumsum([0] + [len(p) + 1 for p in pieces])[:-1]
    for start, piece in zip(starts, pieces, strict=True):
        for end in range(start, start + len(piece)):
            want = end + 1
            while want > start and end - want + 2 <= 48 and sum(flat.startswith(flat[want - 1:end + 1], k) for k in range(len(flat))) > 1:
                want -= 1
            assert index.repeated_back(np.array([end]), np.array([start]))[0] == want
