"""Periodic runs and hard negatives against brute force, and the quality classifier on texts made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from wiplake.llm import hard_negatives, periodic, quality

CLASHING = "doc_id long, text string, n_runs string, runs string, label string, piece string, score string"


def documents(spark, texts, ids=None):
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "a", "b", "c", "d", "e") for i, t in zip(ids, texts, strict=True)], CLASHING)


def all_runs(words):
    """Rows ``start, length, period`` by trying every period at every place."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(6, 4 * q):
                found.setdefault((start, i + q), q)
            i += 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def repetitive_text(r):
    words = []
    for _ in range(r.randrange(6)):
        part = r.choices(["a", "B", "b", "한국", "word"][: r.randrange(1, 6)], k=r.choice([1, 2, 3, 7, 8, 9, 16, 17, 33, 70]))
        words += part * r.choice([1, 2, 4, 5]) + part[: r.randrange(len(part) + 1)]
        if r.random() < 0.3:
            words[r.randrange(len(words))] = "x"
    return "".join(w + r.choice([" ", "\n", "\t \r"]) for w in words)


def test_runs_are_those_of_brute_force(spark):
    r = random.Random(5)
    texts = [None, "", " \n ", "one", "a a a a a", "a a a a a a", "a a " * 9, "x " * 30_000]
    texts += [repetitive_text(r) for _ in range(150)]
    rows = periodic.without_repetition(documents(spark, texts)).collect()
    report = {row.doc_id: row for row in periodic.repetition_report(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        want = [(0, len(words), 1)] if len(words) > 10_000 else all_runs(words)
        assert [tuple(x) for x in row.runs] == want
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        text = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert row.text == text
        got = report[row.doc_id]
        most = min(want, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=None)
        figures = (*most, 1000 * most[1] // most[2]) if most else (None,) * 4
        assert (got.n_runs, got.start, got.length, got.period, got.exponent_milli) == (len(want), *figures)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in want)
        assert got.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert got.collapsed_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_runs_of_repeated_and_missing_rows(spark):
    rows = periodic.repetition_report(documents(spark, ["a b " * 5, "a b " * 5, "c"], [1, 1, None])).collect()
    assert sorted((row.doc_id or 0, row.n_runs) for row in rows) == [(0, 0), (1, 1), (1, 1)]
    assert periodic.repetition_report(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("dimensions", "largest"), [(1, 2**30), (64, 300), (3000, 10**6), (64, 2**27), (5, 1)])
def test_products_by_remainders_are_exact(dimensions, largest):
    r = np.random.default_rng(1)
    a, b = r.integers(-largest, largest + 1, (7, dimensions)), r.integers(-largest, largest + 1, (9, dimensions))
    assert (hard_negatives.inner_products(a, b).astype(object) == a.astype(object) @ b.astype(object).T).all()


def mined(vectors):
    """Hard negatives of every third vector by sorting all scores; rows are ``vec_id, whole numbers, label``."""
    found = []
    for own, x, label in vectors:
        if own % 3:
            continue
        order = sorted((-sum(p * q for p, q in zip(x, y, strict=True)), i, other) for i, y, other in vectors if len(y) == len(x))
        for high, positive, _ in [s for s in order if s[2] == label and s[1] != own][:5]:
            near = [s for s in order if s[2] != label and -30 * high <= -100 * s[0] <= -90 * high][:10]
            found += [(own, positive, k + 1, i, -high, -low) for k, (low, i, _) in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize("block", [4096, 40])
def test_negatives_are_those_of_brute_force(spark, monkeypatch, request, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    # Blocks must meet across partitions, which would otherwise be merged for so few rows.
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    r = random.Random(2)
    centres = [[r.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [x + r.gauss(0, 0.7) for x in centres[i % 4]], str(r.randrange(3)), "extra") for i in range(150)]
    # Equal vectors tie in every score.
    rows += [(200 + i, rows[3][1], str(i % 2), "extra") for i in range(40)]
    good = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows]
    odd = [(None, rows[0][1], "1"), (300, None, "1"), (301, rows[0][1], None), (303, [None] * 6, "1"), (306, [math.nan] * 6, "1"),
           (309, [math.inf] * 6, "1"), (312, [1e300] * 6, "1")]
    df = spark.createDataFrame(
        [*rows, rows[0], *((*x, "extra") for x in odd)], "vec_id long, embedding array<double>, label string, rank string"
    )
    got = hard_negatives.hard_negatives(df, F.col("vec_id") % 3 == 0)
    assert sorted(map(tuple, got.collect())) == mined(good)
    assert hard_negatives.hard_negatives(df.limit(0), F.col("vec_id") % 3 == 0).collect() == []


def test_quality_tells_unseen_texts_apart(spark):
    r = random.Random(4)
    words = ["".join(r.choices("abcdefghij", k=r.randrange(2, 8))) for _ in range(300)]
    good = lambda: " ".join(r.choices(words, k=r.randrange(40, 400)))
    bad = lambda: " ".join(w.upper() + "!!" for w in r.choices(words, k=r.randrange(40, 400)))
    texts = [bad() if i % 3 == 0 else good() for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(160)] + [(None, 1), (3, None)], "doc_id long, quality int")
    docs = documents(spark, [*texts, None, ""])
    classifier = quality.learn(docs, labels)
    scores = {row.doc_id: row.score for row in quality.score(docs, classifier).collect()}
    assert len(scores) == 242 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.3) == (i % 3 > 0) for i in range(160, 240))
    assert scores[240] == scores[241]


def test_quality_without_both_labels(spark):
    docs = documents(spark, ["a b", None])
    labels = lambda rows: spark.createDataFrame(rows, "doc_id long, quality int")
    scores = lambda rows: [row.score for row in quality.score(docs, quality.learn(docs, labels(rows))).collect()]
    assert min(scores([(0, 1)])) > 0.9 and max(scores([(0, 0)])) < 0.1
    assert scores([]) == pytest.approx([0.5, 0.5])
    assert quality.score(docs.limit(0), quality.Classifier((b"", b""))).collect() == []
