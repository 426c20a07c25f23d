"""Hard negatives against a comparison of all rows; vectors are made up at random."""

from __future__ import annotations

import math
import random

import pytest

from plantpulse.llm import hard_negatives as hn

SCHEMA = "id long, label int, vector array<double>, slot string"


def compare_all(rows, every):
    sound = {}
    for i, label, v, _ in rows:
        if i is None or label is None or v is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        row = (label, [math.floor(256 * x) for x in v])
        sound[i] = min(sound.get(i, row), row)
    found = set()
    for a, (label, x) in sound.items():
        if a % every:
            continue
        scores = sorted((-sum(p * q for p, q in zip(x, y)), i) for i, (_, y) in sound.items() if i != a)
        for s, p in [(s, i) for s, i in scores if sound[i][0] == label][:5]:
            near = [(t, i) for t, i in scores if sound[i][0] != label and 80 * -s <= 100 * -t <= 100 * -s]
            found |= {(a, p, rank, i, -s, -t) for rank, (t, i) in enumerate(near[:5], 1)}
    return found


def vectors(kind, n=400):
    draw = random.Random(7)
    centres = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    size = {"long": 1e6}.get(kind, 1)
    rows = []
    for i in range(n):
        c = draw.choice(centres)
        spread = 0 if kind == "copies" and i % 3 else 0.2
        rows.append((i, draw.randrange(3), [size * (x + draw.gauss(0, spread)) for x in (centres[0] if kind == "copies" and i % 3 else c)], "x"))
    return rows


@pytest.mark.parametrize("kind", ["groups", "copies", "long"])
def test_equals_comparison_of_all_rows(spark, monkeypatch, kind):
    monkeypatch.setattr(hn, "TILE_ROWS", 16)
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", 20)
    rows = vectors(kind)
    out = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), "id % 10 = 0")
    assert {tuple(r) for r in out.collect()} == compare_all(rows, 10)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(None, 1, [1.0] * 8, "x"), (500, None, [1.0] * 8, "x"), (600, 1, None, "x"), (700, 1, [nan] * 8, "x"), (800, 1, [1.0, -inf], "x"), (900, 1, [None, 1.0], "x")]
    short = [(1000, 1, [1.0, 0.5], "x"), (1001, 2, [], "x"), (3, 0, [0.1] * 8, "again"), (1100, 0, [0.0] * 8, "x")]
    rows = vectors("groups", 60) + odd + short
    out = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), "id % 10 = 0")
    assert {tuple(r) for r in out.collect()} == compare_all(rows, 10)
    for few in ([], odd[:3], vectors("groups", 1)):
        assert hn.hard_negatives(spark.createDataFrame(few, SCHEMA)).collect() == []


def test_far_leaves_are_passed_over():
    import numpy as np

    draw = np.random.default_rng(3)
    x = np.concatenate([draw.normal(0, 1, (50, 4)), draw.normal(1000, 1, (50, 4))]).astype(np.int64)
    tree = hn.fit(x)
    leaf = tree.leaf(x)
    far = leaf[-1]
    own = x[leaf == far].astype(float)
    d = tree.to_points(own, far)
    known = hn.Ranges(d.min(0), d.max(0), ((own**2).sum(1).min(), (own**2).sum(1).max()))
    anchors = hn.Rows(np.arange(100), np.zeros(100), x)
    window = np.full((100, 1), float((x[-1] ** 2).sum()) / 2)
    search = hn.Search(anchors, window, np.full((100, 1), np.inf), True, 5)
    possible = hn._possible(search, np.full((100, 1, 5), -np.inf), tree.to_points(x, far), known)
    assert len(possible) and possible.min() >= 50
