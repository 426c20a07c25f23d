"""Collocations against plain counting; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from plantpulse.llm import collocations as co

SCHEMA = "text string, lang string, phrase string"


def count_plainly(rows, least, top):
    counts, totals, out = defaultdict(Counter), Counter(), set()
    for text, lang, _ in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= frequent[p[i : i + k]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return out


def texts(n=300):
    draw = random.Random(5)
    words = ["a", "B", "b", "es", "en", "größe", "na", "na", "x%", " ", "I", "日本"] + [f"w{i}" for i in range(40)]
    made = []
    for i in range(n):
        own = draw.choices(words, k=draw.randrange(60))
        if i % 3 == 0:
            own[:0] = "one of the very same words again".split()
        gaps = draw.choices([" ", "  ", "\t", ". ", ",", "\n", "\r\n", "\x0b"], [20, 1, 1, 2, 1, 1, 1, 1], k=len(own))
        made.append(("".join(w + g for w, g in zip(own, gaps)), draw.choice(["en", "es", "und", None]), "x"))
    return made + [(None, "en", "x"), ("", None, "x"), (" .. ", "leer", "x"), ("na " * 3000, "en", "x"), *made[:5] * 3]


@pytest.mark.parametrize("sort_rows, text_bytes, hot", [(1 << 19, 4 << 20, 1 << 20), (7, 500, 1 << 20), (50, 500, 20)])
def test_equals_plain_counting(spark, monkeypatch, sort_rows, text_bytes, hot):
    monkeypatch.setattr(co, "HOT_PAIR", hot)
    monkeypatch.setattr(co, "SORT_ROWS", sort_rows)
    monkeypatch.setattr(co, "TEXT_BYTES", text_bytes)
    rows = texts()
    out = co.collocations(spark.createDataFrame(rows, SCHEMA), 5, 40)
    assert {tuple(r) for r in out.collect()} == count_plainly(rows, 5, 40)


def test_without_frequent_phrases(spark):
    assert co.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert co.collocations(spark.createDataFrame([("a b c", "en", "x"), (None, None, None)], SCHEMA)).collect() == []


def test_scores_beyond_64_bits(spark, monkeypatch):
    """Counts are given, as no test could hold so much text."""
    a = 3_000_000_000_000
    counts = spark.createDataFrame([("en", "a b", 2, a), ("en", "a", 1, a + 1), ("en", "b", 1, 2 * a)], "lang string, phrase string, words int, n long")
    totals = spark.createDataFrame([("en", 9 * a + 7)], "lang string, n long")
    monkeypatch.setattr(co, "phrase_counts", lambda docs, least: (counts, totals))
    assert [r["score"] for r in co.collocations(None).collect()] == [1000 * a * (9 * a + 7) // ((a + 1) * 2 * a)]
