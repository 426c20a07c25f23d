"""Rules that hold for whole corpora: odd ids and columns, targets, scores of alignments, and the pipeline as its stages by hand.

All texts are made up.
"""

from __future__ import annotations

import gzip
import hashlib
import random
import re
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from plantpulse.llm import decontamination, mixing, near_duplicates, repeats, repetition, sharding, toxicity, url_filter, warc

WORDS = [a + b + c for a in "bdfgkl" for b in "aeiou" for c in ("n", "rt", "ss")]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def best_local_alignment(a, b, match=1.0, other=-1.0):
    """Highest score of a local alignment of two word lists, by the plain table."""
    table, best = [[0.0] * (len(b) + 1) for _ in range(len(a) + 1)], 0.0
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (match if x == y else other), table[i - 1][j] + other, table[i][j - 1] + other)
            best = max(best, table[i][j])
    return best


def test_only_the_text_decides_which_documents_leak(spark):
    item = prose(20, 1)
    rows = [(None, "x " + item, "a"), ("d1", prose(30, 2), "b"), ("d1", item, "c"), (None, None, "d"), (None, prose(30, 3), "e")]
    docs = spark.createDataFrame(rows, "doc_id string, text string, text_key string")
    kept = decontamination.drop_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert {r["text_key"] for r in kept.collect()} == {"b", "d", "e"}


def test_leaks_are_those_that_a_plain_alignment_finds(spark):
    items = [(k, prose(16, 50 + k)) for k in range(4)]
    rows = []
    for i in range(40):
        words = items[i % 4][1].split()
        draw = random.Random(i)
        for at in draw.sample(range(16), i % 8):
            words[at] = "zz" + words[at]
        rows.append((i, " ".join([prose(12, 300 + i), *words, prose(12, 400 + i)])))
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in decontamination.find_leaks(docs, benchmark).collect()}
    for i, text in rows:
        share = best_local_alignment(text.split(), items[i % 4][1].split()) / 16
        if share >= 0.75:
            assert (i, i % 4) in found
        if share < 0.3:
            assert (i, i % 4) not in found


def test_targets_equal_filling_one_source_after_the_other(spark):
    draw = random.Random(1)
    sizes = {None: 70} | {f"s{i:03}": draw.choice([1, 5, 100, 3000]) for i in range(300)}
    got = {r["source"]: r["target"] for r in mixing.cyclic_targets(spark.createDataFrame(list(sizes.items()), "source string, total long")).collect()}
    weight = {s: 1 + i % 3 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    full = set()
    while True:
        level = (sum(sizes.values()) - sum(3 * sizes[s] for s in full)) / sum(w for s, w in weight.items() if s not in full)
        more = {s for s in sizes if s not in full and weight[s] * level > 3 * sizes[s]}
        if not more:
            break
        full |= more
    for s in sizes:
        assert got[s] == pytest.approx(3 * sizes[s] if s in full else weight[s] * level)


def test_urls_are_judged_like_rule_by_rule(spark):
    draw = random.Random(2)
    hosts, paths = ["net", "a.net", "b.a.net", "xa.net", "org", "c.org"], ["", "/", "/en", "/en/", "/en/x", "/de/"]
    rules = [(h, p, draw.choice(["allow", "block"])) for h in ("net", "a.net", "org") for p in ("/", "/en/", "/de/")]
    pages = [(i, f"http://{draw.choice(hosts)}{draw.choice(paths)}", "old") for i in range(400)]
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    out = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, judged string"), table)
    assert out.columns == ["page_id", "url", "judged"]
    for r in out.collect():
        host, slash, path = r["url"][7:].partition("/")
        fit = [(len(h + p), v) for h, p, v in rules if (host == h or host.endswith("." + h)) and (slash + path).startswith(p)]
        assert r["judged"]["verdict"] == (max(fit)[1] if fit else "allow")


def test_archive_dates_are_utc_and_shared_payloads_are_named(spark, tmp_path):
    long = "<p>same</p>" * 200
    pages = spark.createDataFrame([(i, None, long if i % 2 else "") for i in range(50)] + [(None, None, long)], "page_id long, url string, html string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        warc.write_archives(pages, str(tmp_path / "warc"), "run")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    text = "".join(gzip.open(p, "rt", newline="").read() for p in (tmp_path / "warc").glob("*.gz"))
    dates = {datetime.fromisoformat(d) for d in re.findall(r"WARC-Date: (\S+)", text)}
    assert all(abs((datetime.now(timezone.utc) - d).total_seconds()) < 600 for d in dates)
    assert text.count(long) == 1 and text.count("WARC-Refers-To-Page-ID: 49") == 25


def test_digest_of_what_repeats_leave(spark, tmp_path):
    shared, own = prose(120, 5), [prose(40, k) for k in range(3)]
    texts = [own[0] + " " + shared + " " + own[1], shared, own[2], None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    bodies = [(t or "").encode() for t in texts]
    width = repeats.WIDTH
    count = Counter(b[k : k + width] for b in bodies for k in range(len(b) - width + 1))
    for r in repeats.document_repeats(spark, str(tmp_path)).collect():
        b = bodies[r["doc_id"]]
        gone = {j for k in range(len(b) - width + 1) if count[b[k : k + width]] > 1 for j in range(k, k + width)}
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(b), len(gone), sum(j - 1 not in gone for j in gone))
        assert r["kept_sha256"] == hashlib.sha256(bytes(c for j, c in enumerate(b) if j not in gone)).hexdigest()


def test_symbols_and_base_rule(spark):
    texts = ["# a * b $ % & | < > " + prose(50, 1), prose(49, 2), prose(50, 3), "one two three " * 30, None]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, quality string")
    got = {r["doc_id"]: r["quality"] for r in repetition.with_quality(docs).collect()}
    assert [got[i]["n_symbols"] for i in range(5)] == [8, 0, 0, 0, 0]
    assert [got[i]["base_failed"] for i in range(5)] == [False, True, False, True, True]


def test_groups_equal_comparison_of_all_pairs(spark):
    """Templated texts: many share a passage, some also most of the rest."""
    draw, passage, texts = random.Random(4), prose(60, 9), []
    for i in range(700):
        own = prose(draw.choice([0, 8, 15, 30, 60]), i % 90).split()
        for at in draw.sample(range(len(own)), min(len(own), draw.choice([0, 1, 3]))):
            own[at] = f"w{i}"
        words = passage.split()[: draw.choice([40, 50, 60])] + own
        texts.append(" ".join(words))
    sets = [frozenset(tuple(w[k : k + 5]) for k in range(len(w) - 4)) for w in map(str.split, texts)]
    group = list(range(len(texts)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if 100 * common >= 75 * (len(a) + len(sets[j]) - common):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == {i: root(i) for i in range(len(texts))}


def test_toxicity_replaces_a_column_of_its_name(spark):
    model = toxicity.fit(spark.createDataFrame([], "doc_id long, text string, label int"))
    assert toxicity.with_toxicity(spark.createDataFrame([(1, "a", "old")], "doc_id long, text string, toxicity string"), model).columns == ["doc_id", "text", "toxicity"]


def test_pipeline_equals_its_stages_by_hand(spark, tmp_path):
    item = prose(25, 77)
    texts = [prose(80, i) for i in range(60)] + [prose(80, 3), prose(80, 4) + " more", prose(30, 5), prose(60, 70) + " " + item, "again and again " * 40, None]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns[: len(docs.columns)] == docs.columns
    clean = decontamination.drop_leaks(near_duplicates.drop_near_duplicates(repetition.drop_repetitive(docs)), benchmark)
    assert {r["doc_id"] for r in clean.collect()} == set(range(60))
    by_hand = sharding.with_shard(mixing.mixed(clean))
    assert Counter(map(tuple, out.collect())) == Counter(map(tuple, by_hand.collect()))
    assert out.select(F.countDistinct("doc_id")).first()[0] > 40
