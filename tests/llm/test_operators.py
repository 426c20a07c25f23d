"""Corpus operators against brute-force versions on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plantpulse.llm import decontamination, mixing, near_duplicates, repeats, repetition, sharding, suffixes, token_counts, toxicity, url_filter, warc

DOCS = "doc_id long, text string, source string, size string, row string, mix string"
RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choice("abcdefghij") for _ in range(RNG.randint(2, 8))) for _ in range(400)]


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY) + ("\n" if rng.random() < 0.1 else "") for _ in range(n))


def edited(text, every):
    words = text.split(" ")
    return " ".join("changed" + w if i % every == every - 1 else w for i, w in enumerate(words))


@pytest.fixture(scope="module")
def texts():
    """Null, empty, blank, short, repeated, very long, copied and edited texts."""
    base = prose(300, 1)
    out = [None, "", " \n\t ", "one", "two words", base, base, edited(base, 60), edited(base, 12), base.upper(), "x" * 3000, "ab" * 900]
    out += ["same line here\n" * 40, prose(60_000, 2), "é" * 500, base + "\n" + prose(300, 3)]
    return out + [prose(RNG.randint(40, 200), s) for s in range(10, 40)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "a", "b", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts_match_a_plain_count(docs, texts):
    got = {r["doc_id"]: r["quality"] for r in repetition.with_quality(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = words_of(text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        count = Counter(windows)
        inside = {k + d for k, w in enumerate(windows) if count[w] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        expected = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
        q = got[i]
        assert (q["n_words"], q["word_chars"], q["n_dup_lines"], q["n_repeat_words"]) == expected
        assert not (q["kept"] and q["base_failed"])
    assert got[5]["kept"] and not got[12]["kept"]
    assert repetition.drop_repetitive(docs).columns == docs.columns


def test_repeated_windows_count_in_long_texts_but_not_a_line_repeated_once(spark):
    passage, line = " ".join(prose(150, 800).split()), " ".join(prose(15, 801).split())
    flat = lambda n, seed: " ".join(prose(n, seed).split())
    texts = [
        f"{flat(400, 802)} {passage} {flat(300, 803)} {passage} {flat(100, 804)}",  # 14 % in repeated windows
        f"{line}\n{flat(70, 805)}\n{line}",
        f"{passage}\n{flat(700, 806)}\n{passage}",
        f"{passage}\n{flat(900, 807)}\n{passage}\n{flat(90, 808)}\n{passage}",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["quality"] for r in repetition.with_quality(docs).collect()}
    assert [got[k]["kept"] for k in range(4)] == [False, True, True, False]
    assert 0.1 < got[0]["dup_10gram_share"] < 0.2 and got[1]["dup_10gram_share"] == 0


def test_near_duplicate_groups_match_all_pairs(docs, texts):
    sets = []
    for text in texts:
        w = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    a, b, c = prose(80, 900), prose(80, 901), prose(80, 902)
    rows = [(4, a), (4, a), (None, a), (3, edited(a, 79)), (3, b), (7, b), (None, c), (None, c), (8, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = near_duplicates.drop_near_duplicates(docs)
    assert got.columns == docs.columns
    expected = [(3, edited(a, 79)), (3, b), (None, c), (8, None), (8, None)]
    assert Counter(map(tuple, got.collect())) == Counter(expected)


@pytest.mark.parametrize("hot", [0, repeats.HOT_KEY])
def test_repeated_passages_match_a_count_of_all_strings(docs, texts, monkeypatch, hot):
    monkeypatch.setattr(repeats, "HOT_KEY", hot)
    width, bodies = repeats.WIDTH, [(t or "").encode() for t in texts]
    count = Counter(b[k : k + width] for b in bodies for k in range(len(b) - width + 1))
    got = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}
    for i, b in enumerate(bodies):
        covered = np.zeros(len(b) + 1, int)
        for k in range(len(b) - width + 1):
            if count[b[k : k + width]] > 1:
                covered[k] += 1
                covered[k + width] -= 1
        kept = bytes(np.frombuffer(b, np.uint8)[np.cumsum(covered)[:-1] == 0]) if b else b""
        assert bytes(got[i]["text"]) == kept
        assert got[i]["n_bytes"] == len(b)


def test_suffixes_are_sorted():
    for seed in range(60):
        rng = np.random.default_rng(seed)
        parts = [rng.integers(97, 97 + rng.integers(1, 4), rng.integers(1, 30)).astype(np.uint8) for _ in range(4)]
        text = np.concatenate([x for p in parts for x in (p, [0])] + [np.zeros(6)]).astype(np.uint8)
        wanted = text > 0
        order = suffixes.sort_suffixes(text, wanted, 6)
        keys = [bytes(text[i : i + 6]) for i in order]
        assert sorted(order) == list(np.flatnonzero(wanted)) and keys == sorted(keys)


def test_benchmark_items_are_found_whole_edited_and_recased(spark):
    items = [(k, prose(30, 100 + k)) for k in range(5)] + [(9, None), (10, "a b")]
    held = [items[0][1], items[1][1].upper() + "!", edited(items[2][1], 8), " ".join(items[3][1].split(" ")[:4]), None, prose(80, 7)]
    rows = [(k, None if h is None else prose(50, 200 + k) + " " + h + " " + prose(50, 300 + k)) for k, h in enumerate(held)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 1), (2, 2)}
    exact = next(r for r in found if r["doc_id"] == 0)
    assert exact["similarity"] == 1 and exact["passage"] == items[0][1].strip()


def test_items_are_found_however_their_changes_are_spread(spark):
    items = [(k, prose(n, 400 + k)) for k, n in enumerate([5, 8, 9, 15, 15, 20, 20, 30, 40])]
    texts = [t for _, t in items[3:]]  # exact copies, which make the unchanged words more frequent
    texts += [edited(t, every) for _, t in items for every in (3, 4, 5, 6)]
    texts += [re.sub(r"(\S+\s+\S+)\s", r"\1 added ", t) for _, t in items]  # a word after every second one
    rows = [(d, prose(30, 500 + d) + " " + t + " " + prose(30, 600 + d)) for d, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = {}
    for k, item in items:
        for d, text in rows:
            numbers = {w: n for n, w in enumerate({*words_of(item), *words_of(text)})}
            own, words = (np.array([numbers[w] for w in words_of(t)]) for t in (item, text))
            share = decontamination.align(own, words)[0] / len(own)
            if share >= decontamination.LEAK:
                expected[d, k] = share
    assert len(expected) > 35 and {(r["doc_id"], r["item_id"]): r["similarity"] for r in found} == expected


def test_items_of_few_words_or_without_spaces_are_found(spark):
    items = ["中国最长的河流是哪一条？", "日本で一番高い山は何ですか", "แม่น้ำที่ยาวที่สุดในโลก", "Zugspitze", "golden ratio", "𠀀𠀁𠀂𠀃"]
    texts = [f"前文，{items[0]}后文", f"次の問い：{items[1]}。", f"ถาม{items[2]}ตอบ", "the ZUGSPITZE, again", "a golden-ratio", "x𠀀𠀁𠀂𠀃y"]
    texts += ["中国最大的河流是哪一条", "golden the ratio", "Zugspitzen"]
    table = lambda rows, name: spark.createDataFrame(list(enumerate(rows)), f"{name} long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.find_leaks(table(texts, "doc_id"), table(items, "item_id")).collect()}
    assert set(found) == {*((k, k) for k in range(6)), (6, 0)}
    assert all(found[k, k]["similarity"] == 1 for k in range(6)) and found[1, 1]["passage"] == items[1]


def test_blocks_of_items_are_bounded_by_bytes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 3000)
    sizes, init = [], decontamination.Items.__init__

    def noted(self, keys, texts):
        sizes.append(sum(map(len, texts)))
        init(self, keys, texts)

    monkeypatch.setattr(decontamination.Items, "__init__", noted)
    texts = [prose(n, 700 + n) for n in range(20, 50)]
    items = [(k, texts[k % 30 if k < 60 else 0]) for k in range(300)]  # one text stands 242 times
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == sorted((texts.index(t), k) for k, t in items)
    assert sum(sizes) == sum(map(len, texts)) and max(sizes) <= 3000 and len(sizes) > 1


def test_common_words_are_no_sign_of_a_short_item(spark):
    items = [(0, "what is the capital of france")]
    texts = ["so what is the matter here"] * 5 + ["and what is the capital of spain", "paris is the capital of france"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == {5, 6}


def test_mix_meets_its_targets(spark, docs):
    rows = [(i, prose(20 + i % 50, i), f"s{i % 4}" if i % 9 else None) for i in range(800)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.Mix(corpus).apply(corpus)
    by = got.groupBy("source").agg(F.sum(F.expr("mix.size * mix.copies")).alias("taken"), F.max("mix.target").alias("target"), F.max("mix.copies").alias("most"))
    for r in by.collect():
        assert abs(r["taken"] - r["target"]) <= 40 and r["most"] <= mixing.MAX_COPIES
    total = sum(len(words_of(t)) for _, t, _ in rows)
    assert abs(by.agg(F.sum("target")).first()[0] - total) < 1e-3
    assert mixing.mixed(docs).columns == docs.columns


def test_targets_beyond_the_limit_are_shared_again(spark):
    totals = spark.createDataFrame([("a", 1000), ("b", 10), (None, 100)], "source string, total long")
    got = {r["source"]: r["target"] for r in mixing.cyclic_targets(totals).collect()}
    assert got == {"a": 780.0, "b": 30.0, None: 300.0}


def test_cuts_give_the_smallest_largest_shard():
    rng = random.Random(3)
    for _ in range(200):
        sizes, shards = [rng.randint(0, 20) for _ in range(rng.randint(0, 12))], rng.randint(1, 4)
        cuts = [0, *sharding.cut_points(sizes, shards), len(sizes)]
        largest = max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:]))
        table = [[0] + [10**9] * len(sizes)]
        for _ in range(shards):
            table.append([min(max(table[-1][a], sum(sizes[a:b])) for a in range(b + 1)) for b in range(len(sizes) + 1)])
        assert cuts == sorted(cuts) and largest == table[-1][-1], (sizes, shards)


def test_slots_have_no_gaps_and_copies_stay_together(docs, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_CELL", 2)
    rows = sharding.with_shard(docs, 4).withColumn("group", sharding.text_group(F.col("text")))
    got = sharding.with_slots(rows).collect()
    for shard in range(4):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len({r["shard"] for r in got if r["doc_id"] in (5, 6)}) == 1 and len(got) == docs.count()


def test_url_rules(spark):
    urls = [None, "", "no scheme", "http://a.net", "http://a.net/", "HTTP://Blog.EXAMPLE.net/en/x?q#f", "http://xnet/", "http://example.com/de/1",
            "http://a.example.com/fr/", "https://w.org/fr/", "https://w.org/?/fr/", "http://net/1://2/", "http://a.net-x.net/", "x\n://b.net/\n"]
    want = [("", "", None), ("", "", None), ("", "", None), ("a.net", "", None), ("a.net", "/", "net/"), ("blog.example.net", "/en/x", "example.net/en/"),
            ("xnet", "/", None), ("example.com", "/de/1", "example.com/de/"), ("a.example.com", "/fr/", None), ("w.org", "/fr/", "org/fr/"),
            ("w.org", "/", None), ("net", "/1://2/", "net/"), ("a.net-x.net", "/", "net/"), ("b.net", "/\n", "net/")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["judged"]["host"], r["judged"]["path"], r["judged"]["rule"]) for r in url_filter.judge_urls(pages, url_filter.rule_table(spark)).collect()}
    assert got == dict(enumerate(want))


def test_archives_store_equal_payloads_once(spark, tmp_path):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 60
    html = [long, long, None, "", "short", "short", long + "x"]
    pages = spark.createDataFrame([(i, f"http://a/{i}\n" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    got = {r["page_id"]: r for r in warc.page_archive(spark, str(tmp_path)).collect()}
    for i, h in enumerate(html):
        data = (h or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("revisit", 1) if i == 0 else ("response", None))


def test_token_counts_equal_those_of_the_tokenizer():
    from tokenizers import Tokenizer, models, pre_tokenizers

    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR is not set")
    full = token_counts.load_vocabulary(path)
    tied = token_counts.Vocabulary(tuple((p, -1.0) for p in ["▁", "a", "b", "ab", "ba", "aba", "▁a", "bab", "▁▁"]), False)
    for vocabulary in (full, tied):
        pieces = [("<unk>", 0.0)] + [(f"<0x{b:02X}>", 0.0) for b in range(256)] * vocabulary.byte_fallback + list(vocabulary.pieces)
        tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=False)
        texts = ["".join(random.Random(s).choice("ab x\né日") for _ in range(60)) for s in range(200)] + [prose(100, 1), "  a  b ", " ", "def f(x):\n    if x:\n        return  1\n" + " " * 40 + "x   "]
        count = token_counts.Counter(vocabulary).text
        assert [count(t) for t in texts] == [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]


def test_toxicity_is_learned_for_texts_not_seen(spark):
    # Made-up sentences; the marked words stand for insults.
    rows = [(i, prose(40, 1000 + i) + (f" {['vilgor', 'mudrat'][i % 4 // 2]} " if i % 2 else " ") + prose(40, 5000 + i), i % 2) for i in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(frame.where("doc_id < 600"))
    scores = model.score(pa.array([t for _, t, _ in rows[600:]]))
    right = np.mean([(s >= toxicity.THRESHOLD) == bool(y) for s, (_, _, y) in zip(scores, rows[600:])])
    assert right > 0.95
    odd = toxicity.with_toxicity(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert odd[0]["toxicity"]["score"] == odd[1]["toxicity"]["score"]
    assert toxicity.fit(frame.limit(0)).score(pa.array(["a"]))[0] == 0.5


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert mixing.mixed(none).count() == 0
    assert sharding.with_shard(none).count() == 0
    assert repetition.with_quality(none).count() == 0
