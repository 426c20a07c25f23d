"""Find benchmark items in training documents, copied, edited or paraphrased.

Smith-Waterman alignment compares an item with the words around its seeds in a
document.  Seeds are pairs of neighbouring words.  An alignment that scores n
has at least n - 1 pairs intact, since each change or gap costs a point and
parts at most one run of equal words.  So of an item's pairs the n - 2 most
frequent ones can be left out, and every leak still holds a seed.

The benchmark is the small side: it is sent to the executors in blocks of
bounded size, so documents are read where they lie and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.columns import free_name
from plantpulse.llm.hashing import PUNCTUATION, Words, find_words, groups_of, shingles, text_buffer
from plantpulse.session import broadcast_if_small, new_run_dir
from plantpulse.sinks.tables import stage
from plantpulse.sources.tables import read_table

SEED_WORDS = 2
#: Points of the alignment for an equal word, a changed word and a missing or added one.
EQUAL, CHANGED, GAP = 1, -1, -1
#: An item is leaked if its alignment reaches this share of a perfect one.
LEAK = 0.5
#: Fewest points of a leak.  Three common words in a row are no sign of a longer
#: item, so that few points count only near its rarest pair or a fourth of its words.
FEWEST = 3
#: Places of seeds in items, and cells of alignments, that are worked on at once.
PLACES, CELLS = 1 << 20, 1 << 18
#: Bytes of distinct item texts that one pass over the documents looks for, and
#: parts by hash of such an amount, of which blocks are made up.
BLOCK_BYTES, PARTS = 4 << 20, 64

SCHEMA = "doc_id long, key long, similarity double, passage string"


def align(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Best local alignment of two word sequences: its score and the end of its part of ``words``."""
    steps = np.arange(len(words) + 1) * -GAP
    row, best, end = np.zeros(len(words) + 1, np.int64), 0, 0
    for w in item:
        diagonal = row[:-1] + np.where(words == w, EQUAL, CHANGED)
        row = np.maximum(row + GAP, 0)
        np.maximum(row[1:], diagonal, out=row[1:])
        # Gaps within a row cost GAP a word, so the best one is a running maximum.
        row = np.maximum.accumulate(row + steps) - steps
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def best_scores(items: list[np.ndarray], stretches: list[np.ndarray]) -> np.ndarray:
    """Score of the best local alignment of each item with its stretch of words."""
    width = np.array([len(x) for x in stretches], np.int64)
    out, order, i = np.zeros(len(items), np.int64), np.argsort(-width, kind="stable"), 0
    while i < len(order):
        own = order[i : i + max(1, CELLS // int(width[order[i]] + 1))]
        i += len(own)
        # The fillers 0 and 1 equal no word and each other neither, so they add no points.
        words = np.zeros((len(own), width[own[0]]), np.uint64)
        item = np.ones((max(len(items[k]) for k in own), len(own), 1), np.uint64)
        for r, k in enumerate(own):
            words[r, : width[k]] = stretches[k]
            item[: len(items[k]), r, 0] = items[k]
        steps = np.arange(words.shape[1] + 1, dtype=np.int32) * -GAP
        row = np.zeros((len(own), words.shape[1] + 1), np.int32)
        best = np.zeros(len(own), np.int32)
        for w in item:
            diagonal = row[:, :-1] + np.where(words == w, np.int32(EQUAL), np.int32(CHANGED))
            row = np.maximum(row + GAP, 0)
            np.maximum(row[:, 1:], diagonal, out=row[:, 1:])
            row = np.maximum.accumulate(row + steps, axis=1) - steps
            np.maximum(best, row.max(axis=1), out=best)
        out[own] = best
    return out


def fewest_points(size: int, leak: float) -> int:
    """Points from which on an item of ``size`` words is leaked."""
    points = math.ceil(leak * size)
    return max(points - ((points - 1) / size >= leak), min(size, FEWEST))


class Seeds(NamedTuple):
    """Places of seeds in items, in the order of their hashes."""

    gram: np.ndarray
    item: np.ndarray
    place: np.ndarray
    rarest: np.ndarray  #: whether no pair of the item that occurs is rarer


class Items:
    """A block of benchmark items with their n-grams."""

    def __init__(self, keys: list[int], texts: list[str]):
        self.keys = keys
        data, offsets = text_buffer(pa.array(texts, pa.string()))
        words = find_words(data, offsets, PUNCTUATION, lower=True, unspaced=True)
        bounds = np.searchsorted(words.row, np.arange(len(keys) + 1))
        self.words = [words.hash[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        alone = bounds[:-1][np.diff(bounds) == 1]
        #: Lengths of the n-grams; an item of one word is its own.
        self.lengths = [SEED_WORDS, 1] if len(alone) else [SEED_WORDS]
        at, gram = zip(shingles(words, SEED_WORDS), shingles(words, 1, alone))
        at, self.gram = np.concatenate(at), np.concatenate(gram)
        self.item, self.place = words.row[at], at - bounds[words.row[at]]

    def seeds(self, frequency: dict[int, int], leak: float) -> Seeds:
        """The rarest n-grams of each item, as many as it takes for every leak to hold one."""
        often = np.array([frequency.get(g, 0) for g in self.gram.tolist()], np.int64)
        order = np.lexsort((self.gram, often, self.item))
        size = np.array([len(w) for w in self.words], np.int64)
        most = np.array([n - fewest_points(n, leak) + 1 if n else 0 for n in size.tolist()], np.int64)
        item = self.item[order]
        order = order[np.arange(len(order)) - np.searchsorted(item, item) < most[item]]
        order = order[np.argsort(self.gram[order], kind="stable")]
        order = order[often[order] > 0]
        item, often = self.item[order], often[order]
        least = np.full(len(size), np.iinfo(np.int64).max)
        np.minimum.at(least, item, often)
        return Seeds(self.gram[order], item, self.place[order], often == least[item])


def _hits(text: pa.Array, grams: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray, Words, np.ndarray, np.ndarray]]:
    """For each group of texts: first row, bytes, words, and the places and values of known n-grams."""
    data, offsets = text_buffer(text)
    mask = np.uint64((1 << 20) - 1)
    bits = np.zeros(1 << 20, bool)  # most n-grams are ruled out by 20 bits of their hash
    bits[grams & mask] = True
    for i, j in groups_of(offsets, 2 << 20):
        own = data[offsets[i] : offsets[j]]
        words = find_words(own, offsets[i : j + 1] - offsets[i], PUNCTUATION, lower=True, unspaced=True)
        found = []
        for n in lengths:
            at, h = shingles(words, n)
            maybe = np.flatnonzero(bits[h & mask])
            maybe = maybe[np.isin(h[maybe], grams)]
            found.append((at[maybe], h[maybe]))
        at, h = map(np.concatenate, zip(*found))
        order = np.argsort(at, kind="stable")
        yield i, own, words, at[order], h[order]


def _count(grams: np.ndarray, lengths: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [h for *_, h in _hits(b.column("text"), grams, lengths)]
            gram, n = np.unique(np.concatenate([grams[:0], *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(n.astype(np.int64))], ["gram", "n"])

    return run


def _pieces(row: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of hits with about PLACES places in items; a document is parted only if it has more alone."""
    total, i = np.concatenate([[0], np.cumsum(places)]), 0
    while i < len(row):
        j = max(i + 1, int(np.searchsorted(total, total[i] + PLACES, side="right")) - 1)
        if j < len(row):
            begin = int(np.searchsorted(row, row[j]))
            j = begin if begin > i else j
        yield i, j
        i = j


def _search(items: Items, seeds: Seeds, leak: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    grams = np.unique(seeds.gram)
    size = np.array([len(w) for w in items.words], np.int64)
    fewest = np.array([fewest_points(n, leak) if n else 1 for n in size.tolist()], np.int64)

    def leaks(words: Words, at: np.ndarray, h: np.ndarray) -> dict[tuple[int, int], tuple[float, int, int]]:
        """Similarity, first word and end of the best passage for each document and item."""
        found: dict[tuple[int, int], tuple[float, int, int]] = {}
        begin, end = np.searchsorted(seeds.gram, h), np.searchsorted(seeds.gram, h, side="right")
        for i, j in _pieces(words.row[at], end - begin):
            n = (end - begin)[i:j]
            seed = np.arange(n.sum()) + np.repeat(begin[i:j] - np.cumsum(n) + n, n)
            p, k = np.repeat(at[i:j], n), seeds.item[seed]
            row, start = words.row[p], p - seeds.place[seed]
            order = np.lexsort((start, k, row))
            row, k, start, rarest = row[order], k[order], start[order], seeds.rarest[seed[order]]
            # A leak has no more added words than points to lose.  Overlapping stretches are aligned as one.
            slack = size[k] - fewest[k]
            low = np.maximum(start - slack, np.searchsorted(words.row, row))
            high = np.minimum(start + size[k] + slack, np.searchsorted(words.row, row, side="right"))
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (k[1:] != k[:-1]) | (low[1:] > high[:-1])
            first = np.flatnonzero(new)
            row, k, low, high = row[first], k[first], low[first], high[np.append(first[1:], len(new)) - 1]
            common = (size[k] > FEWEST) & ~np.logical_or.reduceat(rarest, first)
            for c in range(0, len(row), CELLS >> 4):
                part = slice(c, c + (CELLS >> 4))
                score = best_scores([items.words[x] for x in k[part]], [words.hash[a:b] for a, b in zip(low[part], high[part])])
                for x in (c + np.flatnonzero(score >= fewest[k[part]])).tolist():
                    item, a = items.words[k[x]], int(low[x])
                    if common[x] and score[x - c] == FEWEST and np.isin(item, words.hash[a : high[x]]).sum() <= FEWEST:
                        continue
                    points, last = align(item, words.hash[a : high[x]])
                    share, key = points / (EQUAL * len(item)), (int(row[x]), int(k[x]))
                    if share > found.get(key, (0.0,))[0]:
                        _, back = align(item[::-1], words.hash[a : a + last][::-1])
                        found[key] = share, a + last - back, a + last
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, out = b.column("doc_id"), []
            for base, data, words, at, h in _hits(b.column("text"), grams, items.lengths):
                for (row, k), (share, first, end) in leaks(words, at, h).items():
                    passage = data[words.start[first] : words.end[end - 1]].tobytes().decode(errors="replace")
                    out.append((ids[base + row].as_py(), items.keys[k], share, passage))
            columns = list(zip(*out)) or [[], [], [], []]
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "key", "similarity", "passage"])

    return run


def _blocks(texts: DataFrame) -> Iterator[DataFrame]:
    """``texts`` (``key``, ``text``) in blocks of at most BLOCK_BYTES, or of one part if that is larger."""
    size = F.octet_length("text")
    parts = PARTS * (1 + (texts.agg(F.sum(size)).first()[0] or 0) // BLOCK_BYTES)
    texts = texts.withColumn("part", F.pmod("key", F.lit(parts)))
    begin = total = 0
    for r in texts.groupBy("part").agg(F.sum(size).alias("bytes")).orderBy("part").collect():
        if total and total + r["bytes"] > BLOCK_BYTES:
            yield texts.where(F.col("part").between(begin, r["part"] - 1))
            begin, total = r["part"], 0
        total += r["bytes"]
    yield texts.where(F.col("part") >= begin)


def find_leaks(docs: DataFrame, benchmark: DataFrame, leak: float = LEAK) -> DataFrame:
    """Pairs of documents and the benchmark items that they hold.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Returns ``doc_id``, ``item_id``, ``similarity`` (1 for an exact
    copy) and the best matching ``passage``.  Case and punctuation do not
    count.  Every pair with a similarity of at least ``leak`` is found, however
    the changes are spread, but for matches of fewer than FEWEST words or of so
    many common ones; items of up to FEWEST words are found only whole.  Each
    character counts as a word in scripts without spaces.  Null texts and
    texts without words match nothing.  Repeated rows give repeated pairs.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text", F.xxhash64("text").alias("key"))
    found = []
    for block in _blocks(items.select("key", "text").distinct()):
        own = block.orderBy("key", "text").collect()
        part = Items([r["key"] for r in own], [r["text"] for r in own])
        counts = docs.select("text").mapInArrow(_count(np.unique(part.gram), part.lengths), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
        # One row at most per n-gram of the block.
        frequency = {r["gram"] % (1 << 64): r["n"] for r in counts.collect()}
        found.append(docs.mapInArrow(_search(part, part.seeds(frequency, leak), leak), SCHEMA))
    ids = broadcast_if_small(items.select("key", "item_id"))
    return reduce(DataFrame.unionByName, found).join(ids, "key").select("doc_id", "item_id", "similarity", "passage")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item.

    Only the text decides, so ids may be null, repeat or have any type.
    """
    key = free_name(docs, "text_key")
    keyed = docs.withColumn(key, F.xxhash64("text"))
    leaks = find_leaks(keyed.select(F.col(key).alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias(key)).distinct()
    leaks = stage(leaks, f"{new_run_dir(docs.sparkSession, 'decontamination')}/leaks")
    return keyed.join(broadcast_if_small(leaks), key, "left_anti").drop(key)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and passages."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
