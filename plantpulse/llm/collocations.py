"""Phrases whose words stand together more often than chance.

Phrases are counted by sorting: every word begins a suffix of up to five
words, and suffixes that begin alike are adjacent once sorted.  Suffixes are
routed by their leading words, so all that begin alike meet in one task.
There a multikey three-way quicksort splits them at the word in turn into
smaller, equal and greater ones.  The size of an equal part is the count of
the phrase up to that word; parts too small to hold a frequent phrase are
abandoned unsorted.

Two passes before that count single words and pairs of frequent words.  Their
frequent ones are marked in bitmaps of fixed size, and a suffix is cut where a
pair in it is rare.  That loses no frequent phrase, as none holds a rare pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.llm.columns import map_batches
from plantpulse.llm.hashing import find_words, groups_of, mix, stretch_hashes, text_buffer, text_offsets
from plantpulse.session import new_run_dir
from plantpulse.sinks.tables import stage
from plantpulse.sources.tables import read_table

MAX_WORDS = 5
#: Phrases that occur less often are no candidates.
MIN_COUNT = 100
#: Phrases listed for each language.
TOP = 2000
NO_LANG = "und"

#: Characters that end a piece: a phrase does not go beyond them.
PIECE_END = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
SEPARATORS = PIECE_END | np.isin(np.arange(256), list(b" \t"))

#: Bits of a bitmap of hashes, as a power of two.  More frequent pairs than it
#: can tell apart only mean that fewer suffixes are cut.
BITS = 26
#: Bytes of text tokenized at once, and suffixes sorted at once.
TEXT_BYTES, SORT_ROWS = 2 << 20, 1 << 18
#: Suffixes are routed by their first two words.  A pair that occurs this often is
#: split among tasks by the third word, and their counts of the pair are added up.
HOT_PAIR = 1 << 20
#: Hashes of pairs keep so many bits, which is enough to tell the frequent ones apart.
PAIR_BITS = 40


class Tokens(NamedTuple):
    """Words of several texts in reading order."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    lang: np.ndarray  #: index into ``langs``
    hash: np.ndarray  #: of language and word
    joined: np.ndarray  #: whether the next word stands in the same piece
    langs: pa.Array


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Tokens]:
    for batch in batches:
        for i, j in groups_of(text_offsets(batch.column("text")), TEXT_BYTES):
            part = batch.slice(i, j - i)
            data, offsets = text_buffer(part.column("text"))
            langs = part.column("lang").dictionary_encode()
            words = find_words(data, offsets, SEPARATORS, lower=True)
            names, at = text_buffer(langs.dictionary)
            lang = langs.indices.to_numpy()[words.row]
            h = mix(words.hash * np.uint64(3) + stretch_hashes(names, at[:-1], at[1:])[lang]) if len(lang) else words.hash
            ends = np.cumsum(PIECE_END[data], dtype=np.int32)[words.start] if len(lang) else lang
            joined = np.zeros(len(h), bool)
            joined[:-1] = (ends[1:] == ends[:-1]) & (words.row[1:] == words.row[:-1])
            lowered = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
            yield Tokens(lowered, words.start, words.end, lang, h, joined, langs.dictionary)


def _distinct(h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, where each stands first, and how often it occurs."""
    return np.unique(h, return_index=True, return_counts=True)


def _phrases(t: Tokens, at: np.ndarray, size: np.ndarray) -> pa.Array:
    """Texts of the phrases of ``size`` words that begin at the words ``at``, single spaces between the words."""
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    word = np.repeat(at, size) + place
    # A space precedes all words but the first.
    width = t.end[word] - t.start[word] + (place > 0)
    stop = np.cumsum(width)
    source = np.arange(width.sum(), dtype=np.int32)
    source += np.repeat((t.end[word] - stop).astype(np.int32), width)
    text = t.data[source]
    text[(stop - width)[place > 0]] = 32
    bounds = np.concatenate([[0], stop[np.cumsum(size) - 1]]) if len(at) else np.zeros(1)
    return pa.StringArray.from_buffers(len(at), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(text))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for t in _tokens(batches):
        h, at, n = _distinct(t.hash)
        columns = [t.langs.take(pa.array(t.lang[at])), _phrases(t, at, np.ones(len(at), np.int64)), pa.array(n)]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of words that come one a row, as in the texts."""
    for t in _tokens(batches):
        yield pa.RecordBatch.from_arrays([pa.array(t.hash.view(np.int64))], ["hash"])


def _has(bits: np.ndarray, h: np.ndarray) -> np.ndarray:
    place = (h & np.uint64((1 << BITS) - 1)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def _pairs(t: Tokens, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of all pairs of frequent words."""
    known = _has(words, t.hash)
    at = np.flatnonzero(t.joined[:-1] & known[:-1] & known[1:])
    return at, mix(t.hash[at] * np.uint64(3) + t.hash[at + 1]) & np.uint64((1 << PAIR_BITS) - 1)


def _pair_counter(words: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in _tokens(batches):
            h, _, n = _distinct(_pairs(t, words)[1])
            yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), pa.array(n)], ["hash", "n"])

    return run


def _suffix_cutter(words: np.ndarray, pairs: np.ndarray, hot: np.ndarray):
    """Distinct suffixes of the parts of a text, cut before the first rare pair, with their counts and whether they begin with a hot pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in _tokens(batches):
            at, h = _pairs(t, words)
            goes_on = np.zeros(len(t.hash) + MAX_WORDS, bool)
            goes_on[at[_has(pairs, h)]] = True
            is_hot = np.zeros(len(t.hash), bool)
            is_hot[at[_has(hot, h)]] = True
            at = np.flatnonzero(goes_on)
            size, own = np.ones(len(at), np.int64), t.hash[at]
            for k in range(1, MAX_WORDS):
                longer = np.flatnonzero((size == k) & goes_on[at + k - 1])
                own[longer] = mix(own[longer] * np.uint64(3) + t.hash[at[longer] + k])
                size[longer] += 1
            _, first, n = _distinct(own + size.astype(np.uint64))
            at, size = at[first], size[first]
            columns = [pa.array(is_hot[at]), t.langs.take(pa.array(t.lang[at])), _phrases(t, at, size), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["hot", "lang", "phrase", "n"])

    return run


def equal_parts(words: np.ndarray, weight: np.ndarray, least: list[int]) -> Iterator[tuple[int, int, int]]:
    """Prefixes of ``d`` items that occur ``least[d - 1]`` times or more: a row that has it, ``d``, and its count.

    Each row of ``words`` holds the numbers of a suffix's items, with -1 after
    the last; ``weight`` says how often the suffix occurs.
    """
    parts = [(np.arange(len(words)), 0)] if len(words) else []
    while parts:
        part, depth = parts.pop()
        word = words[part, depth]
        pivot = word[len(word) // 2]
        same = word == pivot
        equal = part[same]
        if len(equal) < len(part):
            for other in (part[word < pivot], part[word > pivot]):
                if len(other) and weight[other].sum() >= least[depth]:
                    parts.append((other, depth))
        count = int(weight[equal].sum())
        if pivot >= 0 and count >= least[depth]:
            yield int(equal[0]), depth + 1, count
            if depth + 1 < words.shape[1]:
                parts.append((equal, depth + 1))


def _count_phrases(table: pa.Table, least: list[int]) -> pa.RecordBatch:
    """Counts of the phrases of two and more words that the suffixes of ``table`` begin with."""
    table = table.combine_chunks()
    split = pc.split_pattern(table["phrase"], " ").combine_chunks()
    size = pc.list_value_length(split).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(table)), size)
    # The language is the first item, so phrases of two languages never mix.
    ids = np.full((len(table), 1 + MAX_WORDS), -1, np.int32)
    ids[:, 0] = table["lang"].combine_chunks().dictionary_encode().indices.to_numpy()
    ids[row, 1 + np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = split.flatten().dictionary_encode().indices.to_numpy()
    found = [x for x in equal_parts(ids, table["n"].to_numpy(), least) if x[1] > 2]
    at, depth, n = np.array(found, np.int64).reshape(-1, 3).T
    rows = table.select(["lang", "phrase"]).take(pa.array(at)).combine_chunks()
    phrase = [" ".join(p.split(" ")[: d - 1]) for p, d in zip(rows["phrase"].to_pylist(), depth)]
    return pa.RecordBatch.from_arrays([pa.array(rows["lang"].to_pylist(), pa.string()), pa.array(phrase, pa.string()), pa.array(n)], ["lang", "phrase", "n"])


def _sorter(min_count: int):
    """Phrase counts of suffixes that arrive ordered by route."""
    whole, split, partial = [min_count] * (1 + MAX_WORDS), [1] * 3 + [min_count] * (MAX_WORDS - 2), [1] * (1 + MAX_WORDS)

    def count(table: pa.Table) -> Iterator[pa.RecordBatch]:
        # What begins with a hot pair goes on in other tasks, so that pair is counted whatever its share here.
        yield _count_phrases(table.filter(pc.invert(table["hot"])), whole)
        yield _count_phrases(table.filter(table["hot"]), split)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, going_on = [], 0, None
        for b in batches:
            held.append(b)
            rows += len(b)
            if rows < SORT_ROWS:
                continue
            table = pa.Table.from_batches(held)
            route = table["route"].to_numpy()
            cut = int(np.searchsorted(route, route[-1]))
            if cut == 0 or route[0] == going_on:
                # A route too long for one sort gives partial counts, so nothing in it is abandoned.
                yield _count_phrases(table, partial)
                held, rows, going_on = [], 0, route[-1]
            else:
                yield from count(table.slice(0, cut))
                held, going_on = table.slice(cut).to_batches(), None
                rows = len(table) - cut
        if rows:
            table = pa.Table.from_batches(held)
            if table["route"][0].as_py() == going_on:
                yield _count_phrases(table, partial)
            else:
                yield from count(table)

    return run


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """Bitmap of the last BITS bits of the column ``hash``, made by Spark in rows of 64 bits."""
    place = F.col("hash").bitwiseAND((1 << BITS) - 1)
    bit = F.expr("shiftleft(1L, cast(hash & 63 AS int))")
    rows = hashes.groupBy(F.shiftright(place, 6).alias("row")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(1 << (BITS - 6), np.int64)
    out[rows["row"].to_numpy()] = rows["bits"].to_numpy()
    return out.view(np.uint8)


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases of one to five words (``lang``, ``phrase``, ``words``, ``n``), and ``lang`` with its number of words ``n``.

    ``docs`` has ``text`` and ``lang``.  A-Z count as a-z.  A phrase lies
    between two marks of ``.,;:!?`` or line ends, and its words between spaces
    or tabs.  Overlapping occurrences all count.
    """
    folder = new_run_dir(docs.sparkSession, "collocations")
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANG)).alias("lang"), "text")
    words = map_batches(docs, _count_words, "lang string, phrase string, n long")
    words = stage(words.groupBy("lang", "phrase").agg(F.sum("n").alias("n")), f"{folder}/words")
    frequent = words.where(F.col("n") >= min_count)
    known = _bitmap(map_batches(frequent.select("lang", F.col("phrase").alias("text")), _hash_words, "hash long"))
    pairs = map_batches(docs, _pair_counter(known), "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    pairs = stage(pairs.where(F.col("n") >= min_count), f"{folder}/pairs")
    cutter = _suffix_cutter(known, _bitmap(pairs), _bitmap(pairs.where(F.col("n") >= HOT_PAIR)))
    suffixes = map_batches(docs, cutter, "hot boolean, lang string, phrase string, n long")
    route = F.xxhash64("lang", F.expr("substring_index(phrase, ' ', if(hot, 3, 2))"))
    ordered = suffixes.repartition(route).withColumn("route", route).sortWithinPartitions("route")
    parts = ordered.mapInArrow(_sorter(min_count), "lang string, phrase string, n long")
    longer = parts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    size = (F.regexp_count("phrase", F.lit(" ")) + 1).alias("words")
    counts = frequent.select("lang", "phrase", F.lit(1).alias("words"), "n").unionByName(longer.select("lang", "phrase", size, "n"))
    return stage(counts, f"{folder}/counts"), words.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much oftener they occur than their parts suggest.

    A phrase of ``a`` occurrences is cut in two where its score
    ``floor(1000 * a * n / (l * r))`` is lowest: ``l`` and ``r`` count the
    parts, ``n`` all words of the language.  A phrase that occurs only inside
    one longer frequent phrase is left out.  Ties go to the more frequent
    phrase, then by bytes.  Columns: ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n``, ``score``.

    A null lang counts as ``und`` and a null text as empty.  Repeated rows
    count as often as they stand.  Other columns are ignored; without frequent
    phrases the result is empty.
    """
    counts, totals = phrase_counts(docs, min_count)
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    # All shorter phrases inside a phrase, each with its most frequent longer one.
    split = phrases.select("lang", "a", "words", F.split("phrase", " ").alias("w"))
    inner = split.where("words > 2").select("*", F.explode(F.expr("sequence(2, words - 1)")).alias("size"))
    inner = inner.select("lang", "a", "w", "size", F.explode(F.expr("sequence(1, words - size + 1)")).alias("at"))
    inner = inner.groupBy("lang", F.expr("array_join(slice(w, at, size), ' ')").alias("phrase")).agg(F.max("a").alias("longer"))
    free = phrases.join(inner, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a").drop("longer")

    cuts = free.select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    part = lambda side, n: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang")
    # Products pass 64 bits; decimals of 38 digits hold them exactly, and DIV rounds down.
    score = F.expr("(1000BD * cast(a AS decimal(17,0)) * cast(n AS decimal(17,0))) DIV (cast(l AS decimal(18,0)) * cast(r AS decimal(18,0)))")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    best = scored.groupBy("lang", "phrase", "a", "n").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of every language in the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
