"""Remove long passages that stand more than once in a corpus.

A byte is removed if it lies in a string of ``width`` bytes that also begins
somewhere else.  Texts are cut into stretches so that equal strings always
fall into stretches with the same key: the smallest hash of the shorter
strings inside (a minimizer).  Only stretches whose key occurs again are
compared, by a suffix sort of the texts that share keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.columns import PART_BYTES, add_struct
from plantpulse.llm.hashing import BLOCK, groups_of, stretch_hashes, text_buffer, window_hashes
from plantpulse.llm.suffixes import repeated
from plantpulse.session import broadcast_if_small, new_run_dir
from plantpulse.sinks.tables import stage
from plantpulse.sources.tables import read_table

WIDTH = 400
#: Bytes hashed for the keys.  Texts that share less than this have no key in common.
KEY_WIDTH = 128
#: Bytes of stretches sorted at once.
SORT_BYTES = 3 << 19
#: Keys with more different stretches are resolved by counting their strings instead.
HOT_KEY = 5000

STRETCHES = "stretches array<struct<key:long,content:long,start:int,stop:int,inner:boolean>>"


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of at most BLOCK bytes: bytes, offsets of the texts in them, their rows and first bytes.

    A longer text comes in parts that overlap, so that each string of WIDTH bytes lies in one.
    """
    for i, j in groups_of(offsets, BLOCK // 2):
        if offsets[j] - offsets[i] <= BLOCK:
            yield data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], np.arange(i, j), np.zeros(j - i, np.int64)
            continue
        for at in range(offsets[i], offsets[j] - WIDTH + 1, BLOCK - WIDTH + 1):
            part = data[at : min(offsets[j], at + BLOCK)]
            yield part, np.array([0, len(part)]), np.array([i]), np.array([at - offsets[i]])


def _least(x: np.ndarray, n: int, least: np.ufunc = np.minimum) -> np.ndarray:
    """Smallest of every ``n`` neighbours."""
    span = 1
    while 2 * span <= n:
        x = least(x[:-span], x[span:])
        span *= 2
    return least(x[: len(x) - (n - span)], x[n - span :]) if span < n else x


def _stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, key, content hash, first byte, end, and whether the key stands in it more than once."""
    none = np.zeros(0, np.int64)
    if len(data) < WIDTH:
        return none, none, none, none, none, none.astype(bool)
    h = window_hashes(data, KEY_WIDTH)
    span = WIDTH - KEY_WIDTH + 1
    key = _least(h, span)
    row = np.searchsorted(offsets, np.arange(len(key)), side="right") - 1
    valid = np.arange(len(key)) + WIDTH <= offsets[row + 1]
    # A stretch is a run of strings with one key.
    new = valid.copy()
    new[1:] &= ~valid[:-1] | (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    last = valid.copy()
    last[:-1] &= ~valid[1:] | new[1:]
    start, stop = np.flatnonzero(new), np.flatnonzero(last) + WIDTH
    # Places whose hash is the key of some string; two neighbouring ones with
    # the same hash show that a stretch may repeat itself.
    full = np.concatenate([np.full(span - 1, key[0]), key, np.full(span - 1, key[-1])])
    places = np.flatnonzero(h == _least(full, span, np.maximum)[: len(h)])
    twin = np.flatnonzero(h[places[1:]] == h[places[:-1]])
    first, second = np.append(places[twin], len(data)), np.append(places[twin + 1], 2 * len(data))
    inner = second[np.searchsorted(first, start)] + KEY_WIDTH <= stop
    return row[start], key[start].view(np.int64), stretch_hashes(data, start, stop).view(np.int64), start, stop, inner


def _cut(text: pa.Array) -> pa.Array:
    """List of the stretches of every text."""
    data, offsets = text_buffer(text)
    parts = [[np.zeros(0, np.int64)] for _ in range(6)]
    for piece, own, rows, first in _pieces(data, offsets):
        row, key, content, start, stop, inner = _stretches(piece, own)
        shift = first[row] - own[row]
        for part, x in zip(parts, (rows[row], key, content, start + shift, stop + shift, inner)):
            part.append(x)
    row, key, content, start, stop, inner = map(np.concatenate, parts)
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_()]
    items = pa.StructArray.from_arrays(
        [pa.array(x).cast(t) for x, t in zip((key, content, start, stop, inner.astype(bool)), kinds)], ["key", "content", "start", "stop", "inner"]
    )
    bounds = pa.array(np.searchsorted(row, np.arange(len(offsets))), pa.int32())
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(bounds, items)], ["stretches"])


def _runs(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last number of every run of consecutive numbers."""
    cut = np.flatnonzero(np.diff(at) != 1)
    return at[np.append(0, cut + 1)], at[np.append(cut, len(at) - 1)]


def _sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans among stretches that arrive ordered by key (``key``, ``row``, ``start``, ``body``)."""

    def resolve(b: pa.RecordBatch) -> pa.RecordBatch:
        body, offsets = text_buffer(b.column("body"))
        # One is added to every byte, and a zero follows every stretch.
        size = np.diff(offsets)
        begin = offsets[:-1] + np.arange(len(size))
        text = np.zeros(len(body) + len(size) + WIDTH, np.uint8)
        text[np.arange(len(body)) + np.repeat(np.arange(len(size)), size)] = body + 1
        edge = np.zeros(len(text) + 1, np.int8)
        edge[begin] += 1
        edge[begin + size - WIDTH + 1] -= 1
        found = repeated(text, np.cumsum(edge[:-1], dtype=np.int8) > 0, WIDTH)
        if not len(found):
            found = found[:0]
            first = last = found
        else:
            first, last = _runs(found)
        k = np.searchsorted(begin, first, side="right") - 1
        shift = b.column("start").to_numpy()[k] - begin[k]
        spans = [b.column("row").take(pa.array(k)), pa.array((first + shift).astype(np.int32)), pa.array((last + shift + WIDTH).astype(np.int32))]
        return pa.RecordBatch.from_arrays(spans, ["row", "start", "stop"])

    held: list[pa.RecordBatch] = []
    for b in batches:
        held.append(b)
        if sum(x.nbytes for x in held) < SORT_BYTES:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        key = table["key"].to_numpy()
        whole = int(np.searchsorted(key, key[-1]))  # the last key may go on in the next batch
        done = 0
        sizes = np.cumsum(pc.binary_length(table["body"]).to_numpy())
        while done < whole:
            limit = np.searchsorted(sizes, (sizes[done - 1] if done else 0) + SORT_BYTES)
            end = int(np.searchsorted(key, key[min(limit, whole - 1)], side="right"))
            yield resolve(table.slice(done, min(end, whole) - done).combine_chunks().to_batches()[0])
            done = min(end, whole)
        held = table.slice(whole).to_batches()
    if held and sum(map(len, held)):
        yield resolve(pa.Table.from_batches(held).combine_chunks().to_batches()[0])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and place of every string of WIDTH bytes in the stretches."""
    for b in batches:
        for row, start, body in zip(b.column("row").to_pylist(), b.column("start").to_pylist(), b.column("body").to_pylist()):
            data = np.frombuffer(body, np.uint8)
            first = np.arange(len(data) - WIDTH + 1)
            h = stretch_hashes(data, first, first + WIDTH).view(np.int64)
            columns = [pa.array(h), pa.array(np.full(len(h), row)), pa.array((first + start).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["string", "row", "start"])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Spans of repeated bytes, which may overlap: ``row``, ``start``, ``stop``.

    ``texts`` has ``row`` (equal in equal rows only) and ``text``.
    """
    folder = new_run_dir(texts.sparkSession, "repeats")
    cut = add_struct(texts, "cut", STRETCHES, _cut)
    stretches = stage(cut.select("row", F.inline("cut.stretches")), f"{folder}/stretches")

    # Equal stretches become one; where there are several, all of their bytes are repeated.
    kinds = stretches.groupBy("key", "content").agg(F.count("*").alias("n"), F.max("inner").alias("inner"), F.min(F.struct("row", "start", "stop")).alias("at"))
    kinds = stage(kinds, f"{folder}/kinds")
    copied = kinds.where("n > 1").select("key", "content")
    copies = stretches.join(copied, ["key", "content"]).select("row", "start", "stop")

    # The others can only share strings with different stretches of their key, or repeat themselves.
    keys = kinds.groupBy("key").agg(F.count("*").alias("kinds"), F.min("n").alias("fewest"), F.max("inner").alias("inner"))
    keys = keys.where("fewest = 1 AND (kinds > 1 OR inner)").select("key", "kinds")
    open_ = stage(kinds.join(keys, "key").select("key", "kinds", "at.*"), f"{folder}/open")
    rows = broadcast_if_small(open_.select("row").distinct())
    wanted = open_.groupBy("row").agg(F.collect_list(F.struct("key", "kinds", "start", "stop")).alias("parts"))
    bodies = (
        texts.join(rows, "row", "left_semi")
        .dropDuplicates(["row"])
        .join(wanted, "row")
        .select("row", F.col("text").cast("binary").alias("text"), F.explode("parts").alias("part"))
        .select("row", "part.*", F.expr("substring(text, part.start + 1, part.stop - part.start)").alias("body"))
        .drop("stop")
    )
    bodies = stage(bodies, f"{folder}/bodies")
    ordered = bodies.where(F.col("kinds") <= HOT_KEY).repartition("key").sortWithinPartitions("key").select("key", "row", "start", "body")
    sorted_ = ordered.mapInArrow(_sort, "row long, start int, stop int")
    strings = bodies.where(F.col("kinds") > HOT_KEY).select("row", "start", "body").mapInArrow(_strings, "string long, row long, start int")
    strings = strings.distinct()
    again = strings.groupBy("string").count().where("count > 1").select("string")
    counted = strings.join(again, "string").select("row", "start", (F.col("start") + WIDTH).alias("stop"))
    return copies.unionByName(sorted_).unionByName(counted)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the spans of every text and take them out."""
    parts = (b.slice(i, j - i) for b in batches for i, j in groups_of(text_buffer(b.column("text"))[1], PART_BYTES))
    for b in parts:
        rest, spans = [], []
        for text, found in zip(b.column("text").to_pylist(), b.column("spans").to_pylist()):
            kept, at, own = [], 0, []
            for s in sorted((s["start"], s["stop"]) for s in found or ()):
                if own and s[0] <= own[-1][1]:
                    own[-1][1] = max(own[-1][1], s[1])
                else:
                    own.append([*s])
            for start, stop in own:
                kept.append(text[at:start])
                at = stop
            rest.append(b"".join([*kept, (text or b"")[at:]]))
            spans.append([{"start": a, "stop": z} for a, z in own])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        at = {"text": pa.array(rest, pa.binary()), "spans": pa.array(spans, kind)}
        yield pa.RecordBatch.from_arrays([at.get(c, b.column(c)) for c in b.schema.names], b.schema.names)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, the rest of the ``text`` as bytes, and the removed ``spans``.

    ``docs`` has ``doc_id`` and ``text``.  Spans are byte ranges of the UTF-8
    text, apart and in order.  Null texts count as empty.  All rows stay;
    rows that repeat a document are copies of each other and are emptied if
    long enough.
    """
    folder = new_run_dir(docs.sparkSession, "repeats")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    merged = repeated_spans(docs.select("row", "text")).groupBy("row").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    merged = stage(merged, f"{folder}/spans")
    near = broadcast_if_small(merged.select("row"))
    none = F.lit(None).cast(merged.schema["spans"].dataType).alias("spans")
    touched = docs.join(near, "row", "left_semi").join(merged, "row").select(*docs.columns, "spans")
    both = docs.join(near, "row", "left_anti").select(*docs.columns, none).unionByName(touched)
    both = both.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.col("text").cast("binary").alias("text"), "spans")
    return both.mapInArrow(_without, both.schema)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is repeated, and the digest of the rest."""
    rest = remove_repeats(read_table(spark, tables_dir, "documents"))
    removed = (F.col("n_bytes") - F.octet_length("text")).alias("n_removed")
    return rest.select("doc_id", "n_bytes", removed, F.size("spans").cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"))
