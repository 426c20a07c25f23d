"""Quality rules: how much of a text is repetition.

Windows of several word counts are hashed with a rolling hash, and the
characters inside windows and lines that occurred before in the same text are
counted.  A text is rejected when too large a share of its characters is
such repetition, when it has few words, or when most of its words lie in
repeated three-word windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.columns import add_struct, free_name
from plantpulse.llm.hashing import find_words, groups_of, mix, shingles, stretch_hashes, text_buffer
from plantpulse.sources.tables import read_table

#: Largest share of word characters inside repeated windows, by words per window.
#: These are the commonly published limits.  A line that its text repeats just
#: once is left out, since boilerplate does so; LINE_LIMIT bounds such lines.
WINDOW_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of characters inside repeated lines.
LINE_LIMIT = 0.30
#: Fewest words of a text.
MIN_WORDS = 50
#: Largest share of words, in percent, inside three-word windows that occur twice or more.
REPEAT_WORDS_PERCENT = 50

#: Bytes of text measured at once; a dozen arrays of 8 bytes a word go with them.
PART_BYTES = 1 << 20

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars"]
_SHARES = [f"dup_{n}gram_share" for n in WINDOW_LIMITS] + ["dup_line_share"]
SCHEMA = ", ".join([f"{c} long" for c in _COUNTS] + [f"{c} double" for c in _SHARES] + ["base_failed boolean", "kept boolean"])


def _repeated(row: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Items with an equal one in the same row, ascending, and whether an equal one precedes each."""
    key = mix(h ^ mix(row.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    twin = np.zeros(len(h), bool)
    twin[order[1:]] = same
    twin[order[:-1]] |= same
    twins = np.flatnonzero(twin)
    first = np.zeros(len(twins), bool)
    first[np.unique(key[twins], return_index=True)[1]] = True
    return twins, ~first


def _covered(at: np.ndarray, n: int, words: int) -> np.ndarray:
    """Words that lie in one of the windows of ``n`` words that begin at ``at``."""
    edge = np.zeros(words + 1, dtype=np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + n, -1)
    return np.cumsum(edge[:-1]) > 0


def _measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    rows = len(offsets) - 1
    words = find_words(data, offsets)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = points[words.end] - points[words.start]
    total = lambda row, x: np.bincount(row, weights=x, minlength=rows).astype(np.int64)
    out = {"n_words": np.bincount(words.row, minlength=rows), "word_chars": total(words.row, chars)}
    marks = np.concatenate([[0], np.cumsum(SYMBOLS[data])])
    out["n_symbols"] = marks[offsets[1:]] - marks[offsets[:-1]]

    # A line begins with its text or after a line feed, and counts if it holds a word.
    feeds = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate([offsets[:-1], feeds + 1]))
    start = start[start < len(data)]
    row = np.searchsorted(offsets, start, side="right") - 1
    feed = np.append(feeds, len(data))[np.searchsorted(feeds, start)]
    end = np.minimum(feed, offsets[row + 1])
    full = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, row = start[full], end[full], row[full]
    h = stretch_hashes(data, start, end)
    twins, again = _repeated(row, h)
    later = np.zeros(len(row), bool)
    later[twins] = again
    length = points[end] - points[start]
    out["n_dup_lines"] = total(row, later)
    out["dup_line_chars"] = total(row, length * later)
    out["dup_line_share"] = out["dup_line_chars"] / np.maximum(total(row, length), 1)

    _, group, times = np.unique(np.stack([row[twins].astype(np.uint64), h[twins]]), axis=1, return_inverse=True, return_counts=True)
    once = twins[again & (times[group.ravel()] == 2)]
    edge = np.zeros(len(chars) + 1, np.int64)
    np.add.at(edge, np.searchsorted(words.start, start[once]), 1)
    np.add.at(edge, np.searchsorted(words.start, end[once]), -1)
    counted = chars * (np.cumsum(edge[:-1]) == 0)

    at, h = shingles(words, 3)
    at = at[_repeated(words.row[at], h)[0]]
    out["n_repeat_words"] = total(words.row, _covered(at, 3, len(chars)))
    for n in WINDOW_LIMITS:  # a longer window repeats only where the shorter one at its place does
        at, h = shingles(words, n, at)
        twins, later = _repeated(words.row[at], h)
        at = at[twins]
        out[f"dup_{n}gram_share"] = total(words.row, counted * _covered(at[later], n, len(chars))) / np.maximum(out["word_chars"], 1)
    return out


def _batch(text: pa.Array) -> pa.Array:
    data, offsets = text_buffer(text)
    parts = [_measure(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]) for i, j in groups_of(offsets, PART_BYTES)]
    m = {c: np.concatenate([p[c] for p in parts]) if parts else np.zeros(0) for c in [*_COUNTS, *_SHARES]}
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > REPEAT_WORDS_PERCENT * m["n_words"])
    over = m["dup_line_share"] > LINE_LIMIT
    for n, limit in WINDOW_LIMITS.items():
        over |= m[f"dup_{n}gram_share"] > limit
    columns = [pa.array(m[c].astype(np.int64)) for c in _COUNTS] + [pa.array(m[c].astype(float)) for c in _SHARES]
    return pa.StructArray.from_arrays([*columns, pa.array(failed), pa.array(~failed & ~over)], [*_COUNTS, *_SHARES, "base_failed", "kept"])


def with_quality(docs: DataFrame, name: str = "quality") -> DataFrame:
    """``docs`` with a struct of repetition measures and the verdict ``kept``.

    Needs a string column ``text``; all rows and columns are kept.  A null or
    empty text has zero counts and fails for want of words.  A text as long
    as memory allows is measured whole.  Equal rows get equal measures, and
    an empty input gives an empty result.
    """
    return add_struct(docs, name, SCHEMA, _batch)


def drop_repetitive(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with their columns unchanged."""
    name = free_name(docs, "quality")
    return with_quality(docs, name).where(F.col(f"{name}.kept")).drop(name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_quality(docs).select("doc_id", "quality.*")
