"""Word and byte-window hashes over whole Arrow batches in numpy.

A text column arrives as one buffer of UTF-8 bytes with an offset per
document, so words are found and hashed for thousands of documents at once
without creating a Python object per word.

The hash of a byte string is a polynomial over 64-bit integers: each byte is
replaced by a fixed random number and weighted by a power of an odd base.
Differences of running sums give the hash of any stretch.  Two different
strings among a billion share a hash with a probability of about 3 in 100.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once.  Longer input is hashed in blocks, which bounds memory.
BLOCK = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

#: Space, tab, line feed, vertical tab, form feed and carriage return end a word.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Everything but ASCII letters, digits and bytes of non-ASCII characters ends a word.
PUNCTUATION = ~np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
#: Code points below 65536 of scripts that put no spaces between words: Thai, Lao,
#: Tibetan, Burmese, Khmer, kana and Chinese characters.
UNSPACED = np.zeros(1 << 16, bool)
for _a, _b in [(0x0E00, 0x1000), (0x1000, 0x10A0), (0x1780, 0x1800), (0x3005, 0x3008), (0x3040, 0x3100), (0x31F0, 0x3200), (0x3400, 0x4DC0), (0x4E00, 0xA000), (0xF900, 0xFB00), (0xFF66, 0xFFA0)]:
    UNSPACED[_a:_b] = True
#: Their punctuation and spaces.
UNSPACED_MARKS = np.zeros(1 << 16, bool)
UNSPACED_MARKS[[c for a, b in [(0x3000, 0x3100), (0xFF00, 0xFFF0)] for c in range(a, b) if unicodedata.category(chr(c))[0] in "PSZ"]] = True
#: A-Z mapped to a-z, all other bytes kept.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all their bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LOWER_BYTES = _BYTES[LOWER]


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _BASE_INVERSE):
        p = np.full(BLOCK + 1, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string or binary column and the offsets of its rows; nulls are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    if len(offsets) == 0:
        return data[:0], np.zeros(1, dtype=np.int64)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_offsets(column: pa.Array) -> np.ndarray:
    """The offsets of :func:`text_buffer`, without a copy of the bytes."""
    return np.concatenate([[0], np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)])


def groups_of(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Row ranges [i, j) of about ``size`` bytes each; a longer row is a range of its own."""
    i, rows = 0, len(offsets) - 1
    while i < rows:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1)
        yield i, j
        i = j


def stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hashes of the byte strings ``data[starts[i]:ends[i]]``; ``starts`` must not descend."""
    table = _LOWER_BYTES if lower else _BYTES
    up, down = _powers()
    out = np.zeros(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = max(i + 1, int(np.searchsorted(starts, base + BLOCK // 2, side="right")))
        # Rows that reach beyond the block are left for the next block or, alone, hashed piecewise.
        over = np.flatnonzero(ends[i:j] > base + BLOCK)
        if len(over):
            j = i + max(1, int(over[0]))
        stop = int(ends[i:j].max())
        if stop > base + BLOCK:
            total, weight = 0, 1
            for at in range(base, stop, BLOCK):
                piece = data[at : min(stop, at + BLOCK)]
                total += weight * int((table[piece] * up[: len(piece)]).sum(dtype=np.uint64))
                weight = weight * int(up[BLOCK]) % (1 << 64)
            out[i] = total % (1 << 64)
        else:
            sums = np.zeros(stop - base + 1, dtype=np.uint64)
            np.cumsum(table[data[base:stop]] * up[: stop - base], out=sums[1:])
            s = starts[i:j] - base
            out[i:j] = (sums[ends[i:j] - base] - sums[s]) * down[s]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    """Words of several documents in reading order."""

    row: np.ndarray  #: index of the document
    start: np.ndarray  #: first byte in the buffer
    end: np.ndarray  #: byte after the last one
    hash: np.ndarray  #: 64-bit hash of the word's bytes


def _split_unspaced(data: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Bytes where a character of an unspaced script begins or has just ended; takes their punctuation out of ``inside``."""
    edge = np.zeros(len(data) + 4, bool)
    lead = np.flatnonzero(data >= 0xE0)
    lead = lead[lead + 2 < len(data)]
    a, b, c = (data[lead + k].astype(np.int64) for k in range(3))
    code = np.where(a < 0xF0, (a & 15) << 12 | (b & 63) << 6 | c & 63, 0)
    for own, size in ((lead[UNSPACED[code]], 3), (lead[(a == 0xF0) & (b >= 0xA0)], 4)):  # rarer Chinese characters have four bytes
        edge[own] = edge[own + size] = True
    marks = lead[UNSPACED_MARKS[code]]
    for k in range(3):
        inside[marks + k] = False
    return edge[: len(data)]


def find_words(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE, lower: bool = False, unspaced: bool = False
) -> Words:
    """Maximal runs of bytes that are no separators; no run crosses documents.

    With ``unspaced``, each character of a script without spaces is a word.
    """
    inside = ~separators[data]
    edge = _split_unspaced(data, inside) if unspaced else np.zeros(len(data), bool)
    filled = np.flatnonzero(offsets[1:] > offsets[:-1])
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:]
    first[offsets[filled]] = inside[offsets[filled]]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | edge[1:]
    last[offsets[filled + 1] - 1] = inside[offsets[filled + 1] - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(row, start, end, stretch_hashes(data, start, end, lower))


def shingles(words: Words, n: int, at: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window of ``n`` words within a document.

    ``at`` limits the windows to those that begin at the given words.
    """
    last = len(words.hash) - n
    at = np.arange(max(0, last + 1)) if at is None else at[at <= last]
    at = at[words.row[at] == words.row[at + n - 1]]
    h = words.hash[at]
    for k in range(1, n):
        h = h * _BASE + words.hash[at + k]
    return at, mix(h)


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` bytes of a buffer of at most BLOCK bytes."""
    up, down = _powers()
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * down[: len(data) - width + 1])
