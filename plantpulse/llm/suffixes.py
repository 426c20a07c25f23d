"""Suffix sorting of a buffer of texts in two stages.

Suffixes smaller than their successor are sorted directly.  All others follow
from them: when the sorted suffixes are scanned in order, the suffix that is
one byte longer takes the next free place among those with its first byte.
"""

from __future__ import annotations

import numpy as np

#: Bytes compared at once, in units of texts of the given width.
_CHUNK = 1 << 16


def _windows(text: np.ndarray, width: int) -> np.ndarray:
    """Every ``width`` bytes of the buffer as one comparable value, without copying them."""
    size = len(text) - width + 1
    return np.ndarray((size,), dtype=f"S{width}", buffer=text, strides=(1,))


def sort_suffixes(text: np.ndarray, wanted: np.ndarray, width: int) -> np.ndarray:
    """The ``wanted`` positions in the order of their suffixes, compared over ``width`` bytes at least.

    ``text`` holds bytes above 0, with a 0 after each text and ``width`` zeros
    at its end.  ``wanted`` is a mask of its length.
    """
    # A suffix is smaller than its successor if the next different byte is larger.
    step = np.flatnonzero(text[1:] != text[:-1])
    rises = text[step + 1] > text[step]
    next_step = np.searchsorted(step, np.arange(len(text)))
    smaller = np.append(rises, True)[next_step]
    # An induced suffix needs its successors up to the next one that is sorted directly.
    direct = np.flatnonzero(smaller)
    starts = np.flatnonzero(wanted & ~np.append(wanted[1:], False))
    needed = np.concatenate([wanted, [False]]).astype(np.int32)
    reach = direct[np.minimum(np.searchsorted(direct, starts), len(direct) - 1)]
    edge = np.zeros(len(text) + 1, np.int32)
    np.add.at(edge, starts, 1)
    np.add.at(edge, reach + 1, -1)
    needed = (needed[:-1] + np.cumsum(edge[:-1])) > 0
    induced = needed & ~smaller

    seeds = np.flatnonzero(needed & smaller)
    seeds = seeds[seeds <= len(text) - width]
    seeds = seeds[np.argsort(_windows(text, width)[seeds], kind="stable")]
    by_byte = np.searchsorted(text[seeds], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        # The induced suffixes of a bucket come first; those that repeat its byte join as it is scanned.
        found = waiting[byte]
        last = np.concatenate(found) if found else seeds[:0]
        found = [last]
        while len(last):
            last = last[last > 0] - 1
            last = last[induced[last] & (text[last] == byte)]
            found.append(last)
        bucket = np.concatenate([*found, seeds[by_byte[byte] : by_byte[byte + 1]]])
        order.append(bucket)
        longer = bucket[bucket > 0] - 1
        longer = longer[induced[longer] & (text[longer] > byte)]
        longer = longer[np.argsort(text[longer], kind="stable")]
        cuts = np.flatnonzero(np.diff(text[longer])) + 1
        for part in np.split(longer, cuts) if len(longer) else []:
            waiting[text[part[0]]].append(part)
    order = np.concatenate(order)
    return order[wanted[order]]


def repeated(text: np.ndarray, wanted: np.ndarray, width: int) -> np.ndarray:
    """Wanted positions, ascending, whose ``width`` bytes also stand at another wanted position."""
    order = sort_suffixes(text, wanted, width)
    windows, twin = _windows(text, width), np.zeros(len(text), bool)
    for i in range(0, len(order) - 1, _CHUNK):
        part = order[i : i + _CHUNK + 1]
        own = windows[part]
        same = np.flatnonzero(own[1:] == own[:-1])  # the common prefix of neighbours reaches the width
        twin[part[same]] = True
        twin[part[same + 1]] = True
    return np.flatnonzero(twin)
