"""Suffix arrays of byte strings by induced sorting, in whole-array steps.

A suffix is of type S if it is smaller than the one after it, else L. Leftmost S suffixes (LMS)
cut the text into short substrings. Once these are in order, one pass through the buckets of first
bytes puts all L suffixes in place, and a second pass all S suffixes. Each bucket is induced as a
few array operations rather than byte by byte. Equal LMS substrings are told apart by the ranks of
what follows them, doubled until they differ or reach the depth asked for.
"""

from __future__ import annotations

import numpy as np


def _types(text: np.ndarray) -> np.ndarray:
    """True for S suffixes. The end of the text counts as smaller than any byte."""
    step = np.zeros(len(text), np.int8)
    step[:-1] = np.sign(text[1:].astype(np.int16) - text[:-1])
    step[-1] = -1
    decided = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(decided[::-1])[::-1]] > 0  # a run of one byte goes as its end does


def _induce(text: np.ndarray, small: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the LMS suffixes in order (of their substrings, or wholly)."""
    n = len(text)
    sizes = np.bincount(text, minlength=256)
    ends = np.cumsum(sizes)
    order = np.full(n, -1, np.int64)
    marks = np.bincount(text[lms], minlength=256)
    grouped = lms[np.argsort(text[lms], kind="stable")]
    cuts = np.concatenate([[0], np.cumsum(marks)])

    def place(before: np.ndarray, free: np.ndarray, way: int) -> None:
        """Put suffixes at the next free places of their buckets, upwards or downwards."""
        first = text[before]
        by = np.argsort(first, kind="stable")
        counts = np.bincount(first, minlength=256)
        rank = np.arange(len(before)) - np.repeat(np.cumsum(counts) - counts, counts)
        order[free[first[by]] + way * rank] = before[by]
        free += way * counts

    heads = ends - sizes
    place(np.array([n - 1]), heads, 1)
    for c in np.flatnonzero(sizes).tolist():
        at = ends[c] - sizes[c]
        while at < heads[c]:  # suffixes put here may put more into the same bucket
            now, at = order[at:heads[c]], heads[c]
            now = now[now > 0] - 1
            place(now[~small[now]], heads, 1)
        now = grouped[cuts[c]:cuts[c + 1]] - 1
        place(now[~small[now]], heads, 1)
    tails = ends - 1
    for c in np.flatnonzero(sizes)[::-1].tolist():
        at = ends[c] - 1
        while at > tails[c]:
            now, at = order[tails[c] + 1:at + 1][::-1], tails[c]
            now = now[now > 0] - 1
            place(now[small[now]], tails, -1)
        now = order[ends[c] - sizes[c]:heads[c]][::-1]
        now = now[now > 0] - 1
        place(now[small[now]], tails, -1)
    return order


def _names(text: np.ndarray, lms: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Rank of the substring from each LMS position to the next; equal substrings share a rank."""
    length = np.full(len(text), 0, np.int64)
    length[lms] = np.diff(lms, append=len(text) - 1) + 1
    a, b = ordered[:-1], ordered[1:]
    same = length[a] == length[b]
    left, k = np.flatnonzero(same), 0
    while len(left):
        differ = text[a[left] + k] != text[b[left] + k]
        same[left[differ]] = False
        k += 1
        left = left[~differ]
        left = left[length[a[left]] > k]
    # The last substring runs into the end of the text and equals no other.
    same &= (a != lms[-1]) & (b != lms[-1])
    out = np.empty(len(text), np.int64)
    out[ordered] = np.concatenate([[0], np.cumsum(~same)])
    return out[lms]


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions of all suffixes of a uint8 array in order; with `depth`, ordered by that many bytes at least."""
    if not len(text):
        return np.empty(0, np.int64)
    small = _types(text)
    lms = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if not len(lms):
        return _induce(text, small, lms)
    rough = _induce(text, small, lms)
    is_lms = np.zeros(len(text), bool)
    is_lms[lms] = True
    rank = _names(text, lms, rough[is_lms[rough]])
    step = 1  # LMS substrings that a rank covers; each is two bytes or more
    while rank.max() + 1 < len(rank) and (depth is None or 2 * step < depth):
        follow = np.zeros(len(rank), np.int64)
        follow[:-step] = rank[step:] + 1
        key = rank * (len(rank) + 1) + follow
        by = np.argsort(key)
        rank = np.empty_like(rank)
        rank[by] = np.cumsum(np.diff(key[by], prepend=key[by[0]]) != 0)
        step *= 2
    return _induce(text, small, lms[np.argsort(rank)])


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, the first one lowest; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(15, np.uint8)])
    out = np.empty(len(text) + 8, "<u8")
    for k in range(8):
        part = padded[k:k + (len(padded) - k) // 8 * 8].view("<u8")
        out[k::8] = part[:len(out[k::8])]
    return out[:len(text)]


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Permuted common prefixes: for each text position the length, up to `most`, that its suffix shares
    with the one before it in `order`."""
    before = np.full(len(text), -1, np.int64)
    before[order[1:]] = order[:-1]
    words, out = _words(text), np.zeros(len(text), np.int64)
    left, k = np.flatnonzero(before >= 0), 0
    while k < most and len(left):
        left = left[np.maximum(left, before[left]) + k < len(text)]
        differ = words[left + k] ^ words[before[left] + k]
        same = np.where(differ == 0, 8, np.bitwise_count((differ & -differ) - np.uint64(1)) >> 3)  # equal low bytes
        out[left] = k + same
        left, k = left[same == 8], k + 8
    return np.where(before >= 0, np.minimum(np.minimum(out, most), len(text) - np.maximum(np.arange(len(text)), before)), 0)
