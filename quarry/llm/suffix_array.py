"""Repeated byte strings within a set of short strings, by a suffix array built in two stages.

Only suffixes that are smaller than their successors are sorted directly.  Every other suffix is larger than the one
that begins a byte later, so one scan over the buckets of first bytes, from the smallest up, puts each in its place.
"""

from __future__ import annotations

import numpy as np


def ordered_suffixes(codes: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The wanted positions in the order of the suffixes that begin there, exact for their first ``depth`` codes.

    ``codes`` ends with a 0, the smallest code.
    """
    n = len(codes)
    place = np.arange(n)
    differs = np.append(codes[:-1] != codes[1:], True)
    decides = np.minimum.accumulate(np.where(differs, place, n)[::-1])[::-1]
    smaller = np.append(codes, 0)[decides + 1] > codes[decides]
    smaller[codes == 0] = True

    last = np.maximum.accumulate(np.where(smaller, place, -1))
    before = np.concatenate([[-1], last[:-1]])
    count = np.concatenate([[0], np.cumsum(wanted)])
    needed = wanted | (count[place] - count[before + 1] > 0)

    seeds = np.flatnonzero(needed & smaller)
    padded = np.concatenate([codes, np.zeros(depth, np.uint8)])
    prefixes = np.lib.stride_tricks.sliding_window_view(padded, depth)[seeds]
    seeds = seeds[np.argsort(np.ascontiguousarray(prefixes).view(f"S{depth}").reshape(-1), kind="stable")]
    seeds = seeds[np.argsort(codes[seeds], kind="stable")]
    edges = np.searchsorted(codes[seeds], np.arange(257))

    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    follows = np.concatenate([[False], (needed & ~smaller)[:-1]])
    for code in range(256):
        bucket, level = [], np.concatenate([np.empty(0, np.int64), *induced[code]])
        while len(level):
            bucket.append(level)
            level = level[follows[level]] - 1
            level = level[codes[level] == code]
        bucket = np.concatenate([np.empty(0, np.int64), *bucket, seeds[edges[code] : edges[code + 1]]])
        out.append(bucket)
        sources = bucket[follows[bucket]] - 1
        sources = sources[codes[sources] > code]
        sources = sources[np.argsort(codes[sources], kind="stable")]
        firsts = np.flatnonzero(np.diff(codes[sources], prepend=0))
        for part in np.split(sources, firsts)[1:]:
            induced[codes[part[0]]].append(part)
    out = np.concatenate(out)
    return out[wanted[out]]


def common_prefixes(codes: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """For each position of ``order`` but the first: whether it shares ``least`` codes or more with the one before."""
    alike = np.arange(len(order) - 1) if len(order) else np.empty(0, np.int64)
    step = min(8, least)
    words = np.lib.stride_tricks.sliding_window_view(np.append(codes, np.zeros(step, codes.dtype)), step)
    for at in [*range(0, least - step, step), least - step]:
        alike = alike[(words[order[alike] + at] == words[order[alike + 1] + at]).all(axis=1)]
    out = np.zeros(max(0, len(order) - 1), bool)
    out[alike] = True
    return out
