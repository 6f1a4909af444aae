"""Binary fuse filters: static membership filters of about 9 bits a key, built and probed with NumPy.

A key owns three slots in neighbouring segments of one byte array; the filter answers "maybe" if the bytes there
combine to the key's fingerprint.  Members always match; about one stranger in 256 does too.
"""

from __future__ import annotations

import struct

import numpy as np

from quarry.llm.texts import mix

_HEAD = struct.Struct("<QII")


def _slots(hashes: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """The three slots of every key: a start segment, and one place in it and in each of the next two."""
    start = ((hashes >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    within = mix(hashes)
    places = [(within >> np.uint64(20 * k)) & np.uint64(segment - 1) for k in range(3)]
    return np.stack([(start + np.uint64(k)) * np.uint64(segment) + p for k, p in enumerate(places)]).astype(np.int64)


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes + np.uint64(1)) & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """A filter of the given 64-bit keys (repeats allowed)."""
    keys = np.unique(keys.astype(np.uint64))
    n = max(len(keys), 2)
    segment = 1 << min(18, max(2, int(np.log(n) / np.log(3.33) + 2.25)))
    factor = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
    segments = max(1, int(np.ceil(n * factor / segment)) - 2)
    seed = 0
    while True:
        hashes = mix(keys + np.uint64(seed))
        order = _peel(slots := _slots(hashes, segment, segments), (segments + 2) * segment)
        if order is not None:
            break
        seed += 1
        segments += seed % 4 == 0
    table, prints = np.zeros((segments + 2) * segment, np.uint8), _fingerprints(hashes)
    for key, slot in reversed(order):
        table[slot] = 0
        a, b, c = slots[:, key]
        table[slot] = prints[key] ^ table[a] ^ table[b] ^ table[c]
    return _HEAD.pack(seed, segment, segments) + table.tobytes()


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, the slot that only this key still uses), or None if some keys can't be told apart."""
    degree = np.bincount(slots.reshape(-1), minlength=size)
    owner = np.zeros(size, np.int64)
    for row in slots:
        np.bitwise_xor.at(owner, row, np.arange(slots.shape[1]))
    left, rounds, front = slots.shape[1], [], np.flatnonzero(degree == 1)
    while len(front):
        keys, first = np.unique(owner[front], return_index=True)
        rounds.append((keys, front[first]))
        left -= len(keys)
        touched = slots[:, keys]
        np.subtract.at(degree, touched.reshape(-1), 1)
        np.bitwise_xor.at(owner, touched.reshape(-1), np.tile(keys, 3))
        front = np.unique(touched)
        front = front[degree[front] == 1]
    return None if left else rounds


def may_contain(data: bytes, keys: np.ndarray) -> np.ndarray:
    """For every key whether the filter may hold it."""
    seed, segment, segments = _HEAD.unpack_from(data)
    table = np.frombuffer(data, np.uint8, offset=_HEAD.size)
    hashes = mix(keys.astype(np.uint64) + np.uint64(seed))
    a, b, c = _slots(hashes, segment, segments)
    return table[a] ^ table[b] ^ table[c] == _fingerprints(hashes)
