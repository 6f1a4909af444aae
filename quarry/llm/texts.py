"""Whole Arrow text columns as NumPy arrays: bytes, words and word shingles of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one step of vectorised work takes; a longer text makes a step of its own.
BLOCK_BYTES = 1 << 21
#: Bytes hashed at a time within a block.
PIECE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n; kept for later calls."""
    if n > len(powers.table[0]):
        size = 1 << (n - 1).bit_length()
        steps = [np.full(size, x, np.uint64) for x in (_BASE, _INVERSE)]
        for x in steps:
            x[0] = 1
        powers.table = tuple(np.cumprod(x, dtype=np.uint64) for x in steps)
    return powers.table[0][:n], powers.table[1][:n]


powers.table = (np.empty(0, np.uint64), np.empty(0, np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all values end to end, and where each begins (one more entry at the end); NULL is empty."""
    column = pc.fill_null(column, "")
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, at, data = column.buffers()
    at = np.frombuffer(at, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or of one row."""
    for batch in batches:
        at = text_bytes(batch.column(column))[1]
        begin = 0
        while begin < len(batch):
            end = max(begin + 1, int(np.searchsorted(at, at[begin] + limit, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


#: ASCII letters in lower case, digits, and every byte of non-ASCII characters; 0 for what separates words.
WORD_BYTES = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 0 for b in range(256)], np.uint8)


def _lone_and_blank(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First bytes of characters that are words of their own, and all bytes of non-ASCII spaces and punctuation.

    The former are those of scripts without spaces: Thai, Lao, Burmese, Khmer, kana and Chinese characters.  The latter are the signs of
    U+0080 to U+00BF, U+2000 to U+2BFF, U+3000 to U+303F and U+FF00 to U+FF0F.
    """
    a = data
    b, c = (np.concatenate([data[k:], np.zeros(k, np.uint8)])[: len(data)] for k in (1, 2))
    lone = (a == 0xE3) & (b > 0x80) | (a >= 0xE4) & (a <= 0xE9) | (a == 0xE0) & (b >= 0xB8) & (b <= 0xBB)
    lone |= (a == 0xE1) & ((b <= 0x82) | (b == 0x9E) | (b == 0x9F)) | (a == 0xF0) & (b >= 0xA0)
    wide = (a == 0xE2) & (b < 0xB0) | (a == 0xE3) & (b == 0x80) | (a == 0xEF) & (b == 0xBC) & (c < 0x90)
    blank = wide | (a == 0xC2)
    blank[1:] |= blank[:-1].copy()
    blank[2:] |= wide[:-2]
    return lone, blank


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts, in order, and the first word of each text.

    A word is a run of letters and digits, or one character of a script that is written without spaces; the case of ASCII
    letters doesn't count.  Non-ASCII signs other than common spaces and punctuation count as letters.
    """
    found, starts, begin = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    codes, cuts = WORD_BYTES[data], np.zeros(len(data) + 1, bool)
    cuts[at] = True
    if len(data) and data.max() > 127:
        lone, blank = _lone_and_blank(data)
        codes[blank] = 0
        characters = np.flatnonzero(data & 0xC0 != 0x80)
        alone = lone[characters]
        cuts[characters[alone]] = True
        cuts[characters[1:][alone[:-1]]] = True
    while begin < len(data):
        end = min(begin + PIECE_BYTES, len(data))
        while end < len(data) and codes[end] and not cuts[end]:
            end += 1
        piece = codes[begin:end]
        inside = piece != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1] | cuts[begin + 1 : end]
        first = np.flatnonzero(first)
        if len(first):
            up, down = powers(end - begin)
            found.append(mix(np.add.reduceat(piece * up, first) * down[first]))
            starts.append(first + begin)
        begin = end
    return np.concatenate(found), np.searchsorted(np.concatenate(starts), at)


def shingles(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` successive words, sorted within each text, and the first one of each text.

    A text of fewer words has one shingle made of all of them; a text without words has none.
    """
    counts = np.diff(first)
    size = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(size)])
    row = np.repeat(np.arange(len(size)), size)
    start = np.arange(begin[-1]) - begin[row] + first[row]
    out = np.zeros(len(start), np.uint64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    for k in range(width):
        out = out * _BASE + np.where(start + k < first[row + 1], padded[start + k], np.uint64(0))
    out = mix(out)
    for a, b in zip(begin[:-1], begin[1:], strict=True):
        out[a:b].sort()
    return out, begin


def occurrences(keys: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """How many equal keys stand before each one in its own text; keys are sorted within texts."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    new[begin[:-1][begin[:-1] < len(keys)]] = True
    runs = np.flatnonzero(new)
    return np.arange(len(keys)) - np.repeat(runs, np.diff(np.append(runs, len(keys))))
