"""Encoding text into SentencePiece pieces with the best summed log score, and decoding it again.

The pieces stand in a double-array trie over UTF-8 bytes, which is followed from every byte of many words at once.  A
Viterbi pass then finds the best way through each word; all words advance together.  A character that no piece
covers becomes byte pieces.  The white-space marker of a piece stands for a space, and a text begins with one more.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quarry.llm import texts
from quarry.llm.tokens import PartMemory

MODEL = "piece_bpe_32k.model"
#: Where a word may be cut off from the text before: no piece has a space after another character.
_CUT = re.compile(r"(?<=[^ ])(?= )")
#: What an unknown character scores below the worst piece.
_UNKNOWN_PENALTY = 10.0


def model_file(name: str = MODEL, folder: str | None = None) -> bytes:
    """The content of a model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class DoubleArrayTrie:
    """Child c of node n is ``base[n] + c`` if ``check`` names n there; ``value`` is the key's number, or -1."""

    def __init__(self, keys: dict[bytes, int]) -> None:
        bases, parents, values = {}, {0: -1}, {}
        self.depth, free, todo = max(map(len, keys), default=0), 1, [(0, sorted(keys), 0)]
        while todo:
            node, held, depth = todo.pop()
            if held and len(held[0]) == depth:
                values[node] = keys[held.pop(0)]
            groups: dict[int, list[bytes]] = {}
            for key in held:
                groups.setdefault(key[depth], []).append(key)
            if not groups:
                continue
            base = free
            while any(base + c in parents for c in groups):
                base += 1
            free = max(free, base - 32)
            bases[node] = base
            for code, below in groups.items():
                parents[base + code] = node
                todo.append((base + code, below, depth + 1))
        size = max(parents) + 257
        self.base, self.check, self.value = np.zeros(size, np.int64), np.full(size, -1), np.full(size, -1)
        for array, entries in ((self.base, bases), (self.check, parents), (self.value, values)):
            array[list(entries)] = list(entries.values())

    def matches(self, data: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, length, value) of every key in the data that begins with at least its own length of ``room`` left."""
        start, node, found = np.arange(len(data)), np.zeros(len(data), np.int64), [np.empty((3, 0), np.int64)]
        for depth in range(self.depth):
            alive = room[start] > depth
            start, node = start[alive], node[alive]
            after = self.base[node] + data[start + depth]
            alive = (self.check[after] == node) & (self.base[node] > 0)
            start, node = start[alive], after[alive]
            ends = self.value[node] >= 0
            found.append(np.stack([start[ends], np.full(ends.sum(), depth + 1), self.value[node[ends]]]))
        return tuple(np.concatenate(found, axis=1))


class UnigramEncoder(PartMemory):
    """Encodes and decodes with the pieces and scores of a model file."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        library = SentencePieceProcessor(model_proto=model)
        kinds = [(i, library.id_to_piece(i)) for i in range(library.piece_size())]
        normal = {i: p for i, p in kinds if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))}
        self.scores = np.array([library.get_score(i) for i, _ in kinds])
        self.bytes = {int(p[3:5], 16): i for i, p in kinds if library.is_byte(i)}
        self.unknown = min(self.scores[list(normal)], default=0.0) - _UNKNOWN_PENALTY
        keys = {p.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode(): i for i, p in normal.items()}
        self.trie = DoubleArrayTrie(keys)
        self.texts = {i: k for k, i in keys.items()} | {i: bytes([b]) for b, i in self.bytes.items()}

    def parts(self, text: str) -> list[str]:
        return _CUT.split(f" {text}") if text else []

    def encode_new(self, parts: list[str]) -> Iterator[bytes]:
        """The best pieces of each part."""
        if not parts:
            return
        data, at = texts.text_bytes(pa.array(parts, pa.large_string()))
        word = np.repeat(np.arange(len(parts)), np.diff(at))
        start, length, piece = self.trie.matches(data, at[word + 1] - np.arange(len(data)))

        first = np.flatnonzero(data & 0xC0 != 0x80)
        size = np.diff(np.append(first, len(data)))
        covered = np.zeros(len(data), bool)
        covered[start[length == size[np.searchsorted(first, start)]]] = True
        lone = ~covered[first]
        start, length, piece = (np.concatenate(x) for x in ((start, first[lone]), (length, size[lone]), (piece, np.full(lone.sum(), -1))))
        score = np.where(piece >= 0, self.scores[piece], self.unknown)

        order = np.argsort(start - at[word[start]], kind="stable")
        start, length, piece, score = start[order], length[order], piece[order], score[order]
        turns = np.searchsorted((start - at[word[start]]), np.arange(np.diff(at).max() + 1))
        source, target = start + word[start], start + word[start] + length
        best, back = np.full(len(data) + len(parts), -np.inf), np.full(len(data) + len(parts), -1)
        best[at[:-1] + np.arange(len(parts))] = 0
        for begin, end in zip(turns[:-1], turns[1:], strict=True):
            reached = best[source[begin:end]] + score[begin:end]
            better = reached > best[target[begin:end]]
            best[target[begin:end][better]] = reached[better]
            back[target[begin:end][better]] = np.flatnonzero(better) + begin

        here, rows, steps = at[1:] + np.arange(len(parts)), np.arange(len(parts)), []
        while len(rows):
            going = back[here] >= 0
            rows, here = rows[going], here[going]
            steps.append((rows, back[here]))
            here = source[back[here]]
        rows, used = (np.concatenate(x[::-1]) for x in zip(*steps, strict=True))
        order = np.argsort(rows, kind="stable")
        rows, used = rows[order], used[order]
        edges = np.searchsorted(rows, np.arange(len(parts) + 1))
        ids, fallback = piece[used].astype("<u4"), piece[used] < 0
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            if fallback[begin:end].any():
                chosen = [[i] if i >= 0 else [self.bytes[b] for b in data[start[k] : start[k] + length[k]]] for k in used[begin:end] for i in [piece[k]]]
                yield np.array([i for x in chosen for i in x], "<u4").tobytes()
            else:
                yield ids[begin:end].tobytes()

    def decode(self, ids: list[int]) -> bytes:
        """The text's UTF-8 bytes."""
        return b"".join(map(self.texts.__getitem__, ids))[1:]


@lru_cache(maxsize=2)
def unigram_encoder(model: bytes) -> UnigramEncoder:
    """One encoder per worker process and model."""
    return UnigramEncoder(model)


def _encoded(model: bytes, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = unigram_encoder(model)
        is_byte = np.zeros(len(encoder.scores), bool)
        is_byte[list(encoder.bytes.values())] = True
        for batch in texts.blocks(batches):
            rows, values = [], [t or "" for t in batch.column("text").to_pylist()]
            for value, packed in zip(values, encoder.encode([encoder.parts(t) for t in values]), strict=True):
                ids = np.frombuffer(packed, "<u4")
                listed = ids.tolist()
                rows.append((len(ids), int(is_byte[ids].sum()), zlib.crc32(packed), encoder.decode(listed) == value.encode(), listed if with_ids else None))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int32())]
            columns = [batch.column("doc_id"), *(pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_pieces", "n_byte_pieces", "ids_crc32", "round_trip", "ids"])

    return run


def encoded(docs: DataFrame, model: bytes, with_ids: bool = True) -> DataFrame:
    """``doc_id, n_pieces, n_byte_pieces, ids_crc32, round_trip`` and, if wanted, ``ids`` of every whole text.

    ``model`` is the content of a model file that has byte pieces and changes nothing but spaces.  ``round_trip`` tells whether decoding the ids
    gives the text back, which is so for every text.  NULL and empty texts have no pieces.  Of equally good ways
    through a word either may be taken, always the same one.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id bigint, n_pieces bigint, n_byte_pieces bigint, ids_crc32 bigint, round_trip boolean, ids array<int>"
    found = docs.mapInArrow(_encoded(model, with_ids), schema)
    return found if with_ids else found.drop("ids")


def run_encoded(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded and decoded again."""
    return encoded(spark.read.parquet(f"{folder}/documents.parquet"), model_file())
