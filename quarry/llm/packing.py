"""Pack tokenised documents into as few fixed-length sequences as possible.

How many pieces there are of each length is all that a packing depends on, so a plan is made from that short
table: for one sequence after the other, a subset-sum search over the available lengths finds the fullest combination,
and it is repeated for as long as the pieces last.  Each piece then looks up its place by its length and number.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import texts
from quarry.llm.token_files import PieceIds
from quarry.llm.tokens import part_encoder, tokenizer_file
from quarry.session import saved

#: Tokens in a sequence, and the id that ends a document.
SEQUENCE_TOKENS = 2048
END_ID = 0
TOKENIZER = "word_bpe_49k.json"

_WIDE, _SHORT = pa.int64(), pa.int32()
_PIECE = pa.schema([("doc_id", _WIDE), ("piece", _SHORT), ("start", _WIDE), ("length", _WIDE), ("ids", pa.list_(_SHORT)), ("ids_crc32", _WIDE), ("task", _SHORT), ("number", _WIDE)])


@dataclass
class Plan:
    """Rows of places: pieces number ``first`` and on of a length go ``copies`` to a sequence, from ``offset`` on."""

    length: list[int]
    first: list[int]
    sequence: list[int]
    copies: list[int]
    offset: list[int]


def fullest(lengths: Iterable[tuple[int, int]], room: int) -> dict[int, int]:
    """The combination of (length, count) that fills ``room`` best, as a count for each length used.

    Bit s of a number says whether the lengths so far can add up to s.  The search ends when they fill the room, so with the
    longest lengths first, short pieces are left for later.
    """
    sums, steps = 1, []
    for length, count in lengths:
        if sums >> room & 1:
            break
        left, copies = min(count, room // length), 1
        while left > 0:
            copies = min(copies, left)
            steps.append((length, copies, sums))
            sums |= sums << (length * copies)
            left, copies = left - copies, copies * 2
    total, chosen = (sums & ((2 << room) - 1)).bit_length() - 1, {}
    for length, copies, before in reversed(steps):
        if total >= length * copies and before >> (total - length * copies) & 1:
            total -= length * copies
            chosen[length] = chosen.get(length, 0) + copies
    return chosen


def make_plan(counts: dict[int, int], room: int = SEQUENCE_TOKENS) -> Plan:
    """Places for ``counts`` pieces of each length; a sequence always holds the longest piece that is left."""
    counts, used, plan, sequence = dict(counts), dict.fromkeys(counts, 0), Plan([], [], [], [], []), 0
    left = sorted(counts)
    while left:
        longest = left[-1]
        fitting = reversed(left[: bisect_right(left, room - longest)])
        chosen = fullest(((k, counts[k] - (k == longest)) for k in fitting), room - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(counts[k] // n for k, n in chosen.items()), 0
        for length, copies in sorted(chosen.items(), reverse=True):
            for column, value in zip(vars(plan).values(), (length, used[length], sequence, copies, offset), strict=True):
                column.append(value)
            used[length] += copies * times
            offset += length * copies
            counts[length] -= copies * times
            if not counts[length]:
                del left[bisect_left(left, length)]
        sequence += times
    return plan


class WordIds(PieceIds):
    """Ids of pieces for a tokenizer whose splitting drops white space, so that pieces can be encoded one by one."""

    def encode_new(self, data: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pieces = [data[a:b].tobytes().decode() for a, b in zip(begins, begins + sizes, strict=True)]
        found = [x.ids for x in self.encoder.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        counts = np.array([len(x) for x in found], np.int64)
        return np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum())), np.cumsum(counts) - counts, counts


@lru_cache(maxsize=1)
def _word_ids(content: str) -> WordIds:
    """One memory of pieces per worker process."""
    return WordIds(part_encoder(content))


def _pieces(content: str, room: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen, task = _word_ids(content), np.zeros(room + 1, np.int64), TaskContext.get().partitionId()
        for batch in texts.blocks(batches):
            ids, begins = words.encode(batch.column("text"))
            ids = np.insert(ids, begins[1:], END_ID).astype("<i4")
            tokens = np.diff(begins) + 1
            pieces = -(-tokens // room)
            doc = np.repeat(np.arange(len(batch)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(room, tokens[doc] - piece * room)
            order = np.argsort(length, kind="stable")
            ranked, number = length[order], np.empty(len(doc), np.int64)
            number[order] = seen[ranked] + np.arange(len(doc)) - np.searchsorted(ranked, ranked)
            seen += np.bincount(length, minlength=room + 1)
            at = np.concatenate([[0], np.cumsum(length)])
            listed = pa.ListArray.from_arrays(pa.array(at, _SHORT), pa.array(ids))
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            columns = [batch.column("doc_id").take(pa.array(doc)), piece, piece * room, length, listed, sums, np.full(len(doc), task), number]
            yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(columns, _PIECE.types, strict=True)], schema=_PIECE)

    return run


def _places(plan: Plan) -> Callable[[Column, Column], Column]:
    """A function of a piece's length and number: its sequence and its offset there.  Only these two columns go to Python."""
    length, first, sequence, copies, offset = (np.array(x, np.int64) for x in vars(plan).values())
    order = np.lexsort((first, length))
    length, first, sequence, copies, offset = (x[order] for x in (length, first, sequence, copies, offset))
    keys = (length << 48) + first

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        row = np.searchsorted(keys, (size.to_numpy() << 48) + number.to_numpy(), "right") - 1
        turn = number.to_numpy() - first[row]
        return pd.DataFrame({"sequence_id": sequence[row] + turn // copies[row], "offset": offset[row] + turn % copies[row] * size.to_numpy()})

    return place


def packed(docs: DataFrame, tokenizer: str, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids, ids_crc32, sequence_id, offset``.

    A document is its text's ids (NULL and empty texts have none) and one end id; only one longer than ``room`` is cut.  Pieces of a
    sequence follow each other without gaps from offset 0.  ``tokenizer`` is the content of a tokenizer file whose
    splitting drops white space.  Columns other than ``doc_id`` and ``text`` are ignored; repeated rows are packed again.

    The plan has a few thousand rows at most, whatever the corpus: it depends on ``room`` distinct lengths.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids array<int>, ids_crc32 bigint"
    pieces = saved(docs.mapInArrow(_pieces(tokenizer, room), f"{schema}, task int, number bigint"), "pieces")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = saved(counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-counts")
    plan = make_plan({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, room)
    place = _places(plan)("length", F.col("number") + F.col("before")).alias("place")
    return pieces.join(counts, ["length", "task"]).select(*pieces.columns[:6], place).select(*pieces.columns[:6], "place.*")


def run_packed(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences; the ids are given as a checksum."""
    pieces = packed(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file(TOKENIZER))
    return pieces.drop("ids")
