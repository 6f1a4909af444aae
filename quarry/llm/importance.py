"""Choose documents that look like a target collection, by importance resampling.

Every run of one to three words of a text falls into one of a fixed number of buckets.  How much more frequent a bucket is in the
target than in the corpus is its gain; a document's weight is the sum over its runs, looked up in one array.  Weights
with a random share added (drawn from a hash of the id) rank the documents, and the highest are chosen.

The lowest score to choose is found without sorting the corpus: a quantile sketch gives two scores around it, exact
counts outside them show whether it lies between (if not, they are moved apart), and only the documents between them are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import texts
from quarry.operators.ordered import row_index
from quarry.session import saved

BUCKETS = 10_000
#: Words of the longest runs.
MAX_RUN = 3
#: Shorter documents aren't chosen.
MIN_WORDS = 20
SEED = 42
PERCENT = 5
#: A quantile of the sketch is off by at most one part in so many.
SKETCH_PARTS = 10_000

#: Longer words are worked on one by one.
_TABLE_BYTES = 64
_ONES = 0xFFFFFFFF


@cache
def _crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds to a CRC-32 register, and for each length and byte of a register, what it becomes after so many zero bytes."""
    step = np.array([zlib.crc32(bytes([b]), _ONES) ^ _ONES for b in range(256)], np.uint32)
    after = np.zeros((_TABLE_BYTES + 1, 4, 256), np.uint32)
    after[0] = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for k in range(_TABLE_BYTES):
        after[k + 1] = step[after[k] & 0xFF] ^ (after[k] >> 8)
    return step, after.reshape(-1)


def _after_zeros(register: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Registers after as many zero bytes as ``sizes`` says."""
    base = np.minimum(sizes, _TABLE_BYTES) << 10
    out, after = np.zeros(len(register), np.uint32), _crc_tables()[1]
    for k in range(4):
        out ^= after[base + (k << 8) + (register >> (8 * k) & 0xFF)]
    for i in np.flatnonzero(sizes > _TABLE_BYTES):
        out[i] = zlib.crc32(bytes(int(sizes[i])), int(register[i]) ^ _ONES) ^ _ONES
    return out


def _words(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, and where each word begins and ends; ``cuts`` are the places where a text begins."""
    codes = texts.WORD_BYTES[data]
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = codes != 0
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    both = inside[1:] & inside[:-1]
    begins[cuts] |= both[cuts]
    ends[cuts] |= both[cuts]
    return codes, np.flatnonzero(begins), np.flatnonzero(ends)


def run_buckets(data: np.ndarray, at: np.ndarray, buckets: int = BUCKETS) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For runs of 1 to ``MAX_RUN`` words: the bucket of the run that ends with each word, and the words that end one.

    Also gives the text of each word.  A bucket is the CRC-32 of the run's UTF-8 bytes, with one space between words, modulo
    ``buckets``.  The checksum of a longer run is made from that of the run before its last word and the word's own.
    """
    codes, begins, ends = _words(data, at)
    sizes, step = ends - begins, _crc_tables()[0]
    own, left = np.zeros(len(begins), np.uint32), np.flatnonzero(sizes <= _TABLE_BYTES)
    for k in range(_TABLE_BYTES):
        left = left[sizes[left] > k]
        if not len(left):
            break
        own[left] = step[(own[left] ^ codes[begins[left] + k]) & 0xFF] ^ (own[left] >> 8)
    for i in np.flatnonzero(sizes > _TABLE_BYTES):
        own[i] = zlib.crc32(codes[begins[i] : ends[i]], _ONES) ^ _ONES
    text = np.searchsorted(at, begins, "right") - 1
    first = np.arange(len(begins)) - np.searchsorted(begins, at[text])
    register, found = np.full(len(begins), _ONES, np.uint32), []
    for k in range(MAX_RUN):
        if k:
            register[1:] = step[(register[:-1] ^ 0x20) & 0xFF] ^ (register[:-1] >> 8)
        register = _after_zeros(register, sizes) ^ own
        found.append(((register ^ _ONES) % buckets)[first >= k])
    return found, first, text


def _count(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in texts.blocks(batches):
            for found in run_buckets(*texts.text_bytes(batch.column("text")), buckets)[0]:
                total += np.bincount(found, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["bucket", "n"])

    return run


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words fall into each bucket, over all texts; only the ``buckets`` sums reach the driver."""
    counts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_count(buckets), "bucket bigint, n bigint")
    out = np.zeros(buckets, np.int64)
    for r in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that in the corpus, each with one run more."""
    s, t, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n)))) for a, b in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def _weigh(gains: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.blocks(batches):
            found, first, text = run_buckets(*texts.text_bytes(batch.column("text")), len(gains))
            per_word = np.zeros(len(first), np.int64)
            for k, x in enumerate(found):
                per_word[first >= k] += gains[x]
            bounds = np.searchsorted(text, np.arange(len(batch) + 1))
            n_words = np.diff(bounds)
            features = sum(np.maximum(n_words - k, 0) for k in range(MAX_RUN))
            weight = np.diff(np.concatenate([[0], np.cumsum(per_word)])[bounds])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (n_words, features, weight))], ["doc_id", "n_words", "n_features", "weight"])

    return run


def weighted(docs: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` for every row; a text without words has weight 0.

    ``score`` is the weight with a random share, in thousandths, that depends on ``seed`` and ``doc_id`` alone.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = docs.mapInArrow(_weigh(gains), "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / 4294967296
    return rows.withColumn("score", F.col("weight") + F.floor(-1000 * F.ln(-F.ln(uniform))))


def cutoff(rows: DataFrame, wanted: int, sketch_parts: int = SKETCH_PARTS) -> tuple[int, int] | None:
    """``score`` and ``doc_id`` of row number ``wanted`` in descending order of score, then ascending order of id.

    None if there are fewer rows, or ``wanted`` is 0.
    """
    total = rows.count()
    if not 0 < wanted <= total:
        return None
    share, margin = 1 - wanted / total, 2 / sketch_parts
    while True:
        ends = [max(0.0, share - margin), min(1.0, share + margin)]
        low, high = rows.agg(F.percentile_approx("score", ends, sketch_parts)).first()[0]
        low, high = (None if ends[0] == 0 else low), (None if ends[1] == 1 else high)
        above = F.lit(False) if high is None else F.col("score") > high
        below = F.lit(False) if low is None else F.col("score") < low
        n_above, n_below = rows.agg(F.count_if(above), F.count_if(below)).first()
        if n_above < wanted <= total - n_below:
            break
        margin *= 4
    between = rows.where(~above & ~below).select((-F.col("score")).alias("score"), "doc_id")
    place = row_index(between, ["score", "doc_id"], "place").where(F.col("place") == wanted - n_above).first()
    return -place.score, place.doc_id


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs``; ``rank`` counts the chosen ones from 1, and is NULL for others.

    ``percent`` of the documents with at least ``min_words`` words are chosen (rounded down), those that look most like the texts of
    ``target``, with ties to the smaller ``doc_id``.  Rows that repeat a ``doc_id`` count as documents of their own.  NULL texts have no words.
    If ``target`` is empty, weights still follow from the corpus alone.  Other columns are ignored.
    """
    rows = saved(weighted(docs, bucket_gains(bucket_counts(docs), bucket_counts(target)), seed), "weighted")
    long = rows.where(F.col("n_words") >= min_words)
    wanted = long.count() * percent // 100
    last = cutoff(long, wanted)
    columns = ["doc_id", "n_features", "weight", "score"]
    if last is None:
        return rows.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    score, doc_id = last
    high = (F.col("n_words") >= min_words) & ((F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") <= doc_id)))
    high = F.coalesce(high, F.lit(False))
    ranked = row_index(rows.where(high).withColumn("order", -F.col("score")), ["order", "doc_id"], "place")
    # Copies of the last row may exceed what was wanted.
    rank = F.when(F.col("place") <= wanted, F.col("place")).cast("bigint").alias("rank")
    return ranked.select(*columns, rank).unionByName(rows.where(~high).select(*columns, F.lit(None).cast("bigint").alias("rank")))


def run_resampled(spark: SparkSession, folder: str) -> DataFrame:
    """Choose the documents that look most like the benchmark's texts."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    return resampled(read("documents"), read("benchmark"))
