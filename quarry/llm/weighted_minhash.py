"""Near-duplicate texts by weighted MinHash signatures, with every candidate pair verified.

A text is the multiset of its word shingles; two texts are near-duplicates if the weighted Jaccard
similarity of their multisets reaches a threshold.  Signatures come from Poisson processes: each shingle
has one process per layer of its discretised weight (the weights up to 1, 2, 4, 8, ...), whose points
fall on random signature positions and on random weights of the layer; a point above the shingle's own
count is skipped, and each position keeps the earliest time.  Two texts agree on a position with
exactly the probability of their similarity.  Because only early points matter, most shingles
contribute one draw.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import texts
from quarry.llm.graph import components
from quarry.session import saved

#: Words in a shingle, and the least similarity of near-duplicates.
SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Signature positions in a band, and bands.  A pair of similarity 0.8 shares a band with probability 0.9998.
BAND_ROWS = 7
BANDS = 36


def signatures(keys: np.ndarray, begin: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` arrival times per text; keys are the texts' shingle hashes, sorted within each text.

    Texts without shingles get infinite times.
    """
    texts_n = len(begin) - 1
    weight = np.diff(begin)
    new = texts.occurrences(keys, begin) == 0
    element = np.flatnonzero(new)
    count = np.diff(np.append(element, len(keys)))
    row, key = np.searchsorted(begin, element, "right") - 1, keys[element]
    out = np.full((texts_n, size), np.inf)
    horizon = (np.log(size) + 3) / np.maximum(weight, 1)
    todo = weight > 0
    while todo.any():
        low, width = 0, 1
        while True:
            chosen = (count > low) & todo[row]
            if not chosen.any():
                break
            _arrivals(out, horizon, row[chosen], texts.mix(key[chosen] + np.uint64(low)), count[chosen], low, width)
            low, width = low + width, max(1, low + width)
        todo &= ~np.isfinite(out).all(axis=1)
        out[todo] = np.inf
        horizon *= 2
    return out


def _arrivals(out: np.ndarray, horizon: np.ndarray, row: np.ndarray, seed: np.ndarray, count: np.ndarray, low: int, width: int) -> None:
    """Run one process per entry up to its text's horizon and keep the earliest time of each position.

    The points of one process come in chunks of 1, 2, 4, ... at the same place for every text, so equal
    shingles give bit-equal times.
    """
    size, time, drawn, chunk = out.shape[1], np.zeros(len(row)), 0, 1
    while len(row):
        point = texts.mix(seed[:, None] + (np.arange(drawn, drawn + chunk, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
        gap = -np.log(((point >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
        times = time[:, None] + np.cumsum(gap, axis=1) / (size * width)
        pick = texts.mix(point)
        kept = times <= horizon[row][:, None]
        if width > 1:
            kept &= low + (pick >> np.uint64(32)) % np.uint64(width) < count[:, None]
        where, which = np.nonzero(kept)
        np.minimum.at(out.reshape(-1), row[where] * size + ((pick[where, which] & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64), times[where, which])
        time = times[:, -1]
        alive = time <= horizon[row]
        row, seed, count, time = row[alive], seed[alive], count[alive], time[alive]
        drawn, chunk = drawn + chunk, min(chunk * 2, 64)


def _shingled(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    return texts.shingles(*texts.word_hashes(*texts.text_bytes(batch.column("text"))), width)


def _sketch(width: int, rows: int, bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.blocks(batches):
            keys, begin = _shingled(batch, width)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)]) for x in (keys, texts.mix(keys + np.uint64(1)))]
            content = [(x[begin[1:]] - x[begin[:-1]]).view(np.int64) for x in sums]
            times = signatures(keys, begin, rows * bands).view(np.uint64).reshape(len(batch), bands, rows)
            band = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(batch), bands)).copy()
            for k in range(rows):
                band = texts.mix(band ^ times[:, :, k]) + np.uint64(k)
            size = np.diff(begin).astype(np.int64)
            at = np.concatenate([[0], np.cumsum(np.where(size > 0, bands, 0))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(at), pa.array(band[size > 0].reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(size), *map(pa.array, content), lists], ["doc_id", "size", "c1", "c2", "bands"])

    return run


def _members(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Shingles as distinct integers: the n-th occurrence of a shingle is an element of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.blocks(batches):
            keys, begin = _shingled(batch, width)
            keys = texts.mix(keys + texts.occurrences(keys, begin).astype(np.uint64))
            lists = pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(keys.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["id", "members"])

    return run


def _verified(pairs: DataFrame, members: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose multisets overlap enough."""
    left, right = (members.select(F.col("id").alias(x), F.col("members").alias(f"m{x}")) for x in "ab")
    both = pairs.join(left, "a").join(right, "b").withColumn("shared", F.size(F.array_intersect("ma", "mb")))
    return both.where(F.col("shared") >= least * (F.size("ma") + F.size("mb") - F.col("shared"))).select("a", "b")


def _against_heads(stars: DataFrame, members: DataFrame, least: float) -> DataFrame:
    """Every text of a bucket beside the bucket's head: how much they share, whether that is enough, and what else it holds."""
    heads, others = (members.select(F.col("id").alias(x), F.col("members").alias(f"m_{x}")) for x in ("head", "id"))
    both = stars.join(heads, "head").join(others, "id").withColumn("shared", F.size(F.array_intersect("m_id", "m_head")))
    linked = F.col("shared") >= least * (F.size("m_id") + F.size("m_head") - F.col("shared"))
    return both.select("head", "id", F.size("m_id").alias("size"), "shared", linked.alias("linked"), F.array_except("m_id", "m_head").alias("more"))


def _met(left: DataFrame, right: DataFrame, condition: str) -> DataFrame:
    """Pairs of texts of different groups that have a head and a key in common; one of them at least isn't linked to the head."""
    left, right = (x.select("head", "key", *(F.col(c).alias(f"{c}_{s}") for c in ("id", "size", "shared", "most", "part", "linked"))) for x, s in ((left, "a"), (right, "b")))
    return left.join(right, ["head", "key"]).where(F.expr(f"part_a <> part_b AND (linked_b OR id_a < id_b) AND {condition}"))


def _open_pairs(items: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) of a bucket that may still be near-duplicates although the stars didn't connect them.

    Say a isn't similar enough to the head.  Then b can only be similar to a if both have a shingle that the head lacks, or
    if both lie mostly within the head and b has at most ``most`` shingles, which follows from what a shares with the head.

    In the first case they share at least ``least * size - shared`` of either one's extra shingles.  So they meet in one of the
    first few, if all texts of the bucket put theirs in the same order; with the rarest first, few others do.
    """
    part = least / (1 + least)
    items = items.withColumn("most", F.col("shared") / part - F.col("size") + 1e-6)
    needed = F.greatest(F.lit(1), F.ceil(least * F.col("size") - F.col("shared") - 1e-6))
    extra = items.select("*", (F.size("more") - needed + 1).alias("first"), F.size("more").alias("extras"), F.explode("more").alias("key")).where("first > 0").drop("more")
    mixed = extra.groupBy("head", "key").agg(F.count("*").alias("n"), F.min("part").alias("x"), F.max("part").alias("y")).where("x < y").select("head", "key", "n")
    extra = extra.join(saved(mixed, "open-shingles"), ["head", "key"])
    # Shingles that only one group has come before all others.
    own = Window.partitionBy("head", "id")
    place = F.col("extras") - F.count("*").over(own) + F.row_number().over(own.orderBy("n", "key"))
    extra = saved(extra.withColumn("place", place).where("place <= first").select("head", "key", "id", "size", "shared", "most", "part", "linked"), "extra-shingles")
    common = _met(extra.where("not linked"), extra, f"least(size_a, size_b) >= {least} * greatest(size_a, size_b)")

    within = items.drop("more").where(F.col("most") >= least * F.col("size"))
    step = lambda size: F.floor(F.log(size) * 100)
    sizes = F.explode(F.sequence(step(least * F.col("size")), step(F.col("most"))))
    inner = _met(within.where("not linked").select("*", sizes.alias("key")), within.withColumn("key", step(F.col("size"))), "size_b <= most_a AND size_a <= most_b")
    pairs = common.select("id_a", "id_b").unionByName(inner.select("id_a", "id_b"))
    return pairs.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, least: float = MIN_SIMILARITY, rows: int = BAND_ROWS, bands: int = BANDS
) -> DataFrame:
    """``doc_id``, ``group_id`` (the smallest doc_id of its group), ``group_size`` and ``kept`` for every row.

    Groups are the connected components of near-duplicate pairs.  ``docs`` needs ``doc_id`` and ``text``;
    other columns are ignored.  A text without words (NULL, empty, only punctuation) is alone in its group; a text of
    fewer than ``width`` words equals only texts with the same words.  Rows that repeat a doc_id count as copies.

    Texts with equal multisets are one class.  In each band bucket every class is first compared with the bucket's head, the one
    that shares most buckets with others.  What that leaves unconnected is compared only where the overlaps with the head
    still allow a link, so no link between groups is missed and a large group of similar texts isn't compared pair by pair.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = saved(docs.mapInArrow(_sketch(width, rows, bands), "doc_id bigint, size bigint, c1 bigint, c2 bigint, bands array<bigint>"), "sketches")
    content = F.when(F.col("size") == 0, F.col("doc_id")).alias("lone")
    classes = saved(sketches.groupBy("size", "c1", "c2", content).agg(F.min("doc_id").alias("id")), "classes")
    keyed = sketches.select("doc_id", "size", "bands").where("size > 0").join(classes.select(F.col("id").alias("doc_id")).distinct(), "doc_id")
    buckets = keyed.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("id"), "size", F.explode("bands").alias("band"))
    crowded = saved(buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "crowded-bands")
    shared = saved(buckets.join(crowded, "band"), "buckets")
    mates = saved(shared.groupBy("id").agg(F.sum("n").alias("mates")), "bucket-mates")
    heads = shared.select("band", "id").join(mates, "id").groupBy("band").agg(F.min(F.struct(-F.col("mates"), "id"))["id"].alias("head"))
    stars = shared.select("band", "id").join(saved(heads, "bucket-heads"), "band").where("id <> head").select("head", "id").distinct()

    members = saved(docs.join(mates.select(F.col("id").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"]).mapInArrow(_members(width), "id bigint, members array<bigint>"), "shingles")
    stars = saved(_against_heads(saved(stars, "stars"), members, least), "compared-stars")
    links = stars.where("linked").select(F.col("head").alias("a"), F.col("id").alias("b"))
    groups = components(links)

    placed = saved(stars.join(groups, F.col("id") == F.col("node"), "left").select(*stars.columns, F.coalesce("component", "id").alias("part")), "placed-stars")
    split = placed.groupBy("head").agg(F.min("part").alias("x"), F.max("part").alias("y")).where("x < y").select("head")
    rest = saved(_open_pairs(saved(placed.join(saved(split, "split-heads"), "head"), "open-stars"), least), "open-pairs")
    groups = components(links.unionByName(_verified(rest, members, least)))

    of_class = classes.join(groups, F.col("id") == F.col("node"), "left").select("size", "c1", "c2", "lone", F.coalesce("component", "id").alias("group_id"))
    placed = sketches.select("doc_id", "size", "c1", "c2", content).alias("s").join(
        saved(of_class, "class-groups").alias("c"), F.expr("s.size = c.size AND s.c1 = c.c1 AND s.c2 = c.c2 AND s.lone <=> c.lone")
    )
    placed = saved(placed.select("doc_id", "group_id"), "near-groups")
    sizes = saved(placed.groupBy("group_id").agg(F.count("*").alias("group_size")), "group-sizes")
    return placed.join(sizes, "group_id").select("doc_id", "group_id", "group_size", (F.col("doc_id") == F.col("group_id")).alias("kept"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
