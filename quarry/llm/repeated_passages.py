"""Remove passages that repeat anywhere in a corpus, down to the byte.

Every string of a given length that begins in two places is removed from both.  To bring equal strings
together without sorting the whole corpus, each window of that length is filed under its anchor: the short gram within
it that has the smallest hash.  Equal windows have equal anchors, and successive windows mostly share one, so a stretch
of text is one row for about ninety windows.  Stretches that occur twice repeat as a whole.  Where stretches with the
same anchor differ, as they do at both ends of a repeated passage, a suffix array of these few finds the windows that repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import texts
from quarry.llm.suffix_array import common_prefixes, ordered_suffixes
from quarry.session import saved

#: Bytes of the shortest passage that counts as repeated, and of an anchor.
MIN_BYTES = 200
ANCHOR_BYTES = 32
#: Stretches of one anchor that are sorted together; the windows of a more frequent anchor are also matched by digest.
SLICE_ROWS = 4096
#: Bytes of stretches in one suffix array, about.
SORTED_BYTES = 1 << 20
#: Bits of a sort key that hold a position within a piece of text; longer texts are read in several pieces.
_PLACE_BITS = 20

_STRETCH = "anchor bigint, content bigint, doc_id bigint, start bigint, windows int"


def gram_hashes(data: np.ndarray, size: int, salt: int = 0) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes at every position that has as many, joined from powers of two."""
    if len(data) < size:
        return np.empty(0, np.uint64)
    part, width, out, covered, factor = data.astype(np.uint64) + np.uint64(1 + salt), 1, None, 0, texts.mix(np.array([salt + 7], np.uint64))[0] | np.uint64(1)
    while True:
        if size & width:
            out = part if out is None else out[: len(data) - covered - width + 1] * factor + part[covered:]
            covered += width
        if covered == size:
            return texts.mix(out[: len(data) - size + 1])
        factor = texts.mix(np.array([factor], np.uint64))[0] | np.uint64(1)
        part = part[:-width] * factor + part[width:]
        part ^= part >> np.uint64(29)
        width *= 2


def _lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` successive keys."""
    low, have = keys, 1
    while have * 2 <= width:
        low, have = np.minimum(low[:-have], low[have:]), have * 2
    return np.minimum(low[: len(keys) - width + 1], low[width - have :])


def _stretches(least: int, gram: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows for the runs of windows that share an anchor."""
    span, piece = least - gram + 1, (1 << _PLACE_BITS) - least

    def of_bytes(data: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
        hashes = gram_hashes(data, gram)
        places = np.arange(len(hashes), dtype=np.uint64)
        low = _lowest(hashes >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS) | places, span) & np.uint64((1 << _PLACE_BITS) - 1)
        row = np.repeat(np.arange(len(at) - 1), np.diff(at))[: len(low)]
        whole = np.arange(len(low)) + least <= at[row + 1]
        new = whole.copy()
        new[1:] &= (low[1:] != low[:-1]) | ~whole[:-1] | (row[1:] != row[:-1])
        begin = np.flatnonzero(new)
        end = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True)) + least
        content = (end - begin).astype(np.uint64)
        for k in range(-(-(least + span - 1) // gram)):
            content = texts.mix(content + hashes[np.minimum(begin + k * gram, end - gram)])
        return [hashes[low[begin].astype(np.int64)].view(np.int64), content.view(np.int64), row[begin], begin - at[row[begin]], (end - begin - least + 1).astype(np.int32)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.blocks(batches, limit=piece):
            data, at = texts.text_bytes(batch.column("text"))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for begin in range(0, max(1, len(data) - least + 1), piece):
                part = data[begin : begin + piece + least - 1]
                if len(part) < least:
                    continue
                anchor, content, row, start, windows = of_bytes(part, np.clip(at - begin, 0, len(part)))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor, content, ids[row], start + begin, windows)], ["anchor", "content", "doc_id", "start", "windows"])

    return run


def _sorted_stretches(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Find repeated windows among the stretches of each (anchor, slice), whose rows come together.

    Gives runs of repeated windows, and for anchors of several slices also a digest of every unmatched window and of
    one window of every matched kind.
    """

    def match(rows: pd.DataFrame) -> pa.RecordBatch:
        sizes = rows["body"].str.len().to_numpy()
        at = np.concatenate([[0], np.cumsum(sizes + 1)])
        codes = np.frombuffer(b"\xff".join(rows["body"]) + b"\xff", np.uint8) + np.uint8(1)
        owner = np.repeat(np.arange(len(rows)), sizes + 1)
        offset = np.arange(len(codes)) - at[owner]
        order = ordered_suffixes(codes, offset + least <= sizes[owner], least)
        alike = common_prefixes(codes, order, least)
        repeated = np.zeros(len(codes), bool)
        repeated[order[1:][alike]] = True
        repeated[order[:-1][alike]] = True
        runs = np.flatnonzero(repeated & ~np.concatenate([[False], repeated[:-1]]))
        ends = np.flatnonzero(repeated & ~np.append(repeated[1:], False)) + 1
        shown = order[np.concatenate([[True], ~alike])[: len(order)] & (rows["slices"].to_numpy()[owner[order]] > 1)]
        place = np.concatenate([runs, shown])
        digests = [gram_hashes(codes, least, salt)[shown].view(np.int64) if len(shown) else np.empty(0, np.int64) for salt in (1, 2)]
        empty = np.zeros(len(runs), bool)
        columns = [rows["doc_id"].to_numpy()[owner[place]], rows["start"].to_numpy()[owner[place]] + offset[place], np.concatenate([ends - runs, np.ones(len(shown), np.int64)])]
        masked = [pa.array(np.concatenate([np.zeros(len(runs), np.int64), d]), mask=np.concatenate([~empty, np.zeros(len(shown), bool)])) for d in digests]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), *masked], ["doc_id", "start", "windows", "d1", "d2"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch.to_pandas())
            if sum(x["body"].str.len().sum() for x in held) < SORTED_BYTES:
                continue
            rows = pd.concat(held, ignore_index=True)
            last = (rows["anchor"] == rows["anchor"].iloc[-1]) & (rows["slice"] == rows["slice"].iloc[-1])
            if not last.all():
                yield match(rows[~last].reset_index(drop=True))
            held = [rows[last]]
        if held and sum(map(len, held)):
            yield match(pd.concat(held, ignore_index=True))

    return run


def repeated_spans(docs: DataFrame, least: int = MIN_BYTES, gram: int = ANCHOR_BYTES, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``doc_id`` and ``spans`` (start and stop bytes, possibly overlapping) of every text with a repeated passage.

    A byte is in a span if a string of ``least`` bytes over it also begins anywhere else, in any text or the same one.
    ``docs`` needs a unique ``doc_id`` and ``text``; NULL and texts shorter than ``least`` repeat nothing.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    stretches = saved(docs.mapInArrow(_stretches(least, gram), _STRETCH), "stretches")
    common = saved(stretches.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "common-anchors")
    shared = saved(stretches.join(common, "anchor"), "shared-stretches")

    kinds = shared.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "windows")).alias("at"))
    kinds = saved(kinds, "stretch-kinds")
    whole = shared.join(saved(kinds.where("n > 1").select("anchor", "content"), "repeated-kinds"), ["anchor", "content"])

    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("rarest")).where("kinds > 1 and rarest = 1")
    slices = F.ceil(F.col("kinds") / slice_rows).cast("int").alias("slices")
    edges = kinds.join(saved(mixed.select("anchor", slices), "mixed-anchors"), "anchor").select("anchor", "slices", "at.*")
    body = F.expr(f"substring(cast(text as binary), cast(start + 1 as int), windows + {least - 1})").alias("body")
    edges = edges.join(docs, "doc_id").select("anchor", "slices", "doc_id", "start", body, F.pmod(F.xxhash64("doc_id", "start"), "slices").alias("slice"))
    edges = edges.repartition("anchor", "slice").sortWithinPartitions("anchor", "slice")
    found = saved(edges.mapInArrow(_sorted_stretches(least), "doc_id bigint, start bigint, windows bigint, d1 bigint, d2 bigint"), "sorted-stretches")
    across = found.where("d1 is not null")
    again = saved(across.groupBy("d1", "d2").agg(F.count("*").alias("n")).where("n > 1").select("d1", "d2"), "repeated-windows")

    runs = [x.select("doc_id", "start", "windows") for x in (whole, found.where("d1 is null"), across.join(again, ["d1", "d2"]))]
    spans = runs[0].unionByName(runs[1]).unionByName(runs[2])
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", (F.col("start") + F.col("windows") + (least - 1)).alias("stop"))).alias("spans"))


def _merged(spans: list) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(stop, out[-1][1])
        else:
            out.append((start, stop))
    return out


def _cut(text: str, spans: list, whole_characters: bool) -> tuple[int, bytes]:
    data, kept, at, runs = text.encode(), [], 0, 0
    for start, stop in _merged(spans):
        if whole_characters:
            while start < stop and data[start] & 0xC0 == 0x80:
                start += 1
            while start < stop < len(data) and data[stop] & 0xC0 == 0x80:
                stop -= 1
        kept.append(data[at:start])
        at, runs = stop, runs + 1
    return runs, b"".join([*kept, data[at:]])


def without_spans(text: Column, spans: Column, whole_characters: bool = True) -> Column:
    """A struct of ``runs`` (stretches removed) and ``kept`` (the other bytes); NULL where there are no spans.

    With ``whole_characters`` a character stays if any of its bytes does, so that the rest is valid text.
    """

    @F.pandas_udf("runs long, kept binary")
    def cut(data: pd.Series, found: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(t or "", () if s is None else s, whole_characters) for t, s in zip(data, found, strict=True)], columns=["runs", "kept"])

    return F.when(spans.isNotNull(), cut(F.when(spans.isNotNull(), text), spans))


def without_repeats(docs: DataFrame, least: int = MIN_BYTES) -> DataFrame:
    """The same rows and columns, with repeated passages cut from ``text`` (whole characters only).

    A text that is all repeats becomes empty; NULL stays NULL.
    """
    spans = saved(repeated_spans(docs, least), "repeated-spans").select(F.col("doc_id").alias("_of"), F.col("spans").alias("_spans"))
    cut = docs.join(spans, F.col("doc_id") == F.col("_of"), "left").withColumn("_cut", without_spans(F.col("text"), F.col("_spans")))
    return cut.withColumn("text", F.coalesce(F.col("_cut.kept").cast("string"), F.col("text"))).select(*docs.columns)


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that repeat in the corpus."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spans = saved(repeated_spans(docs), "repeated-spans")
    cut = docs.join(spans, "doc_id", "left").select("doc_id", F.col("text").cast("binary").alias("whole"), without_spans(F.col("text"), F.col("spans"), False).alias("cut"))
    kept = F.coalesce("cut.kept", "whole")
    size = F.octet_length("whole").cast("bigint")
    return cut.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length(kept)).alias("n_removed"),
        F.coalesce("cut.runs", F.lit(0)).cast("bigint").alias("n_spans"),
        F.sha2(kept, 256).alias("kept_sha256"),
    )
