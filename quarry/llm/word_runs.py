"""Stretches of text that repeat the same few words over and over.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are the same) that holds at least four periods
and can't be extended.  Runs are found with a dictionary of basic factors: for every power of two, the sequences of so many words
get numbers, each made from the numbers of its two halves.  Where a sequence begins again within its own length, and so
do the following ones, these places form an arithmetic progression whose step is the period.

For a period ``q`` the shortest power of two that isn't below it is enough: within a run, a sequence that long begins again after
exactly ``q`` words.  The stretch over which that holds gives the run's bounds, so no run is found twice or needs
to be extended word by word.  Sequences that occur once in a text can't be in longer repeats, and are left out from then on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import texts

#: Words and periods that a run has at least.
MIN_WORDS = 6
MIN_PERIODS = 4

_RUN = "struct<start: bigint, length: bigint, period: bigint>"


def _numbered(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in order of their keys, then their own; a number for each key; whether a place has the same key as the one before."""
    order = np.argsort(keys, kind="stable")
    keys, places = keys[order], places[order]
    again = np.zeros(len(keys), bool)
    again[1:] = keys[1:] == keys[:-1]
    return places, np.cumsum(~again), again


def find_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and periods of the runs of many texts, in order of start, then period.

    ``words`` has a number for each word of the texts end to end, and ``first`` the place of each text's first word and, at
    the end, of the last one's end.  Starts are places in ``words``.
    """
    total, found = len(words), [np.empty((3, 0), np.int64)]
    ends = np.repeat(first[1:], np.diff(first))
    names = np.zeros(total + 1, np.int64)
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    places, keys, width = np.arange(total), rows * (int(words.max(initial=0)) + 1) + words, 1
    while len(places):
        places, numbers, again = _numbered(keys, places)
        step = places[1:] - places[:-1]
        near = np.flatnonzero(again[1:] & (step <= width) & (2 * step > width))
        begin, period = places[near], step[near]
        order = np.argsort(begin)
        begin, period = begin[order], period[order]
        new = np.ones(len(begin), bool)
        new[1:] = (begin[1:] != begin[:-1] + 1) | (period[1:] != period[:-1])
        at = np.flatnonzero(new)
        length = np.diff(np.append(at, len(begin))) - 1 + width + period[at]
        long = (length >= MIN_WORDS) & (length >= MIN_PERIODS * period[at])
        found.append(np.stack([begin[at], length, period[at]])[:, long])

        repeated = again.copy()
        repeated[:-1] |= again[1:]
        names[:] = 0
        names[places[repeated]] = numbers[repeated]
        places = np.sort(places[repeated])
        # A longer sequence has to stay within its text.
        places = places[places + 2 * width <= ends[places]]
        places = places[names[places + width] > 0]
        keys, width = names[places] * (total + 1) + names[places + width], 2 * width
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _dropped(starts: np.ndarray, lengths: np.ndarray, periods: np.ndarray, total: int) -> np.ndarray:
    """Whether each word lies in a run, after that run's first period."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts + periods, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts.blocks(batches):
        column = pc.ascii_trim_whitespace(pc.fill_null(batch.column("text"), ""))
        split = pc.ascii_split_whitespace(column)
        words, at = split.flatten(), split.offsets.to_numpy().astype(np.int64)
        at = at - at[0]
        # An empty text is split into one empty word.
        empty = pc.equal(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        if empty.any():
            kept = np.ones(len(words), bool)
            kept[at[:-1][empty]] = False
            words, at = words.filter(pa.array(kept)), np.concatenate([[0], np.cumsum(np.diff(at) - empty)])
        start, length, period = find_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), at)
        row = np.searchsorted(at, start, "right") - 1
        dropped = _dropped(start, length, period, len(words))
        left = np.concatenate([[0], np.cumsum(~dropped)])[at]
        text = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(~dropped))), " ")
        runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - at[row], length, period)], ["start", "length", "period"])
        listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(at))), pa.int32()), runs)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), listed, text], ["doc_id", "runs", "collapsed"])


def collapsed_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row: its runs, and its text with only the first period of each.

    Words are what ASCII white space separates; a run's ``start`` counts words from 0, and runs are in order of start, then period.
    ``collapsed`` has one space between words.  NULL, empty and blank texts have no words, no runs and an empty text.  Only ``doc_id`` and
    ``text`` are read; repeated rows stay.  Runs of different periods may overlap: a word goes if any run has it after its first period.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_collapse, f"doc_id bigint, runs array<{_RUN}>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One row per text: the number of runs, the longest one, and checksums of all runs and of the collapsed text.

    The longest run is the first one of the greatest length; its columns are NULL if there is none.
    """
    listed = F.concat_ws("", F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("size"), r["start"].alias("start"), r["period"].alias("period"))))
    rows = found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("longest"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    start, length, period = F.col("longest.start"), -F.col("longest.size"), F.col("longest.period")
    return rows.select(
        "doc_id",
        "n_runs",
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("1000 * -longest.size div longest.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
