"""Language identification by the nearest centroid of character n-gram vectors.

Texts become TF-IDF vectors of hashed byte n-grams, scaled to length one.  Each language has several
centroids, found by clustering its labelled texts, and a text gets the language of the centroid with the highest
cosine.  A text that is much farther from every centroid than labelled texts of its size is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import texts

#: Hash buckets of the n-grams (a power of two), and the lengths of the n-grams in bytes.
DIMENSIONS = 1 << 13
LENGTHS = (1, 2, 3)
#: Different labelled texts to learn from, in all languages together; the vectors of these are collected.
SAMPLE_ROWS = 2400
CENTROIDS = 3
#: A text counts as being in a known language down to this share of the cosine that nearly all labelled texts of its size reach.
LEAST_SHARE = 0.4
#: Texts that are counted at a time.
_ROWS = 256

#: ASCII letters (lower case comes before) and all bytes of non-ASCII characters; everything else is a space.
_LETTERS = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


@dataclass
class Centroids:
    """What was learned: a weight for each dimension, unit vectors, the language of each, and the lowest cosine by size of text."""

    weights: np.ndarray
    vectors: np.ndarray
    languages: list[str]
    least: np.ndarray


def ngram_counts(column: pa.Array) -> np.ndarray:
    """One row of hashed n-gram counts per text; a text begins and ends with a space."""
    data, at = texts.text_bytes(pc.utf8_lower(column))
    rows = len(at) - 1
    codes = np.full(len(data) + 2 * rows + max(LENGTHS), 32, np.uint8)
    row = np.repeat(np.arange(rows), np.diff(at) + 2)
    codes[np.arange(len(data)) + 2 * np.repeat(np.arange(rows), np.diff(at)) + 1] = _LETTERS[data]
    size, counts = len(row), np.zeros(rows * DIMENSIONS, np.int64)
    repeated = np.zeros(size, bool)
    repeated[1:] = (codes[1:size] == 32) & (codes[: size - 1] == 32) & (row[1:] == row[:-1])
    codes, row = np.append(codes[:size][~repeated], np.full(max(LENGTHS), 32, np.uint8)), row[~repeated]
    key, size = np.zeros(len(row), np.uint64), len(row)
    for n in range(1, max(LENGTHS) + 1):
        key = key * np.uint64(256) + codes[n - 1 : n - 1 + size]
        if n in LENGTHS:
            whole = np.ones(size, bool)
            whole[size - n + 1 :] = False
            whole[: size - n + 1] &= row[: size - n + 1] == row[n - 1 :]
            slot = (texts.mix(key[whole] + np.uint64(n << 56)) & np.uint64(DIMENSIONS - 1)).astype(np.int64)
            counts += np.bincount(row[whole] * DIMENSIONS + slot, minlength=len(counts))
    return counts.reshape(rows, DIMENSIONS)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


def _clusters(vectors: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means from far-apart seeds; no randomness."""
    centres = vectors.mean(axis=0, keepdims=True)
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ _unit(centres).T).max(axis=1))]])
    for _ in range(12):
        nearest = np.argmax(vectors @ _unit(centres).T, axis=1)
        centres = np.stack([vectors[nearest == c].mean(axis=0) for c in range(len(centres)) if (nearest == c).any()])
    return _unit(centres)


def _centroids(vectors: np.ndarray, langs: np.ndarray, k: int) -> tuple[np.ndarray, list[str]]:
    """Up to ``k`` centroids for every language, and the language of each."""
    parts = {lang: _clusters(vectors[langs == lang], k) for lang in sorted(set(langs))}
    return np.concatenate([*parts.values()]).astype(np.float32), [lang for lang, x in parts.items() for _ in x]


def _sizes(counts: np.ndarray) -> np.ndarray:
    """The size class of each text: its number of different n-grams, as a power of two."""
    return np.log2(np.maximum((counts > 0).sum(axis=1), 1)).astype(np.int64)


def _least_cosines(vectors: np.ndarray, langs: np.ndarray, sizes: np.ndarray, k: int) -> np.ndarray:
    """For each size class, the lowest cosine of a text in a known language.

    Each half of the labelled texts meets centroids of the other half, since texts are closer to centroids that they helped to make.
    Longer texts are closer to their centroids, so no class asks for more than a larger one.
    """
    cosines = np.zeros(len(vectors))
    if len(vectors) > 1:
        for half, other in ((slice(0, None, 2), slice(1, None, 2)), (slice(1, None, 2), slice(0, None, 2))):
            cosines[half] = (vectors[half] @ _centroids(vectors[other], langs[other], k)[0].T).max(axis=1)
    lowest = np.full(DIMENSIONS.bit_length(), np.inf)
    for size in set(sizes):
        lowest[size] = np.quantile(cosines[sizes == size], 0.01)
    lowest[max(sizes) :] = lowest[max(sizes)]
    return LEAST_SHARE * np.minimum.accumulate(lowest[::-1])[::-1]


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts.blocks(batches):
        for begin in range(0, len(batch), _ROWS):
            part = batch.slice(begin, _ROWS)
            tf = np.log1p(ngram_counts(part.column("text"))).astype(np.float16)
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([x.tobytes() for x in tf], pa.binary())], ["lang", "tf"])


def learn(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, centroids: int = CENTROIDS) -> Centroids:
    """Centroids of a sample of up to ``sample_rows`` different labelled texts, the same number for every language that has enough.

    ``labelled`` has ``text`` and ``lang``; rows where either is NULL teach nothing.  Each language gives its texts with the lowest
    hashes, so the sample depends neither on the order of rows nor on copies; without labelled rows there are no languages.
    """
    labelled = labelled.select("text", "lang", F.xxhash64("text").alias("hash")).where("text is not null and lang is not null")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n")).collect()}
    if not sizes:
        return Centroids(np.ones(DIMENSIONS, np.float32), np.zeros((0, DIMENSIONS), np.float32), [], np.zeros(DIMENSIONS.bit_length()))
    each = max(1, sample_rows // len(sizes))
    # Twice as many as needed and some more, as the counts are estimates; only these are compared and ranked.
    limits = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, (2 * each + 50) / max(n, 1)) * 2.0**64 - 2.0**63)))
    lowest = labelled.where(F.col("hash") <= limits[F.col("lang")]).dropDuplicates(["lang", "hash"])
    picked = lowest.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("hash"))).where(F.col("rank") <= each)
    rows = picked.select("text", "lang").mapInArrow(_vectors, "lang string, tf binary").toArrow()
    langs = np.array(rows.column("lang").to_pylist(), object)
    # The vectors are most of what the session's process holds: they are copied and scaled once, in place.
    vectors, at = np.empty((len(langs), DIMENSIONS), np.float32), 0
    for chunk in rows.column("tf").chunks:
        for x in chunk:
            vectors[at] = np.frombuffer(x.as_buffer(), np.float16)
            at += 1
    del rows
    sizes = _sizes(vectors)
    weights = (np.log((1 + len(vectors)) / (1 + np.count_nonzero(vectors, axis=0))) + 1).astype(np.float32)
    vectors *= weights
    vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)[:, None]
    return Centroids(weights, *_centroids(vectors, langs, centroids), _least_cosines(vectors, langs, sizes, centroids))


def _classify(model: Centroids, least: float | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = np.array([*model.languages, "und"], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.blocks(batches):
            for begin in range(0, len(batch), _ROWS):
                part = batch.slice(begin, _ROWS)
                lettered = pc.fill_null(pc.match_substring_regex(part.column("text"), r"\p{L}"), False).to_numpy(zero_copy_only=False)
                counts = ngram_counts(part.column("text"))
                vectors = _unit(np.log1p(counts.astype(np.float32)) * model.weights)
                cosines = np.concatenate([vectors @ model.vectors.T, np.full((len(part), 1), -1.0)], axis=1)
                best = np.where(lettered, np.argmax(cosines, axis=1), len(names) - 1)
                score = np.where(best < len(names) - 1, np.clip(cosines[np.arange(len(part)), best], 0, 1), 0.0)
                known = (best < len(names) - 1) & (score >= (model.least[_sizes(counts)] if least is None else least))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score.astype(np.float64)), pa.array(~known)],
                    ["doc_id", "lang_pred", "score", "rejected"],
                )

    return run


def identify(docs: DataFrame, model: Centroids, least: float | None = None) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for every row, from its whole text alone.

    ``score`` is the cosine to the nearest centroid.  A text that is NULL or has no letter is ``und`` with score 0 and
    rejected; a text whose score is below ``least``, by default what the model learned for texts of its size, keeps its nearest
    language but is rejected.
    Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_classify(model, least), "doc_id bigint, lang_pred string, score double, rejected boolean")


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of the id, that is never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def run_identify(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; learned from the labelled documents that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify(docs, learn(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def without_unknown(docs: DataFrame, model: Centroids, least: float | None = None) -> DataFrame:
    """The rows whose text isn't rejected, with all their columns; nothing is shuffled.

    Only the texts go to Python, which answers with a flag for each.  If the model knows no language, because there were no
    labels to learn from, all texts with a letter stay.
    """
    if not model.languages:
        return docs.where(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    classify = _classify(model, least)

    @F.arrow_udf("boolean")
    def known(text: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([pa.nulls(len(text)), text], ["doc_id", "text"])
        return pc.invert(pa.concat_arrays([pa.array([], pa.bool_()), *(x.column("rejected") for x in classify(iter([batch])))]))

    return docs.where(known(F.col("text").cast("string")))
