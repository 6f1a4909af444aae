"""Importance resampling against its formulas in plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from quarry.llm.importance import cutoff, resampled, run_resampled

SCHEMA = "doc_id bigint, text string, score string, rank string"


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def expected(docs, target, percent=5, min_words=20):
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    found = {i: features(t) for i, t in docs.items()}
    corpus, wanted = Counter(bucket(f) for _, x in found.values() for f in x), Counter(bucket(f) for t in target for f in features(t)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000))))
    rows = {}
    for i, (n_words, x) in found.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in x)
        rows[i] = len(x), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n_words
    long = sorted((-r[2], i) for i, r in rows.items() if r[3] >= min_words)
    ranks = {i: k + 1 for k, (_, i) in enumerate(long[: len(long) * percent // 100])}
    return {i: (*r[:3], ranks.get(i)) for i, r in rows.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sample_documents(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert {r.doc_id: tuple(r)[1:] for r in run_resampled(spark, folder).collect()} == expected(docs, target)


def test_odd_texts(spark):
    long_word, no_spaces = "Ab9" * 50, "中文" * 3000
    texts = {1: None, 2: "", 3: "!?", 4: "One", 5: f"x {long_word} y {long_word} z", 6: no_spaces, 7: "É é A" * 9, 8: "a b " * 30, 9: "a b " * 30, 10: "b-c\x00d " * 20, 11: "end"}
    frame = lambda x: spark.createDataFrame([(i, t, "x", "y") for i, t in x], SCHEMA)
    for parts in (1, 3):
        rows = resampled(frame(texts.items()).repartition(parts, "doc_id"), frame([(1, "a b"), (2, None)]), percent=50)
        assert {r.doc_id: tuple(r)[1:] for r in rows.collect()} == expected(texts, ["a b", None], percent=50)
    assert resampled(frame([]), frame([])).count() == 0
    # Rows equal in everything can be on both sides of the last place.
    rows = resampled(frame([(1, "a b " * 30)] * 4), frame([]), percent=50).collect()
    assert len(rows) == 4 and sorted(r.rank for r in rows if r.rank) == [1, 2]


def test_cutoff_with_a_sketch_too_coarse_at_first(spark):
    scores = [(k * 37 % 101) // 3 for k in range(2000)]
    frame = spark.createDataFrame(list(enumerate(scores)), "doc_id bigint, score bigint")
    order = sorted((-s, i) for i, s in enumerate(scores))
    for wanted in (1, 2, 100, 1999, 2000):
        score, doc_id = order[wanted - 1]
        assert cutoff(frame, wanted, sketch_parts=5) == (-score, doc_id)
        assert cutoff(frame, wanted) == (-score, doc_id)
    assert cutoff(frame, 0) is None and cutoff(frame, 2001) is None
