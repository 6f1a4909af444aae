"""Pieces: the best score by a plain search, and every text back from its ids."""

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from quarry.llm.unigram_pieces import DoubleArrayTrie, UnigramEncoder, encoded, model_file, run_encoded

SCHEMA = "doc_id bigint, text string, ids string, n_pieces string"


@pytest.fixture(scope="module")
def encoder():
    return UnigramEncoder(model_file())


def test_trie_finds_every_key():
    keys = {b"a": 0, b"ab": 1, b"abc": 2, b"b": 3, b"\xff\x00": 4, b"ca": 5}
    data = b"abca\xff\x00b"
    found = DoubleArrayTrie(keys).matches(np.frombuffer(data, np.uint8), np.arange(len(data), 0, -1))
    assert sorted(zip(*found, strict=True)) == sorted((i, len(k), v) for i in range(len(data)) for k, v in keys.items() if data.startswith(k, i))


def best_score(encoder, part, scores):
    best = [0.0]
    for end in range(1, len(part) + 1):
        ways = [best[k] + scores[part[k:end]] for k in range(max(0, end - 16), end) if part[k:end] in scores]
        best.append(max([*ways, best[end - 1] + encoder.unknown] if part[end - 1] not in scores else ways))
    return best[-1]


def test_scores_are_the_best_and_texts_come_back(encoder):
    library, rng = SentencePieceProcessor(model_proto=model_file()), random.Random(6)
    scores = {t.decode(): encoder.scores[i] for i, t in encoder.texts.items() if i not in encoder.bytes.values()}
    signs = ["the", "ing", "str", "é", "日", "𐍈", "\N{LOWER ONE EIGHTH BLOCK}", "\n", "x", "Q", "7", "-", "\x00"]
    parts = [" " + "".join(rng.choice(signs) for _ in range(rng.randrange(1, 9))) for _ in range(300)]
    for part, packed in zip(parts, encoder.encode_new(parts), strict=True):
        ids = np.frombuffer(packed, "<u4").tolist()
        assert encoder.decode(ids).decode() == part[1:]
        if not any(i in encoder.bytes.values() for i in ids):
            assert sum(encoder.scores[ids]) == pytest.approx(best_score(encoder, part, scores))
            assert library.decode(ids) == part[1:]


def test_documents_and_odd_texts(spark, sf001):
    found = run_encoded(spark, sf001)
    assert found.where("round_trip and n_pieces > 0 and size(ids) = n_pieces").count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    odd = {1: None, 2: "", 3: " ", 4: "  two  spaces \n", 5: "a" * 5000, 6: "the the"}
    rows = {r.doc_id: r for r in encoded(spark.createDataFrame([(i, t, "x", "y") for i, t in odd.items()], SCHEMA), model_file()).collect()}
    assert all(r.round_trip and len(r.ids) == r.n_pieces for r in rows.values())
    assert rows[1].n_pieces == rows[2].n_pieces == 0 and rows[6].ids[: len(rows[6].ids) // 2] * 2 == rows[6].ids
