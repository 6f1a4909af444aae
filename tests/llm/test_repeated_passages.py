"""Repeated passages against a brute-force count of all windows, and the suffix array against sorting."""

import random
from collections import Counter

import numpy as np
import pytest

from quarry.llm.repeated_passages import _merged, repeated_spans, without_repeats
from quarry.llm.suffix_array import common_prefixes, ordered_suffixes

SCHEMA = "doc_id bigint, text string, spans string, start string"


def test_suffixes_in_order():
    rng = np.random.default_rng(1)
    for _ in range(150):
        parts = [rng.integers(1, rng.integers(2, 5), rng.integers(1, 50)) for _ in range(rng.integers(1, 5))]
        codes = np.concatenate([np.append(p, 0) for p in parts]).astype(np.uint8)
        least = int(rng.integers(1, 12))
        wanted = np.concatenate([np.arange(len(p), -1, -1) for p in parts]) >= least
        order = ordered_suffixes(codes, wanted, least)
        prefixes = [bytes(codes[i : i + least]) for i in order]
        assert sorted(order) == list(np.flatnonzero(wanted)) and prefixes == sorted(prefixes)
        assert list(common_prefixes(codes, order, least)) == [a == b for a, b in zip(prefixes, prefixes[1:], strict=False)]


def brute(rows, least):
    """The bytes of each text that a repeated window covers."""
    data = {i: (t or "").encode() for i, t in rows}
    seen = Counter(d[k : k + least] for d in data.values() for k in range(len(d) - least + 1))
    out = {}
    for i, d in data.items():
        hit = {x for k in range(len(d) - least + 1) if seen[d[k : k + least]] > 1 for x in range(k, k + least)}
        if hit:
            out[i] = hit
    return out


def made_up_corpus():
    """Invented letters: passages shared by few and by many texts, periodic texts, copies, short texts, accents."""
    rng = random.Random(3)
    salad = lambda n: "".join(rng.choice("abcdeéü ") for _ in range(n))
    passages = [salad(n) for n in (19, 20, 21, 45, 90)]
    rows = [salad(rng.randrange(60)) + passages[k % 5] + salad(rng.randrange(60)) for k in range(40)]
    rows += [salad(30) + passages[4] + salad(30) for _ in range(60)]
    rows += ["ab" * 60, "ab" * 61 + "c", "x" * 300, rows[0], rows[0], None, "", "a", salad(19), salad(3000)]
    return list(enumerate(rows))


@pytest.mark.parametrize("slice_rows", [7, 4096])
def test_spans_equal_brute_force(spark, slice_rows):
    rows = made_up_corpus()
    frame = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)
    found = repeated_spans(frame, least=20, gram=8, slice_rows=slice_rows).collect()
    assert {r.doc_id: {x for a, b in _merged(r.spans) for x in range(a, b)} for r in found} == brute(rows, 20)


def test_cut_texts_keep_whole_characters_and_all_columns(spark):
    passage = "é" + "0123456789" * 20
    rows = [(1, "à" + passage + "è", "s", "t"), (2, "b" + passage, None, None), (3, None, "s", "t"), (4, passage[1:] * 2, "s", "t"), (5, "short", "s", "t")]
    found = without_repeats(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["doc_id", "text", "spans", "start"]
    assert {r.doc_id: r.text for r in found.collect()} == {1: "àè", 2: "b", 3: None, 4: "", 5: "short"}
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
