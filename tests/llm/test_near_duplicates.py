"""Weighted MinHash: unbiased signatures, and groups equal to those of a brute-force comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm import texts
from quarry.llm.graph import components
from quarry.llm.weighted_minhash import near_duplicates, signatures

SCHEMA = "doc_id bigint, text string, band string, size string"


def multiset(text, width=5):
    # Characters of scripts without spaces (here Thai and Chinese) are words of their own.
    words = re.sub("([\u0e00-\u0eff\u3040-\u9fff])", r" \1 ", "".join(c if c.isalnum() or "\u0e00" <= c <= "\u0eff" else " " for c in (text or "").lower())).split()
    return Counter(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else Counter()


def similarity(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def brute_groups(rows):
    sets, parent = {i: multiset(t) for i, t in rows}, {i: i for i, _ in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in sets:
        for j in sets:
            if i < j and sets[i] and similarity(sets[i], sets[j]) >= 0.8:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: root(i) for i in sets}


def made_up_corpus():
    """Invented word salad: near copies at many distances, short texts, repeated passages, empty and NULL texts."""
    rng = random.Random(7)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(400))
    rows = []
    for _ in range(12):
        base = [word() for _ in range(rng.randrange(8, 160))]
        rows.append(" ".join(base))
        for edits in (0, 1, 2, 4, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rows += ["One, two; THREE", "one two three", "one two four", None, None, "", "", "?!", "x y " * 300, "x y " * 290, "x y " * 100]
    for letters in ("\u4e00\u9fa0", "\u0e01\u0e2e"):
        base = [chr(rng.randrange(ord(letters[0]), ord(letters[1]))) for _ in range(400)]
        for edits in (0, 1, 6, 60):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(base)
            rows.append("\u201c" + "".join(copy) + "\u3002")
    order = list(range(len(rows)))
    rng.shuffle(order)
    return [(i, rows[k]) for i, k in enumerate(order)]


def test_signatures_estimate_the_weighted_similarity():
    def sketch(keys):
        keys = np.sort(np.array(keys, np.uint64))
        return signatures(texts.mix(keys), np.array([0, len(keys)]), 4000)[0]

    a = [1] * 7 + [2] * 3 + list(range(10, 40))
    b = [1] * 2 + [2] * 5 + list(range(20, 60))
    x, y = (np.sort(texts.mix(np.array(k, np.uint64))) for k in (a, b))
    agree = np.mean(signatures(x, np.array([0, len(x)]), 4000) == signatures(y, np.array([0, len(y)]), 4000))
    assert agree == pytest.approx(similarity(Counter(a), Counter(b)), abs=0.03)


def test_groups_equal_brute_force(spark):
    rows = made_up_corpus()
    found = near_duplicates(spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)).collect()
    expected = brute_groups(rows)
    assert {r.doc_id: r.group_id for r in found} == expected
    sizes = Counter(expected.values())
    assert all(r.group_size == sizes[r.group_id] and r.kept == (r.doc_id == r.group_id) for r in found)
    assert len(found) == len(rows)


def family(rng, base, edits, n):
    """Made-up copies of one text, each with some of its words changed."""
    out = []
    for _ in range(n):
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = rng.choice("abcdefgh") + str(rng.randrange(9000))
        out.append(" ".join(copy))
    return out


@pytest.mark.parametrize("seed", [3, 4])
def test_large_families_with_borderline_members(spark, seed):
    rng = random.Random(seed)
    base = [rng.choice("abcdefgh") + str(rng.randrange(900)) for _ in range(120)]
    near = base[:60] + [w + "x" for w in base[60:66]] + base[66:]
    rows = list(enumerate(x for edits in (1, 2, 3, 4) for start in (base, near, base[:100]) for x in family(rng, start, edits, 12)))
    found = near_duplicates(spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA), rows=3, bands=60).collect()
    assert {r.doc_id: r.group_id for r in found} == brute_groups(rows)


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    path = [(i, i + 1) for i in range(100, 140)]
    links = [*path, (7, 1), (7, 2), (7, 7), (9, 9), (None, 3), (1, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, 7: 1, 1: 1, 2: 1}
