"""Exact duplicates against a dictionary of normalised texts, and the filters against sets."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import fuse_filter
from quarry.llm.exact_duplicates import exact_duplicates

SCHEMA = "doc_id bigint, text string, old string, n string"


@pytest.mark.parametrize("n", [0, 1, 2, 3, 10, 1000, 60_000])
def test_filter_holds_every_key_and_few_strangers(n):
    rng = np.random.default_rng(n)
    keys = rng.integers(0, 1 << 63, n, dtype=np.uint64)
    data = fuse_filter.build(np.concatenate([keys, keys[:5]]))
    assert fuse_filter.may_contain(data, keys).all()
    assert fuse_filter.may_contain(data, rng.integers(1 << 63, (1 << 64) - 1, 20_000, dtype=np.uint64)).mean() < 0.02
    assert len(data) < 1.3 * n + 400


def expected(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    return {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}


@pytest.mark.parametrize("split", ["doc_id < 40", "doc_id % 3 = 0", "true", "cast(null as boolean)"])
def test_groups_equal_a_dictionary(spark, split):
    odd = [None, "", " ", "\t\n", "a b", "a  b", "a b", "a\x0bb", "A b", "a b ", "é", "é", "x" * 100_000]
    rows = [(i, odd[i % len(odd)] if i % 4 else f"unique {i}") for i in range(80)]
    frame = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)
    found = exact_duplicates(frame, F.expr(split)).collect()
    assert {tuple(r) for r in found} == expected(rows) and len(found) == len(rows)


def test_no_rows(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
