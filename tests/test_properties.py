"""Random small inputs against plain-Python versions of the same computation."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.ordered import assign_chunks
from quarry.operators.sequences import max_after_zero, run_length_encode

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
levels = st.lists(st.one_of(st.none(), st.integers(-2, 3)), min_size=1, max_size=40)
series = st.lists(st.tuples(st.integers(1, 3), levels), min_size=1, max_size=3)


def _frame(spark, data):
    rows = [(d, i * 2, v) for d, vals in data for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "device bigint, pos bigint, level bigint")


def _by_device(data):
    merged = {}
    for d, vals in data:  # a device named twice continues its sequence
        merged.setdefault(d, []).extend(vals)
    return merged


@SETTINGS
@given(data=series)
def test_run_lengths_match_python(spark, data):
    df = _frame(spark, [(d, v) for d, v in _by_device(data).items()])
    got = {}
    for r in run_length_encode(df, ["device"], ["pos"], "level").collect():
        got.setdefault(r.device, []).append((r.run, r.value, r.length))
    for d, vals in _by_device(data).items():
        want, prev, run = [], object(), 0
        for v in vals:
            if v != prev:
                run += 1
                want.append([run, v, 0])
            want[-1][2] += 1
            prev = v
        assert sorted(got[d]) == [tuple(w) for w in want]


@SETTINGS
@given(data=series)
def test_max_after_zero_matches_python(spark, data):
    merged = _by_device(data)
    df = _frame(spark, list(merged.items()))
    got = {r.device: r.max_after_zero for r in max_after_zero(df, ["device"], ["pos"], "level").collect()}
    for d, vals in merged.items():
        after = [b for a, b in zip(vals, vals[1:]) if a == 0 and b is not None]
        assert got[d] == (max(after) if after else None)


@SETTINGS
@given(n=st.integers(0, 60), k=st.integers(1, 7), copies=st.integers(1, 4))
def test_chunk_sizes_match_the_rule(spark, n, k, copies):
    df = spark.range(n).select((F.col("id") % max(1, n // copies)).alias("key"))
    sizes = {r.chunk: r["count"] for r in assign_chunks(df, ["key"], k).groupBy("chunk").count().collect()}
    s = n // k
    want = {c: s for c in range(1, k)} if s else {}
    want[k] = n - (k - 1) * s
    assert {c: sizes.get(c, 0) for c in range(1, k + 1)} == {c: want.get(c, 0) for c in range(1, k + 1)}
