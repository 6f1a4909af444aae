import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import readings as rd
from tests.oracle import assert_same_rows, duckdb_result

CASES = [
    (rd.run_daily_activity, rd.DAILY_ACTIVITY_SQL),
    (rd.run_global_stats, rd.GLOBAL_STATS_SQL),
    (rd.run_device_stats, rd.DEVICE_STATS_SQL),
    (rd.run_device_percentiles, rd.DEVICE_PERCENTILES_SQL),
    (rd.run_distribution_profile, rd.DISTRIBUTION_PROFILE_SQL),
    (rd.run_negate_between, rd.NEGATE_BETWEEN_SQL),
    (rd.run_replace_max, rd.REPLACE_MAX_SQL),
    (rd.run_distinct_vectors, rd.DISTINCT_VECTORS_SQL),
    (rd.run_rows_containing, rd.ROWS_CONTAINING_SQL),
    (rd.run_rows_not_constant, rd.ROWS_NOT_CONSTANT_SQL),
    (rd.run_diagonal_product, rd.DIAGONAL_PRODUCT_SQL),
    (rd.run_max_after_zero, rd.MAX_AFTER_ZERO_SQL),
    (rd.run_run_length, rd.RUN_LENGTH_SQL),
    (rd.run_level_histogram, rd.LEVEL_HISTOGRAM_SQL),
    (rd.run_same_elements, rd.SAME_ELEMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(job(spark, folder), folder, sql)


def test_approx_percentiles_within_rank_error(spark, odd):
    got = rd.run_approx_percentiles(spark, odd).toPandas().set_index("device_id")
    values = duckdb_result(odd, "SELECT device_id, calories FROM readings WHERE calories IS NOT NULL")
    for device, grp in values.groupby("device_id"):
        xs = np.sort(grp.calories.values)
        n = len(xs)
        assert got.loc[device, "n"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9)):
            target = math.ceil(p * n)
            ranks = np.nonzero(xs == got.loc[device, col])[0] + 1
            assert ranks.size and min(abs(ranks - target)) <= max(1, 0.01 * n)


def _series(spark, rows):
    return spark.createDataFrame(rows, "reading_id bigint, device_id bigint, seq bigint, level bigint")


def test_worked_examples(spark):
    levels = [0, None, 9, 0, 4, 8, 0, 0, 1]  # a missing level after a zero, and gaps in seq
    df = _series(spark, [(i, 1, i * i, v) for i, v in enumerate(levels)])
    assert rd.max_after_zero(df).first().max_after_zero == 4
    runs = _series(spark, [(i, 1, i, v) for i, v in enumerate([2, 2, 3, 2])])
    assert [(r.value, r.length) for r in rd.run_length(runs).orderBy("run").collect()] == [(2, 2), (3, 1), (2, 1)]
    neg = _series(spark, [(i, 1, i, v) for i, v in enumerate([0, -3, 4])])
    assert rd.max_after_zero(neg).first().max_after_zero == -3
    none = _series(spark, [(0, 1, 0, 1), (1, 1, 1, 2)])
    assert rd.max_after_zero(none).first().max_after_zero is None


def test_same_elements_sets_and_multisets(spark):
    rows = [(i, 1, i, v) for i, v in enumerate([1, 2, 2])] + [(10 + i, 2, i, v) for i, v in enumerate([1, 1, 2])] \
        + [(20, 3, 0, None)] + [(30, 4, 0, None)]
    got = {r.device_id: (r.next_device_id, r.same_set, r.same_multiset)
           for r in rd.same_elements(_series(spark, rows)).collect()}
    assert got == {1: (2, True, False), 2: (3, False, False), 3: (4, True, True)}


def test_diagonal_product(spark):
    rows = [(1, 1, [7, 9]), (1, 2, [8]), (1, 3, [1, 1, -2]), (2, 1, [0, 5]), (2, 2, [6, 0])]  # a short array; only zeros
    df = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)],
                               "reading_id bigint, device_id bigint, seq bigint, axes array<bigint>")
    got = {r.device_id: r["product"] for r in rd.diagonal_product(df).collect()}
    assert got == {1: -14.0, 2: 0.0}


def test_rows_containing_and_constant(spark):
    df = spark.createDataFrame([(1, [0, 1, -1]), (2, [0, 1, 1]), (3, [3, 3, 3]), (4, None), (5, [2, 2, 3])],
                               "reading_id bigint, axes array<bigint>")
    assert [r.axes for r in rd.rows_containing(df).collect()] == [[0, 1, -1]]
    assert sorted(r.reading_id for r in rd.rows_not_constant(df).collect()) == [1, 2, 5]


def test_long_hot_series_split_across_tasks(spark):
    rng = np.random.default_rng(7)
    n = 3000
    device = np.where(rng.random(n) < 0.7, 1, rng.integers(2, 6, n))
    level = rng.integers(0, 3, n)
    df = spark.createDataFrame([(i, int(d), i, int(v)) for i, (d, v) in enumerate(zip(device, level))],
                               "reading_id bigint, device_id bigint, seq bigint, level bigint").repartition(7)
    got = rd.run_length(df).groupBy("device_id").agg(F.sum("length").alias("n"), F.max("run").alias("runs"))
    got = {r.device_id: (r.n, r.runs) for r in got.collect()}
    for d in set(device.tolist()):
        seq = level[device == d]
        runs = 1 + int(np.sum(seq[1:] != seq[:-1]))
        assert got[d] == (len(seq), runs)
