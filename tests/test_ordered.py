"""The ordered scan against pandas, with one group holding most rows, NULL keys and copies."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators.ordered import assign_chunks, exact_percentiles, ordered_scan, row_index


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(5)
    n = 4000
    g = np.where(rng.random(n) < 0.6, 0, rng.integers(1, 12, n)).astype(float)
    g[rng.random(n) < 0.05] = np.nan  # some NULL group keys
    pdf = pd.DataFrame({"g": g, "s": rng.permutation(n), "v": rng.integers(0, 40, n).astype(float)})
    df = spark.createDataFrame(pdf.astype({"g": "Int64"}).astype(object).where(pdf.notna(), None),
                               "g bigint, s bigint, v double").repartition(5)
    return pdf, df


def test_running_sums_and_previous_rows(skewed):
    pdf, df = skewed
    out = ordered_scan(df, ["g"], ["s"], running={"c": F.col("v")}, previous={"p": ["v"]}, partitions=6)
    got = out.select("g", "s", "c", "c_total", F.col("p.v").alias("pv"), F.col("p").isNull().alias("first")).toPandas()
    key = pdf.assign(g=pdf.g.fillna(-1)).sort_values(["g", "s"])
    key["c"] = key.groupby("g").v.cumsum()
    key["c_total"] = key.groupby("g").v.transform("sum")
    key["pv"] = key.groupby("g").v.shift(1)
    got = got.assign(g=got.g.fillna(-1)).sort_values(["g", "s"])
    assert np.allclose(got.c.values, key.c.values)
    assert np.allclose(got.c_total.values, key.c_total.values)
    assert (got["first"].values == key.pv.isna().values).all()
    both = ~key.pv.isna().values
    assert np.allclose(got.pv.values[both].astype(float), key.pv.values[both])


def test_exact_percentiles_match_pandas(skewed):
    pdf, df = skewed
    got = exact_percentiles(df, ["g"], "v", {"p10": 0.1, "p50": 0.5, "p99": 0.99}).toPandas()
    got = got.assign(g=got.g.fillna(-1)).set_index("g").sort_index()
    want = pdf.assign(g=pdf.g.fillna(-1)).groupby("g").v.quantile([0.1, 0.5, 0.99]).unstack().sort_index()
    assert np.allclose(got[["p10", "p50", "p99"]].values, want.values)
    assert (got.n.values == pdf.assign(g=pdf.g.fillna(-1)).groupby("g").size().sort_index().values).all()


def test_row_index_spreads_copies(spark):
    df = spark.range(3000).select(F.when(F.col("id") < 2000, 7).otherwise(F.col("id")).alias("k"))
    got = row_index(df, ["k"], partitions=8).toPandas().sort_values("row_index")
    assert list(got.row_index) == list(range(1, 3001))
    assert (got.k.diff().dropna() >= 0).all()


def test_chunks_with_repeated_keys(spark):
    df = spark.range(10).select(F.lit(1).alias("k"))
    sizes = assign_chunks(df, ["k"], 3).groupBy("chunk").count().orderBy("chunk").collect()
    assert [(r.chunk, r["count"]) for r in sizes] == [(1, 3), (2, 3), (3, 4)]


def test_change_counts_number_runs(spark, skewed):
    pdf, df = skewed
    runs = df.withColumn("w", F.floor(F.col("v") / 20))  # few distinct values, so runs are long
    out = ordered_scan(runs, ["g"], ["s"], changes={"run": ["w"]}, partitions=7).toPandas()
    out = out.assign(g=out.g.fillna(-1)).sort_values(["g", "s"])
    want = out.groupby("g").w.transform(lambda x: (x != x.shift()).cumsum())
    assert (out.run.values == want.values).all()
    assert (out.run_total.values == out.groupby("g").run.transform("max").values).all()


def test_percentiles_when_one_value_spans_many_buckets(spark):
    rng = np.random.default_rng(11)
    values = np.concatenate([np.full(15000, 42.0), rng.normal(50, 10, 5000)])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    ps = {f"q{p}": p / 100 for p in (0, 1, 10, 37, 50, 90, 99, 100)}
    got = exact_percentiles(df, [], "v", ps).first()
    want = np.quantile(values, [p for p in ps.values()])
    assert np.allclose([got[k] for k in ps], want)
    assert got.n == len(values)
