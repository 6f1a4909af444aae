import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from quarry.functions import columns as fx
from quarry.operators import aggregate as agg
from quarry.operators import relational as rel
from quarry.operators import udf
from quarry.sources import files


def _ints(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} bigint")


def test_set_operations(spark):
    a, b = _ints(spark, [1, 1, 2, None, 3]), _ints(spark, [2, None, 4])
    assert sorted(r.x for r in rel.union_distinct(a, b).collect() if r.x is not None) == [1, 2, 3, 4]
    assert rel.union_all(a, b).count() == 8
    assert {r.x for r in rel.intersect_distinct(a, b).collect()} == {2, None}
    assert sorted(r.x for r in rel.except_distinct(a, b).collect()) == [1, 3]


def test_filter_in_negated_keeps_missing(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "s string")
    assert [r.s for r in rel.filter_in(df, "s", ["a"]).collect()] == ["a"]
    assert {r.s for r in rel.filter_in(df, "s", ["a"], negate=True).collect()} == {"b", None}


def test_like_is_case_sensitive(spark):
    df = spark.createDataFrame([("abu",), ("Abu",), ("al-x",)], "c string")
    assert sorted(r.c for r in rel.filter_like(df, "c", "a%").collect()) == ["abu", "al-x"]
    assert [r.c for r in rel.filter_like(df, "c", "%-%").collect()] == ["al-x"]


def test_dedup_by_key_keeps_first(spark):
    df = spark.createDataFrame([("k", 3, "c"), ("k", 1, "a"), ("j", 2, "b")], "k string, o int, v string")
    got = {r.k: r.v for r in rel.dedup_by_key(df, ["k"], [F.col("o")]).collect()}
    assert got == {"k": "a", "j": "b"}


def test_rows_at_max_keeps_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 4)], "k string, n int")
    assert sorted(r.k for r in rel.rows_at_max(df, "n").collect()) == ["a", "b"]


def test_top_distinct_values_dense(spark):
    df = spark.createDataFrame([(i, n) for i, n in enumerate([5, 5, 4, 3, 3, 2])], "i int, n int")
    assert rel.top_distinct_values(df, "n", 3).count() == 5


def test_value_shares_sum_to_one(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "v string")
    got = {r.v: r.share for r in agg.value_shares(df, "v").collect()}
    assert got == {"a": 2 / 3, "b": 1 / 3}


def test_argmax_flag_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1)], "g string, n int")
    assert [r.g for r in agg.argmax_flag(df, "g", "n").where("is_top").collect()] == ["a"]


def test_group_describe_matches_pandas(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 400), "x": rng.integers(15, 90, 400)})
    got = agg.group_describe(spark.createDataFrame(pdf), ["g"], "x").toPandas().set_index("g").sort_index()
    want = pdf.groupby("g").x.describe()
    assert np.allclose(got[["mean", "std", "p25", "p50", "p75"]].values,
                       want[["mean", "std", "25%", "50%", "75%"]].values)


def test_filter_groups(spark):
    df = spark.createDataFrame([("a", 30, 10), ("a", 50, 20), ("b", 20, 3)], "g string, age int, h int")
    got = agg.filter_groups(df, ["g"], (F.col("m") <= 40) & (F.col("lo") > 5),
                            {"m": F.avg("age"), "lo": F.min("h")})
    assert [r.g for r in got.collect()] == ["a"]


def test_apply_to_column_and_groups(spark):
    df = spark.createDataFrame([("g1", "aé"), ("g1", None), ("g2", "b")], "g string, s string")
    out = udf.apply_to_column(df, "s", lambda v: None if v is None else v.upper(), "string", "u")
    assert sorted((r.u or "") for r in out.collect()) == ["", "AÉ", "B"]

    def keep_big(frame):
        return frame if len(frame) > 1 else None

    kept = udf.apply_to_groups(df, ["g"], keep_big, "g string, s string")
    assert sorted(r.g for r in kept.collect()) == ["g1", "g1"]


def test_numeric_text_load(spark, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "a.txt").write_text("1.5,2,3\n4e-3\n\n-7,8.25,\n")
    got = sorted(r.value for r in files.read_numeric_text(spark, str(tmp_path / "t")).collect())
    assert got == sorted([1.5, 2.0, 3.0, 0.004, -7.0, 8.25])


def test_array_functions(spark):
    df = spark.createDataFrame([([1, 3, 8, 9, -4],), (None,)], "a array<bigint>")
    row = df.select(fx.negate_between("a").alias("n")).collect()
    assert row[0].n == [1, -3, -8, 9, -4] and row[1].n is None
    assert df.select(fx.contains_any("a", [[9, 100]]).alias("c")).first().c is True


def test_json_lines_and_array_reads(spark, tmp_path):
    df = spark.createDataFrame([(1, None), (2, "x")], "id bigint, name string")
    files.write_json(df, str(tmp_path / "j"))
    text = "".join(p.read_text() for p in (tmp_path / "j").glob("part-*"))
    assert '"name":null' in text
    (tmp_path / "arr").mkdir()
    (tmp_path / "arr" / "rooms.json").write_text('[\n {"id": 1, "name": "R1"},\n {"id": 2, "name": "R2"}\n]\n')
    back = files.read_json_array(spark, str(tmp_path / "arr"), "id bigint, name string")
    assert sorted(tuple(r) for r in back.collect()) == [(1, "R1"), (2, "R2")]


def test_top_with_ties(spark):
    df = spark.createDataFrame([(i, n) for i, n in enumerate([9, 7, 7, 7, 5, None])], "i int, n int")
    assert sorted(r.i for r in rel.top_with_ties(df, "n", 2).collect()) == [0, 1, 2, 3]
    assert sorted(r.i for r in rel.top_with_ties(df, "n", 1).collect()) == [0]
    assert sorted(r.i for r in rel.top_with_ties(df, "n", 1, descending=False).collect()) == [4]
