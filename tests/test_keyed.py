"""Keyed tables, and the jobs that keep rentals and film copies current."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quarry.plans import rental as r
from quarry.sources.keyed import compare_versions, create_keyed_table, merge_rows, read_keyed_table, versions


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_merge_rewrites_changed_buckets_only(spark, tmp_path):
    path, columns = str(tmp_path / "t"), "id bigint, v string, _bucket_note string"
    frame = lambda x: spark.createDataFrame(x, columns)
    create_keyed_table(spark, path, columns, ["id"], buckets=4)
    assert read_keyed_table(spark, path).count() == 0
    first = merge_rows(spark, path, frame([(i, "a", None) for i in range(40)] + [(None, "n", None)]))
    second = merge_rows(spark, path, frame([(3, "b", None), (3, "c", None), (5, "a", None), (99, None, "x")]))
    expected = [(i, "c" if i == 3 else "a", None) for i in range(40)] + [(None, "n", None), (99, None, "x")]
    assert rows(read_keyed_table(spark, path)) == sorted(expected, key=str)
    assert merge_rows(spark, path, frame([(99, None, "x"), (5, "a", None), (None, "n", None)])) == second
    changes = {x.id: x.change for x in compare_versions(spark, path, first, second).collect()}
    assert changes == {i: "unchanged" for i in [*range(40), None]} | {3: "updated", 99: "inserted"}
    assert len(list((tmp_path / "t" / "data").glob("*/_bucket=*"))) <= 4 + 2
    assert read_keyed_table(spark, path, first).count() == 41


def test_failed_merge_leaves_the_table_readable(spark, tmp_path, monkeypatch):
    path, columns = str(tmp_path / "t"), "id bigint, v string"
    create_keyed_table(spark, path, columns, ["id"])
    merge_rows(spark, path, spark.createDataFrame([(1, "a"), (2, "b")], columns))
    before = versions(spark, path)
    monkeypatch.setattr("quarry.sources.keyed._publish", lambda *_: (_ for _ in ()).throw(OSError("simulated crash after the data were written")))
    with pytest.raises(OSError, match="simulated"):
        merge_rows(spark, path, spark.createDataFrame([(1, "c"), (3, "d")], columns))
    monkeypatch.undo()
    assert versions(spark, path) == before and rows(read_keyed_table(spark, path)) == [(1, "a"), (2, "b")]
    merge_rows(spark, path, spark.createDataFrame([(1, "c"), (3, "d")], columns))
    assert rows(read_keyed_table(spark, path)) == [(1, "c"), (2, "b"), (3, "d")]


def test_two_writers_cannot_publish_the_same_version(spark, tmp_path):
    from quarry.sources.keyed import _publish

    create_keyed_table(spark, str(tmp_path / "t"), "id bigint", ["id"])
    with pytest.raises(Exception, match="already exists"):
        _publish(spark, str(tmp_path / "t"), 1, {})


def made_up_rentals(n=300):
    rng, start = random.Random(8), dt.datetime(2023, 5, 1)
    out = []
    for i in range(n):
        at = start + dt.timedelta(hours=rng.randint(0, 60))
        out.append((i, at, rng.randint(1, 9), i % 7, rng.choice([None, at + dt.timedelta(days=2)]), 1))
    return out + rng.choices(out, k=40)


@pytest.mark.parametrize("seed", [1, 2])
def test_stream_of_copies_equals_the_batch_result(spark, tmp_path, seed):
    rentals = made_up_rentals()
    random.Random(seed).shuffle(rentals)
    landing, table, ck = (str(tmp_path / x) for x in ("landing", "table", "ck"))
    cuts = [0, 50, 200 + seed, len(rentals)]
    for a, b in zip(cuts, cuts[1:]):
        spark.createDataFrame(rentals[a:b], r.RENTAL_COLUMNS).repartition(2).write.mode("append").parquet(landing)
        r.follow_copies(spark, landing, table, ck, files_per_batch=1)
    whole = spark.createDataFrame(rentals, r.RENTAL_COLUMNS)
    latest = {}
    for i, at, copy, customer, back, _ in set(rentals):
        latest[copy] = max(latest.get(copy, ()), (at, i, customer, back is not None))
    n = {c: len({x[0] for x in rentals if x[2] == c}) for c in latest}
    expected = sorted([(c, i, cust, at, back, n[c]) for c, (at, i, cust, back) in latest.items()], key=str)
    assert rows(r.copy_status(whole)) == expected
    assert rows(read_keyed_table(spark, table)) == expected


def test_a_batch_merged_but_not_committed_is_merged_once(spark, tmp_path):
    landing, table, ck = (str(tmp_path / x) for x in ("landing", "table", "ck"))
    rentals = spark.createDataFrame(made_up_rentals(60), r.RENTAL_COLUMNS)
    rentals.coalesce(1).write.parquet(landing)
    r.follow_copies(spark, landing, table, ck)
    # As if the stream had crashed right after it merged the batch.
    for commit in (tmp_path / "ck" / "commits").iterdir():
        commit.unlink()
    before = versions(spark, table)
    r.follow_copies(spark, landing, table, ck)
    assert versions(spark, table) == before and rows(read_keyed_table(spark, table)) == rows(r.copy_status(rentals))


def test_each_finding_of_the_payment_check(spark):
    t = dt.datetime(2023, 1, 1)
    rental = spark.createDataFrame([(i, t, 7 if i != 5 else 70, 20 + i, None, 1) for i in (1, 2, 2, 3, 4, 5, 6)], r.RENTAL_COLUMNS)
    inventory = spark.createDataFrame([(7, 1)], "inventory_id bigint, film_id bigint")
    film = spark.createDataFrame([(1, "2.50")], "film_id bigint, rate string").select("film_id", F.col("rate").cast("decimal(5,2)").alias("rental_rate"))
    paid = [(1, 1, "2.50"), (2, 2, "3.00"), (2, 2, "3.00"), (3, 2, "-0.25"), (4, 3, "1.00"), (5, 3, None), (6, 99, "1.00"), (7, None, "4.00"), (8, None, None), (9, 5, "2.50"), (10, 6, None)]
    payment = spark.createDataFrame(paid, "payment_id bigint, rental_id bigint, amount string").withColumn("amount", F.col("amount").cast("decimal(5,2)"))
    got = {x.rental_id: (x.customer_id, x.due and float(x.due), x.payments, float(x.paid), x.finding) for x in r.payment_check(payment, rental, inventory, film).collect()}
    assert got == {
        2: (22, 2.5, 2, 2.75, "overpaid"), 3: (23, 2.5, 2, 1.0, "underpaid"), 4: (24, 2.5, 0, 0.0, "unpaid"), 5: (25, None, 1, 2.5, "no price"),
        6: (26, 2.5, 1, 0.0, "underpaid"), 99: (None, None, 1, 1.0, "unknown rental"), None: (None, None, 2, 4.0, "unknown rental"),
    }
