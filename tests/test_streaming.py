import datetime as dt
import os
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quarry.plans import reviews as rv
from quarry.plans import salaries as sal
from quarry.sources import files
from quarry.streaming import ingest

CLEAN_SCHEMA = rv.CLEANED_SCHEMA


def _reviews(spark, start, n):
    # made-up reviews for the test, with awkward text
    t = dt.datetime(2023, 1, 1, 12, 0, 0, 250)
    texts = ['ok, "fine"\nnext line', "  😀 ", "", None]
    rows = [(f"r{i}", f"user{i}", texts[i % 4], i % 5 + 1, i, None, t + dt.timedelta(minutes=i), None, None)
            for i in range(start, start + n)]
    return spark.createDataFrame(rows, rv.REVIEW_SCHEMA)


def test_clean_stream_restarts_without_loss_or_repeats(spark, tmp_path):
    landing, published, docs = str(tmp_path / "landing"), str(tmp_path / "published"), str(tmp_path / "docs")
    ck1, ck2 = str(tmp_path / "ck1"), str(tmp_path / "ck2")
    empties = []

    def run():
        ingest.clean_landed_files(spark, landing, rv.REVIEW_SCHEMA, rv.clean_rows, published, ck1,
                                  on_empty=empties.append)
        ingest.load_published(spark, published, CLEAN_SCHEMA, docs, ck2)

    files.write_csv(_reviews(spark, 0, 6).coalesce(2), landing, mode="append")
    run()
    run()  # restart with no new file
    files.write_csv(_reviews(spark, 6, 4).coalesce(1), landing, mode="append")
    files.write_csv(_reviews(spark, 0, 0).coalesce(1), landing, mode="append")  # an input without rows
    run()

    expected = sorted(map(tuple, rv.clean_rows(_reviews(spark, 0, 10)).collect()))
    got = spark.read.schema(CLEAN_SCHEMA).parquet(published)
    assert sorted(map(tuple, got.collect())) == expected
    loaded = spark.read.schema(CLEAN_SCHEMA).json(docs)
    assert sorted(map(tuple, loaded.collect())) == expected
    assert len(empties) == 1, "one of the landed files holds no rows"


def _salaries(spark, start):
    # made-up salaries for the test
    rows = [(i, 2023, "SE", "FT", "Data Engineer ", 100 + i, "USD", 100 + i, None, 0, "US", "M") for i in range(start, start + 5)]
    return rows, spark.createDataFrame(rows, sal.SALARY_SCHEMA).coalesce(1)


def _land(df, folder, name, age_days=0):
    """Put the rows into one landed file of the given name and age."""
    files.write_csv(df, f"{folder}-made-{name}")
    (made,) = Path(f"{folder}-made-{name}").glob("*.csv")
    Path(folder).mkdir(exist_ok=True)
    landed = Path(folder) / f"{name}.csv"
    landed.write_bytes(made.read_bytes())
    stamp = time.time() - age_days * 86_400
    os.utime(landed, (stamp, stamp))


def test_ingest_takes_files_of_any_age_and_archives_all(spark, tmp_path):
    landing, staging, archive, ck = (str(tmp_path / x) for x in ("landing", "staging", "archive", "ck"))
    run = lambda: ingest.ingest_files(spark, landing, sal.SALARY_SCHEMA, staging, ck, archive=archive)
    (first, a), (second, b), (third, c) = (_salaries(spark, k) for k in (0, 10, 20))
    _land(a, landing, "a")
    run()
    _land(b, landing, "b", age_days=30)
    run()
    run()
    assert sorted(map(tuple, spark.read.parquet(staging).collect())) == first + second
    assert not list(Path(landing).rglob("*.csv")) and {p.name for p in Path(archive).rglob("*.csv")} == {"a.csv", "b.csv"}

    _land(c, landing, "a", age_days=1)
    with pytest.raises(RuntimeError, match="a.csv"):
        run()
    assert (Path(landing) / "a.csv").exists() and spark.read.parquet(staging).count() == 10


def test_a_batch_published_but_not_committed_is_loaded_once(spark, tmp_path):
    landing, published, docs, ck1, ck2 = (str(tmp_path / x) for x in ("landing", "published", "docs", "ck1", "ck2"))
    clean = lambda: ingest.clean_landed_files(spark, landing, rv.REVIEW_SCHEMA, rv.clean_rows, published, ck1)
    load = lambda: ingest.load_published(spark, published, CLEAN_SCHEMA, docs, ck2)
    files.write_csv(_reviews(spark, 0, 4).coalesce(1), landing, mode="append")
    clean()
    # As if cleaning had crashed right after it published.
    for commit in (tmp_path / "ck1" / "commits").iterdir():
        commit.unlink()
    load()
    clean()
    load()
    expected = sorted(map(tuple, rv.clean_rows(_reviews(spark, 0, 4)).collect()))
    assert sorted(map(tuple, spark.read.schema(CLEAN_SCHEMA).json(docs).collect())) == expected


def test_failed_batch_is_replayed_once(spark, tmp_path):
    landing, published, ck = str(tmp_path / "landing"), str(tmp_path / "published"), str(tmp_path / "ck")
    files.write_csv(_reviews(spark, 0, 4).coalesce(1), landing, mode="append")
    files.write_csv(_reviews(spark, 4, 4).coalesce(1), landing, mode="append")
    fails = F.when(F.col("user_name") == "user5", F.raise_error(F.lit("simulated failure while cleaning"))).otherwise(F.col("user_name"))
    with pytest.raises(Exception, match="simulated failure"):
        ingest.clean_landed_files(spark, landing, rv.REVIEW_SCHEMA, lambda rows: rv.clean_rows(rows.withColumn("user_name", fails)), published, ck, files_per_batch=1)
    ingest.clean_landed_files(spark, landing, rv.REVIEW_SCHEMA, rv.clean_rows, published, ck, files_per_batch=1)
    got = sorted(map(tuple, spark.read.schema(CLEAN_SCHEMA).parquet(published).collect()))
    assert got == sorted(map(tuple, rv.clean_rows(_reviews(spark, 0, 8)).collect()))
