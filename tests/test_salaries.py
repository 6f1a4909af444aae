import pytest
from pyspark.sql import functions as F

from quarry.operators.ordered import assign_chunks
from quarry.plans import salaries as s
from tests.oracle import assert_same_rows, duckdb_result

CASES = [
    (s.run_currency_rates, s.CURRENCY_RATES_SQL),
    (s.run_title_variants, s.TITLE_VARIANTS_SQL),
    (s.run_remote_share, s.REMOTE_SHARE_SQL),
    (s.run_titles, s.TITLES_SQL),
    (s.run_title_ranking, s.TITLE_RANKING_SQL),
    (s.run_level_max, s.LEVEL_MAX_SQL),
    (s.run_top_earners, s.TOP_EARNERS_SQL),
    (s.run_labelled_best, s.LABELLED_BEST_SQL),
    (s.run_peer_matches, s.PEER_MATCHES_SQL),
    (s.run_peer_max, s.PEER_MAX_SQL),
    (s.run_level_year_stats, s.LEVEL_YEAR_STATS_SQL),
    (s.run_csv_round_trip, s.CSV_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize("n,k,sizes", [(11, 4, [2, 2, 2, 5]), (3, 4, [0, 0, 0, 3]), (8, 4, [2, 2, 2, 2]),
                                       (1, 1, [1])])
def test_chunk_sizes(spark, n, k, sizes):
    df = spark.range(n).withColumn("id", (F.col("id") * 7) % 13)
    got = {r.chunk: r["count"] for r in assign_chunks(df, ["id"], k).groupBy("chunk").count().collect()}
    assert [got.get(c, 0) for c in range(1, k + 1)] == sizes


def test_chunks_are_contiguous_and_written(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    out = s.split_chunks(spark, s._salaries(spark, folder), 4, str(tmp_path / "chunks"))
    n = duckdb_result(folder, "SELECT count(*) AS n FROM salaries").n[0]
    rows = out.toPandas()
    assert len(rows) == n
    size = n // 4
    assert list(rows.groupby("chunk").size()) == [size, size, size, n - 3 * size]
    bounds = rows.groupby("chunk").id.agg(["min", "max"]).sort_index()
    assert (bounds["max"].values[:-1] <= bounds["min"].values[1:]).all()
    assert sorted(p.name for p in (tmp_path / "chunks").glob("chunk=*")) == [f"chunk={c}" for c in (1, 2, 3, 4)]


def test_labelled_best_keeps_lowest_id(spark):
    rows = [(5, "SE", 100, "US"), (3, "SE", 100, "DE"), (4, "EN", 10, "FR"), (9, "MI", 50, None)]
    df = spark.createDataFrame(rows, "id bigint, experience_level string, salary_in_usd bigint, "
                                     "employee_residence string")
    got = {r.experience_level: (r.employee_residence, r.new_experience_level) for r in s.labelled_best(df).collect()}
    assert got == {"SE": ("DE", "Senior"), "EN": ("FR", "Null"), "MI": (None, "Middle")}


def test_csv_round_trip_unconvertible_becomes_null(spark, tmp_path):
    from quarry.sources import files
    # made-up rows for the test: one year is not a number
    df = spark.createDataFrame([("1", "twenty"), ("2", "2021")], "id string, work_year string")
    files.write_csv(df, str(tmp_path / "c"))
    back = files.read_csv_typed(spark, str(tmp_path / "c"), {"id": "bigint", "work_year": "int"})
    assert sorted(tuple(r) for r in back.collect()) == [(1, None), (2, 2021)]


def test_odd_records_are_written_with_rate_and_median(spark, tmp_path):
    # made-up salaries for the test
    usd = [100, 102, 98, 130, 130, None, 50]
    rows = [(i, 2023, "EUR", 100, x) for i, x in enumerate(usd)] + [(3, 2023, "EUR", 100, 130), (9, 2023, "eur", 0, 5), (10, 2022, "EUR", 100, 70)]
    frame = spark.createDataFrame(rows, "id bigint, work_year int, salary_currency string, salary bigint, salary_in_usd bigint")
    got = {(r.salary_currency, r.work_year): (r.n, r.min_rate, r.median_rate, r.max_rate, r.odd_records) for r in s.currency_rates(frame, str(tmp_path / "odd")).collect()}
    assert got == {("EUR", 2023): (6, 0.5, 1.01, 1.3, 3), ("EUR", 2022): (1, 0.7, 0.7, 0.7, 0)}
    odd = spark.read.parquet(str(tmp_path / "odd")).select("id", "rate", "median_rate").collect()
    assert sorted(map(tuple, odd)) == [(3, 1.3, 1.01), (4, 1.3, 1.01), (6, 0.5, 1.01)]
