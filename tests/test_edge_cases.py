"""Hand-built cases for NULLs, ties and empty groups."""

import datetime as dt

from quarry.plans import census as c
from quarry.plans import dormitory as d
from quarry.plans import reviews as rv
from quarry.plans import salaries as s
from quarry.streaming import ingest
from quarry.sources import files

STUDENTS = "id bigint, birthday date, name string, room bigint, sex string"


def test_null_room_can_be_mixed_and_is_not_fullest(spark):
    students = spark.createDataFrame(
        [(1, None, "a", None, "M"), (2, None, "b", None, "F"), (3, None, "c", 5, "M"), (4, None, "d", 5, " F"),
         (5, None, "e", 5, "m")], STUDENTS)
    assert [r.room for r in d.mixed(students).collect()] == [None]
    assert [(r.room, r["max"]) for r in d.fullest(students).collect()] == [(5, 3)]
    assert sorted(r.occupancy for r in d.occupancy_extremes(students).collect()) == [3]


def test_empty_room_null_id_removed_by_null_student_room(spark):
    rooms = spark.createDataFrame([(None, "x"), (1, "a"), (2, "b"), (2, "b")], "id bigint, name string")
    with_null = spark.createDataFrame([(1, None, "s", None, "M")], STUDENTS)
    without = spark.createDataFrame([(1, None, "s", 1, "M")], STUDENTS)
    assert sorted(r.room for r in d.empty(rooms, with_null).collect()) == [1, 2]
    assert {r.room for r in d.empty(rooms, without).collect()} == {None, 2}


def test_youngest_null_average_last(spark):
    rooms = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string")
    students = spark.createDataFrame([(1, None, "s", 1, "M"), (2, dt.date(2000, 6, 1), "t", 2, "F")], STUDENTS)
    got = [(r.name, r.average_age) for r in d.youngest(rooms, students).collect()]
    assert got == [("b", 23.0), ("a", None)]


def test_marriage_tie_reads_not_married(spark):
    df = spark.createDataFrame([("Married-civ-spouse", ">50K"), ("Divorced", ">50K"), (None, "<=50K"),
                                ("Married-AF-spouse", "<=50K")], "marital_status string, salary string")
    row = c.marriage_income(df).first()
    assert (row.married_share, row.unmarried_share, row.higher) == (0.5, 0.5, "not married")


def test_daily_rating_all_null_day(spark):
    t = dt.datetime(2023, 3, 1, 23, 59, 59, 999999)
    df = spark.createDataFrame([("r1", None, t), ("r2", 4, t + dt.timedelta(microseconds=1))],
                               "review_id string, score int, reviewed_at timestamp_ntz")
    assert [(r.date, r.avg_rating) for r in rv.daily_rating(df).collect()] == [("2023-03-01", None),
                                                                               ("2023-03-02", 4.0)]


def test_level_max_keeps_null_level_group(spark):
    df = spark.createDataFrame([(1, None, 10, "US"), (2, None, None, "US"), (3, "EN", None, "FR")],
                               "id bigint, experience_level string, salary_in_usd bigint, employee_residence string")
    got = {r.experience_level: r.biggest_salary for r in s.level_max(df).collect()}
    assert got == {None: 10, "EN": None}
    assert s.top_earners(df).count() == 0


def test_clean_stream_with_interval_trigger(spark, tmp_path):
    landing, published, ck = str(tmp_path / "in"), str(tmp_path / "pub"), str(tmp_path / "ck")
    # made-up review for the test
    row = [("r1", "u", "héllo", 5, 1, None, dt.datetime(2023, 1, 1), None, None)]
    files.write_csv(spark.createDataFrame(row, rv.REVIEW_SCHEMA), landing)
    query = ingest.clean_landed_files(spark, landing, rv.REVIEW_SCHEMA, rv.clean_rows, published, ck,
                                      trigger="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark.read.parquet(published).collect()
    assert [(r.review_id, r.content, r.score, r.app_version) for r in got] == [("r1", "hllo", "5", "-")]
