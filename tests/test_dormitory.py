import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.plans import dormitory as d
from tests.oracle import assert_same_rows

CASES = [
    (d.run_birthday_clusters, d.BIRTHDAY_CLUSTERS_SQL),
    (d.run_occupancy, d.OCCUPANCY_SQL),
    (d.run_mixed, d.MIXED_SQL),
    (d.run_room_count, d.ROOM_COUNT_SQL),
    (d.run_fullest, d.FULLEST_SQL),
    (d.run_empty, d.EMPTY_SQL),
    (d.run_occupancy_extremes, d.OCCUPANCY_EXTREMES_SQL),
    (d.run_least_occupied, d.LEAST_OCCUPIED_SQL),
    (d.run_orphan_students, d.ORPHAN_STUDENTS_SQL),
    (d.run_room_summary, d.ROOM_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(job(spark, folder), folder, sql)


def test_leap_day_age(spark):
    from quarry.functions.columns import age_years
    df = spark.createDataFrame([(dt.date(2000, 2, 29),)], "b date")
    row = df.select(age_years("b", dt.date(2023, 2, 28)).alias("x"), age_years("b", dt.date(2023, 3, 1)).alias("y")).first()
    assert (row.x, row.y) == (22, 23)


def test_two_rooms_one_name(spark):
    rooms = spark.createDataFrame([(1, "A"), (2, "A")], "id bigint, name string")
    students = spark.createDataFrame(
        [(1, dt.date(2000, 1, 1), "s1", 1, "M"), (2, dt.date(1990, 1, 1), "s2", 2, "F"),
         (3, dt.date(1995, 1, 1), "s3", 2, "F")],
        "id bigint, birthday date, name string, room bigint, sex string")
    assert [tuple(r) for r in d.occupancy(rooms, students).collect()] == [("A", 3)]
    assert d.age_gap(rooms, students).count() == 2


def test_occupancy_sorted_nulls_last(spark):
    rooms = spark.createDataFrame([(1, None), (2, "b"), (3, "a")], "id bigint, name string")
    students = spark.createDataFrame([(i, None, "s", r, "M") for i, r in enumerate([1, 2, 3, 3])],
                                     "id bigint, birthday date, name string, room bigint, sex string")
    assert [r.name for r in d.occupancy(rooms, students).collect()] == ["a", "b", None]


def test_export_rejects_unknown_format(spark, sf001, tmp_path):
    rooms, students = d._inputs(spark, sf001)
    with pytest.raises(ValueError):
        d.export_reports(spark, rooms, students, str(tmp_path / "out"), "yaml")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("fmt", ["json", "xml"])
def test_export_writes_seven_reports(spark, sf001, tmp_path, fmt):
    rooms, students = d._inputs(spark, sf001)
    out = d.export_reports(spark, rooms, students, str(tmp_path / "out"), fmt)
    counts = {r.report: r.n_rows for r in out.collect()}
    expected = {name: df.count() for name, df in d.reports(rooms, students)}
    assert counts == expected
    if fmt == "json":
        text = "".join(p.read_text() for p in (tmp_path / "out" / "result3").glob("part-*"))
        assert text.count("{") == expected["result3"]
    else:
        text = "".join(p.read_text() for p in (tmp_path / "out" / "result1").glob("part-*"))
        body = text.split("?>", 1)[-1].strip()
        assert body.startswith("<data>") and body.endswith("</data>")
        assert body.count("<entry>") == expected["result1"]
        youngest = "".join(p.read_text() for p in (tmp_path / "out" / "result2").glob("part-*"))
        assert youngest.count("<name>") == youngest.count("<average_age>") == expected["result2"]


def test_load_rejects_and_keeps_table(spark, tmp_path):
    loc = str(tmp_path / "db")
    good_rooms = spark.createDataFrame([(1, "R1"), (2, "R2")], "id bigint, name string")
    students = spark.createDataFrame([(1, dt.date(2000, 1, 1), "S1", 1, "M")],
                                     "id bigint, birthday date, name string, room bigint, sex string")
    report = d.load(spark, good_rooms, students, "dorm_t1", loc)
    assert report.count() == 0
    assert spark.table("dorm_t1.rooms").count() == 2
    bad_rooms = spark.createDataFrame([(1, "R1"), (1, "R1"), (None, "x"), (3, "an-overlong-name")],
                                      "id bigint, name string")
    report = d.load(spark, bad_rooms, students, "dorm_t1", loc)
    got = {(r.table_name, r.id, r.reason, r.n) for r in report.collect()}
    assert got == {("rooms", None, "null_id", 1), ("rooms", 1, "repeated_id", 2), ("rooms", 3, "too_long", 1)}
    assert sorted(r.id for r in spark.table("dorm_t1.rooms").collect()) == [1, 2]
    assert spark.table("dorm_t1.students").where(F.col("id") == 1).count() == 1


def test_youngest_and_widest_rooms(spark):
    rooms = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, "D")], "id bigint, name string")
    born = [(1, 2000), (1, 2004), (2, 1990), (2, 2010), (3, 2003), (9, 2020), (4, None)]
    rows = [(k, None if y is None else dt.date(y, 1, 1), "n", room, "M") for k, (room, y) in enumerate(born)]
    students = spark.createDataFrame(rows, "id bigint, birthday date, name string, room bigint, sex string")
    as_of = dt.date(2024, 1, 1)
    assert [tuple(r) for r in d.youngest(rooms, students, as_of, 3).collect()] == [("C", 21.0), ("A", 22.0), ("B", 24.0)]
    assert [tuple(r) for r in d.age_gap(rooms, students, as_of, 3).collect()] == [(4, "D", None), (2, "B", 20), (1, "A", 4)]
