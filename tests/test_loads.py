"""Loads that find types from the data, and loads that replace a table whole or not at all."""

import datetime as dt
import json

import pytest

from quarry.plans import dormitory
from quarry.sources.tables import replace_contents
from quarry.sources.untyped import load_untyped_csv


def load_text(spark, tmp_path, *files):
    (tmp_path / "in").mkdir()
    for i, text in enumerate(files):
        (tmp_path / "in" / f"{i}.csv").write_bytes(text.encode())
    types = load_untyped_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    return [tuple(r) for r in types.collect()], spark.read.parquet(str(tmp_path / "out"))


def test_types_are_found_from_all_values(spark, tmp_path):
    first = 'i,big,d,t,s,none,space,bad.day\n-1,9223372036854775807,1.50,2024-02-29 23:59:59.000001,"a, ""b""\nc",,,2024-02-30 00:00:00.000000\n'
    second = 'i,big,d,t,s,none,space,bad.day\n007,9223372036854775808,-2,,"",,  ,\n'
    types, table = load_text(spark, tmp_path, first, second)
    assert types == [
        (1, "i", "BIGINT", 2), (2, "big", "DOUBLE", 2), (3, "d", "DOUBLE", 2), (4, "t", "TIMESTAMP", 1),
        (5, "s", "STRING", 1), (6, "none", "STRING", 0), (7, "space", "STRING", 1), (8, "bad.day", "STRING", 1),
    ]
    assert sorted(map(tuple, table.select("i", "d", "t", "s", "none", "space").collect())) == [
        (-1, 1.5, dt.datetime(2024, 2, 29, 23, 59, 59, 1), 'a, "b"\nc', None, None), (7, -2.0, None, None, None, "  ")]


@pytest.mark.parametrize("odd,kind", [("5", "BIGINT"), ("5.", "STRING"), ("+5", "STRING"), ("1e3", "STRING"), ("٣", "STRING"), (" 5", "STRING"), ("5.0", "DOUBLE"), ("NaN", "STRING")])
def test_one_odd_value_in_the_last_file_decides(spark, tmp_path, odd, kind):
    files = ["n\n" + "\n".join(map(str, range(500))) + "\n"] * 3
    types, table = load_text(spark, tmp_path, *files, f"n\n{odd}\n")
    assert types == [(1, "n", kind, 1501)] and table.count() == 1501


def json_files(folder, *arrays):
    folder.mkdir()
    for i, records in enumerate(arrays):
        (folder / f"{i}.json").write_text(records if isinstance(records, str) else json.dumps(records, indent=1))
    return str(folder)


def test_a_table_with_a_bad_record_keeps_its_contents(spark, tmp_path):
    # made-up rooms and students for the test
    room = lambda i, name="C7": {"id": i, "name": name}
    student = lambda i, **x: {"id": i, "birthday": "2001-02-03", "name": "Ann", "room": 1, "sex": "F"} | x
    spark.sql("CREATE DATABASE dormitory_test")
    loads = iter(range(99))

    def load(rooms, students):
        n = next(loads)
        result = dormitory.load_json(spark, json_files(tmp_path / f"r{n}", *rooms), json_files(tmp_path / f"s{n}", *students), "dormitory_test", str(tmp_path / "tables"))
        flags = {(r.table_name, r.id, r.bad, r.loaded) for r in result.collect()}
        held = [sorted(r.id for r in spark.table(f"dormitory_test.{t}").collect()) for t in ("rooms", "students")]
        return flags, *held

    flags, rooms, students = load([[room(1), room(2)], [room(3, None)]], [[student(1)], [student(2, birthday=None)]])
    assert (rooms, students) == ([1, 2, 3], [1, 2]) and all(loaded and not bad for _, _, bad, loaded in flags)
    flags, rooms, students = load([[room(4)], [room(4)]], [[student(7)]])
    assert (rooms, students) == ([1, 2, 3], [7]) and flags == {("rooms", 4, True, False), ("students", 7, False, True)}
    flags, rooms, students = load([[room(5)]], [[student(8), student(9, sex="Female")], [student(None)]])
    assert (rooms, students) == ([5], [7]) and {f[1:] for f in flags if f[0] == "students"} == {(8, False, False), (9, True, False), (None, True, False)}
    _, rooms, _ = load(["[{broken"], [[student(1)]])
    assert rooms == [5]


def test_a_failed_write_leaves_the_table_as_it_was(spark, tmp_path):
    spark.sql(f"CREATE TABLE kept (id BIGINT) USING parquet LOCATION '{tmp_path}/kept'")
    replace_contents(spark, "kept", spark.range(3))
    with pytest.raises(Exception, match="simulated"):
        replace_contents(spark, "kept", spark.range(9).selectExpr("if(id = 8, raise_error('simulated failure while writing'), id) AS id"))
    assert spark.table("kept").count() == 3
