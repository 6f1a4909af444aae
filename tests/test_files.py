import datetime as dt

from quarry.sources import files
from quarry.sources.tables import create_table


def test_copy_csv_into_matches_fields_by_position(spark, tmp_path):
    create_table(spark, "copy_target_t", "id BIGINT, title STRING, paid DOUBLE, at TIMESTAMP",
                 str(tmp_path / "target"))
    rows = [(1, 'a, "quoted" title', 1.5, dt.datetime(2023, 1, 2, 3, 4, 5)), (2, None, None, None)]
    staged = spark.createDataFrame(rows, "x bigint, y string, z double, w timestamp")  # other header names
    files.write_csv(staged, str(tmp_path / "stage"))
    files.copy_csv_into(spark, "copy_target_t", str(tmp_path / "stage"))
    files.copy_csv_into(spark, "copy_target_t", str(tmp_path / "stage"))
    got = sorted(map(tuple, spark.table("copy_target_t").collect()), key=str)
    assert got == sorted(rows + rows, key=str)


def test_xml_round_trip_with_empty_elements_for_null(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, name string")
    files.write_xml(df, str(tmp_path / "x"), null_value="")
    text = "".join(p.read_text() for p in (tmp_path / "x").glob("part-*"))
    assert text.count("<name>") == 2
    back = files.read_xml(spark, str(tmp_path / "x"), df.schema, null_value="")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_inferred_csv_types(spark, tmp_path):
    df = spark.createDataFrame([(1, 2.5, "x")], "a int, b double, c string")
    files.write_csv(df, str(tmp_path / "c"))
    back = files.read_csv_inferred(spark, str(tmp_path / "c"))
    assert dict(back.dtypes) == {"a": "int", "b": "double", "c": "string"}
