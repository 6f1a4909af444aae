from quarry.__main__ import main, reports


def test_every_report_is_listed_with_a_description():
    listed = reports()
    assert "rental.city_category_time" in listed and "census.answers" in listed
    assert all(doc for _, doc in listed.values())


def test_run_writes_output(spark, sf001, tmp_path):
    main(["run", "dormitory.room_count", sf001, "--out", str(tmp_path / "out"), "--format", "json"])
    assert spark.read.json(str(tmp_path / "out")).first().count_rooms > 0
