"""Landed files are loaded and logged once each, whatever fails in between."""

import os
import time
from pathlib import Path

import pytest

from quarry.streaming import intake

SCHEMA = "id bigint, name string"


class Folder:
    """A landing folder with its store and archive."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        self.stamp = time.time() - 1000
        (root / "landing").mkdir()

    def land(self, name, text):
        self.stamp += 10
        (self.root / "made").write_text(text)
        os.utime(self.root / "made", (self.stamp, self.stamp))
        (self.root / "made").rename(self.root / "landing" / name)

    def paths(self):
        return [str(self.root / x) for x in ("landing", "store", "archive")]

    def take_in(self):
        landing, store, archive = self.paths()
        return intake.take_in(self.spark, landing, SCHEMA, store, archive)

    def log(self):
        return sorted(map(tuple, intake.intake_log(self.spark, self.paths()[1]).collect()))

    def ids(self):
        return sorted(r.id for r in intake.loaded_rows(self.spark, self.paths()[1], SCHEMA).collect())

    def archived(self):
        return sorted(str(p.relative_to(self.root / "archive")) for p in (self.root / "archive").rglob("*.csv"))


def test_each_file_is_logged_once(spark, tmp_path):
    f = Folder(spark, tmp_path)
    assert f.take_in() == 0 and f.log() == []
    f.land("a.csv", 'id,name\n1,"x, ""y""\nz"\n2,b\n')
    f.land("none.csv", "id,name\n")
    f.land("zero.csv", "")
    assert f.take_in() == 3
    f.land("a.csv", "id,name\n7,again\n")
    assert f.take_in() == 1
    f.land("b.csv", "id,name\n3,c\n")
    assert f.take_in() == 1 and f.take_in() == 0
    assert f.log() == [("a.csv", 1, 2, "loaded"), ("a.csv", 2, 1, "reused name"), ("b.csv", 1, 1, "loaded"), ("none.csv", 1, 0, "empty"), ("zero.csv", 1, 0, "empty")]
    assert f.ids() == [1, 2, 3] and f.archived() == ["1/a.csv", "1/b.csv", "1/none.csv", "1/zero.csv", "2/a.csv"]


@pytest.mark.parametrize("step", ["quarry.sources.keyed.merge_rows", "quarry.streaming.intake.move_file"])
def test_a_failed_pass_loses_and_repeats_nothing(spark, tmp_path, monkeypatch, step):
    f = Folder(spark, tmp_path)
    f.land("a.csv", "id,name\n1,x\n")
    f.land("none.csv", "id,name\n")

    def fail(*_, **__):
        raise OSError("simulated crash")

    with monkeypatch.context() as m, pytest.raises(OSError, match="simulated"):
        m.setattr(step, fail)
        f.take_in()
    f.land("b.csv", "id,name\n2,y\n")
    f.take_in()
    assert f.log() == [("a.csv", 1, 1, "loaded"), ("b.csv", 1, 1, "loaded"), ("none.csv", 1, 0, "empty")]
    assert f.ids() == [1, 2] and f.archived() == ["1/a.csv", "1/b.csv", "1/none.csv"] and not list(Path(f.paths()[0]).iterdir())


def test_a_running_watch_reports_without_waiting_for_more_files(spark, tmp_path):
    f = Folder(spark, tmp_path)
    landing, store, archive = f.paths()

    def run_until(n):
        query = intake.watch_folder(spark, landing, SCHEMA, store, archive, every="1 second")
        try:
            end = time.time() + 90
            while len(f.log()) < n and time.time() < end and query.exception() is None:
                time.sleep(0.3)
        finally:
            query.stop()

    f.land("zero.csv", "")
    run_until(1)
    f.land("zero.csv", "id,name\n1,x\n")
    run_until(2)
    assert f.log() == [("zero.csv", 1, 0, "empty"), ("zero.csv", 2, 1, "reused name")]
