import datetime as dt

import pytest

from quarry.plans import reviews as rv
from tests.oracle import assert_same_rows

CASES = [
    (rv.run_complaint_words, rv.COMPLAINT_WORDS_SQL),
    (rv.run_version_ratings, rv.VERSION_RATINGS_SQL),
    (rv.run_reply_latency, rv.REPLY_LATENCY_SQL),
    (rv.run_clean, rv.CLEAN_SQL),
    (rv.run_top_comments, rv.TOP_COMMENTS_SQL),
    (rv.run_short, rv.SHORT_SQL),
    (rv.run_daily_rating, rv.DAILY_RATING_SQL),
    (rv.run_csv_export, rv.CSV_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(job(spark, folder), folder, sql)


def test_clean_is_ordered_by_time(spark, sf001):
    rows = rv.run_clean(spark, sf001).select("reviewed_at").collect()
    times = [r.reviewed_at for r in rows]
    assert times == sorted(times)


def _one(spark, content):
    t = dt.datetime(2023, 5, 1, 10, 0, 0, 1)
    return spark.createDataFrame([("r1", "u", content, None, 0, None, t, None, None)], rv.REVIEW_SCHEMA)


def test_clean_edge_text(spark):
    # made-up review text for the test
    got = rv.clean(_one(spark, "a😀é-я")).first()
    assert got.content == "a-" and got.score == "-" and got.reviewed_at == "2023-05-01 10:00:00.000001"
    assert rv.clean(_one(spark, None)).first().content == "-"
    assert rv.clean(_one(spark, "😀")).first().content == ""


def test_csv_export_keeps_awkward_text(spark, tmp_path):
    # made-up review texts for the test
    texts = ['a, "quoted"\nsecond line', "  padded  ", "", None, "Привет 😀"]
    t = dt.datetime(2023, 5, 1, 10, 0, 0, 123456)
    df = spark.createDataFrame([(f"r{i}", "u", x, 5, 1, None, t, None, None) for i, x in enumerate(texts)],
                               rv.REVIEW_SCHEMA)
    back = rv.csv_export(spark, df, str(tmp_path / "csv"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_complaint_words_count_once_per_review(spark):
    # made-up reviews for the test
    rows = [("a", 1, "Bad bad, BAD app! caf\u00e9"), ("a", 1, "Bad bad, BAD app! caf\u00e9"), ("b", 2, None), ("c", 5, "app 4ever"), ("d", 3, "bad"), ("e", None, "bad")]
    frame = spark.createDataFrame(rows, "review_id string, score int, content string")
    got = {r.word: tuple(r)[1:] for r in rv.complaint_words(frame).collect()}
    assert got == {"bad": (1, 0, 0.5, 0.0, None), "app": (1, 1, 0.5, 1.0, 0.5), "caf": (1, 0, 0.5, 0.0, None), "4ever": (0, 1, 0.0, 1.0, 0.0)}
    assert [tuple(r)[1:] for r in rv.complaint_words(frame.where("score = 5")).where("word = 'app'").collect()] == [(0, 1, None, 1.0, None)]
    assert rv.complaint_words(frame.limit(0)).count() == 0
