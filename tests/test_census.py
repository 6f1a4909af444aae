import pytest
from pyspark.sql import functions as F

from quarry.operators.ordered import roc_area
from quarry.plans import census as c
from tests.oracle import assert_same_rows

CASES = [
    (c.run_hours_by_occupation, c.HOURS_BY_OCCUPATION_SQL),
    (c.run_sex_counts, c.SEX_COUNTS_SQL),
    (c.run_male_mean_age, c.MALE_MEAN_AGE_SQL),
    (c.run_country_share, c.COUNTRY_SHARE_SQL),
    (c.run_age_by_income, c.AGE_BY_INCOME_SQL),
    (c.run_educated_share, c.EDUCATED_SHARE_SQL),
    (c.run_age_profile, c.AGE_PROFILE_SQL),
    (c.run_marriage_income, c.MARRIAGE_INCOME_SQL),
    (c.run_max_hours, c.MAX_HOURS_SQL),
    (c.run_hours_by_country, c.HOURS_BY_COUNTRY_SQL),
    (c.run_age_groups, c.AGE_GROUPS_SQL),
    (c.run_earners_by_age_group, c.EARNERS_BY_AGE_GROUP_SQL),
    (c.run_occupation_counts, c.OCCUPATION_COUNTS_SQL),
    (c.run_occupation_filter, c.OCCUPATION_FILTER_SQL),
    (c.run_value_shares, c.VALUE_SHARES_SQL),
    (c.run_first_rows, c.FIRST_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(job(spark, folder), folder, sql)


def test_age_group_edges(spark):
    df = spark.createDataFrame([(i, a) for i, a in enumerate([15, 16, 35, 36, 70, 71, 100, 101, None])],
                               "record_id bigint, age int")
    got = [r.age_group for r in c.age_groups(df).orderBy("record_id").collect()]
    assert got == ["no-group", "young", "young", "adult", "adult", "retiree", "retiree", "no-group", "no-group"]


def test_answers_cover_all_questions(spark, sf001):
    got = {r.question for r in c.run_answers(spark, sf001).select("question").distinct().collect()}
    assert got == set(range(1, 15))


def test_answers_agree_with_single_queries(spark, odd):
    census = c._census(spark, odd)
    rows = c.answers(census).collect()
    got = {(r.question, r.item): r.answer for r in rows}
    assert float(got[(2, "mean_age_male")]) == pytest.approx(c.male_mean_age(census).first().mean_age)
    assert float(got[(3, "share_united_states")]) == pytest.approx(c.country_share(census).first().share)
    mi = c.marriage_income(census).first()
    assert float(got[(8, "married_share")]) == pytest.approx(mi.married_share)
    assert got[(8, "higher")] == mi.higher
    mh = c.max_hours(census).first()
    assert int(got[(9, "max_hours")]) == mh.max_hours and int(got[(9, "workers")]) == mh.workers
    assert float(got[(9, "high_income_share")]) == pytest.approx(mh.high_income_share)
    for r in c.sex_counts(census).collect():
        assert int(got[(1, r.sex)]) == r.n
    top = c.earners_by_age_group(census).where("is_top").first()
    assert got[(13, "top_age_group")] == top.age_group
    passing = {r.occupation for r in c.occupation_filter(census).collect()}
    assert {r.answer for r in rows if r.question == 14 and r.item == "passes_age_and_hours_test"} == passing
    for r in c.hours_by_country(census).collect():
        assert float(got[(10, f"{r.native_country} {r.salary}")]) == pytest.approx(r.mean_hours)


def test_country_share_without_countries_is_null(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "record_id bigint, native_country string")
    assert c.country_share(df).first().share is None


def test_income_model_judges_people_it_has_not_seen(spark, data_root, capsys):
    folder = f"{data_root}/sf0.01"
    people = spark.read.parquet(f"{folder}/census.parquet")
    judged = c.run_income_model(spark, folder).toPandas()
    held = people.where("record_id % 5 = 0").toPandas()
    assert sorted(judged.record_id) == sorted(held.record_id) and judged.probability.between(0, 1).all()
    assert ((judged.probability >= 0.5) == (judged.predicted == ">50K")).all()
    high, low = (judged.probability[(judged.salary == x)].to_numpy() for x in (">50K", "<=50K"))
    area = ((high[:, None] > low).mean() + (high[:, None] == low).mean() / 2).item()
    assert area >= 0.8 and f"{area:.6f}" in capsys.readouterr().out.replace("\n", " ").split(": ")[1][:8]

    swapped = people.withColumn("salary", F.expr("if(record_id % 5 = 0, if(salary = '>50K', '<=50K', '>50K'), salary)"))
    again = c.income_model(swapped).toPandas().set_index("record_id").probability
    assert (again - judged.set_index("record_id").probability).abs().max() < 1e-9


def test_roc_area_counts_ties_half(spark):
    rows = [(0.1, 0), (0.5, 1), (0.5, 0), (0.5, 0), (0.9, 1), (0.2, 1)]
    frame = spark.createDataFrame(rows, "score double, high int")
    wins = sum((p > n) + (p == n) / 2 for p, a in rows if a for n, b in rows if not b)
    assert tuple(roc_area(frame, "score", F.col("high") == 1).first()) == (3, 3, wins / 9)
    assert tuple(roc_area(frame.where("high = 1"), "score", F.col("high") == 1).first()) == (3, 0, None)
