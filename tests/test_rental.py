import datetime as dt

import pytest

from quarry.plans import rental as r
from tests.oracle import assert_same_rows

CASES = [
    (r.run_copy_status, r.COPY_STATUS_SQL),
    (r.run_payment_check, r.PAYMENT_CHECK_SQL),
    (r.run_monthly_cohorts, r.MONTHLY_COHORTS_SQL),
    (r.run_store_monthly, r.STORE_MONTHLY_SQL),
    (r.run_late_rate_by_category, r.LATE_RATE_BY_CATEGORY_SQL),
    (r.run_repeat_renters, r.REPEAT_RENTERS_SQL),
    (r.run_films_per_category, r.FILMS_PER_CATEGORY_SQL),
    (r.run_top_category, r.TOP_CATEGORY_SQL),
    (r.run_unstocked_films, r.UNSTOCKED_FILMS_SQL),
    (r.run_category_actors, r.CATEGORY_ACTORS_SQL),
    (r.run_city_activity, r.CITY_ACTIVITY_SQL),
    (r.run_city_category_time, r.CITY_CATEGORY_TIME_SQL),
    (r.run_longest_category, r.LONGEST_CATEGORY_SQL),
    (r.run_open_rentals, r.OPEN_RENTALS_SQL),
    (r.run_customer_time, r.CUSTOMER_TIME_SQL),
    (r.run_late_returns, r.LATE_RETURNS_SQL),
    (r.run_film_category_share, r.FILM_CATEGORY_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(job(spark, folder), folder, sql)


def test_actor_without_film_ranks_first(spark):
    actor = spark.createDataFrame([(1, "A", "B"), (2, "C", "D")], "actor_id bigint, first_name string, last_name string")
    fa = spark.createDataFrame([(1, 10), (1, 10)], "actor_id bigint, film_id bigint")
    film = spark.createDataFrame([(10, 3)], "film_id bigint, rental_duration int")
    assert [tuple(x) for x in r.top_actors(actor, fa, film).collect()] == [(2, None), (1, 6)]


def test_dense_rank_keeps_ties(spark):
    actor = spark.createDataFrame([(i, f"F{i}", "L") for i in range(6)],
                                  "actor_id bigint, first_name string, last_name string")
    counts = [5, 5, 4, 3, 3, 2]
    fa = spark.createDataFrame([(i, 1) for i, c in enumerate(counts) for _ in range(c)],
                               "actor_id bigint, film_id bigint")
    film = spark.createDataFrame([(1, "Children")], "film_id bigint, category string")
    assert r.category_actors(actor, fa, film).count() == 5


def test_city_in_both_patterns_counted_once(spark):
    film = spark.createDataFrame([(1, "Drama")], "film_id bigint, category string")
    inventory = spark.createDataFrame([(7, 1)], "inventory_id bigint, film_id bigint")
    renter = spark.createDataFrame([(1, "al-x"), (2, "Abu")], "customer_id bigint, city string")
    t0 = dt.datetime(2023, 1, 1)
    rental = spark.createDataFrame([(7, 1, t0, t0 + dt.timedelta(hours=1)), (7, 2, t0, t0 + dt.timedelta(days=9))],
                                   "inventory_id bigint, customer_id bigint, rental_date timestamp_ntz, "
                                   "return_date timestamp_ntz")
    got = [tuple(x) for x in r.longest_category(film, inventory, rental, renter).collect()]
    assert got == [("Drama", 3600.0)]


def test_top_actors_by_hand(spark):
    actor = spark.createDataFrame([(1,), (2,), (3,), (4,)], "actor_id bigint")
    film = spark.createDataFrame([(10, 3), (11, 7)], "film_id bigint, rental_duration int")
    links = spark.createDataFrame([(1, 10), (1, 10), (2, 11), (3, 10), (3, 99)], "actor_id bigint, film_id bigint")
    assert [tuple(x) for x in r.top_actors(actor, links, film, 3).collect()] == [(4, None), (2, 7), (1, 6)]
