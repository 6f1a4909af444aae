"""Film rental reports over a store's relations.

Tables: film (with its category and list price ``rental_rate``), actor, film_actor,
inventory (copies of films), renter (customers with a city) and rental (one row per rental,
repeated rows being copies of the same ``rental_id``).

The rental table is by far the largest and its customers and copies are heavily skewed.  It meets the
small tables first and is then reduced by partial aggregates.  Joins are left to adaptive
execution, which broadcasts a side when its measured size allows and otherwise uses a
shuffle join with skew splitting.

Two jobs keep tables current: ``apply_rentals`` merges batches of new and returned rentals, and ``follow_copies`` reads
rentals as they arrive and keeps the latest one of every film copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.columns import elapsed_microseconds, elapsed_seconds
from quarry.operators.aggregate import correlated_aggregate, with_group_total
from quarry.operators.relational import rows_at_max, top_distinct_values
from quarry.sources import keyed
from quarry.sources.tables import read_table
from quarry.streaming import ingest

SECONDS_PER_DAY = 86400.0

RENTAL_COLUMNS = "rental_id BIGINT, rental_date TIMESTAMP_NTZ, inventory_id BIGINT, customer_id BIGINT, return_date TIMESTAMP_NTZ, staff_id INT"
COPY_COLUMNS = "inventory_id BIGINT, rental_id BIGINT, customer_id BIGINT, rental_date TIMESTAMP_NTZ, available BOOLEAN, rentals BIGINT"


def films_per_category(film: DataFrame) -> DataFrame:
    """Films per category, most first, ties by category."""
    return (film.where(F.col("category").isNotNull()).groupBy("category")
            .agg(F.count(F.lit(1)).alias("film_count"))
            .orderBy(F.col("film_count").desc(), F.col("category").asc()))


FILMS_PER_CATEGORY_SQL = """
SELECT category, count(*) AS film_count FROM film WHERE category IS NOT NULL GROUP BY category
"""


def top_actors(actor: DataFrame, film_actor: DataFrame, film: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` actors whose films add up to the longest total rental duration.

    Actors without a known film have a NULL total and rank first, as in SQL's NULLS FIRST
    for a descending order; ties go to the smaller actor id.
    """
    durations = film_actor.join(film.select("film_id", "rental_duration"), "film_id")
    totals = correlated_aggregate(actor.select("actor_id"), durations, "actor_id", F.sum("rental_duration"), "rent_sum")
    return (totals
            .orderBy(F.col("rent_sum").desc_nulls_first(), F.col("actor_id").asc())
            .limit(k)
            .select("actor_id", F.col("rent_sum").cast("bigint").alias("rent_sum")))


def top_category(film: DataFrame) -> DataFrame:
    """Every category tied for the largest exact sum of list prices."""
    sums = (film.where(F.col("category").isNotNull()).groupBy("category")
            .agg(F.sum("rental_rate").alias("sum_price")))
    return rows_at_max(sums, "sum_price")


TOP_CATEGORY_SQL = """
WITH s AS (SELECT category, sum(rental_rate) AS sum_price FROM film WHERE category IS NOT NULL GROUP BY category)
SELECT category, sum_price FROM s WHERE sum_price = (SELECT max(sum_price) FROM s)
"""


def unstocked_films(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Distinct titles of films with no copy in the inventory."""
    return film.join(inventory, "film_id", "left_anti").select("title").distinct()


UNSTOCKED_FILMS_SQL = """
SELECT DISTINCT title FROM film f WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.film_id = f.film_id)
"""


def category_actors(actor: DataFrame, film_actor: DataFrame, film: DataFrame, category: str = "Children",
                    ranks: int = 3) -> DataFrame:
    """Actor names whose appearance count in ``category`` films is among the top ``ranks``
    distinct counts (namesakes merge, all ties kept)."""
    in_category = film.where(F.col("category") == category).select("film_id")
    per_actor = (film_actor.join(in_category, "film_id", "left_semi")
                 .groupBy("actor_id").agg(F.count(F.lit(1)).alias("_n")))
    totals = (actor.join(per_actor, "actor_id").groupBy("first_name", "last_name")
              .agg(F.sum("_n").alias("total")))
    return top_distinct_values(totals, "total", ranks)


CATEGORY_ACTORS_SQL = """
WITH t AS (
  SELECT a.first_name, a.last_name, count(*) AS total
  FROM actor a JOIN film_actor fa ON fa.actor_id = a.actor_id JOIN film f ON f.film_id = fa.film_id
  WHERE f.category = 'Children'
  GROUP BY a.first_name, a.last_name)
SELECT first_name, last_name, total FROM (
  SELECT *, dense_rank() OVER (ORDER BY total DESC) AS r FROM t) WHERE r <= 3
"""


def city_activity(renter: DataFrame) -> DataFrame:
    """Per city: customers, active and inactive customers, most inactive first."""
    return (renter.where(F.col("city").isNotNull()).groupBy("city")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.sum("active").cast("bigint").alias("active"),
                 F.count_if(F.col("active") == 0).alias("inactive"))
            .orderBy(F.col("inactive").desc(), F.col("city").asc()))


CITY_ACTIVITY_SQL = """
SELECT city, count(*) AS customer_count, sum(active) AS active, count(*) FILTER (WHERE active = 0) AS inactive
FROM renter WHERE city IS NOT NULL GROUP BY city
"""


def _copy_categories(inventory: DataFrame, film: DataFrame) -> DataFrame:
    return (inventory.select("inventory_id", "film_id")
            .join(film.where(F.col("category").isNotNull()).select("film_id", "category"), "film_id")
            .select("inventory_id", "category"))


def _time_per_category(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Rentals per (customer, category) with row count and summed microseconds (NULL if all open).

    A customer with very many rentals comes down to one row per category before cities are joined.
    """
    return (rental.select("customer_id", "inventory_id", elapsed_microseconds("rental_date", "return_date").alias("_time"))
            .join(_copy_categories(inventory, film), "inventory_id").groupBy("customer_id", "category")
            .agg(F.count(F.lit(1)).alias("_rentals"), F.sum("_time").alias("_time")))


def city_category_time(film: DataFrame, inventory: DataFrame, rental: DataFrame, renter: DataFrame) -> DataFrame:
    """Rentals and total rented seconds per (renter city, film category)."""
    cities = renter.where(F.col("city").isNotNull()).select("customer_id", "city")
    return (_time_per_category(rental, inventory, film).join(cities, "customer_id").groupBy("city", "category")
            .agg(F.sum("_rentals").alias("rentals"), (F.sum("_time") / 1e6).alias("rent_seconds")))


CITY_CATEGORY_TIME_SQL = """
SELECT c.city, f.category, count(*) AS rentals,
       sum(date_diff('microsecond', r.rental_date, r.return_date) / 1e6) AS rent_seconds
FROM rental r JOIN renter c ON c.customer_id = r.customer_id
JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
WHERE c.city IS NOT NULL AND f.category IS NOT NULL
GROUP BY c.city, f.category
"""


def longest_category(film: DataFrame, inventory: DataFrame, rental: DataFrame, renter: DataFrame,
                     patterns: tuple[str, ...] = ("a%", "%-%")) -> DataFrame:
    """For each LIKE pattern on the renter's city, the category with the most rented seconds.

    The join is built once; each city is tagged with the patterns it matches (a city may
    match several), then summed per (pattern, category).  Ties go to the first category
    name; the winners are returned as distinct (name, rent_seconds) pairs.
    """
    tags = F.array(*[F.when(F.col("city").like(p), F.lit(p)) for p in patterns])
    cities = (renter.where(F.col("city").isNotNull())
              .select("customer_id", F.explode(tags).alias("pattern"))
              .where(F.col("pattern").isNotNull()))
    sums = (_time_per_category(rental, inventory, film).join(cities, "customer_id")
            .groupBy("pattern", "category").agg((F.sum("_time") / 1e6).alias("rent_seconds")))
    best = Window.partitionBy("pattern").orderBy(F.col("rent_seconds").desc_nulls_last(), F.col("category"))
    return (sums.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1)
            .select(F.col("category").alias("name"), "rent_seconds").distinct())


LONGEST_CATEGORY_SQL = """
WITH j AS (
  SELECT c.city, f.category, date_diff('microsecond', r.rental_date, r.return_date) / 1e6 AS secs
  FROM rental r JOIN renter c ON c.customer_id = r.customer_id
  JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
  WHERE f.category IS NOT NULL),
s AS (
  SELECT 'a' AS pattern, category, sum(secs) AS rent_seconds FROM j WHERE city LIKE 'a%' GROUP BY category
  UNION ALL
  SELECT 'h', category, sum(secs) FROM j WHERE city LIKE '%-%' GROUP BY category)
SELECT DISTINCT category AS name, rent_seconds FROM (
  SELECT *, row_number() OVER (PARTITION BY pattern ORDER BY rent_seconds DESC NULLS LAST, category) AS rn FROM s)
WHERE rn = 1
"""


def open_rentals(rental: DataFrame) -> DataFrame:
    """Rentals not returned yet, each once."""
    return (rental.where(F.col("return_date").isNull())
            .select("rental_id", "rental_date", "inventory_id", "customer_id").distinct())


OPEN_RENTALS_SQL = """
SELECT DISTINCT rental_id, rental_date, inventory_id, customer_id FROM rental WHERE return_date IS NULL
"""


def _distinct_rentals(rental: DataFrame) -> DataFrame:
    """One row per rental id (rows sharing an id are copies); combined map-side."""
    return rental.dropDuplicates(["rental_id"])


def customer_time(rental: DataFrame) -> DataFrame:
    """Per customer: rentals, open rentals and total rented seconds (copies counted once)."""
    return (_distinct_rentals(rental).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("rentals"),
                 F.count_if(F.col("return_date").isNull()).alias("open_rentals"),
                 (F.sum(elapsed_microseconds("rental_date", "return_date")) / 1e6).alias("rent_seconds")))


CUSTOMER_TIME_SQL = """
WITH r AS (SELECT DISTINCT * FROM rental)
SELECT customer_id, count(*) AS rentals, count(*) FILTER (WHERE return_date IS NULL) AS open_rentals,
       sum(date_diff('microsecond', rental_date, return_date) / 1e6) AS rent_seconds
FROM r GROUP BY customer_id
"""


def late_returns(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Returned rentals kept longer than their film's rental duration, with the days over."""
    span_days = elapsed_seconds("rental_date", "return_date") / SECONDS_PER_DAY
    copies = inventory.select("inventory_id", "film_id").join(film.select("film_id", "rental_duration"), "film_id")
    return (_distinct_rentals(rental).where(F.col("return_date").isNotNull())
            .join(copies, "inventory_id")
            .withColumn("days_over", span_days - F.col("rental_duration"))
            .where(F.col("days_over") > 0)
            .select("rental_id", "customer_id", "film_id", "days_over"))


LATE_RETURNS_SQL = """
WITH r AS (SELECT DISTINCT * FROM rental)
SELECT r.rental_id, r.customer_id, f.film_id,
       date_diff('microsecond', r.rental_date, r.return_date) / 1e6 / 86400.0 - f.rental_duration AS days_over
FROM r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
WHERE r.return_date IS NOT NULL
  AND date_diff('microsecond', r.rental_date, r.return_date) / 1e6 / 86400.0 - f.rental_duration > 0
"""


def film_category_share(film: DataFrame) -> DataFrame:
    """Each film's list price beside the exact total list price of its category.

    Category totals are aggregated first and joined back, rather than a window over each
    category, so a very large category is summed in every task before it moves.
    """
    films = film.where(F.col("category").isNotNull()).select("film_id", "category", "rental_rate")
    return with_group_total(films, ["category"], "rental_rate", "category_total").select(
        "film_id", "category", "rental_rate", "category_total")


FILM_CATEGORY_SHARE_SQL = """
SELECT film_id, category, rental_rate, sum(rental_rate) OVER (PARTITION BY category) AS category_total
FROM film WHERE category IS NOT NULL
"""


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def apply_rentals(spark: SparkSession, table: str, batch: DataFrame, buckets: int = 16) -> int:
    """Merge a batch of new and since returned rentals into the keyed table at ``table``; gives the table's version.

    A rental known before has its row replaced, and a new one is added.  Of several rows of one rental in a batch, the one with the latest return
    counts.  The table is created if there is none; applying a batch again leaves it as it is.
    """
    keyed.create_keyed_table(spark, table, RENTAL_COLUMNS, ["rental_id"], buckets)
    return keyed.merge_rows(spark, table, batch, newest=["return_date"])


def copy_status(rental: DataFrame) -> DataFrame:
    """For every film copy its latest rental, whether it is back, and how many rentals there were.

    The latest rental has the greatest date, then the greatest id.  Rows equal in ``rental_id`` are one rental.  Works on
    tables and on streams; a stream remembers every rental id, so that copies of a rental are recognised however late they arrive.
    """
    latest = F.max(F.struct("rental_date", "rental_id", "customer_id", F.col("return_date").isNotNull().alias("available")))
    status = rental.dropDuplicates(["rental_id"]).groupBy("inventory_id").agg(latest.alias("latest"), F.count("*").alias("rentals"))
    return status.select("inventory_id", "latest.rental_id", "latest.customer_id", "latest.rental_date", "latest.available", "rentals")


COPY_STATUS_SQL = """
WITH once AS (SELECT DISTINCT * FROM rental)
SELECT inventory_id, arg_max(rental_id, (rental_date, rental_id)) AS rental_id, arg_max(customer_id, (rental_date, rental_id)) AS customer_id,
       max(rental_date) AS rental_date, arg_max(return_date IS NOT NULL, (rental_date, rental_id)) AS available, count(*) AS rentals
FROM once GROUP BY inventory_id
"""


def follow_copies(spark: SparkSession, landing: str, table: str, checkpoint: str, trigger: str = "once",
                  files_per_batch: int | None = None, buckets: int = 16) -> StreamingQuery:
    """Read rentals from Parquet files as they land, and keep the status of every copy in the keyed table at ``table``.

    Each batch merges the copies that it concerns.  A batch that is repeated after a failure changes nothing.
    """
    keyed.create_keyed_table(spark, table, COPY_COLUMNS, ["inventory_id"], buckets)
    reader = spark.readStream.schema(RENTAL_COLUMNS).option("maxFileAge", ingest.MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return ingest.keep_current(copy_status(reader.parquet(landing)), table, checkpoint, trigger)


def payment_check(payment: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Rentals that weren't paid at their film's list price, and money that belongs to no rental.

    ``finding`` is the first that applies: ``unknown rental`` (no such rental, or a payment that names none), ``no price`` (the
    copy or its film is missing), ``unpaid``, ``underpaid`` or ``overpaid``.  Payments without a rental form one row.
    Copies of a payment or a rental count once; payments without an amount count, but add nothing.
    """
    paid = (payment.dropDuplicates(["payment_id"]).groupBy("rental_id")
            .agg(F.count("*").alias("payments"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(15,2)").alias("paid"))
            .withColumnRenamed("rental_id", "paid_rental"))
    prices = inventory.select("inventory_id", "film_id").join(film.select("film_id", F.col("rental_rate").alias("due")), "film_id")
    rented = (rental.select("rental_id", "inventory_id", "customer_id").dropDuplicates(["rental_id"])
              .join(prices.drop("film_id"), "inventory_id", "left").withColumn("known", F.lit(True)))
    both = rented.join(paid, F.col("rental_id") == F.col("paid_rental"), "full")
    due, total, payments = F.col("due"), F.coalesce("paid", F.lit(0).cast("decimal(15,2)")), F.coalesce("payments", F.lit(0).cast("bigint"))
    finding = (F.when(F.col("known").isNull(), "unknown rental").when(due.isNull(), "no price").when(payments == 0, "unpaid")
               .when(total < due, "underpaid").otherwise("overpaid"))
    return both.where(~total.eqNullSafe(due)).select(F.coalesce("rental_id", "paid_rental").alias("rental_id"), "customer_id", "due",
                                                     payments.alias("payments"), total.alias("paid"), finding.alias("finding"))


PAYMENT_CHECK_SQL = """
WITH p AS (SELECT rental_id, count(*) AS payments, coalesce(sum(amount), 0) AS paid FROM (SELECT DISTINCT * FROM payment) GROUP BY rental_id),
r AS (SELECT DISTINCT rental_id, inventory_id, customer_id FROM rental),
b AS (SELECT coalesce(r.rental_id, p.rental_id) AS rental_id, r.rental_id IS NOT NULL AS known, customer_id, rental_rate AS due,
             coalesce(payments, 0) AS payments, coalesce(paid, 0) AS paid
      FROM r FULL JOIN p ON r.rental_id = p.rental_id LEFT JOIN inventory i ON i.inventory_id = r.inventory_id LEFT JOIN film f ON f.film_id = i.film_id)
SELECT rental_id, customer_id, due, payments, paid,
       CASE WHEN NOT known THEN 'unknown rental' WHEN due IS NULL THEN 'no price' WHEN payments = 0 THEN 'unpaid'
            WHEN paid < due THEN 'underpaid' ELSE 'overpaid' END AS finding
FROM b WHERE paid IS DISTINCT FROM due
"""


def run_films_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return films_per_category(_t(spark, folder, "film"))


def run_top_actors(spark: SparkSession, folder: str) -> DataFrame:
    return top_actors(_t(spark, folder, "actor"), _t(spark, folder, "film_actor"), _t(spark, folder, "film"))


def run_top_category(spark: SparkSession, folder: str) -> DataFrame:
    return top_category(_t(spark, folder, "film"))


def run_unstocked_films(spark: SparkSession, folder: str) -> DataFrame:
    return unstocked_films(_t(spark, folder, "film"), _t(spark, folder, "inventory"))


def run_category_actors(spark: SparkSession, folder: str) -> DataFrame:
    return category_actors(_t(spark, folder, "actor"), _t(spark, folder, "film_actor"), _t(spark, folder, "film"))


def run_city_activity(spark: SparkSession, folder: str) -> DataFrame:
    return city_activity(_t(spark, folder, "renter"))


def run_city_category_time(spark: SparkSession, folder: str) -> DataFrame:
    return city_category_time(_t(spark, folder, "film"), _t(spark, folder, "inventory"),
                              _t(spark, folder, "rental"), _t(spark, folder, "renter"))


def run_longest_category(spark: SparkSession, folder: str) -> DataFrame:
    return longest_category(_t(spark, folder, "film"), _t(spark, folder, "inventory"),
                            _t(spark, folder, "rental"), _t(spark, folder, "renter"))


def run_open_rentals(spark: SparkSession, folder: str) -> DataFrame:
    return open_rentals(_t(spark, folder, "rental"))


def run_customer_time(spark: SparkSession, folder: str) -> DataFrame:
    return customer_time(_t(spark, folder, "rental"))


def run_late_returns(spark: SparkSession, folder: str) -> DataFrame:
    return late_returns(_t(spark, folder, "rental"), _t(spark, folder, "inventory"), _t(spark, folder, "film"))


def run_film_category_share(spark: SparkSession, folder: str) -> DataFrame:
    return film_category_share(_t(spark, folder, "film"))


def repeat_renters(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per customer: distinct films rented, films rented more than once, and the share of
    the customer's rentals that repeat a film already rented.  Copies of a rental count once.

    Rentals are counted per (customer, film) first, so a customer with a huge history is
    combined in every task before the per-customer totals.
    """
    per_film = (_distinct_rentals(rental).join(inventory.select("inventory_id", "film_id"), "inventory_id")
                .groupBy("customer_id", "film_id").agg(F.count(F.lit(1)).alias("_n")))
    return per_film.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("films"),
        F.count_if(F.col("_n") > 1).alias("repeated_films"),
        ((F.sum("_n") - F.count(F.lit(1))) / F.sum("_n")).alias("repeat_share"))


REPEAT_RENTERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM rental),
f AS (SELECT r.customer_id, i.film_id, count(*) AS n FROM r JOIN inventory i ON i.inventory_id = r.inventory_id
      GROUP BY r.customer_id, i.film_id)
SELECT customer_id, count(*) AS films, count(*) FILTER (WHERE n > 1) AS repeated_films,
       (sum(n) - count(*)) / sum(n) AS repeat_share
FROM f GROUP BY customer_id
"""


def run_repeat_renters(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_renters(_t(spark, folder, "rental"), _t(spark, folder, "inventory"))


def store_monthly(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per store and calendar month of the rental date: rentals, open rentals and returned
    seconds (copies of a rental once)."""
    month = F.date_format(F.col("rental_date").cast("date"), "yyyy-MM")
    return (_distinct_rentals(rental).join(inventory.select("inventory_id", "store_id"), "inventory_id")
            .groupBy("store_id", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("rentals"), F.count_if(F.col("return_date").isNull()).alias("open_rentals"),
                 (F.sum(elapsed_microseconds("rental_date", "return_date")) / 1e6).alias("rent_seconds")))


STORE_MONTHLY_SQL = """
WITH r AS (SELECT DISTINCT * FROM rental)
SELECT i.store_id, strftime(CAST(r.rental_date AS DATE), '%Y-%m') AS month, count(*) AS rentals,
       count(*) FILTER (WHERE r.return_date IS NULL) AS open_rentals,
       sum(date_diff('microsecond', r.rental_date, r.return_date) / 1e6) AS rent_seconds
FROM r JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY 1, 2
"""


def late_rate_by_category(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Per film category: returned rentals, those kept longer than the film's rental
    duration, and their share (copies of a rental once; films without a category left out)."""
    span_days = elapsed_seconds("rental_date", "return_date") / SECONDS_PER_DAY
    copies = (inventory.select("inventory_id", "film_id")
              .join(film.where(F.col("category").isNotNull()).select("film_id", "category", "rental_duration"),
                    "film_id"))
    returned = _distinct_rentals(rental).where(F.col("return_date").isNotNull())
    return (returned.join(copies, "inventory_id")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("returned"),
                 F.count_if(span_days > F.col("rental_duration")).alias("late"))
            .withColumn("late_share", F.col("late") / F.col("returned")))


LATE_RATE_BY_CATEGORY_SQL = """
WITH r AS (SELECT DISTINCT * FROM rental WHERE return_date IS NOT NULL)
SELECT f.category, count(*) AS returned,
       count(*) FILTER (WHERE date_diff('microsecond', r.rental_date, r.return_date) / 1e6 / 86400.0
                              > f.rental_duration) AS late,
       count(*) FILTER (WHERE date_diff('microsecond', r.rental_date, r.return_date) / 1e6 / 86400.0
                              > f.rental_duration) / count(*) AS late_share
FROM r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
WHERE f.category IS NOT NULL
GROUP BY f.category
"""


def run_store_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return store_monthly(_t(spark, folder, "rental"), _t(spark, folder, "inventory"))


def run_late_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return late_rate_by_category(_t(spark, folder, "rental"), _t(spark, folder, "inventory"), _t(spark, folder, "film"))


def monthly_cohorts(rental: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first rental, with how many of them rented and
    how many rentals they made in each month since (copies of a rental once).

    Rentals are first reduced to (customer, month) counts; each customer's first month is the
    minimum of those, joined back, so a customer with a huge history is combined map-side.
    """
    month = F.date_format(F.col("rental_date").cast("date"), "yyyy-MM")
    per_month = (_distinct_rentals(rental).groupBy("customer_id", month.alias("month"))
                 .agg(F.count(F.lit(1)).alias("_n")))
    first = per_month.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    return (per_month.join(first, "customer_id").groupBy("cohort", "month")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("_n").alias("rentals")))


MONTHLY_COHORTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM rental),
m AS (SELECT customer_id, strftime(CAST(rental_date AS DATE), '%Y-%m') AS month, count(*) AS n FROM r GROUP BY 1, 2),
f AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY 1)
SELECT f.cohort, m.month, count(*) AS customers, sum(m.n) AS rentals
FROM m JOIN f ON f.customer_id = m.customer_id GROUP BY 1, 2
"""


def run_monthly_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_cohorts(_t(spark, folder, "rental"))


def run_payment_check(spark: SparkSession, folder: str) -> DataFrame:
    return payment_check(*[read_table(spark, folder, t) for t in ("payment", "rental", "inventory", "film")])


def run_copy_status(spark: SparkSession, folder: str) -> DataFrame:
    return copy_status(read_table(spark, folder, "rental"))
