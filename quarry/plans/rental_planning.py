"""Stock and money of a film store: which films run out, which categories earn the money, and what customers owe.

Tables: rental, inventory (copies of films in stores), film and payment.  Rows of one ``rental_id`` are one rental, and rows of one
``payment_id`` one payment.  A single copy, film or category may have a large part of all rentals: everything that depends on
their order in time is an ordered scan over slices, never a window that holds a whole film.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import elapsed_microseconds
from quarry.operators.aggregate import with_group_total
from quarry.operators.ordered import ordered_scan
from quarry.plans.rental import RENTAL_COLUMNS
from quarry.sources import keyed
from quarry.sources.tables import read_table
from quarry.streaming import ingest

PAYMENT_COLUMNS = "payment_id BIGINT, rental_id BIGINT, amount DECIMAL(5,2), paid_at TIMESTAMP_NTZ"


def stock_shortage(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """For every film in every store: its copies, how many were out at once at most, and for how many seconds all of them were.

    A copy is out from its latest rental's date until it comes back, or until its next rental begins; an earlier rental that was never closed
    doesn't keep it out.  Time runs from the first to the last rental date in the whole of ``rental``.  Without rentals both
    figures are 0.
    """
    moment = elapsed_microseconds(F.expr("timestamp_ntz '1970-01-01'"), "rental_date")
    last = rental.agg(F.max(moment)).first()[0] or 0
    films = inventory.select("inventory_id", "film_id", "store_id")
    # Backwards in time, the row before a rental is the copy's next one.
    rented = (rental.dropDuplicates(["rental_id"]).join(films, "inventory_id")
              .select("inventory_id", "film_id", "store_id", (-moment).alias("back"), (-F.col("rental_id")).alias("tie"),
                      (moment + elapsed_microseconds("rental_date", "return_date")).alias("returned")))
    scanned = ordered_scan(rented, ["inventory_id"], ["back", "tie"], previous={"next": ["back"]})
    begin, end = -F.col("back"), F.least("returned", -F.col("next.back"))  # least() passes over NULLs
    changes = F.array(F.struct(begin.alias("at"), F.lit(1).alias("change")), F.struct(end.alias("at"), F.lit(-1).alias("change")))
    moves = (scanned.where(end.isNull() | (end > begin)).select("film_id", "store_id", F.inline(changes))
             .where(F.col("at") <= last))
    ends = films.select("film_id", "store_id", F.lit(last).alias("at"), F.lit(0).alias("change"))
    steps = moves.union(ends).groupBy("film_id", "store_id", "at").agg(F.sum("change").alias("change"))
    levels = ordered_scan(steps, ["film_id", "store_id"], ["at"], running={"out": F.col("change")}, previous={"before": ["at"]})
    copies = films.groupBy("film_id", "store_id").agg(F.count("*").alias("copies"))
    # Between two steps, as many are out as before the later one.
    sold_out = F.when(F.col("out") - F.col("change") == F.col("copies"), F.col("at") - F.col("before.at"))
    return (levels.join(copies, ["film_id", "store_id"]).groupBy("film_id", "store_id")
            .agg(F.max("copies").alias("copies"), F.max("out").alias("most_out"), (F.coalesce(F.sum(sold_out), F.lit(0)) / 1e6).alias("sold_out_seconds")))


STOCK_SHORTAGE_SQL = """
WITH last AS (SELECT max(rental_date) AS last FROM rental),
spans AS (SELECT inventory_id, rental_date AS a,
                 least(return_date, lead(rental_date) OVER (PARTITION BY inventory_id ORDER BY rental_date, rental_id)) AS b
          FROM (SELECT DISTINCT * FROM rental)),
used AS (SELECT film_id, store_id, a, b FROM spans JOIN inventory USING (inventory_id) WHERE b IS NULL OR b > a),
steps AS (SELECT film_id, store_id, t, sum(d) AS d FROM (
            SELECT film_id, store_id, a AS t, 1 AS d FROM used UNION ALL SELECT film_id, store_id, b, -1 FROM used, last WHERE b <= last
            UNION ALL SELECT film_id, store_id, last, 0 FROM inventory, last) GROUP BY ALL),
levels AS (SELECT film_id, store_id, t, sum(d) OVER w AS n, lead(t) OVER w AS until FROM steps WINDOW w AS (PARTITION BY film_id, store_id ORDER BY t)),
owned AS (SELECT film_id, store_id, count(*) AS copies FROM inventory GROUP BY ALL)
SELECT film_id, store_id, copies, CAST(max(n) AS BIGINT) AS most_out,
       coalesce(sum(date_diff('microsecond', t, until)) FILTER (WHERE n = copies), 0) / 1e6 AS sold_out_seconds
FROM levels JOIN owned USING (film_id, store_id) GROUP BY ALL
"""


def category_revenue(payment: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Money paid per film category and calendar month, with the category's total and its rank by that total.

    Payments without an amount, a known rental, copy and film, or a category are left out.  Categories with equal totals share a rank.
    """
    films = film.where("category is not null").select("film_id", "category")
    copies = inventory.select("inventory_id", "film_id").join(films, "film_id")
    rented = rental.select("rental_id", "inventory_id").dropDuplicates(["rental_id"]).join(copies, "inventory_id")
    month = F.trunc(F.col("paid_at").cast("timestamp_ntz").cast("date"), "month")
    monthly = (payment.where("amount is not null").dropDuplicates(["payment_id"]).join(rented, "rental_id")
               .groupBy("category", month.alias("month"))
               .agg(F.count("*").alias("payments"), F.sum("amount").cast("decimal(15,2)").alias("revenue")))
    totals = with_group_total(monthly, ["category"], "revenue", "category_revenue").withColumn("category_revenue", F.col("category_revenue").cast("decimal(15,2)"))
    ties = totals.select("category", "category_revenue").distinct().groupBy("category_revenue").agg(F.count("*").alias("tied"))
    ranked = ordered_scan(ties.withColumn("down", -F.col("category_revenue")), [], ["down"], running={"upto": F.col("tied")})
    ranks = ranked.select("category_revenue", (F.col("upto") - F.col("tied") + 1).cast("int").alias("category_rank"))
    return totals.join(ranks, "category_revenue").select("category", "month", "payments", "revenue", "category_revenue", "category_rank")


CATEGORY_REVENUE_SQL = """
WITH monthly AS (
  SELECT category, CAST(date_trunc('month', paid_at) AS DATE) AS month, count(*) AS payments, CAST(sum(amount) AS DECIMAL(15, 2)) AS revenue
  FROM (SELECT DISTINCT * FROM payment) JOIN (SELECT DISTINCT rental_id, inventory_id FROM rental) USING (rental_id)
  JOIN inventory USING (inventory_id) JOIN film USING (film_id) WHERE amount IS NOT NULL AND category IS NOT NULL GROUP BY ALL),
totals AS (SELECT category, CAST(sum(revenue) AS DECIMAL(15, 2)) AS category_revenue FROM monthly GROUP BY category)
SELECT category, month, payments, revenue, category_revenue, CAST(category_rank AS INT) AS category_rank
FROM monthly JOIN (SELECT *, rank() OVER (ORDER BY category_revenue DESC) AS category_rank FROM totals) USING (category)
"""


def customer_balance(rental: DataFrame, payment: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """For every customer: rentals, what is due at the films' list prices, what was paid for these rentals, and the difference.

    A rental without a known film is free, and payments that name no known rental count for nobody.
    """
    paid = payment.dropDuplicates(["payment_id"]).where("rental_id is not null").groupBy("rental_id").agg(F.sum("amount").alias("paid"))
    prices = inventory.select("inventory_id", "film_id").join(film.select("film_id", "rental_rate"), "film_id").drop("film_id")
    rented = rental.select("rental_id", "customer_id", "inventory_id").dropDuplicates(["rental_id"])
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(15,2)")
    sums = (rented.join(prices, "inventory_id", "left").join(paid, "rental_id", "left").groupBy("customer_id")
            .agg(F.count("*").alias("rentals"), total("rental_rate").alias("due"), total("paid").alias("paid")))
    return sums.withColumn("balance", (F.col("due") - F.col("paid")).cast("decimal(15,2)"))


CUSTOMER_BALANCE_SQL = """
WITH paid AS (SELECT rental_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payment) GROUP BY rental_id),
sums AS (SELECT customer_id, count(*) AS rentals, CAST(coalesce(sum(rental_rate), 0) AS DECIMAL(15, 2)) AS due,
                CAST(coalesce(sum(paid), 0) AS DECIMAL(15, 2)) AS paid
         FROM (SELECT DISTINCT rental_id, customer_id, inventory_id FROM rental) LEFT JOIN inventory USING (inventory_id)
         LEFT JOIN film USING (film_id) LEFT JOIN paid USING (rental_id) GROUP BY customer_id)
SELECT *, CAST(due - paid AS DECIMAL(15, 2)) AS balance FROM sums
"""


def follow_accounts(spark: SparkSession, rentals: str, payments: str, accounts: str, trigger: str = "once") -> None:
    """Read rentals and payments from Parquet files as they land in two folders, and keep both current under ``accounts``.

    The streams are independent, so a payment may come long before or after its rental.  Each batch is merged by key: rows that come
    again, or a batch repeated after a failure, change nothing.
    """
    for name, landing, columns, key in (("rentals", rentals, RENTAL_COLUMNS, "rental_id"), ("payments", payments, PAYMENT_COLUMNS, "payment_id")):
        keyed.create_keyed_table(spark, f"{accounts}/{name}", columns, [key])
        rows = spark.readStream.schema(columns).option("maxFileAge", ingest.MAX_FILE_AGE).parquet(landing)
        ingest.keep_current(rows, f"{accounts}/{name}", f"{accounts}/{name}-progress", trigger)


def current_balance(spark: SparkSession, accounts: str, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """The customers' balance as of the last batches that ``follow_accounts`` merged."""
    rental, payment = (keyed.read_keyed_table(spark, f"{accounts}/{x}") for x in ("rentals", "payments"))
    return customer_balance(rental, payment, inventory, film)


def run_stock_shortage(spark: SparkSession, folder: str) -> DataFrame:
    return stock_shortage(read_table(spark, folder, "rental"), read_table(spark, folder, "inventory"))


def run_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return category_revenue(*[read_table(spark, folder, t) for t in ("payment", "rental", "inventory", "film")])
