"""Film stock and revenue, against SQL and hand-worked rentals."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.plans import rental_planning as planning
from tests.oracle import assert_same_rows

RENTAL = "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, return_date timestamp_ntz"
INVENTORY = "inventory_id bigint, film_id bigint, store_id int"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(planning.run_stock_shortage(spark, folder), folder, planning.STOCK_SHORTAGE_SQL)
    assert_same_rows(planning.run_category_revenue(spark, folder), folder, planning.CATEGORY_REVENUE_SQL)


def at(seconds):
    return None if seconds is None else dt.datetime(2024, 1, 1) + dt.timedelta(seconds=seconds)


def test_shortage_by_hand(spark):
    rentals = [
        (1, 0, 10, None),  # never closed, but the copy is rented again at 20
        (2, 20, 10, 30),
        (2, 20, 10, 30),  # the same rental once more
        (3, 5, 11, 25.5),
        (4, 40, 11, None),
        (5, 40, 10, 40),  # back at once
        (6, 50, 10, 90),  # out when time ends
        (7, 60, 99, None),  # a copy that isn't in stock: only the end of time
        (8, 10, 20, 70),
    ]
    rental = spark.createDataFrame([(i, at(a), copy, at(b)) for i, a, copy, b in rentals], RENTAL)
    inventory = spark.createDataFrame([(10, 1, 1), (11, 1, 1), (20, 2, 1), (21, 2, 1), (30, 1, 2)], INVENTORY)
    found = {(r.film_id, r.store_id): (r.copies, r.most_out, r.sold_out_seconds) for r in planning.stock_shortage(rental, inventory).collect()}
    assert found == {(1, 1): (2, 2, 20.5 + 10), (2, 1): (2, 1, 0.0), (1, 2): (1, 0, 0.0)}
    nothing = planning.stock_shortage(spark.createDataFrame([], RENTAL), inventory).collect()
    assert sorted(r.copies for r in nothing) == [1, 2, 2] and {(r.most_out, r.sold_out_seconds) for r in nothing} == {(0, 0.0)}


def test_revenue_by_hand(spark):
    film = spark.createDataFrame([(1, "Drama"), (2, "Music"), (3, "Sport"), (4, None)], "film_id bigint, category string")
    inventory = spark.createDataFrame([(i, i, 1) for i in range(1, 5)], INVENTORY)
    rental = spark.createDataFrame([(i, at(0), i, None) for i in range(1, 5)], RENTAL)
    rows = [(1, 1, "5.00", 0), (1, 1, "5.00", 0), (2, 1, "-1.00", 40), (3, 2, "4.00", 0), (4, 3, "3.00", 0), (5, 4, "9.00", 0), (6, 1, None, 0), (7, None, "9.00", 0)]
    paid = [(i, r, a and Decimal(a), dt.datetime(2024, 1, 31) + dt.timedelta(days=days)) for i, r, a, days in rows]
    payment = spark.createDataFrame(paid, "payment_id bigint, rental_id bigint, amount decimal(5,2), paid_at timestamp_ntz")
    found = sorted((r.category, r.month.month, r.payments, float(r.revenue), float(r.category_revenue), r.category_rank)
                   for r in planning.category_revenue(payment, rental, inventory, film).collect())
    assert found == [("Drama", 1, 1, 5, 4, 1), ("Drama", 3, 1, -1, 4, 1), ("Music", 1, 1, 4, 4, 1), ("Sport", 1, 1, 3, 3, 3)]


def test_balance_from_streams_in_any_order(spark, tmp_path):
    """Payments land before, with and after their rentals; one rental and one payment land twice."""
    film = spark.createDataFrame([(1, Decimal("2.50"))], "film_id bigint, rental_rate decimal(5,2)")
    inventory = spark.createDataFrame([(10, 1, 1)], INVENTORY)
    rentals = [[(1, at(0), 10, 7, None, 1)], [(1, at(0), 10, 7, None, 1), (2, at(9), 10, 7, None, 1), (3, at(9), 99, 8, None, 1)]]
    payments = [[(1, 2, "1.00"), (2, None, "9.00")], [(1, 2, "1.00"), (3, 1, "4.50"), (4, 55, "9.00"), (5, 2, None)]]
    landing, accounts = [str(tmp_path / x) for x in ("rentals", "payments")], str(tmp_path / "accounts")
    for rented, paid in zip(rentals, payments, strict=True):
        spark.createDataFrame(rented, planning.RENTAL_COLUMNS).write.mode("append").parquet(landing[0])
        rows = spark.createDataFrame(paid, "payment_id bigint, rental_id bigint, amount string")
        rows.select("payment_id", "rental_id", F.col("amount").cast("decimal(5,2)").alias("amount"), F.lit(at(0)).cast("timestamp_ntz").alias("paid_at")).write.mode("append").parquet(landing[1])
        planning.follow_accounts(spark, *landing, accounts)
    found = {r.customer_id: (r.rentals, float(r.due), float(r.paid), float(r.balance)) for r in planning.current_balance(spark, accounts, inventory, film).collect()}
    assert found == {7: (2, 5.0, 5.5, -0.5), 8: (1, 0.0, 0.0, 0.0)}
