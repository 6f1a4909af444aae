"""Operators over ordered sequences and value collections stored as rows.

A sequence is a table ``(series key, position, value)``; a matrix is one row per matrix row
with the elements in an array column.  Everything that depends on row order goes through
``quarry.operators.ordered.ordered_scan``, so a very long series is still split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordered import ordered_scan


def max_after_zero(df: DataFrame, by: Sequence[str], order: Sequence[str], value: str,
                   name: str = "max_after_zero") -> DataFrame:
    """Per series, the largest non-NULL value whose predecessor's value is 0 (NULL if none).

    A NULL value is not 0, and the predecessor is the previous row in ``order`` whatever the
    gap between positions.
    """
    scanned = ordered_scan(df, by, order, previous={"_prev": [value]})
    follows_zero = F.col("_prev").isNotNull() & (F.col(f"_prev.{value}") == 0)
    return scanned.groupBy(*by).agg(F.max(F.when(follows_zero, F.col(value))).alias(name))


def run_length_encode(df: DataFrame, by: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """Runs of equal consecutive values per series: ``(by..., run, value, length)``.

    NULL equals NULL.  A new run starts where the value differs from the predecessor's; the
    run number is the running count of starts, taken in one ordered scan, and each run is
    then one grouped aggregate.
    """
    numbered = ordered_scan(df, by, order, changes={"run": [value]}).drop("run_total")
    return (numbered.groupBy(*by, "run")
            .agg(F.max(value).alias("value"), F.count(F.lit(1)).alias("length"))
            .select(*by, F.col("run").cast("int").alias("run"), "value", "length"))


def value_histogram(df: DataFrame, by: Sequence[str], value: str, name: str = "n") -> DataFrame:
    """Each distinct non-NULL value with its number of rows, per series."""
    return df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias(name))


def next_key_pairs(df: DataFrame, key: str, next_name: str) -> DataFrame:
    """Each distinct key paired with the next larger distinct key (the largest has none)."""
    keys = df.select(key).distinct()
    scanned = ordered_scan(keys, [], [key], previous={"_prev": [key]})
    return (scanned.where(F.col("_prev").isNotNull())
            .select(F.col(f"_prev.{key}").alias(key), F.col(key).alias(next_name)))


def same_elements(df: DataFrame, key: str, value: str, next_name: str = "next_device_id") -> DataFrame:
    """Whether each series holds the same values as the next series, as sets and as multisets.

    Values are reduced to per-series counts, the next series' counts are re-keyed to the
    series before it, and a full outer join on (series, value) exposes every difference; no
    series is ever collected whole.  Two series without values are equal both ways.
    """
    pairs = next_key_pairs(df, key, next_name)
    hist = value_histogram(df, [key], value, "_n")
    mine = hist.join(pairs.select(key), key)
    theirs = (hist.withColumnRenamed(key, next_name).join(pairs, next_name)
              .select(key, value, F.col("_n").alias("_m")))
    diff = (mine.join(theirs, [key, value], "full")
            .groupBy(key)
            .agg(F.bool_and(F.col("_n").isNotNull() & F.col("_m").isNotNull()).alias("_set"),
                 F.bool_and(F.coalesce(F.col("_n") == F.col("_m"), F.lit(False))).alias("_multi")))
    return (pairs.join(diff, key, "left")
            .select(key, next_name,
                    F.coalesce("_set", F.lit(True)).alias("same_set"),
                    F.coalesce("_multi", F.lit(True)).alias("same_multiset")))


def diagonal_product(df: DataFrame, by: Sequence[str], position: str, vector: str,
                     name: str = "product") -> DataFrame:
    """Per matrix, the product of its non-zero diagonal elements (0 if there is none).

    The row at 1-based ``position`` k contributes the k-th element of its vector, when the
    vector has one there.
    """
    k = F.col(position)
    diag = F.when((k >= 1) & (k <= F.size(vector)), F.get(F.col(vector), (k - 1).cast("int")))
    nonzero = F.when(diag != 0, diag.cast("double"))
    return df.groupBy(*by).agg(F.coalesce(F.product(nonzero), F.lit(0.0)).alias(name))
