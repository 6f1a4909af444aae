"""Aggregations: counts, statistics, shares and group filters.

All of them are grouped aggregates, which Spark evaluates as a partial aggregate in every
task followed by a final one after the shuffle, so a hot group is combined before it moves.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import elapsed_seconds


def global_stats(df: DataFrame, column: str) -> DataFrame:
    """Whole-table row count, non-NULL count, mean and maximum of one column."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(column).alias("n"),
        F.avg(column).cast("double").alias("mean"),
        F.max(column).cast("double").alias("max"),
    )


def group_count(df: DataFrame, by: Sequence[str], column: str | None = None, name: str = "n") -> DataFrame:
    """Rows (or non-NULL values of ``column``) per group."""
    counted = F.count(F.lit(1)) if column is None else F.count(column)
    return df.groupBy(*by).agg(counted.alias(name))


def group_stats(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Row count, and sum, minimum, mean and maximum of the non-NULL values, per group."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(column).alias("sum"),
        F.min(column).alias("min"),
        F.avg(column).alias("avg"),
        F.max(column).alias("max"),
    )


def group_range(df: DataFrame, by: Sequence[str], column: str | Column, name: str = "difference") -> DataFrame:
    """Largest minus smallest value per group (NULL when the group has no value)."""
    c = F.col(column) if isinstance(column, str) else column
    return df.groupBy(*by).agg((F.max(c) - F.min(c)).alias(name))


def sum_duration(df: DataFrame, by: Sequence[str], start: str, end: str, name: str = "rent_seconds") -> DataFrame:
    """Total of ``end - start`` in seconds per group; open intervals (NULL end) add nothing."""
    return df.groupBy(*by).agg(F.sum(elapsed_seconds(start, end)).alias(name))


def value_shares(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Each non-NULL value's fraction of the non-NULL rows (within ``by`` groups if given).

    Values are counted first (combined map-side), and the counts' totals are joined back.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(*by, column).agg(F.count(F.lit(1)).alias("_n"))
    totals = with_group_total(counts.withColumn("_of", F.lit(column)), [*by, "_of"], "_n", "_all")
    return totals.select(*by, column, (F.col("_n") / F.col("_all")).alias("share"))


def sample_stddev(column: str) -> Column:
    """Standard deviation with divisor n - 1 (NULL for fewer than two values)."""
    return F.stddev_samp(column)


def group_describe(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """count, mean, std, min, p25, p50, p75 and max of ``column`` per group.

    Uses Spark's exact ``percentile`` aggregate, whose buffer is a map from distinct value to
    count: right for columns with few distinct values (ages, scores).  For continuous values
    use ``quarry.operators.ordered.exact_percentiles`` instead.
    """
    c = F.col(column)
    return (df.where(c.isNotNull()).groupBy(*by).agg(
        F.count(c).alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(c).alias("min"),
        F.percentile(c, [0.25, 0.5, 0.75]).alias("_q"),
        F.max(c).alias("max"),
    ).select(*by, "count", "mean", "std", "min",
             F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max"))


def argmax_flag(df: DataFrame, key: str, measure: str, name: str = "is_top") -> DataFrame:
    """Mark the single row with the largest measure, the smallest key winning a tie.

    The winner is found with a top-1 (a per-task top-1 and a merge), then joined back as a
    one-row broadcast.
    """
    top = df.orderBy(F.col(measure).desc(), F.col(key).asc()).limit(1).select(F.col(key).alias("_top"))
    return (df.join(F.broadcast(top), F.col(key) == F.col("_top"), "left")
            .withColumn(name, F.col("_top").isNotNull()).drop("_top"))


def filter_groups(df: DataFrame, by: Sequence[str], condition: Callable[[], Column] | Column,
                  aggregates: dict[str, Column]) -> DataFrame:
    """Groups whose aggregates pass ``condition``: one row per passing group with the aggregates."""
    cond = condition() if callable(condition) else condition
    return df.groupBy(*by).agg(*[v.alias(k) for k, v in aggregates.items()]).where(cond)


def correlated_aggregate(outer: DataFrame, inner: DataFrame, key: str, aggregate: Column,
                         name: str) -> DataFrame:
    """For every outer row, an aggregate over the inner rows with the same key (NULL if none).

    The subquery-per-row form is evaluated as one grouped aggregate of the inner side followed
    by a left join, so the inner side is scanned once and combined map-side.
    """
    per_key = inner.groupBy(key).agg(aggregate.alias(name))
    return outer.join(per_key, key, "left")


def with_group_total(df: DataFrame, by: Sequence[str], column: str, name: str) -> DataFrame:
    """Every row with the total of ``column`` over its ``by`` group.

    The totals are aggregated (combined map-side) and joined back, rather than summed by a
    window over each group, so a very large group never has to sit in one task.
    """
    totals = df.groupBy(*by).agg(F.sum(column).alias(name))
    return df.join(totals, list(by))
