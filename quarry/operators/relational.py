"""Projections, filters, joins, top-k and set operations.

Joins are written as plain equi-joins: Spark's adaptive execution measures each side at
run time and broadcasts it only when it is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``,
falling back to a shuffle join with skew splitting beyond that.  An explicit ``broadcast``
hint is used only for sides whose row count is bounded by construction (a single aggregate
row, or at most ``k`` rows).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, columns: Sequence[str] | None = None, rename: Mapping[str, str] | None = None,
            drop: Sequence[str] = ()) -> DataFrame:
    """Pick and reorder columns, rename some and drop others."""
    out = df.select(*columns) if columns else df
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out.drop(*drop) if drop else out


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert columns in place; a value that does not convert becomes NULL instead of failing."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def filter_in(df: DataFrame, column: str, values: Iterable, negate: bool = False) -> DataFrame:
    """Rows whose value is in ``values``; with ``negate`` the others, missing values included."""
    hit = F.coalesce(F.col(column).isin(list(values)), F.lit(False))
    return df.where(~hit if negate else hit)


def filter_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Case-sensitive SQL LIKE match (``%`` any run, ``_`` one character)."""
    return df.where(F.col(column).like(pattern))


def filter_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def join_keys(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]], how: str = "inner") -> DataFrame:
    """Equi-join on a composite key whose column names differ between the sides."""
    cond = [left[a] == right[b] for a, b in pairs]
    return left.join(right, cond, how)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a per-partition top-k plus a final merge)."""
    return df.orderBy(*order).limit(k)


def rows_at_max(df: DataFrame, measure: str | Column, by: Sequence[str] = ()) -> DataFrame:
    """Every row whose measure equals the largest one (per ``by`` group if given).

    Without groups the maximum is one aggregate row, joined back as a broadcast.  With
    groups the per-group maxima are joined back on the group and the measure value, which
    adaptive execution broadcasts when small.
    """
    m = F.col(measure) if isinstance(measure, str) else measure
    tagged = df.withColumn("_measure", m)
    if not by:
        best = tagged.agg(F.max("_measure").alias("_best"))
        return tagged.join(F.broadcast(best), F.col("_measure") == F.col("_best")).drop("_measure", "_best")
    best = tagged.where(F.col("_measure").isNotNull()).groupBy(*by).agg(F.max("_measure").alias("_measure"))
    return tagged.join(best, [*by, "_measure"]).drop("_measure")


def top_distinct_values(df: DataFrame, measure: str, k: int, descending: bool = True) -> DataFrame:
    """Rows whose measure is among the ``k`` best distinct values (a dense rank of at most k).

    The distinct values are reduced with a grouped aggregate and the ``k`` best are taken with
    a top-k, so the side joined back has at most ``k`` rows and is broadcast.
    """
    order = F.col(measure).desc() if descending else F.col(measure).asc()
    best = (df.where(F.col(measure).isNotNull()).select(measure).distinct().orderBy(order).limit(k))
    return df.join(F.broadcast(best), measure, "left_semi").select(*df.columns)


def top_with_ties(df: DataFrame, measure: str, k: int = 1, descending: bool = True) -> DataFrame:
    """The first ``k`` rows by ``measure`` and every row tied with the last of them.

    These are exactly the rows whose measure value occurs among the first ``k`` rows (a rank
    with gaps of at most ``k``), so the rows are kept with a semi join against those at most
    ``k`` values, broadcast.  Rows with a NULL measure never qualify.
    """
    order = F.col(measure).desc() if descending else F.col(measure).asc()
    firsts = df.where(F.col(measure).isNotNull()).select(measure).orderBy(order).limit(k).distinct()
    return df.join(F.broadcast(firsts), measure, "left_semi").select(*df.columns)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of either input, each distinct row once (matched by position)."""
    return a.union(b).distinct()


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of both inputs, duplicates kept (matched by position)."""
    return a.union(b)


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both inputs."""
    return a.intersect(b)


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` absent from ``b`` (NULLs compare equal)."""
    return a.subtract(b)


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order``.

    Implemented as a grouped ``min_by`` over a struct of the row, which combines map-side,
    so a key with very many rows is reduced in every task before the shuffle.
    """
    cols = [c for c in df.columns]
    key_struct = F.struct(*order) if len(order) > 1 else order[0]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*cols), key_struct).alias("_row"))
    return picked.select("_row.*")
