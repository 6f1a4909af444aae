"""Order-dependent operators that stay balanced when one group holds most of the rows.

A window ``partitionBy(group).orderBy(...)`` sends each group to a single task, so a group
holding a third of a table would be processed by one core.  ``ordered_scan`` instead
range-partitions the rows on ``(group, order)``: a hot group is cut into many contiguous
slices, each slice is scanned locally, and a small per-slice summary carries running totals
and the last row of each slice across slice borders.  The summary has at most one row per
(slice, group), i.e. no more than ``partitions + groups`` rows.

The sliced rows are written once as Parquet under the session's checkpoint folder and read
back.  Range boundaries come from sampling, and two evaluations of the same range exchange
may sample differently; storing the slice number once makes every later step (and any task
recomputed after an executor loss) see the same slices, and cuts the lineage there.

Built on it:

* ``row_index``          -- a global 1-based position in a total order (no single-task window);
* ``exact_percentiles``  -- linear-interpolated percentiles per group from value counts;
* ``roc_area``           -- how well a score tells two classes apart, from ranks with ties;
* ``assign_chunks``      -- contiguous chunks of ``floor(n / k)`` rows in a total order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import scratch_path

_PART = "_slice"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the checkpoint folder and read it back."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def ordered_scan(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    running: Mapping[str, Column] | None = None,
    previous: Mapping[str, Sequence[str]] | None = None,
    changes: Mapping[str, Sequence[str]] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add running sums, previous-row values and change counts within ``by`` groups, in ``order``.

    ``running`` maps a new column name to a numeric expression; the new column holds the sum
    of that expression over the group's rows up to and including this one, and
    ``<name>_total`` holds the group's total.  ``previous`` maps a new column name to a list
    of columns; the new column is a struct of those columns taken from the preceding row of
    the group, or NULL for the group's first row.  ``changes`` maps a new column name to a
    list of columns; the new column counts the rows up to this one whose values differ from
    the preceding row's (NULL equal to NULL; the group's first row counts), which numbers
    runs of equal values 1, 2, ...  ``order`` should make rows unique within a group (add a
    tie-breaking column) so that "preceding" is well defined.
    """
    running = dict(running or {})
    previous = dict(previous or {})
    changes = dict(changes or {})
    by = list(by)
    order = list(order)

    base_cols = {f"_v_{k}": v for k, v in running.items()}
    base_cols.update({f"_p_{k}": F.struct(*cols) for k, cols in previous.items()})
    base_cols.update({f"_q_{k}": F.struct(*cols) for k, cols in changes.items()})
    base = df.withColumns(base_cols) if base_cols else df
    # Without an explicit count, adaptive execution merges neighbouring small ranges into
    # slices of the advisory size; merged ranges stay contiguous, so slice order is kept.
    ranged = (base.repartitionByRange(partitions, *by, *order) if partitions
              else base.repartitionByRange(*by, *order))
    sliced = materialize(ranged.withColumn(_PART, F.spark_partition_id()), "slices")

    # Local pass: each (slice, group) is scanned on its own.
    local_w = Window.partitionBy(_PART, *by).orderBy(*order)
    upto = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_pass: dict[str, Column] = {"_first": F.row_number().over(local_w) == 1}
    for k in running:
        first_pass[f"_c_{k}"] = F.sum(f"_v_{k}").over(upto)
    for k in previous:
        first_pass[f"_l_{k}"] = F.lag(f"_p_{k}").over(local_w)
    for k in changes:
        first_pass[f"_f_{k}"] = (~F.lag(f"_q_{k}").over(local_w).eqNullSafe(F.col(f"_q_{k}"))).cast("bigint")
    local = sliced.withColumns(first_pass)
    if changes:
        local = local.withColumns({f"_cc_{k}": F.sum(f"_f_{k}").over(upto) for k in changes})

    # One summary row per (slice, group): its sums, first and last values and change count.
    plain_order = all(isinstance(c, str) for c in order)
    order_key = F.struct(*order) if plain_order else None
    edge_aggs = [F.sum(f"_v_{k}").alias(f"_s_{k}") for k in running]
    if previous or changes:
        if order_key is None:
            raise ValueError("previous values and change counts need plain ascending order columns")
        edge_aggs += [F.max_by(f"_p_{k}", order_key).alias(f"_e_{k}") for k in previous]
        edge_aggs += [F.min_by(f"_q_{k}", order_key).alias(f"_fq_{k}") for k in changes]
        edge_aggs += [F.max_by(f"_q_{k}", order_key).alias(f"_eq_{k}") for k in changes]
        edge_aggs += [F.sum(f"_f_{k}").alias(f"_fs_{k}") for k in changes]
    if not edge_aggs:
        edge_aggs = [F.count(F.lit(1)).alias("_rows")]
    edges = local.groupBy(_PART, *by).agg(*edge_aggs)
    group_w = Window.partitionBy(*by).orderBy(_PART)
    before = group_w.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    carry: dict[str, Column] = {}
    for k in running:
        carry[f"_o_{k}"] = F.coalesce(F.sum(f"_s_{k}").over(before), F.lit(0))
        carry[f"{k}_total"] = F.sum(f"_s_{k}").over(whole)
    for k in previous:
        carry[f"_b_{k}"] = F.lag(f"_e_{k}").over(group_w)
    for k in changes:
        # A slice's first row continues the previous slice's last value: not a change after all.
        carry[f"_x_{k}"] = F.when(F.lag(f"_eq_{k}").over(group_w).eqNullSafe(F.col(f"_fq_{k}")),
                                  F.lit(-1)).otherwise(F.lit(0)).cast("bigint")
    edges = edges.withColumns(carry)
    if changes:
        adjusted = {k: F.col(f"_fs_{k}") + F.col(f"_x_{k}") for k in changes}
        edges = edges.withColumns(
            {f"_y_{k}": F.coalesce(F.sum(adjusted[k]).over(before), F.lit(0)) for k in changes}
            | {f"{k}_total": F.sum(adjusted[k]).over(whole) for k in changes})
    keep = [c for c in edges.columns if c.startswith(("_o_", "_b_", "_x_", "_y_")) or c.endswith("_total")]
    edges = edges.select(_PART, *by, *keep)

    nullable = {f.name for f in df.schema.fields if f.nullable}
    if any(c in nullable for c in by):
        keys = [_PART, *by]
        e = edges.select(*[F.col(c).alias(f"_k_{c}") if c in keys else F.col(c) for c in edges.columns])
        cond = [local[_PART] == e[f"_k_{_PART}"]] + [local[c].eqNullSafe(e[f"_k_{c}"]) for c in by]
        joined = local.join(e, cond).drop(*[f"_k_{c}" for c in keys])
    else:
        joined = local.join(edges, [_PART, *by])

    out: dict[str, Column] = {}
    for k in running:
        out[k] = F.col(f"_o_{k}") + F.col(f"_c_{k}")
    for k in previous:
        out[k] = F.when(F.col("_first"), F.col(f"_b_{k}")).otherwise(F.col(f"_l_{k}"))
    for k in changes:
        out[k] = F.col(f"_y_{k}") + F.col(f"_cc_{k}") + F.col(f"_x_{k}")
    result = joined.withColumns(out)
    helpers = [c for c in result.columns
               if c not in df.columns and c.startswith(("_v_", "_p_", "_q_", "_c_", "_l_", "_f_", "_cc_", "_o_", "_b_", "_x_", "_y_"))]
    return result.drop(_PART, "_first", *helpers)


def row_index(df: DataFrame, order: Sequence[str], name: str = "row_index",
              by: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Number rows 1.. in ``order`` (within ``by`` groups if given), spreading equal keys.

    Rows with equal order keys (for example repeated copies of one record) get consecutive
    numbers in an arbitrary but fixed order; a per-row tie-breaker lets the range
    partitioner split them across tasks.
    """
    tagged = df.withColumn("_tie", F.monotonically_increasing_id())
    scanned = ordered_scan(tagged, by, [*order, "_tie"], running={name: F.lit(1).cast("bigint")},
                           partitions=partitions)
    return scanned.drop("_tie", f"{name}_total")


def exact_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    percentiles: Mapping[str, float],
    partitions: int | None = None,
    wide: bool = True,
) -> DataFrame:
    """Exact percentiles per group with linear interpolation, plus the group's value count.

    The p-quantile of the n sorted non-NULL values x1..xn lies at position 1 + p(n - 1):
    with ``k = floor(pos)`` it is ``x_k + (pos - k)(x_(k+1) - x_k)``.  Values are first
    reduced to (group, value, count) with map-side combining and ranked with
    ``ordered_scan``, so neither a hot group nor a hot value is held by one task.

    A ranked value knows its first and last rank and its group's size, so it tells by itself which
    percentiles it takes part in; only those values go on to the last aggregate.
    Output: ``by`` columns, ``n`` and one DOUBLE column per entry of ``percentiles``; with
    ``wide=False`` one row per group and percentile instead: ``by``, ``name``, ``p``, ``n``, ``q``.
    """
    by = list(by)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*by, value).agg(F.count(F.lit(1)).alias("_cnt")))
    ranked = ordered_scan(counts, by, [value], running={"_upto": F.col("_cnt")}, partitions=partitions)

    n, last = F.col("_upto_total"), F.col("_upto")

    def holds(rank: Column) -> Column:
        return (rank > last - F.col("_cnt")) & (rank <= last)

    def position(target: Column) -> Column:
        return F.lit(1.0) + target["p"] * (n - 1)

    targets = F.array(*[F.struct(F.lit(k).alias("name"), F.lit(float(p)).alias("p"))
                        for k, p in percentiles.items()])
    held = F.filter(targets, lambda t: holds(F.floor(position(t))) | holds(F.ceil(position(t))))
    pos = position(F.col("_t"))
    picked = (ranked.withColumn("_t", F.explode(held))
              .select(*by, F.col("_t.name").alias("_name"), F.col("_t.p").alias("_p"), n.alias("_n"), pos.alias("_pos"),
                      F.when(holds(F.floor(pos)), F.col(value)).alias("_lo"),
                      F.when(holds(F.ceil(pos)), F.col(value)).alias("_hi"))
              .groupBy(*by, "_name")
              .agg(F.max("_lo").alias("_xlo"), F.max("_hi").alias("_xhi"), F.first("_pos").alias("_pos"),
                   F.first("_p").alias("_p"), F.first("_n").alias("n"))
              .withColumn("_q", F.col("_xlo").cast("double")
                          + (F.col("_pos") - F.floor("_pos"))
                          * (F.col("_xhi").cast("double") - F.col("_xlo").cast("double"))))
    if not wide:
        return picked.select(*by, F.col("_name").alias("name"), F.col("_p").alias("p"),
                             F.col("n").cast("bigint").alias("n"), F.col("_q").alias("q"))
    return picked.groupBy(*by).agg(
        F.max("n").cast("bigint").alias("n"),
        *[F.max(F.when(F.col("_name") == k, F.col("_q"))).alias(k) for k in percentiles])


def roc_area(df: DataFrame, score: str, positive: Column) -> DataFrame:
    """One row: ``positives``, ``negatives`` and ``area``, the area under the ROC curve of ``score``.

    The area is the chance that a random positive row has a higher score than a random negative one, ties counting
    half; NULL if either kind is missing.  Rows are first counted per score, and the counts are summed up in order of score.
    """
    counts = df.groupBy(score).agg(F.count_if(positive).alias("_pos"), F.count_if(~positive).alias("_neg"))
    ranked = ordered_scan(counts, [], [score], running={"_below": F.col("_neg")})
    wins = F.sum(F.col("_pos") * (F.col("_below") - F.col("_neg") / 2))
    pos, neg = F.coalesce(F.sum("_pos"), F.lit(0)), F.coalesce(F.sum("_neg"), F.lit(0))
    return ranked.agg(pos.alias("positives"), neg.alias("negatives"), F.try_divide(wins, pos.cast("double") * neg).alias("area"))


def assign_chunks(df: DataFrame, order: Sequence[str | Column], k: int, name: str = "chunk",
                  partitions: int | None = None) -> DataFrame:
    """Cut the rows, in ``order``, into ``k`` contiguous chunks numbered 1..k.

    With ``n`` rows and ``s = floor(n / k)``, chunks 1..k-1 hold ``s`` rows each and chunk
    ``k`` holds the rest; with fewer rows than chunks every row is in chunk ``k``.  Positions
    come from ``ordered_scan``, so no single task numbers the whole table.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    tagged = df.withColumn("_tie", F.monotonically_increasing_id())
    scanned = ordered_scan(tagged, [], [*order, "_tie"], running={"_pos": F.lit(1).cast("bigint")},
                           partitions=partitions)
    size = F.floor(F.col("_pos_total") / k)
    chunk = F.when(size == 0, F.lit(k)).otherwise(F.least(F.lit(k).cast("bigint"), F.floor((F.col("_pos") - 1) / size) + 1))
    return scanned.withColumn(name, chunk.cast("int")).drop("_tie", "_pos", "_pos_total")
