"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import saved


def _contract(links: DataFrame, all_neighbours: bool) -> DataFrame:
    """Tie the neighbours of every node (only the larger ones, or only the smaller ones) to its smallest neighbour.

    The smallest neighbours are saved first, so that the join reads two plain inputs and adaptive
    execution can split a node that has a large share of all links.
    """
    sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if all_neighbours else links
    low = saved(sides.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low")), "low-neighbours")
    tied = sides.join(low, "a")
    if all_neighbours:
        out = tied.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = tied.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(low.select("a", F.col("low").alias("b")))
    return saved(out.where("a > b").distinct(), "links")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links reach, for every node with a link.

    ``links`` has two integer columns ``a`` and ``b``; repeated links, loops and either direction are
    fine, rows with NULL are ignored.  Large-star and small-star contractions alternate until the links form
    stars; the number of passes grows with the logarithm of the longest path.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), F.expr("a <> b").alias("proper")).where("proper")
    links, before = saved(links.select("a", "b").distinct(), "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == before:
            break
        before = now
        links = _contract(_contract(links, True), False)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
