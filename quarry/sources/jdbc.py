"""Parallel reads from an operational database over JDBC, and copying relations into tables.

A plain JDBC read is a single task.  ``read_jdbc`` instead splits the read into
``num_partitions`` key ranges of a numeric column, so each executor fetches one stride of
the relation; the bounds only shape the strides, rows outside them are still read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None, fetch_size: int = 10000) -> DataFrame:
    """Read ``table`` (or a parenthesised query with an alias) from the database at ``url``."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower is None or upper is None or not num_partitions:
            raise ValueError("a partitioned read needs lower, upper and num_partitions")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(num_partitions)))
    return reader.load()


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: Mapping[str, str] | None = None) -> tuple[int | None, int | None]:
    """The smallest and largest value of a key column, computed inside the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = read_jdbc(spark, url, query, properties).first()
    return (row["lo"], row["hi"]) if row is not None else (None, None)


def extract_tables(spark: SparkSession, url: str, tables: Mapping[str, str], target: str,
                   properties: Mapping[str, str] | None = None, num_partitions: int = 8) -> DataFrame:
    """Copy each relation into ``<target>/<name>`` as Parquet, read in key ranges.

    ``tables`` maps a relation name to its numeric key column.  Returns one row per
    relation with the number of rows written, read back from the written files.
    """
    counts = []
    for name, key in tables.items():
        lo, hi = key_bounds(spark, url, name, key, properties)
        if lo is None:
            df = read_jdbc(spark, url, name, properties)
        else:
            df = read_jdbc(spark, url, name, properties, key, lo, hi, num_partitions)
        path = f"{target.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
