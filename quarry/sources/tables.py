"""Named input tables and validated, all-or-nothing loads into typed catalog tables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def create_table(spark: SparkSession, name: str, columns: str, location: str | None = None) -> None:
    """Create a typed Parquet table if it does not exist yet.

    ``columns`` is a DDL column list such as ``"id BIGINT, name VARCHAR(10)"``.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet{where}")


def bad_records(df: DataFrame, key: str, max_lengths: dict[str, int], table_name: str) -> DataFrame:
    """Rows that would violate the table's key or text lengths, one row per (id, reason).

    Reasons: ``null_id`` (key is NULL), ``repeated_id`` (the key occurs in more than one
    row) and ``too_long`` (a text value exceeds its declared length in code points).
    ``n`` counts the input rows with that id and reason.  Everything is one grouped
    aggregation with map-side combining, so a heavily repeated key never gathers in one task.
    """
    too_long = reduce(
        lambda a, b: a | b,
        [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in max_lengths.items()],
        F.lit(False),
    )
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(too_long).alias("long_rows"),
    )
    reasons = F.array(
        F.when(F.col(key).isNull(), F.struct(F.lit("null_id").alias("reason"), F.col("rows").alias("n"))),
        F.when(F.col(key).isNotNull() & (F.col("rows") > 1),
               F.struct(F.lit("repeated_id").alias("reason"), F.col("rows").alias("n"))),
        F.when(F.col("long_rows") > 0,
               F.struct(F.lit("too_long").alias("reason"), F.col("long_rows").alias("n"))),
    )
    return (
        per_key.select(F.col(key).cast("bigint").alias("id"), F.explode(reasons).alias("r"))
        .where(F.col("r").isNotNull())
        .select(F.lit(table_name).alias("table_name"), "id",
                F.col("r.reason").alias("reason"), F.col("r.n").alias("n"))
    )


def flag_bad(df: DataFrame, key: str, max_lengths: dict[str, int]) -> DataFrame:
    """The same rows with ``bad``: the key is NULL or occurs in another row too, or a text is longer than allowed."""
    repeated = df.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_n")).where("_n > 1")
    too_long = [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in max_lengths.items()]
    bad = reduce(lambda a, b: a | b, too_long, F.col(key).isNull() | F.col("_n").isNotNull())
    return df.join(repeated, F.col(key) == F.col("_key"), "left").select(*[df[c] for c in df.columns], bad.alias("bad"))


def replace_contents(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Give table ``name`` new contents in one step, matching columns by position.

    The rows are written to a new folder beside the table's present one, and then the catalog is told of it: if the
    write fails, the table keeps its contents.  The old folder stays.
    """
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    folder = f"{described.data_type.rsplit('/', 1)[0]}/{name.split('.')[-1]}-{uuid.uuid4().hex}"
    fields = spark.table(name).schema.fields
    df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, fields, strict=True)]).write.parquet(folder)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(name)


def load_table(spark: SparkSession, df: DataFrame, name: str, key: str,
               max_lengths: dict[str, int], report_path: str) -> DataFrame:
    """Replace the contents of catalog table ``name`` with ``df`` only if every record is valid.

    The checks run before anything is written.  The bad records are written to ``report_path`` first, so
    the decision and the returned report come from the same rows; the table is written only
    when that report is empty.  Returns the report read back.
    """
    bad_records(df, key, max_lengths, name.split(".")[-1]).write.parquet(report_path)
    report = spark.read.parquet(report_path)
    if report.isEmpty():
        replace_contents(spark, name, df)
    return report
