"""Exact duplicates between an immutable snapshot of texts and a batch of incoming ones.

The snapshot's digests are kept as static filters, one for each bucket of digests.  Incoming digests
are screened against them; only the few that may be known are joined with the snapshot's exact digests, and their
texts are compared byte by byte.  Duplicates within the batch are grouped on their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import fuse_filter
from quarry.session import saved

#: Digests in a bucket, and so in one filter, on average.
BUCKET_KEYS = 1 << 17


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _grouped(digests: DataFrame) -> DataFrame:
    groups = digests.groupBy("text_sha256").agg(F.min("doc_id").alias("id"), F.count("*").alias("n"))
    return saved(groups.withColumn("key", F.xxhash64("text_sha256")), "digest-groups")


def build_filters(groups: DataFrame, buckets: int) -> DataFrame:
    """One filter per bucket of the snapshot's digest keys: ``bucket``, ``filter``."""

    def build(table: pa.Table) -> pa.Table:
        keys = table.column("key").to_numpy()
        return pa.table({"bucket": table.column("bucket")[:1], "filter": pa.array([fuse_filter.build(keys.view(np.uint64))], pa.binary())})

    keys = groups.select(F.pmod("key", F.lit(buckets)).alias("bucket"), "key")
    return saved(keys.groupBy("bucket").applyInArrow(build, "bucket bigint, filter binary"), "filters")


def screen(incoming: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The incoming digest keys that the filters may hold."""

    def probe(keys: pa.Table, found: pa.Table) -> pa.Table:
        if len(found) == 0 or len(keys) == 0:
            return keys.select(["key"]).slice(0, 0)
        hits = fuse_filter.may_contain(found.column("filter")[0].as_py(), keys.column("key").to_numpy().view(np.uint64))
        return keys.select(["key"]).filter(pa.array(hits))

    keys = incoming.select(F.pmod("key", F.lit(buckets)).alias("bucket"), "key")
    return keys.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(probe, "key bigint")


def exact_duplicates(docs: DataFrame, in_snapshot: Column) -> DataFrame:
    """For every row its group of equal texts: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal if they are the same after ``normalised``; the smallest doc_id of a group stays.
    ``in_snapshot`` tells the rows of the snapshot from those that come in (NULL: comes in) and doesn't change
    the result.  NULL and empty texts are equal.  Rows that repeat a doc_id are counted one by one, and kept or
    dropped together.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), normalised(F.col("text")).alias("text"), F.coalesce(in_snapshot, F.lit(False)).alias("old"))
    digests = saved(texts.select("doc_id", "old", F.sha2("text", 256).alias("text_sha256")), "digests")
    old, new = (_grouped(digests.where(F.col("old") == x)) for x in (True, False))
    buckets = 1 + max(old.count(), new.count()) // BUCKET_KEYS

    maybe = screen(new, build_filters(old, buckets), buckets)
    hits = new.join(maybe, "key", "left_semi").select("text_sha256", F.col("id").alias("new_id"), F.col("n").alias("new_n"))
    hits = saved(hits.join(old.select("text_sha256", F.col("id").alias("old_id"), F.col("n").alias("old_n")), "text_sha256"), "digest-matches")
    ids = hits.select(F.explode(F.array("old_id", "new_id")).alias("doc_id")).distinct()
    compared = saved(texts.select("doc_id", "text").join(ids, "doc_id"), "compared-texts")
    old_text, new_text = (compared.select(F.col("doc_id").alias(f"{x}_id"), F.col("text").alias(f"{x}_text")) for x in ("old", "new"))
    same = hits.join(old_text, "old_id").join(new_text, "new_id").where("old_text = new_text")
    same = saved(same.select("text_sha256", F.least("old_id", "new_id").alias("both_id"), (F.col("old_n") + F.col("new_n")).alias("both_n")).distinct(), "same-texts")

    groups = old.withColumn("old", F.lit(True)).unionByName(new.withColumn("old", F.lit(False))).join(same, "text_sha256", "left")
    groups = saved(groups.select("text_sha256", "old", F.coalesce("both_id", "id").alias("keep_id"), F.coalesce("both_n", "n").alias("group_size")), "text-groups")
    kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    return digests.join(groups, ["text_sha256", "old"]).select("doc_id", "keep_id", "group_size", kept, "text_sha256")


def older_half(docs: DataFrame) -> Column:
    """The rows with the lower half of the range of ids, which were there first."""
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    return F.col("doc_id") <= F.lit(None if low is None else (low + high) // 2).cast("bigint")


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over all documents; those with the lower half of the ids are the snapshot."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return exact_duplicates(docs, older_half(docs))
