"""Tables that hold one row per key and are kept current by batches of changes.

Rows are dealt to buckets by a hash of their key, and a version of the table is a list with one folder for each bucket.  A batch
rewrites only the buckets in which some row really changes; then the new list is published under the next number in one step.  Until
then readers see the version before, so a failed batch leaves the table as it was, and a repeated one changes nothing.

Choose so many buckets that one of them is a good task's work.  Folders of earlier versions stay, and can still be read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.session import saved
from quarry.sources.files import move_file

_BUCKET = "_bucket"


def _hadoop(spark: SparkSession, path: str) -> tuple[object, object]:
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, path: str) -> list[int]:
    """The numbers of all versions, in order; none if there is no table."""
    folder, system = _hadoop(spark, f"{path}/versions")
    if not system.exists(folder):
        return []
    names = [s.getPath().getName() for s in system.listStatus(folder)]
    return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))


def _version(spark: SparkSession, path: str, number: int | None) -> dict:
    number = number or versions(spark, path)[-1]
    return json.loads(spark.read.text(f"{path}/versions/{number}.json", wholetext=True).first()[0])


def _publish(spark: SparkSession, path: str, number: int, version: dict) -> None:
    """Write the list aside, then give it its number; that fails if another writer has used the number."""
    aside, system = _hadoop(spark, f"{path}/versions/{uuid.uuid4().hex}.new")
    out = system.create(aside)
    out.write(bytearray(json.dumps(version).encode()))
    out.close()
    move_file(spark, aside.toString(), f"{path}/versions/{number}.json")


def create_keyed_table(spark: SparkSession, path: str, columns: str, key: Sequence[str], buckets: int = 16) -> None:
    """Create an empty table if there is none; ``columns`` is a DDL column list."""
    if not versions(spark, path):
        _publish(spark, path, 1, {"columns": columns, "key": list(key), "buckets": buckets, "folders": {}})


def _rows(spark: SparkSession, path: str, version: dict, buckets: Sequence[str] | None = None) -> DataFrame:
    folders = [f"{path}/{f}" for b, f in version["folders"].items() if buckets is None or b in buckets]
    if not folders:
        return spark.createDataFrame([], StructType.fromDDL(version["columns"]))
    return spark.read.schema(version["columns"]).parquet(*folders)


def read_keyed_table(spark: SparkSession, path: str, number: int | None = None) -> DataFrame:
    """The rows of the latest version, or of the given one."""
    return _rows(spark, path, _version(spark, path, number))


def _same(a: DataFrame, b: DataFrame, columns: Sequence[str]) -> Column:
    return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in columns])


def merge_rows(spark: SparkSession, path: str, changes: DataFrame, newest: Sequence[str] = ()) -> int:
    """Replace the rows whose keys are known and add the others; returns the number of the version that holds them.

    Of several changes with one key the greatest counts, by the columns ``newest`` first and then by the others in their
    order (NULL is smallest).  A NULL in a key is a value like others.  Columns that the table lacks are ignored.
    """
    number = versions(spark, path)[-1]
    version = _version(spark, path, number)
    columns, key = StructType.fromDDL(version["columns"]).names, version["key"]
    others = [*newest, *(c for c in columns if c not in key and c not in newest)]
    last = changes.groupBy(*key).agg(F.max(F.struct(*others)).alias("_last")).select(*key, "_last.*").select(*columns)
    bucket = F.pmod(F.xxhash64(*key), F.lit(version["buckets"])).cast("string").alias(_BUCKET)
    last = saved(last.select(*columns, bucket), "changes")
    touched = [r[0] for r in last.select(_BUCKET).distinct().collect()]

    present = _rows(spark, path, version, touched)
    changed = saved(last.join(present, _same(last, present, columns), "left_anti"), "changed-rows")
    touched = [r[0] for r in changed.select(_BUCKET).distinct().collect()]
    if not touched:
        return number
    present = _rows(spark, path, version, touched)
    kept = present.join(changed, _same(present, changed, key), "left_anti").select(*columns, bucket)
    folder = f"data/{uuid.uuid4().hex}"
    kept.unionByName(changed).repartition(_BUCKET).write.partitionBy(_BUCKET).parquet(f"{path}/{folder}")
    version["folders"] |= {b: f"{folder}/{_BUCKET}={b}" for b in touched}
    _publish(spark, path, number + 1, version)
    return number + 1


def compare_versions(spark: SparkSession, path: str, before: int, after: int | None = None) -> DataFrame:
    """The rows of a later version, and in ``change`` what became of each since: ``inserted``, ``updated`` or ``unchanged``.

    Only buckets that were rewritten in between are compared.
    """
    old, new = _version(spark, path, before), _version(spark, path, after)
    columns, key = StructType.fromDDL(new["columns"]).names, new["key"]
    rewritten = [b for b, f in new["folders"].items() if old["folders"].get(b) != f]
    rest = _rows(spark, path, new, [b for b in new["folders"] if b not in rewritten])
    now, was = _rows(spark, path, new, rewritten), _rows(spark, path, old, rewritten).withColumn("_known", F.lit(True))
    change = F.when(was["_known"].isNull(), "inserted").when(_same(now, was, columns), "unchanged").otherwise("updated")
    compared = now.join(was, _same(now, was, key), "left").select(*[now[c] for c in columns], change.alias("change"))
    return compared.unionByName(rest.withColumn("change", F.lit("unchanged")))
