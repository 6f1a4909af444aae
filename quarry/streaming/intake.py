"""Load CSV files as they land, and log what became of each one.

A pass looks at the files in the landing folder.  One whose name is new is loaded; one without rows is logged as ``empty``, and one
whose name was used before as ``reused name``, and neither is loaded.  Then the handled files move to the archive, each arrival of a
name into a folder of its own.  No file has to wait for others to land.

The log is a keyed table in the folder ``store``, and the loaded rows lie beside it.  A pass first writes its rows, then logs its files in one
step, and last archives them.  If it fails before it has logged them, the next pass starts anew and its rows are never read; if
after, the next pass sees by name and time that the files are known, and only archives them.
Files must appear in the landing folder in one step, by moving them there.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quarry.sources import keyed
from quarry.sources.files import move_file, read_csv_schema
from quarry.streaming.ingest import landed_files

log = logging.getLogger(__name__)

LOG_COLUMNS = "file_name STRING, arrival INT, n_rows BIGINT, status STRING, modified BIGINT, folder STRING"


def _read(spark: SparkSession, paths: list[str], schema: StructType | str, line_breaks: bool) -> DataFrame:
    rows = read_csv_schema(spark, paths, schema, line_breaks)
    return rows.select(*rows.columns, F.col("_metadata.file_name").alias("file_name"))


def _count(rows: DataFrame) -> dict[str, int]:
    return {r.file_name: r["count"] for r in rows.groupBy("file_name").count().collect()}


def take_in(spark: SparkSession, landing: str, schema: StructType | str, store: str, archive: str, line_breaks: bool = True) -> int:
    """One pass over the files that have landed; returns how many were logged."""
    table = f"{store}/log"
    keyed.create_keyed_table(spark, table, LOG_COLUMNS, ["file_name", "arrival"])
    landed = {path.rsplit("/", 1)[-1]: (path, stamp) for path, (stamp, _) in landed_files(spark, landing).items()}
    if not landed:
        return 0
    before: dict[str, dict[int, int]] = {}
    for r in keyed.read_keyed_table(spark, table).where(F.col("file_name").isin(list(landed))).collect():
        before.setdefault(r.file_name, {})[r.modified] = r.arrival
    new = [n for n, (_, stamp) in landed.items() if stamp not in before.get(n, {})]
    first, reused = [n for n in new if n not in before], [n for n in new if n in before]

    folder, counts = f"rows/{uuid.uuid4().hex}", {}
    if first:
        _read(spark, [landed[n][0] for n in first], schema, line_breaks).write.parquet(f"{store}/{folder}")
        counts = _count(spark.read.parquet(f"{store}/{folder}"))
    if reused:
        counts |= _count(_read(spark, [landed[n][0] for n in reused], schema, line_breaks))
    entries = []
    for name in new:
        n, arrival = counts.get(name, 0), max(before.get(name, {}).values(), default=0) + 1
        status = "reused name" if arrival > 1 else "loaded" if n else "empty"
        before.setdefault(name, {})[landed[name][1]] = arrival
        entries.append((name, arrival, n, status, landed[name][1], folder if status == "loaded" else None))
    if entries:
        keyed.merge_rows(spark, table, spark.createDataFrame(entries, LOG_COLUMNS))
    for name, _, n, status, *_ in entries:
        log.log(logging.INFO if status == "loaded" else logging.WARNING, "%s: %s, %d rows", name, status, n)
    for name, (path, stamp) in landed.items():
        move_file(spark, path, f"{archive}/{before[name][stamp]}/{name}")
    return len(new)


def watch_folder(spark: SparkSession, landing: str, schema: StructType | str, store: str, archive: str,
                 every: str = "1 minute", line_breaks: bool = True) -> StreamingQuery:
    """Make a pass at each interval until the returned query is stopped.

    The stream's own rows only mark the time; what was done is in the log, so stopping at any moment and starting again is safe.
    """
    ticks = spark.readStream.format("rate").load()
    step = lambda _, __: take_in(spark, landing, schema, store, archive, line_breaks) and None
    writer = ticks.writeStream.foreachBatch(step).option("checkpointLocation", f"{store}/ticks/{uuid.uuid4().hex}")
    return writer.trigger(processingTime=every).start()


def intake_log(spark: SparkSession, store: str) -> DataFrame:
    """One row per landed file: ``file_name, arrival`` (1 for the first file of the name), ``n_rows`` and ``status``."""
    if not keyed.versions(spark, f"{store}/log"):
        return spark.createDataFrame([], LOG_COLUMNS).select("file_name", "arrival", "n_rows", "status")
    return keyed.read_keyed_table(spark, f"{store}/log").select("file_name", "arrival", "n_rows", "status")


def loaded_rows(spark: SparkSession, store: str, schema: StructType | str) -> DataFrame:
    """The rows of all loaded files, with ``file_name``."""
    logged = keyed.read_keyed_table(spark, f"{store}/log").where("status = 'loaded'").select("folder").distinct()
    folders = [f"{store}/{r.folder}" for r in logged.collect()]
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    whole = StructType([*schema.fields]).add("file_name", "string")
    return spark.read.schema(whole).parquet(*folders) if folders else spark.createDataFrame([], whole)
