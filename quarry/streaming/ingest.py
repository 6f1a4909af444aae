"""File-landing streams: stage newly arrived files, clean them, and load them onward.

Each stream keeps its progress in a checkpoint folder, so a restart picks up exactly the
files it has not processed yet.  Two triggers are offered: ``"once"`` processes everything
available now and stops (``availableNow``), and any other value is a processing-time
interval such as ``"1 minute"`` for a long-running stream.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quarry.sources import keyed
from quarry.sources.files import CSV_READ_OPTIONS

log = logging.getLogger(__name__)


def _trigger(writer, trigger: str):
    if trigger == "once":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def _finish(query: StreamingQuery, trigger: str) -> StreamingQuery:
    if trigger == "once":
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"stream {query.name} failed") from None
    return query


#: Spark skips files that are older than this against the newest one seen, so it must exceed any real age.
MAX_FILE_AGE = "36500d"
#: A file longer than this holds more than a header line.
HEADER_BYTES = 1 << 16


def _local_name(spark: SparkSession, uri: str) -> str:
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri)).toUri().getPath()


def ingested_files(spark: SparkSession, checkpoint: str) -> dict[str, int]:
    """Every file that a file stream has taken in, with its timestamp, as the stream's checkpoint lists them."""
    jvm = spark.sparkContext._jvm
    log = jvm.org.apache.hadoop.fs.Path(f"{checkpoint.rstrip('/')}/sources/0")
    if not log.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(log):
        return {}
    lines = spark.read.text(log.toString()).where(F.col("value").startswith("{")).distinct().collect()
    entries = sorted((e["timestamp"], e["path"]) for e in (json.loads(r.value) for r in lines))
    return {_local_name(spark, path): stamp for stamp, path in entries}


def landed_files(spark: SparkSession, landing: str) -> dict[str, tuple[int, int]]:
    """Timestamp and length of every data file in the landing folder."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing)
    found, out = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True), {}
    while found.hasNext():
        file = found.next()
        if not file.getPath().getName().startswith(("_", ".")):
            out[file.getPath().toUri().getPath()] = file.getModificationTime(), file.getLen()
    return out


def archive_ingested(spark: SparkSession, landing: str, checkpoint: str, archive: str | None) -> list[str]:
    """Move every ingested file from the landing folder to ``archive`` (None: leave it); returns the moved files.

    A file that landed under the name of one ingested before is never read by the stream.  It stays where it is
    and is reported as an error, after the others have been moved.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    known, moved, reused = ingested_files(spark, checkpoint), [], []
    for name, (stamp, _) in landed_files(spark, landing).items():
        if name in known and known[name] != stamp:
            reused.append(name)
        elif name in known and archive:
            target = path(f"{archive.rstrip('/')}{name}")
            system = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
            system.mkdirs(target.getParent())
            if not system.rename(path(name), target):
                raise RuntimeError(f"{name} can't be moved to {target.toString()}; does the archive hold that name already?")
            moved.append(name)
    if reused:
        raise RuntimeError(f"not ingested, because files of these names were before: {', '.join(sorted(reused))}")
    return moved


def read_landed_csv(spark: SparkSession, landing: str, schema: StructType | str,
                    archive: str | None = None, files_per_batch: int | None = None, line_breaks: bool = True) -> DataFrame:
    """A stream of the rows of CSV files (one header line each) arriving in ``landing``.

    Files are read whatever their age; the stream remembers every name it has read.  With ``archive``
    set, a batch's files are moved there once a later batch has started, which suits a stream that keeps running.
    ``archive`` must not lie inside ``landing``.
    """
    reader = spark.readStream.schema(schema).options(**CSV_READ_OPTIONS).option("maxFileAge", MAX_FILE_AGE).option("multiLine", line_breaks)
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(landing)


def ingest_files(spark: SparkSession, landing: str, schema: StructType | str, staging: str, checkpoint: str,
                 archive: str | None = None, trigger: str = "once",
                 files_per_batch: int | None = None, line_breaks: bool = True) -> StreamingQuery:
    """Append every row of newly landed CSV files to the staging table at ``staging``.

    The file sink commits each batch in its own log, so a batch replayed after a failure is
    not written twice, and readers of ``staging`` see only committed files.  A run that ends (trigger ``"once"``)
    moves every ingested file to ``archive``, and fails if a file was left out because its name was used before.
    """
    once = trigger == "once"
    rows = read_landed_csv(spark, landing, schema, None if once else archive, files_per_batch, line_breaks)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    query = _finish(_trigger(writer, trigger).start(staging), trigger)
    if once:
        archive_ingested(spark, landing, checkpoint, archive)
    return query


def _log_empty_file(name: str) -> None:
    log.warning("landed file %s holds no rows", name)


def files_without_rows(spark: SparkSession, schema: StructType | str, names: list[str], landing: str) -> list[str]:
    """Those of the landed files that have no row after their header; only short files are opened."""
    lengths = landed_files(spark, landing)
    short = [n for n in names if n in lengths and lengths[n][1] <= HEADER_BYTES]
    if not short:
        return []
    rows = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(landing, recursiveFileLookup=True).where(F.col("_metadata.file_size") <= HEADER_BYTES)
    filled = {_local_name(spark, r.name) for r in rows.select(F.col("_metadata.file_path").alias("name")).distinct().collect()}
    return [n for n in short if n not in filled]


def clean_landed_files(spark: SparkSession, landing: str, schema: StructType | str,
                       transform: Callable[[DataFrame], DataFrame], published: str, checkpoint: str,
                       trigger: str = "once", files_per_batch: int | None = None,
                       on_empty: Callable[[str], None] | None = None) -> StreamingQuery:
    """Clean CSV files as they land and publish the cleaned rows in the folder ``published``.

    The file sink's commit log lists what is published: a batch replayed after a failure adds nothing, and readers of the
    folder see only committed files.  A run that ends (trigger ``"once"``) reports every ingested file
    without rows through ``on_empty`` (or the log), and fails if a file was left out because its name was used before.
    """
    before = ingested_files(spark, checkpoint)
    rows = transform(read_landed_csv(spark, landing, schema, files_per_batch=files_per_batch))
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    query = _finish(_trigger(writer, trigger).start(published), trigger)
    if trigger == "once":
        new = [name for name in ingested_files(spark, checkpoint) if name not in before]
        for name in files_without_rows(spark, schema, new, landing):
            (on_empty or _log_empty_file)(name)
        archive_ingested(spark, landing, checkpoint, None)
    return query


def load_published(spark: SparkSession, published: str, schema: StructType | str, documents: str,
                   checkpoint: str, trigger: str = "once") -> StreamingQuery:
    """Append every published row to the document folder as one JSON object per line.

    Runs after the cleaning stream has published and reads that stream's commit log, so each row is loaded once
    even if either stream fails and starts again.
    """
    rows = spark.readStream.schema(schema).parquet(published)
    writer = (rows.writeStream.format("json").option("ignoreNullFields", "false")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _finish(_trigger(writer, trigger).start(documents), trigger)


def keep_current(results: DataFrame, table: str, checkpoint: str, trigger: str = "once") -> StreamingQuery:
    """Merge the changing rows of a streamed aggregate into the keyed table at ``table``.

    The aggregate's state is in the checkpoint, so a restart goes on where the stream stopped; a batch that is
    repeated after a failure changes nothing.
    """
    merge = lambda rows, _: keyed.merge_rows(rows.sparkSession, table, rows) and None
    writer = results.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _finish(_trigger(writer, trigger).start(), trigger)
