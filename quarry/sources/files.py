"""Delimited text, JSON and XML readers and writers.

CSV is written and read so that a round trip is exact: fields are quoted with ``"`` and a
doubled ``""`` escapes a quote, line breaks may sit inside quoted fields (so reads use
``multiLine``), outer spaces are kept, ``''`` stays distinct from NULL, and timestamps keep
their microseconds.  A multi-line file cannot be split, so such reads scale with the number
of files rather than their size.  Where fields hold no line breaks, pass ``line_breaks=False``:
a large file is then read by many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Timestamp text with microseconds, for columns with and without a time zone.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}

# On write, NULL is an empty unquoted field and '' is a quoted "".  On read the parser
# returns NULL for the former and emptyValue for the latter, but Spark then also turns any
# value equal to nullValue into NULL; nullValue is therefore left unset (None), so a quoted
# empty field stays ''.
CSV_READ_OPTIONS = {
    **CSV_WRITE_OPTIONS,
    "multiLine": "true",
    "emptyValue": "",
    "nullValue": None,
    "mode": "PERMISSIVE",
}


def read_json_array(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files that each hold one JSON array of records, with a declared schema."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read JSON documents stored one object per line."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path)


def read_csv_header(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read CSV with a header line; every column is text, named from the header."""
    return spark.read.options(**CSV_READ_OPTIONS).option("multiLine", line_breaks).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header line and let Spark infer the column types (one extra pass)."""
    return spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "true").csv(path)


def read_csv_schema(spark: SparkSession, path: str | list[str], schema: StructType | str, line_breaks: bool = True) -> DataFrame:
    """Read CSV with a header line using declared types: no inference pass.

    Fields are matched to the schema by position; the header line is skipped.
    """
    return (spark.read.schema(schema).options(**CSV_READ_OPTIONS)
            .option("multiLine", line_breaks).option("enforceSchema", "true").csv(path))


def read_csv_typed(spark: SparkSession, path: str, types: Mapping[str, str], line_breaks: bool = True) -> DataFrame:
    """Read CSV columns as text by header name, then convert them to ``types``.

    A value that does not convert becomes NULL instead of failing the read.
    """
    raw = read_csv_header(spark, path, line_breaks)
    return raw.select(*[F.col(c).try_cast(t).alias(c) for c, t in types.items()])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV with a header line, in a form ``read_csv_*`` reads back unchanged."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_numeric_text(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read headerless delimited numbers into one DOUBLE column ``value``.

    Lines may hold any number of values; blank fields are skipped and text that is not a
    number becomes NULL.  Plain text files split by size, so the read parallelises.
    """
    lines = spark.read.text(path)
    fields = lines.select(F.explode(F.split(F.col("value"), sep)).alias("field"))
    return (fields.where(F.trim("field") != "")
            .select(F.trim("field").try_cast("double").alias("value")))


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one JSON object per line, keeping NULL fields as ``null``."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def write_xml(df: DataFrame, path: str, mode: str = "overwrite", null_value: str | None = None) -> None:
    """Write XML with root element ``data``, one ``entry`` element per row, one child per column.

    NULL fields are written as ``null_value`` when it is given, otherwise left out.
    """
    writer = df.write.mode(mode).format("xml").option("rootTag", "data").option("rowTag", "entry")
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    writer.save(path)


def read_xml(spark: SparkSession, path: str, schema: StructType | str | None = None,
             null_value: str | None = None) -> DataFrame:
    """Read XML written by ``write_xml`` (``null_value`` as used when writing)."""
    reader = spark.read.format("xml").option("rowTag", "entry")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_documents(df: DataFrame, target: str) -> None:
    """Append each row as one JSON document (one object per line, NULL fields kept)."""
    write_json(df, target, mode="append")


# In exported XML every column gets an element; a NULL is an empty element.
XML_EXPORT_NULL = ""


def export_results(reports: Sequence[tuple[str, DataFrame]], directory: str, fmt: str) -> list[str]:
    """Write each named report under ``directory`` as JSON or XML; returns the written paths.

    JSON keeps NULL fields as ``null``; XML writes one child element per column, empty for
    NULL.  An unknown format raises before anything is written.
    """
    if fmt not in ("json", "xml"):
        raise ValueError(f"unknown export format {fmt!r}; use 'json' or 'xml'")
    paths = []
    for name, df in reports:
        path = f"{directory.rstrip('/')}/{name}"
        if fmt == "json":
            write_json(df, path)
        else:
            write_xml(df, path, null_value=XML_EXPORT_NULL)
        paths.append(path)
    return paths


def copy_csv_into(spark: SparkSession, table: str, stage: str, line_breaks: bool = True) -> None:
    """Append staged CSV files into an existing table, matching fields to columns by position.

    Each file has one header line, comma separators and optional double quotes.  The
    target table's own schema is used for the read, so no inference pass is needed.
    """
    schema = spark.table(table).schema
    read_csv_schema(spark, stage, schema, line_breaks).write.insertInto(table)


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to a new name in one step, making folders as needed; fails if the name is taken."""
    fs, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    old, new = fs.Path(source), fs.Path(target)
    new.getFileSystem(conf).mkdirs(new.getParent())
    exclusive = spark.sparkContext._gateway.new_array(getattr(fs, "Options$Rename"), 0)
    fs.FileContext.getFileContext(old.toUri(), conf).rename(old, new, exclusive)
