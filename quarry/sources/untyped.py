"""Delimited files without declared types: find every column's type from all of its values, then load them.

The first type that fits all values of a column is taken: BIGINT, DOUBLE, TIMESTAMP (as ``2024-05-31 23:59:59.000001``), else STRING.
Empty fields are missing values and fit every type.  All columns are judged in one pass by one aggregate, which every task
computes for its own files; one odd value in the last file is enough to change a type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.files import read_csv_header

#: For each type the form of its text, and the Spark type that has to hold the value.
FORMS = {
    "BIGINT": (r"\A-?[0-9]+\z", "bigint"),
    "DOUBLE": (r"\A-?[0-9]+([.][0-9]+)?\z", "double"),
    "TIMESTAMP": (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{6}\z", "timestamp_ntz"),
}
TYPES_SCHEMA = "position INT, column_name STRING, data_type STRING, filled BIGINT"


def _filled(column: str) -> Column:
    value = F.col(f"`{column}`")
    return F.when(value != "", value)


def find_types(text: DataFrame) -> list[tuple[int, str, str, int]]:
    """Position, name, type and number of values of every column of a table of texts; a column without values is STRING."""
    sums = []
    for i, column in enumerate(text.columns):
        value = _filled(column)
        fits = [F.bool_and(F.when(value.isNotNull(), value.rlike(form) & value.try_cast(kind).isNotNull())).alias(f"{name}_{i}") for name, (form, kind) in FORMS.items()]
        sums += [F.count(value).alias(f"filled_{i}"), *fits]
    found = text.agg(*sums).first()
    kind = lambda i: next((name for name in FORMS if found[f"{name}_{i}"]), "STRING")
    return [(i + 1, column, kind(i), found[f"filled_{i}"]) for i, column in enumerate(text.columns)]


def load_untyped_csv(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Load CSV files with a header line into a Parquet table in the new folder ``target``, with the types found.

    Returns one row per column: ``position, column_name, data_type, filled``.  Empty fields become NULL; other text stays as it is.
    """
    text = read_csv_header(spark, path)
    types = find_types(text)
    columns = [_filled(name).cast(FORMS[kind][1] if kind in FORMS else "string").alias(name) for _, name, kind, _ in types]
    text.select(*columns).write.parquet(target)
    return spark.createDataFrame(types, TYPES_SCHEMA)
