"""User functions, for logic that has no native Spark expression.

Both entry points move data through Arrow in batches: a Series-to-Series pandas UDF per
column, and a grouped pandas function per group.  The grouped form holds one whole group
in a task's memory, so it suits bounded groups only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf
from pyspark.sql.types import StructType


def apply_to_column(df: DataFrame, column: str, fn: Callable[[object], object], return_type: str,
                    name: str | None = None) -> DataFrame:
    """Apply a Python function to every value of ``column`` (NULL values are passed as None)."""

    @pandas_udf(return_type)
    def _apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: fn(None if v is None or (isinstance(v, float) and pd.isna(v)) else v))

    return df.withColumn(name or column, _apply(F.col(column)))


def apply_to_groups(df: DataFrame, by: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame | None],
                    schema: StructType | str) -> DataFrame:
    """Apply a function to each group as a pandas frame; returning ``None`` drops the group."""

    def _apply(frame: pd.DataFrame) -> pd.DataFrame:
        result = fn(frame)
        if result is None:
            names = schema.fieldNames() if isinstance(schema, StructType) else [
                f.strip().split()[0] for f in schema.split(",")]
            return pd.DataFrame(columns=names)
        return result

    return df.groupBy(*by).applyInPandas(_apply, schema)
