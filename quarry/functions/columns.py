"""Column-level functions.

Each function returns a ``Column`` built from Spark's own expressions, so it stays inside
the JVM and whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Text written for a timestamp when columns are turned into text: microsecond precision.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_years(birthday: ColumnOrName, as_of: dt.date | str | Column) -> Column:
    """Completed years between ``birthday`` and ``as_of``.

    Someone born on 29 February is 22 on 2023-02-28 and 23 on 2023-03-01: the year count
    only advances once the month and day have been reached.  NULL birthdays give NULL.
    """
    ref = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    return F.timestamp_diff("YEAR", _col(birthday).cast("date"), ref)


def elapsed_microseconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """``end - start`` in whole microseconds, whose sums don't depend on the order of rows; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """``end - start`` in seconds as a double, microseconds included; NULL if either is NULL.

    The difference is taken on the stored values, so zone-less timestamps are never shifted
    through the session time zone (which would add or lose an hour across a DST change).
    """
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1e6)


def ntz_text(ts: ColumnOrName) -> Column:
    """A zone-less timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, straight from the stored value.

    Formatting functions go through the session time zone, which cannot show a wall-clock
    time that the zone skips at a DST change; the text cast does not.
    """
    text = _col(ts).cast("timestamp_ntz").cast("string")
    return F.when(F.instr(text, ".") == 0, F.concat(text, F.lit(".000000"))).otherwise(F.rpad(text, 26, "0"))


def format_day(ts: ColumnOrName) -> Column:
    """The calendar day of a timestamp as ``yyyy-MM-dd``, taken as stored (no zone shift)."""
    return _col(ts).cast("date").cast("string")


def strip_non_ascii(text: ColumnOrName) -> Column:
    """Delete every character outside U+0000..U+007F; spaces, line breaks and case are kept."""
    return F.regexp_replace(_col(text), r"[^\x00-\x7F]", "")


def text_length(text: ColumnOrName) -> Column:
    """Length in Unicode code points."""
    return F.length(_col(text))


def fill_missing(c: ColumnOrName, data_type: str, value: str = "-") -> Column:
    """The column as text with NULL (and NaN) replaced by ``value``.

    Integers are written in plain decimal and timestamps with microseconds, so every column
    type can share one placeholder.
    """
    col = _col(c)
    if data_type in ("float", "double"):
        col = F.when(~F.isnan(col), col)
    if data_type == "timestamp_ntz":
        text = ntz_text(col)
    elif data_type.startswith("timestamp"):
        text = F.date_format(col, TIMESTAMP_TEXT_FORMAT)
    elif data_type == "date":
        text = F.date_format(col, "yyyy-MM-dd")
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(value))


def map_labels(c: ColumnOrName, mapping: Mapping[str, str], default: str | None) -> Column:
    """Replace codes by labels; codes not in ``mapping`` (and NULL) get ``default``."""
    col = _col(c)
    expr = None
    for code, label in mapping.items():
        expr = F.when(col == code, label) if expr is None else expr.when(col == code, label)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def bucket_ranges(c: ColumnOrName, ranges: Sequence[tuple[float, float, str]], default: str) -> Column:
    """Label values by inclusive ``(low, high, label)`` ranges; the first match wins."""
    col = _col(c)
    expr = None
    for lo, hi, label in ranges:
        cond = col.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def negate_between(arr: ColumnOrName, lo: int = 3, hi: int = 8) -> Column:
    """Flip the sign of every array element ``x`` with ``lo <= x <= hi``; NULL arrays stay NULL."""
    return F.transform(_col(arr), lambda x: F.when(x.between(lo, hi), -x).otherwise(x))


def replace_value(arr: ColumnOrName, target: ColumnOrName, value: int = 0) -> Column:
    """Replace every array element equal to ``target`` by ``value``."""
    t = _col(target)
    return F.transform(_col(arr), lambda x: F.when(x == t, F.lit(value).cast("bigint")).otherwise(x))


def not_constant(arr: ColumnOrName) -> Column:
    """True when a non-NULL array holds at least two different non-NULL values."""
    return F.size(F.array_distinct(F.filter(_col(arr), lambda x: x.isNotNull()))) > 1


def _pattern_elements(patterns: Iterable[Iterable[int]]) -> list[int]:
    return sorted({int(v) for row in patterns for v in row})


def contains_all(arr: ColumnOrName, patterns: Iterable[Iterable[int]]) -> Column:
    """True when the array contains every element of every pattern row, in any position."""
    col = _col(arr)
    cond = F.lit(True)
    for v in _pattern_elements(patterns):
        cond = cond & F.array_contains(col, F.lit(v).cast("bigint"))
    return col.isNotNull() & F.coalesce(cond, F.lit(False))


def contains_any(arr: ColumnOrName, patterns: Iterable[Iterable[int]]) -> Column:
    """True when the array contains at least one element of some pattern row."""
    col = _col(arr)
    cond = F.lit(False)
    for v in _pattern_elements(patterns):
        cond = cond | F.coalesce(F.array_contains(col, F.lit(v).cast("bigint")), F.lit(False))
    return col.isNotNull() & cond
