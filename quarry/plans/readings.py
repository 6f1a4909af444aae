"""Device readings: calorie statistics, percentiles, axis-vector and level-sequence operators.

A reading is ``(reading_id, device_id, seq, taken_at, calories, level, axes)``.  Each device
is a series ordered by ``seq`` (gaps allowed) and a matrix whose rows are the readings'
``axes`` arrays.  Devices hold very different numbers of readings, so every order-dependent
step uses the range-partitioned ordered scan rather than a window over a whole device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import contains_all, not_constant, replace_value
from quarry.functions.columns import negate_between as negate_expr
from quarry.operators.aggregate import global_stats as table_stats
from quarry.operators.ordered import exact_percentiles, ordered_scan
from quarry.operators.sequences import diagonal_product as diagonal_expr
from quarry.operators.sequences import max_after_zero as max_after_zero_op
from quarry.operators.sequences import run_length_encode, same_elements as same_elements_op, value_histogram
from quarry.sources import files
from quarry.sources.tables import read_table

DEVICE = "device_id"
ORDER = ["seq", "reading_id"]  # reading_id breaks any tie in seq
BASELINE = 60.0
PATTERNS = [[0, 1], [-1, 0]]


def global_stats(readings: DataFrame) -> DataFrame:
    """Whole-table reading count, and count, mean and maximum of calories."""
    return table_stats(readings, "calories")


GLOBAL_STATS_SQL = """
SELECT count(*) AS rows, count(calories) AS n, avg(calories) AS mean, max(calories) AS max FROM readings
"""


def device_stats(readings: DataFrame) -> DataFrame:
    """Per device: readings, and calorie count, mean, sample deviation, minimum and maximum."""
    return readings.groupBy(DEVICE).agg(
        F.count(F.lit(1)).alias("rows"), F.count("calories").alias("n"), F.avg("calories").alias("mean"),
        F.stddev_samp("calories").alias("std"), F.min("calories").alias("min"), F.max("calories").alias("max"))


DEVICE_STATS_SQL = """
SELECT device_id, count(*) AS rows, count(calories) AS n, avg(calories) AS mean, stddev_samp(calories) AS std,
       min(calories) AS min, max(calories) AS max
FROM readings GROUP BY device_id
"""


def device_percentiles(readings: DataFrame) -> DataFrame:
    """Exact calorie quartiles per device, interpolated linearly."""
    return exact_percentiles(readings, [DEVICE], "calories", {"p25": 0.25, "p50": 0.5, "p75": 0.75})


DEVICE_PERCENTILES_SQL = """
SELECT device_id, count(calories) AS n, quantile_cont(calories, 0.25) AS p25, quantile_cont(calories, 0.5) AS p50,
       quantile_cont(calories, 0.75) AS p75
FROM readings WHERE calories IS NOT NULL GROUP BY device_id
"""


def approx_percentiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate calorie median and 90th percentile per device, with the exact count.

    Each value returned is one of the device's values whose rank is within ``n / accuracy``
    of the target rank.  The default keeps the rank error ten times inside 1% of ``n``, and
    the sketch per device stays small (about ``accuracy`` entries) however many readings it holds.
    """
    return (readings.where(F.col("calories").isNotNull()).groupBy(DEVICE)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("calories", [0.5, 0.9], accuracy).alias("_q"))
            .select(DEVICE, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def distribution_profile(readings: DataFrame, baseline: float = BASELINE) -> DataFrame:
    """Calories against a baseline: mean excess, median, the first whole percentile above the
    baseline with its value, the share above it (estimated as 100 - p, and exact), and the
    sample standard deviation.

    The 101 percentiles come from one distributed ranking of the values, as one row each; the
    median and the first percentile above the baseline are one aggregate over those rows (the
    smallest (p, value) pair whose value exceeds the baseline).  The scalar statistics are one
    aggregate over the readings.  Both sides are single rows, stacked and folded into one row
    (every column is set on exactly one side), so no join is needed.
    """
    percentiles = {f"q{p}": p / 100.0 for p in range(101)}
    qs = exact_percentiles(readings, [], "calories", percentiles, wide=False)
    whole_p = F.round(F.col("p") * 100).cast("int")
    first_above = F.min(F.when(F.col("q") > baseline, F.struct(whole_p.alias("p"), F.col("q").alias("q"))))
    crossing = qs.agg(F.max(F.when(F.col("name") == "q50", F.col("q"))).alias("median"),
                      first_above.alias("_first")).select(
        "median", F.col("_first.p").alias("percentile"), F.col("_first.q").alias("percentile_value"))
    stats = readings.agg(
        (F.avg("calories") - baseline).alias("mean_minus_baseline"),
        (100.0 * F.avg(F.when(F.col("calories").isNotNull(), (F.col("calories") > baseline).cast("double"))))
        .alias("pct_above"),
        F.stddev_samp("calories").alias("stddev"))
    one_row = stats.unionByName(crossing, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ("mean_minus_baseline", "median", "percentile", "percentile_value",
                                      "pct_above", "stddev")])
    return one_row.select("mean_minus_baseline", "median", "percentile", "percentile_value",
                          (100 - F.col("percentile")).cast("int").alias("pct_above_estimate"),
                          "pct_above", "stddev")


DISTRIBUTION_PROFILE_SQL = """
WITH v AS (SELECT calories AS x FROM readings WHERE calories IS NOT NULL),
l AS (SELECT quantile_cont(x, [""" + ", ".join(str(p / 100.0) for p in range(101)) + """]) AS qs FROM v),
q AS (SELECT t.i - 1 AS p, l.qs[t.i] AS qv FROM l, range(1, 102) t(i)),
f AS (SELECT min(p) AS p FROM q WHERE qv > 60)
SELECT (SELECT avg(x) FROM v) - 60 AS mean_minus_baseline, (SELECT median(x) FROM v) AS median,
       CAST(f.p AS INTEGER) AS percentile, (SELECT qv FROM q WHERE q.p = f.p) AS percentile_value,
       CAST(100 - f.p AS INTEGER) AS pct_above_estimate,
       (SELECT 100.0 * avg(CASE WHEN x > 60 THEN 1.0 ELSE 0.0 END) FROM v) AS pct_above,
       (SELECT stddev_samp(x) FROM v) AS stddev
FROM f
"""


def negate_between(readings: DataFrame, lo: int = 3, hi: int = 8) -> DataFrame:
    """Every reading's axes with the elements in [lo, hi] negated."""
    return readings.select("reading_id", negate_expr("axes", lo, hi).alias("axes"))


NEGATE_BETWEEN_SQL = """
SELECT reading_id, list_transform(axes, lambda x: CASE WHEN x BETWEEN 3 AND 8 THEN -x ELSE x END) AS axes FROM readings
"""


def replace_max(readings: DataFrame, value: int = 0) -> DataFrame:
    """Every reading's axes with the elements equal to the device's largest element set to ``value``.

    Device maxima are aggregated (combined in each task) and joined back, so no device is
    gathered in one place.
    """
    maxima = readings.groupBy(DEVICE).agg(F.max(F.array_max("axes")).alias("_max"))
    return (readings.select("reading_id", DEVICE, "axes").join(maxima, DEVICE)
            .select("reading_id", replace_value("axes", "_max", value).alias("axes")))


REPLACE_MAX_SQL = """
SELECT r.reading_id, list_transform(r.axes, lambda x: CASE WHEN x = m.mx THEN 0 ELSE x END) AS axes
FROM readings r JOIN (SELECT device_id, max(list_max(axes)) AS mx FROM readings GROUP BY device_id) m
  ON m.device_id = r.device_id
"""


def distinct_vectors(readings: DataFrame) -> DataFrame:
    """Distinct non-NULL axes arrays."""
    return readings.where(F.col("axes").isNotNull()).select("axes").distinct()


DISTINCT_VECTORS_SQL = "SELECT DISTINCT axes FROM readings WHERE axes IS NOT NULL"


def rows_containing(readings: DataFrame, patterns: list[list[int]] = PATTERNS) -> DataFrame:
    """Distinct axes arrays containing every element of every pattern row."""
    return readings.where(contains_all("axes", patterns)).select("axes").distinct()


ROWS_CONTAINING_SQL = """
SELECT DISTINCT axes FROM readings
WHERE list_contains(axes, 0) AND list_contains(axes, 1) AND list_contains(axes, -1)
"""


def rows_not_constant(readings: DataFrame) -> DataFrame:
    """Readings whose axes hold at least two different values."""
    return readings.where(F.coalesce(not_constant("axes"), F.lit(False))).select("reading_id")


ROWS_NOT_CONSTANT_SQL = "SELECT reading_id FROM readings WHERE len(list_distinct(axes)) > 1"


def diagonal_product(readings: DataFrame) -> DataFrame:
    """Per device, the product of the non-zero diagonal elements of its axis matrix (0 if none)."""
    return diagonal_expr(readings, [DEVICE], "seq", "axes")


DIAGONAL_PRODUCT_SQL = """
SELECT device_id,
       coalesce(product(CASE WHEN seq BETWEEN 1 AND len(axes) AND axes[seq] <> 0 THEN axes[seq] END), 0)::DOUBLE
         AS product
FROM readings GROUP BY device_id
"""


def max_after_zero(readings: DataFrame) -> DataFrame:
    """Per device, the largest level directly following a level of 0, in seq order."""
    return max_after_zero_op(readings.select(DEVICE, *ORDER, "level"), [DEVICE], ORDER, "level")


MAX_AFTER_ZERO_SQL = """
SELECT device_id, max(CASE WHEN prev = 0 THEN level END) AS max_after_zero FROM (
  SELECT device_id, level, lag(level) OVER (PARTITION BY device_id ORDER BY seq, reading_id) AS prev FROM readings)
GROUP BY device_id
"""


def run_length(readings: DataFrame) -> DataFrame:
    """Runs of equal consecutive levels per device, in seq order."""
    return run_length_encode(readings.select(DEVICE, *ORDER, "level"), [DEVICE], ORDER, "level")


RUN_LENGTH_SQL = """
WITH o AS (
  SELECT device_id, level, seq, reading_id,
         row_number() OVER w = 1 OR level IS DISTINCT FROM lag(level) OVER w AS start
  FROM readings WINDOW w AS (PARTITION BY device_id ORDER BY seq, reading_id)),
n AS (
  SELECT *, sum(CAST(start AS INTEGER)) OVER (PARTITION BY device_id ORDER BY seq, reading_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM o)
SELECT device_id, CAST(run AS INTEGER) AS run, max(level) AS value, count(*) AS length FROM n GROUP BY device_id, run
"""


def level_histogram(readings: DataFrame) -> DataFrame:
    """Per device, each distinct non-NULL level with its number of readings."""
    return value_histogram(readings, [DEVICE], "level")


LEVEL_HISTOGRAM_SQL = """
SELECT device_id, level, count(*) AS n FROM readings WHERE level IS NOT NULL GROUP BY device_id, level
"""


def same_elements(readings: DataFrame) -> DataFrame:
    """Whether each device holds the same levels as the next device, as sets and as multisets."""
    return same_elements_op(readings.select(DEVICE, "level"), DEVICE, "level", "next_device_id")


SAME_ELEMENTS_SQL = """
WITH d AS (SELECT DISTINCT device_id FROM readings),
p AS (SELECT device_id, lead(device_id) OVER (ORDER BY device_id) AS next_device_id FROM d),
h AS (SELECT device_id, level, count(*) AS n FROM readings WHERE level IS NOT NULL GROUP BY device_id, level),
a AS (SELECT p.device_id, h.level, h.n FROM p JOIN h ON h.device_id = p.device_id WHERE p.next_device_id IS NOT NULL),
b AS (SELECT p.device_id, h.level, h.n FROM p JOIN h ON h.device_id = p.next_device_id),
c AS (SELECT coalesce(a.device_id, b.device_id) AS device_id,
             bool_and(a.n IS NOT NULL AND b.n IS NOT NULL) AS s, bool_and(coalesce(a.n = b.n, false)) AS m
      FROM a FULL JOIN b ON a.device_id = b.device_id AND a.level = b.level GROUP BY 1)
SELECT p.device_id, p.next_device_id, coalesce(c.s, true) AS same_set, coalesce(c.m, true) AS same_multiset
FROM p LEFT JOIN c ON c.device_id = p.device_id WHERE p.next_device_id IS NOT NULL
"""


def text_load(spark: SparkSession, path: str) -> DataFrame:
    """Numbers from headerless comma-separated text files, one row per number."""
    return files.read_numeric_text(spark, path, ",")


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def run_global_stats(spark: SparkSession, folder: str) -> DataFrame:
    return global_stats(_readings(spark, folder))


def run_device_stats(spark: SparkSession, folder: str) -> DataFrame:
    return device_stats(_readings(spark, folder))


def run_device_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return device_percentiles(_readings(spark, folder))


def run_approx_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_percentiles(_readings(spark, folder))


def run_distribution_profile(spark: SparkSession, folder: str) -> DataFrame:
    return distribution_profile(_readings(spark, folder))


def run_negate_between(spark: SparkSession, folder: str) -> DataFrame:
    return negate_between(_readings(spark, folder))


def run_replace_max(spark: SparkSession, folder: str) -> DataFrame:
    return replace_max(_readings(spark, folder))


def run_distinct_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_vectors(_readings(spark, folder))


def run_rows_containing(spark: SparkSession, folder: str) -> DataFrame:
    return rows_containing(_readings(spark, folder))


def run_rows_not_constant(spark: SparkSession, folder: str) -> DataFrame:
    return rows_not_constant(_readings(spark, folder))


def run_diagonal_product(spark: SparkSession, folder: str) -> DataFrame:
    return diagonal_product(_readings(spark, folder))


def run_max_after_zero(spark: SparkSession, folder: str) -> DataFrame:
    return max_after_zero(_readings(spark, folder))


def run_run_length(spark: SparkSession, folder: str) -> DataFrame:
    return run_length(_readings(spark, folder))


def run_level_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return level_histogram(_readings(spark, folder))


def run_same_elements(spark: SparkSession, folder: str) -> DataFrame:
    return same_elements(_readings(spark, folder))


def daily_activity(readings: DataFrame) -> DataFrame:
    """Per device and calendar day of ``taken_at``: readings, mean calories, and the longest run
    of consecutive level-0 readings (in seq order within the day; 0 if the day has none).

    Runs are numbered with one ordered scan over (device, day), so a device that reports all
    day long is still split across tasks.
    """
    day = F.col("taken_at").cast("date")
    with_day = readings.select(DEVICE, *ORDER, "calories", "level", day.alias("day"))
    numbered = ordered_scan(with_day, [DEVICE, "day"], ORDER, changes={"_run": ["level"]})
    idle = (numbered.where(F.col("level") == 0).groupBy(DEVICE, "day", "_run")
            .agg(F.count(F.lit(1)).alias("_len"))
            .groupBy(DEVICE, "day").agg(F.max("_len").alias("longest_idle_run")))
    totals = with_day.groupBy(DEVICE, "day").agg(F.count(F.lit(1)).alias("readings"),
                                                  F.avg("calories").alias("mean_calories"))
    return (totals.join(idle, [DEVICE, "day"], "left")
            .select(DEVICE, F.col("day").cast("string").alias("day"), "readings", "mean_calories",
                    F.coalesce("longest_idle_run", F.lit(0)).cast("bigint").alias("longest_idle_run")))


DAILY_ACTIVITY_SQL = """
WITH d AS (SELECT device_id, seq, reading_id, calories, level, CAST(taken_at AS DATE) AS day FROM readings),
o AS (SELECT *, row_number() OVER w = 1 OR level IS DISTINCT FROM lag(level) OVER w AS start
      FROM d WINDOW w AS (PARTITION BY device_id, day ORDER BY seq, reading_id)),
n AS (SELECT *, sum(CAST(start AS INTEGER)) OVER (PARTITION BY device_id, day ORDER BY seq, reading_id
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM o),
idle AS (SELECT device_id, day, max(len) AS longest FROM (
           SELECT device_id, day, run, count(*) AS len FROM n WHERE level = 0 GROUP BY device_id, day, run)
         GROUP BY device_id, day)
SELECT t.device_id, CAST(t.day AS VARCHAR) AS day, t.readings, t.mean_calories, coalesce(i.longest, 0) AS longest_idle_run
FROM (SELECT device_id, day, count(*) AS readings, avg(calories) AS mean_calories FROM d GROUP BY device_id, day) t
LEFT JOIN idle i ON i.device_id = t.device_id AND i.day = t.day
"""


def run_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    return daily_activity(_readings(spark, folder))
