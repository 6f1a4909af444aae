"""Salary reports: rankings, best earners per level, CSV round trips and chunked export.

Rows are salary records; rows sharing an ``id`` are copies of one record.  Levels are the
codes ``EN``, ``MI``, ``SE`` and ``EX``; a NULL level is its own group where groups are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import map_labels
from quarry.operators.ordered import assign_chunks, exact_percentiles, row_index
from quarry.operators.relational import dedup_by_key, rows_at_max
from quarry.session import saved, scratch_path
from quarry.sources import files
from quarry.sources.tables import read_table

# Declared column types of a salary record.
SALARY_TYPES = {
    "id": "bigint",
    "work_year": "int",
    "experience_level": "string",
    "employment_type": "string",
    "job_title": "string",
    "salary": "bigint",
    "salary_currency": "string",
    "salary_in_usd": "bigint",
    "employee_residence": "string",
    "remote_ratio": "int",
    "company_location": "string",
    "company_size": "string",
}
SALARY_SCHEMA = ", ".join(f"{c} {t}" for c, t in SALARY_TYPES.items())

# Readable labels for experience levels; any other level is labelled with the text 'Null'.
LEVEL_LABELS = {"MI": "Middle", "SE": "Senior"}
OTHER_LEVEL_LABEL = "Null"

LABELLED_TYPES = {"experience_level": "string", "biggest_salary": "bigint", "employee_residence": "string",
                  "new_experience_level": "string"}


def titles(salaries: DataFrame) -> DataFrame:
    """Distinct job titles, compared exactly."""
    return salaries.select("job_title").distinct()


TITLES_SQL = "SELECT DISTINCT job_title FROM salaries"


def title_ranking(salaries: DataFrame) -> DataFrame:
    """Highest, mean and lowest USD salary per title, numbered 1.. by descending mean.

    The numbering runs over the per-title aggregate with the distributed row index, so it
    does not funnel the titles through one task.
    """
    stats = salaries.groupBy("job_title").agg(
        F.max("salary_in_usd").alias("max_salary"),
        F.avg("salary_in_usd").alias("avg_salary"),
        F.min("salary_in_usd").alias("min_salary"))
    numbered = row_index(stats, [F.col("avg_salary").desc_nulls_last(), F.col("job_title").asc()], "row_id")
    return numbered.select(F.col("row_id").cast("int").alias("row_id"), "job_title", "max_salary", "avg_salary",
                           "min_salary")


TITLE_RANKING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg(salary_in_usd) DESC NULLS LAST, job_title ASC) AS INTEGER) AS row_id,
       job_title, max(salary_in_usd) AS max_salary, avg(salary_in_usd) AS avg_salary, min(salary_in_usd) AS min_salary
FROM salaries GROUP BY job_title
"""


def level_max(salaries: DataFrame) -> DataFrame:
    """Highest USD salary per experience level."""
    return salaries.groupBy("experience_level").agg(F.max("salary_in_usd").alias("biggest_salary"))


LEVEL_MAX_SQL = """
SELECT experience_level, max(salary_in_usd) AS biggest_salary FROM salaries GROUP BY experience_level
"""


def top_earners(salaries: DataFrame) -> DataFrame:
    """Every record earning its level's highest USD salary (repeated records each time)."""
    ranked = rows_at_max(salaries.where(F.col("experience_level").isNotNull()), "salary_in_usd",
                         by=["experience_level"])
    return ranked.select("id", "experience_level", F.col("salary_in_usd").alias("biggest_salary"),
                         "employee_residence")


TOP_EARNERS_SQL = """
SELECT s.id, s.experience_level, s.salary_in_usd AS biggest_salary, s.employee_residence
FROM salaries s JOIN (SELECT experience_level, max(salary_in_usd) AS m FROM salaries
                      WHERE experience_level IS NOT NULL GROUP BY experience_level) t
  ON s.experience_level = t.experience_level AND s.salary_in_usd = t.m
"""


def labelled_best(salaries: DataFrame) -> DataFrame:
    """One top earner per level (the lowest id) with a readable level label."""
    best = dedup_by_key(top_earners(salaries), ["experience_level"], [F.col("id")])
    return best.select("experience_level", "biggest_salary", "employee_residence",
                       map_labels("experience_level", LEVEL_LABELS, OTHER_LEVEL_LABEL).alias("new_experience_level"))


LABELLED_BEST_SQL = """
WITH t AS (""" + TOP_EARNERS_SQL + """)
SELECT experience_level, arg_min(biggest_salary, id) AS biggest_salary,
       arg_min(employee_residence, id) AS employee_residence,
       CASE experience_level WHEN 'MI' THEN 'Middle' WHEN 'SE' THEN 'Senior' ELSE 'Null' END AS new_experience_level
FROM t GROUP BY experience_level
"""


def peer_matches(spark: SparkSession, salaries: DataFrame, csv_path: str) -> DataFrame:
    """Labelled best earners, saved as CSV and reloaded, joined to every record with the same
    USD salary and residence (level is not compared; NULL matches nothing).

    Labels ``'Null'`` are dropped.  The record's own level and residence columns are renamed
    ``peer_experience_level`` and ``peer_employee_residence``.
    """
    files.write_csv(labelled_best(salaries), csv_path)
    best = files.read_csv_typed(spark, csv_path, LABELLED_TYPES, line_breaks=False).where(
        F.col("new_experience_level") != OTHER_LEVEL_LABEL)
    peers = salaries.withColumnsRenamed({"experience_level": "peer_experience_level",
                                         "employee_residence": "peer_employee_residence"})
    joined = best.join(peers, (best["biggest_salary"] == peers["salary_in_usd"])
                       & (best["employee_residence"] == peers["peer_employee_residence"]))
    return joined.select(*LABELLED_TYPES, *peers.columns)


PEER_MATCHES_SQL = """
WITH b AS (""" + LABELLED_BEST_SQL + """)
SELECT b.experience_level, b.biggest_salary, b.employee_residence, b.new_experience_level,
       s.id, s.work_year, s.experience_level AS peer_experience_level, s.employment_type, s.job_title, s.salary,
       s.salary_currency, s.salary_in_usd, s.employee_residence AS peer_employee_residence, s.remote_ratio,
       s.company_location, s.company_size
FROM b JOIN salaries s ON s.salary_in_usd = b.biggest_salary AND s.employee_residence = b.employee_residence
WHERE b.new_experience_level <> 'Null'
"""


def peer_max(matches: DataFrame) -> DataFrame:
    """Highest USD salary among the peer matches."""
    return matches.agg(F.max("salary_in_usd").alias("biggest"))


PEER_MAX_SQL = "SELECT max(salary_in_usd) AS biggest FROM (" + PEER_MATCHES_SQL + ")"


def level_year_stats(salaries: DataFrame) -> DataFrame:
    """Count, sum, min, mean and max USD salary per (level, year)."""
    return salaries.groupBy("experience_level", "work_year").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("salary_in_usd").alias("sum_usd"),
        F.min("salary_in_usd").alias("min_usd"),
        F.avg("salary_in_usd").alias("avg_usd"),
        F.max("salary_in_usd").alias("max_usd"))


LEVEL_YEAR_STATS_SQL = """
SELECT experience_level, work_year, count(*) AS n, sum(salary_in_usd) AS sum_usd, min(salary_in_usd) AS min_usd,
       avg(salary_in_usd) AS avg_usd, max(salary_in_usd) AS max_usd
FROM salaries GROUP BY experience_level, work_year
"""


def csv_round_trip(spark: SparkSession, salaries: DataFrame, path: str) -> DataFrame:
    """Write the records as CSV with a header and read them back by header name with the
    declared types (values that do not convert become NULL)."""
    files.write_csv(salaries.select(*SALARY_TYPES), path)
    return files.read_csv_typed(spark, path, SALARY_TYPES, line_breaks=False)


CSV_ROUND_TRIP_SQL = "SELECT " + ", ".join(SALARY_TYPES) + " FROM salaries"


def split_chunks(spark: SparkSession, salaries: DataFrame, k: int, path: str) -> DataFrame:
    """Cut the records, ordered by id, into ``k`` contiguous chunks and write each non-empty
    chunk as its own CSV folder (``chunk=<c>``) with a header; returns the rows read back."""
    chunked = assign_chunks(salaries.select(*SALARY_TYPES), ["id"], k)
    chunked.write.partitionBy("chunk").mode("overwrite").options(**files.CSV_WRITE_OPTIONS).csv(path)
    back = files.read_csv_header(spark, path, line_breaks=False)
    return back.select(F.col("chunk").cast("int").alias("chunk"),
                       *[F.col(c).try_cast(t).alias(c) for c, t in SALARY_TYPES.items()])


SPLIT_CHUNKS_SQL = """
WITH o AS (SELECT *, row_number() OVER (ORDER BY id) AS pos, count(*) OVER () AS n FROM salaries)
SELECT CAST(CASE WHEN n // 4 = 0 THEN 4 ELSE least(4, (pos - 1) // (n // 4) + 1) END AS INTEGER) AS chunk, """ + \
    ", ".join(SALARY_TYPES) + """
FROM o
"""


#: A record is odd if its rate differs from its group's median by more than this share of it.
MAX_DEVIATION = 0.1


def currency_rates(salaries: DataFrame, odd_records: str, max_deviation: float = MAX_DEVIATION) -> DataFrame:
    """The exchange rate that salary records imply, per currency and year, and how many records are at odds with it.

    A record's rate is its salary in USD over its salary; records where either is missing or not above 0 are left out, and copies of a
    record count once.  Odd records are written to the new folder ``odd_records`` with their rate and their group's median.
    """
    group = ["salary_currency", "work_year"]
    once = salaries.where("salary > 0 AND salary_in_usd > 0").select("id", *group, "salary", "salary_in_usd").dropDuplicates(["id"])
    rates = saved(once.select("id", *group, (F.col("salary_in_usd") / F.col("salary")).alias("rate")), "rates")
    quantiles = {"min_rate": 0.0, "p25_rate": 0.25, "median_rate": 0.5, "p75_rate": 0.75, "max_rate": 1.0}
    stats = saved(exact_percentiles(rates, group, "rate", quantiles), "rate-quantiles")
    judged = rates.join(stats.select(*group, "median_rate"), group)
    odd = judged.where(F.abs(F.col("rate") - F.col("median_rate")) > max_deviation * F.col("median_rate"))
    odd.write.parquet(odd_records)
    counts = salaries.sparkSession.read.schema(odd.schema).parquet(odd_records).groupBy(*group).agg(F.count("*").alias("odd"))
    return stats.join(counts, group, "left").select(*group, "n", *quantiles, F.coalesce("odd", F.lit(0)).cast("bigint").alias("odd_records"))


CURRENCY_RATES_SQL = """
WITH r AS (SELECT salary_currency, work_year, salary_in_usd / salary AS rate
           FROM (SELECT DISTINCT id, salary_currency, work_year, salary, salary_in_usd FROM salaries) WHERE salary > 0 AND salary_in_usd > 0),
m AS (SELECT *, quantile_cont(rate, 0.5) OVER (PARTITION BY salary_currency, work_year) AS median FROM r)
SELECT salary_currency, work_year, count(*) AS n, min(rate) AS min_rate, quantile_cont(rate, 0.25) AS p25_rate,
       quantile_cont(rate, 0.5) AS median_rate, quantile_cont(rate, 0.75) AS p75_rate, max(rate) AS max_rate,
       count(*) FILTER (abs(rate - median) > 0.1 * median) AS odd_records
FROM m GROUP BY salary_currency, work_year
"""


def _salaries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "salaries")


def run_titles(spark: SparkSession, folder: str) -> DataFrame:
    return titles(_salaries(spark, folder))


def run_title_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return title_ranking(_salaries(spark, folder))


def run_level_max(spark: SparkSession, folder: str) -> DataFrame:
    return level_max(_salaries(spark, folder))


def run_top_earners(spark: SparkSession, folder: str) -> DataFrame:
    return top_earners(_salaries(spark, folder))


def run_labelled_best(spark: SparkSession, folder: str) -> DataFrame:
    return labelled_best(_salaries(spark, folder))


def run_peer_matches(spark: SparkSession, folder: str) -> DataFrame:
    return peer_matches(spark, _salaries(spark, folder), scratch_path(spark, "salary-best-csv"))


def run_peer_max(spark: SparkSession, folder: str) -> DataFrame:
    return peer_max(run_peer_matches(spark, folder))


def run_level_year_stats(spark: SparkSession, folder: str) -> DataFrame:
    return level_year_stats(_salaries(spark, folder))


def run_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return csv_round_trip(spark, _salaries(spark, folder), scratch_path(spark, "salary-csv"))


def run_split_chunks(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    return split_chunks(spark, _salaries(spark, folder), k, scratch_path(spark, "salary-chunks"))


def remote_share(salaries: DataFrame) -> DataFrame:
    """Per (work year, company size): distinct records, the share working fully remote
    (``remote_ratio`` 100) and their mean USD salary.  Copies of a record count once."""
    records = salaries.dropDuplicates(["id"])
    remote = F.col("remote_ratio") == 100
    return records.groupBy("work_year", "company_size").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg(remote.cast("double")).alias("remote_share"),
        F.avg(F.when(remote, F.col("salary_in_usd"))).alias("remote_mean_usd"))


REMOTE_SHARE_SQL = """
WITH r AS (SELECT DISTINCT * FROM salaries)
SELECT work_year, company_size, count(*) AS records,
       avg(CASE WHEN remote_ratio = 100 THEN 1.0 ELSE 0.0 END) AS remote_share,
       avg(CASE WHEN remote_ratio = 100 THEN salary_in_usd END) AS remote_mean_usd
FROM r GROUP BY work_year, company_size
"""


def run_remote_share(spark: SparkSession, folder: str) -> DataFrame:
    return remote_share(_salaries(spark, folder))


def title_variants(salaries: DataFrame) -> DataFrame:
    """Job titles that differ only by case or outer spaces, with each spelling's record count.

    Titles are keyed by their lower-cased, trimmed form; only keys with more than one
    spelling are kept, so the output sizes the cleaning work a normalisation would do.
    """
    key = F.lower(F.trim(F.col("job_title")))
    spellings = (salaries.where(F.col("job_title").isNotNull())
                 .groupBy(key.alias("normalised_title"), "job_title").agg(F.count(F.lit(1)).alias("records")))
    ambiguous = (spellings.groupBy("normalised_title").agg(F.count(F.lit(1)).alias("_spellings"))
                 .where(F.col("_spellings") > 1).select("normalised_title"))
    return spellings.join(ambiguous, "normalised_title", "left_semi")


TITLE_VARIANTS_SQL = """
WITH s AS (SELECT lower(trim(job_title)) AS normalised_title, job_title, count(*) AS records
           FROM salaries WHERE job_title IS NOT NULL GROUP BY 1, 2)
SELECT normalised_title, job_title, records FROM s
WHERE normalised_title IN (SELECT normalised_title FROM s GROUP BY 1 HAVING count(*) > 1)
"""


def run_title_variants(spark: SparkSession, folder: str) -> DataFrame:
    return title_variants(_salaries(spark, folder))


def run_currency_rates(spark: SparkSession, folder: str) -> DataFrame:
    return currency_rates(_salaries(spark, folder), scratch_path(spark, "odd-rates"))
