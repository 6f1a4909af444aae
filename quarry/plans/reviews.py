"""App review cleaning and the reports over the cleaned reviews.

Cleaning turns every column into text (NULL becomes ``-``), deletes every non-ASCII
character from the review text and orders rows by review time.  The reports then count
texts, pick short texts, average the rating per day and measure how long replies take; a CSV
round trip keeps every awkward text intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import elapsed_seconds, fill_missing, format_day, strip_non_ascii, text_length
from quarry.session import saved, scratch_path
from quarry.sources import files
from quarry.sources.tables import read_table

REVIEW_SCHEMA = ("review_id STRING, user_name STRING, content STRING, score INT, thumbs_up_count BIGINT, "
                 "app_version STRING, reviewed_at TIMESTAMP_NTZ, reply_content STRING, replied_at TIMESTAMP_NTZ")
REVIEW_COLUMNS = [f.split()[0] for f in REVIEW_SCHEMA.split(", ")]
# Cleaned reviews: the same columns, all text.
CLEANED_SCHEMA = ", ".join(f"{c} STRING" for c in REVIEW_COLUMNS)
MISSING = "-"


def clean_rows(reviews: DataFrame, text_column: str = "content", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every column as text with NULL replaced by ``-``; non-ASCII removed from the text column.

    Columns named in ``keep`` pass through unchanged.  Row order is untouched, so the same
    projection serves batch and streaming input.
    """
    types = dict(reviews.dtypes)
    cols = [F.col(c) if c in keep else fill_missing(c, types[c], MISSING).alias(c) for c in reviews.columns]
    return reviews.select(*cols).withColumn(text_column, strip_non_ascii(text_column))


def clean(reviews: DataFrame, time_column: str = "reviewed_at") -> DataFrame:
    """Cleaned reviews ordered by review time.

    The sort key is the original timestamp plus a per-row tie-breaker, so the range
    partitioner can split even a single very common timestamp across tasks.
    """
    keyed = reviews.withColumns({"_t": F.col(time_column), "_tie": F.monotonically_increasing_id()})
    cleaned = clean_rows(keyed, keep=("_t", "_tie"))
    return cleaned.orderBy(F.col("_t").asc_nulls_last(), "_tie").drop("_t", "_tie")


CLEAN_SQL = """
SELECT review_id, coalesce(user_name, '-') AS user_name,
       regexp_replace(coalesce(content, '-'), '[^\\x00-\\x7F]', '', 'g') AS content,
       coalesce(CAST(score AS VARCHAR), '-') AS score, coalesce(CAST(thumbs_up_count AS VARCHAR), '-') AS thumbs_up_count,
       coalesce(app_version, '-') AS app_version,
       coalesce(strftime(reviewed_at, '%Y-%m-%d %H:%M:%S.%f'), '-') AS reviewed_at,
       coalesce(reply_content, '-') AS reply_content,
       coalesce(strftime(replied_at, '%Y-%m-%d %H:%M:%S.%f'), '-') AS replied_at
FROM reviews
"""


def top_comments(cleaned: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent cleaned texts, ties by text."""
    return (cleaned.groupBy("content").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("content").asc()).limit(k))


TOP_COMMENTS_SQL = """
SELECT content, count(*) AS count FROM (""" + CLEAN_SQL + """)
GROUP BY content ORDER BY count DESC, content ASC LIMIT 5
"""


def short(cleaned: DataFrame, max_length: int = 5) -> DataFrame:
    """Cleaned reviews whose text has fewer than ``max_length`` code points."""
    return cleaned.where(text_length("content") < max_length).select("review_id", "content")


SHORT_SQL = "SELECT review_id, content FROM (" + CLEAN_SQL + ") WHERE length(content) < 5"


def daily_rating(reviews: DataFrame, time_column: str = "reviewed_at", rating_column: str = "score") -> DataFrame:
    """Mean rating per calendar day of the review time, by day."""
    rating = F.col(rating_column).try_cast("double")
    return (reviews.groupBy(format_day(time_column).alias("date"))
            .agg(F.avg(rating).alias("avg_rating")).orderBy("date"))


DAILY_RATING_SQL = """
SELECT strftime(CAST(reviewed_at AS DATE), '%Y-%m-%d') AS date, avg(score) AS avg_rating
FROM reviews GROUP BY 1
"""


def csv_export(spark: SparkSession, reviews: DataFrame, path: str) -> DataFrame:
    """Write the reviews as CSV with a header and read them back with the review types.

    Text with commas, quotes, line breaks, outer spaces and non-ASCII characters comes back
    unchanged, ``''`` stays distinct from NULL, and timestamps keep their microseconds.
    """
    files.write_csv(reviews.select(*REVIEW_COLUMNS), path)
    return files.read_csv_schema(spark, path, REVIEW_SCHEMA)


CSV_EXPORT_SQL = "SELECT " + ", ".join(REVIEW_COLUMNS) + " FROM reviews"


def complaint_words(reviews: DataFrame) -> DataFrame:
    """Which words set bad reviews (score 1 or 2) apart from good ones (4 or 5).

    Each word counts once per review, and copies of a review count once.  Words are runs of ASCII letters and digits in lower
    case, after all other characters outside ASCII are deleted.  Shares are over all bad or good reviews, those without words too.
    """
    bad = F.col("score").isin(1, 2)
    judged = reviews.select("review_id", "score", "content").dropDuplicates(["review_id"]).where(bad | F.col("score").isin(4, 5))
    text = F.lower(strip_non_ascii(F.coalesce("content", F.lit(""))))
    words = F.array_distinct(F.filter(F.split(text, "[^a-z0-9]+"), lambda w: w != ""))
    # One entry without a word for each review: its counts are the numbers of all reviews.
    found = judged.select(bad.alias("bad"), F.explode(F.concat(words, F.array(F.lit(None).cast("string")))).alias("word"))
    counts = saved(found.groupBy("word").agg(F.count_if("bad").alias("low_reviews"), F.count_if(~F.col("bad")).alias("high_reviews")), "word-counts")
    total = counts.where("word IS NULL").first()
    low, high = (F.lit(total[c] if total and total[c] else None).cast("double") for c in ("low_reviews", "high_reviews"))
    shares = counts.where("word IS NOT NULL").withColumns({"low_share": F.col("low_reviews") / low, "high_share": F.col("high_reviews") / high})
    return shares.withColumn("ratio", F.try_divide("low_share", "high_share"))


COMPLAINT_WORDS_SQL = """
WITH r AS (SELECT DISTINCT review_id, score, content FROM reviews WHERE score IN (1, 2, 4, 5)),
n AS (SELECT nullif(count(*) FILTER (score < 3), 0) AS low, nullif(count(*) FILTER (score > 3), 0) AS high FROM r),
w AS (SELECT score, unnest(list_distinct(regexp_extract_all(lower(regexp_replace(content, '[^\\x00-\\x7F]', '', 'g')), '[a-z0-9]+'))) AS word FROM r),
c AS (SELECT word, count(*) FILTER (score < 3) AS low_reviews, count(*) FILTER (score > 3) AS high_reviews FROM w GROUP BY word)
SELECT word, low_reviews, high_reviews, low_reviews / low AS low_share, high_reviews / high AS high_share,
       (low_reviews / low) / nullif(high_reviews / high, 0) AS ratio
FROM c, n
"""


def _reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reviews")


def run_clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean(_reviews(spark, folder))


def run_top_comments(spark: SparkSession, folder: str) -> DataFrame:
    return top_comments(clean_rows(_reviews(spark, folder)))


def run_short(spark: SparkSession, folder: str) -> DataFrame:
    return short(clean_rows(_reviews(spark, folder)))


def run_daily_rating(spark: SparkSession, folder: str) -> DataFrame:
    return daily_rating(_reviews(spark, folder))


def run_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    return csv_export(spark, _reviews(spark, folder), scratch_path(spark, "reviews-csv"))


def reply_latency(reviews: DataFrame) -> DataFrame:
    """Per app version (NULL is one group): replied reviews and the mean and longest wait in
    hours from review to reply.  Copies of a review (same ``review_id``) count once."""
    replied = reviews.where(F.col("replied_at").isNotNull()).dropDuplicates(["review_id"])
    hours = elapsed_seconds("reviewed_at", "replied_at") / 3600.0
    return replied.groupBy("app_version").agg(
        F.count(F.lit(1)).alias("replied"), F.avg(hours).alias("mean_hours"), F.max(hours).alias("max_hours"))


REPLY_LATENCY_SQL = """
WITH r AS (SELECT DISTINCT * FROM reviews WHERE replied_at IS NOT NULL)
SELECT app_version, count(*) AS replied,
       avg(date_diff('microsecond', reviewed_at, replied_at) / 3600e6) AS mean_hours,
       max(date_diff('microsecond', reviewed_at, replied_at) / 3600e6) AS max_hours
FROM r GROUP BY app_version
"""


def run_reply_latency(spark: SparkSession, folder: str) -> DataFrame:
    return reply_latency(_reviews(spark, folder))


def version_ratings(reviews: DataFrame, short_length: int = 5) -> DataFrame:
    """Per app version (NULL is one group): reviews (copies once), mean score, the share that
    got a reply, and the share whose cleaned text has fewer than ``short_length`` characters."""
    records = reviews.dropDuplicates(["review_id"])
    cleaned_text = strip_non_ascii(F.coalesce(F.col("content"), F.lit(MISSING)))
    return records.groupBy("app_version").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col("replied_at").isNotNull().cast("double")).alias("replied_share"),
        F.avg((text_length(cleaned_text) < short_length).cast("double")).alias("short_share"))


VERSION_RATINGS_SQL = """
WITH r AS (SELECT DISTINCT * FROM reviews)
SELECT app_version, count(*) AS reviews, avg(score) AS mean_score,
       avg(CASE WHEN replied_at IS NOT NULL THEN 1.0 ELSE 0.0 END) AS replied_share,
       avg(CASE WHEN length(regexp_replace(coalesce(content, '-'), '[^\\x00-\\x7F]', '', 'g')) < 5
           THEN 1.0 ELSE 0.0 END) AS short_share
FROM r GROUP BY app_version
"""


def run_version_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return version_ratings(_reviews(spark, folder))


def run_complaint_words(spark: SparkSession, folder: str) -> DataFrame:
    return complaint_words(read_table(spark, folder, "reviews"))
