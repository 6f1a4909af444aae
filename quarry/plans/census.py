"""Descriptive questions over the census person table.

Every answer is a grouped or global aggregate evaluated with map-side combining; the few
ranking steps run on aggregated rows (a handful of groups), never on people.  Categorical
values are compared exactly and ``?`` (unknown) is treated as an ordinary value; NULL keys
are left out of groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import bucket_ranges
from quarry.operators.aggregate import argmax_flag, group_describe
from quarry.operators.aggregate import value_shares as shares_of_values
from quarry.operators.ordered import materialize, roc_area
from quarry.session import saved
from quarry.sources.tables import read_table

HIGH_INCOME = ">50K"

# Degrees counted as higher education.
DEGREES = ["Bachelors", "Prof-school", "Assoc-acdm", "Assoc-voc", "Masters", "Doctorate"]

# Marital statuses counted as married.
MARRIED = ["Married-civ-spouse", "Married-spouse-absent", "Married-AF-spouse"]

# Age groups: inclusive ranges, anything else (NULL included) is 'no-group'.
AGE_GROUPS = [(16, 35, "young"), (36, 70, "adult"), (71, 100, "retiree")]

CATEGORICAL = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "sex",
               "native_country", "salary"]


def _high() -> F.Column:
    return (F.col("salary") == HIGH_INCOME).cast("double")


def sex_counts(census: DataFrame) -> DataFrame:
    """People per recorded sex."""
    return census.where(F.col("sex").isNotNull()).groupBy("sex").agg(F.count(F.lit(1)).alias("n"))


SEX_COUNTS_SQL = "SELECT sex, count(*) AS n FROM census WHERE sex IS NOT NULL GROUP BY sex"


def male_mean_age(census: DataFrame) -> DataFrame:
    """Mean age of people recorded exactly as ``Male``."""
    return census.agg(F.avg(F.when(F.col("sex") == "Male", F.col("age"))).alias("mean_age"))


MALE_MEAN_AGE_SQL = "SELECT avg(CASE WHEN sex = 'Male' THEN age END) AS mean_age FROM census"


def country_share(census: DataFrame, country: str = "United-States") -> DataFrame:
    """Fraction of people with a recorded native country whose country is ``country``."""
    return census.agg(F.try_divide(F.count_if(F.col("native_country") == country),
                                   F.count("native_country")).cast("double").alias("share"))


COUNTRY_SHARE_SQL = """
SELECT count(*) FILTER (WHERE native_country = 'United-States') / count(native_country) AS share FROM census
"""


def age_by_income(census: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of age per income class."""
    return (census.where(F.col("salary").isNotNull()).groupBy("salary")
            .agg(F.avg("age").alias("mean_age"), F.stddev_samp("age").alias("std_age")))


AGE_BY_INCOME_SQL = """
SELECT salary, avg(age) AS mean_age, stddev_samp(age) AS std_age FROM census
WHERE salary IS NOT NULL GROUP BY salary
"""


def educated_share(census: DataFrame, degrees: list[str] = DEGREES) -> DataFrame:
    """Among high earners, the fraction holding one of ``degrees``."""
    educated = F.coalesce(F.col("education").isin(degrees), F.lit(False)).cast("double")
    return census.agg(F.avg(F.when(F.col("salary") == HIGH_INCOME, educated)).alias("share"))


EDUCATED_SHARE_SQL = """
SELECT avg(CASE WHEN coalesce(education IN ('Bachelors', 'Prof-school', 'Assoc-acdm', 'Assoc-voc',
    'Masters', 'Doctorate'), false) THEN 1.0 ELSE 0.0 END) AS share
FROM census WHERE salary = '>50K'
"""


def age_profile(census: DataFrame) -> DataFrame:
    """count, mean, std, min, quartiles and max of age per (race, sex).

    Ages take few distinct values, so the exact percentile buffer (a value-to-count map)
    stays small however many people a group holds.
    """
    return group_describe(census.where(F.col("race").isNotNull() & F.col("sex").isNotNull()),
                          ["race", "sex"], "age")


AGE_PROFILE_SQL = """
SELECT race, sex, count(age) AS count, avg(age) AS mean, stddev_samp(age) AS std, min(age) AS min,
       quantile_cont(age, 0.25) AS p25, quantile_cont(age, 0.5) AS p50, quantile_cont(age, 0.75) AS p75,
       max(age) AS max
FROM census WHERE race IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL GROUP BY race, sex
"""


def marriage_income(census: DataFrame) -> DataFrame:
    """High-earner share among married and among not married people, and which is higher."""
    married = F.coalesce(F.col("marital_status").isin(MARRIED), F.lit(False))
    known = F.col("salary").isNotNull()
    shares = census.agg(
        F.avg(F.when(married & known, _high())).alias("married_share"),
        F.avg(F.when(~married & known, _high())).alias("unmarried_share"),
    )
    return shares.withColumn(
        "higher",
        F.when(F.col("married_share") > F.col("unmarried_share"), "married").otherwise("not married"))


MARRIAGE_INCOME_SQL = """
WITH s AS (
  SELECT avg(CASE WHEN coalesce(marital_status IN ('Married-civ-spouse', 'Married-spouse-absent',
                  'Married-AF-spouse'), false) AND salary IS NOT NULL
             THEN CASE WHEN salary = '>50K' THEN 1.0 ELSE 0.0 END END) AS married_share,
         avg(CASE WHEN NOT coalesce(marital_status IN ('Married-civ-spouse', 'Married-spouse-absent',
                  'Married-AF-spouse'), false) AND salary IS NOT NULL
             THEN CASE WHEN salary = '>50K' THEN 1.0 ELSE 0.0 END END) AS unmarried_share
  FROM census)
SELECT married_share, unmarried_share,
       CASE WHEN married_share > unmarried_share THEN 'married' ELSE 'not married' END AS higher
FROM s
"""


def max_hours(census: DataFrame) -> DataFrame:
    """The longest weekly hours, how many people work them, and their high-earner share."""
    per_hours = census.where(F.col("hours_per_week").isNotNull()).groupBy("hours_per_week").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.when(F.col("salary").isNotNull(), _high())).alias("share"))
    return per_hours.orderBy(F.col("hours_per_week").desc()).limit(1).agg(
        F.max("hours_per_week").alias("max_hours"),
        F.coalesce(F.max("n"), F.lit(0)).alias("workers"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("high_income_share"),
    )


MAX_HOURS_SQL = """
SELECT max(hours_per_week) AS max_hours, count(*) AS workers,
       coalesce(avg(CASE WHEN salary IS NOT NULL THEN CASE WHEN salary = '>50K' THEN 1.0 ELSE 0.0 END END), 0.0)
         AS high_income_share
FROM census WHERE hours_per_week = (SELECT max(hours_per_week) FROM census)
"""


def hours_by_country(census: DataFrame) -> DataFrame:
    """Mean weekly hours per (native country, income class)."""
    return (census.where(F.col("native_country").isNotNull() & F.col("salary").isNotNull())
            .groupBy("native_country", "salary").agg(F.avg("hours_per_week").alias("mean_hours")))


HOURS_BY_COUNTRY_SQL = """
SELECT native_country, salary, avg(hours_per_week) AS mean_hours FROM census
WHERE native_country IS NOT NULL AND salary IS NOT NULL GROUP BY native_country, salary
"""


def age_group_column() -> F.Column:
    return bucket_ranges("age", AGE_GROUPS, "no-group")


def age_groups(census: DataFrame) -> DataFrame:
    """Every person with an age group label."""
    return census.select("record_id", "age", age_group_column().alias("age_group"))


AGE_GROUPS_SQL = """
SELECT record_id, age,
       CASE WHEN age BETWEEN 16 AND 35 THEN 'young' WHEN age BETWEEN 36 AND 70 THEN 'adult'
            WHEN age BETWEEN 71 AND 100 THEN 'retiree' ELSE 'no-group' END AS age_group
FROM census
"""


def earners_by_age_group(census: DataFrame) -> DataFrame:
    """High earners per age group, marking the group with the most (first name on a tie)."""
    counts = (census.where(F.col("salary") == HIGH_INCOME)
              .groupBy(age_group_column().alias("age_group")).agg(F.count(F.lit(1)).alias("n")))
    return argmax_flag(counts, "age_group", "n")


EARNERS_BY_AGE_GROUP_SQL = """
WITH c AS (
  SELECT CASE WHEN age BETWEEN 16 AND 35 THEN 'young' WHEN age BETWEEN 36 AND 70 THEN 'adult'
              WHEN age BETWEEN 71 AND 100 THEN 'retiree' ELSE 'no-group' END AS age_group, count(*) AS n
  FROM census WHERE salary = '>50K' GROUP BY 1)
SELECT age_group, n, row_number() OVER (ORDER BY n DESC, age_group ASC) = 1 AS is_top FROM c
"""


def occupation_counts(census: DataFrame) -> DataFrame:
    """People per occupation."""
    return census.where(F.col("occupation").isNotNull()).groupBy("occupation").agg(F.count(F.lit(1)).alias("n"))


OCCUPATION_COUNTS_SQL = """
SELECT occupation, count(*) AS n FROM census WHERE occupation IS NOT NULL GROUP BY occupation
"""


def occupation_filter(census: DataFrame, max_mean_age: float = 40, min_hours_above: int = 5) -> DataFrame:
    """Occupations with mean age at most ``max_mean_age`` whose people all work more than
    ``min_hours_above`` hours a week."""
    return (census.where(F.col("occupation").isNotNull()).groupBy("occupation")
            .agg(F.avg("age").alias("_age"), F.min("hours_per_week").alias("_hours"))
            .where((F.col("_age") <= max_mean_age) & (F.col("_hours") > min_hours_above))
            .select("occupation"))


OCCUPATION_FILTER_SQL = """
SELECT occupation FROM census WHERE occupation IS NOT NULL GROUP BY occupation
HAVING avg(age) <= 40 AND min(hours_per_week) > 5
"""


def value_shares(census: DataFrame, columns: list[str] = CATEGORICAL) -> DataFrame:
    """Each value's fraction of the recorded values, for every categorical column.

    The table is unpivoted to (column, value) and handed to the general share operator, which
    counts with map-side combining and joins each column's total back.
    """
    long = census.select(*[F.col(c).cast("string") for c in columns]).unpivot(
        [], columns, "column_name", "value")
    return shares_of_values(long, "value", by=["column_name"])


VALUE_SHARES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) / sum(count(*)) OVER () AS share "
    f"FROM census WHERE {c} IS NOT NULL GROUP BY {c}" for c in CATEGORICAL)


def hours_by_occupation(census: DataFrame) -> DataFrame:
    """Per occupation: people, mean weekly hours and the exact quartiles of weekly hours.

    Weekly hours take fewer than a hundred values, so the exact percentile buffer stays small
    however many people an occupation holds.
    """
    hours = F.col("hours_per_week")
    return (census.where(F.col("occupation").isNotNull() & hours.isNotNull()).groupBy("occupation")
            .agg(F.count(F.lit(1)).alias("people"), F.avg(hours).alias("mean_hours"),
                 F.percentile(hours, [0.25, 0.5, 0.75]).alias("_q"))
            .select("occupation", "people", "mean_hours", F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")))


HOURS_BY_OCCUPATION_SQL = """
SELECT occupation, count(*) AS people, avg(hours_per_week) AS mean_hours,
       quantile_cont(hours_per_week, 0.25) AS p25, quantile_cont(hours_per_week, 0.5) AS p50,
       quantile_cont(hours_per_week, 0.75) AS p75
FROM census WHERE occupation IS NOT NULL AND hours_per_week IS NOT NULL GROUP BY occupation
"""


def first_rows(census: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` person records with the smallest record number."""
    return census.orderBy("record_id").limit(n)


FIRST_ROWS_SQL = "SELECT * FROM census ORDER BY record_id LIMIT 5"


# Grouping sets answered by one aggregate in ``answers``; the empty set is the whole table.
ANSWER_SETS = [["sex"], ["salary"], ["race", "sex"], ["native_country", "salary"], ["age_group"],
               ["occupation"], ["hours_per_week"], []]
_ANSWER_KEYS = ["sex", "salary", "race", "native_country", "age_group", "occupation", "hours_per_week"]


def _set_id(keys: list[str]) -> int:
    """The ``grouping_id()`` of a grouping set: one bit per key column that is rolled up."""
    n = len(_ANSWER_KEYS)
    return sum(1 << (n - 1 - i) for i, c in enumerate(_ANSWER_KEYS) if c not in keys)


def answers(census: DataFrame) -> DataFrame:
    """All fourteen questions from one scan, as a long table ``(question, item, answer)`` of text.

    One grouping-sets aggregate computes every measure for each grouping the questions need
    (combined map-side, then one shuffle); its small result is written once to the
    checkpoint folder and each answer is a filter over it.  Questions: 1 people per sex; 2 mean age of men; 3 share from United-States;
    4-5 mean and standard deviation of age per income class; 6 higher-education share of high
    earners; 7 oldest Asian-Pac-Islander man; 8 high-earner share by marriage and the higher
    one; 9 longest hours, their workers and high-earner share; 10 mean hours per country and
    income; 11 people per age group; 12-13 high earners per age group and the leading group;
    14 people per occupation and the occupations passing the age and hours test.
    """
    married = F.coalesce(F.col("marital_status").isin(MARRIED), F.lit(False))
    known = F.col("salary").isNotNull()
    high = F.col("salary") == HIGH_INCOME
    base = census.select(*[c for c in _ANSWER_KEYS if c != "age_group"], "age", "education", "marital_status",
                         age_group_column().alias("age_group"))
    aggregated = base.groupingSets(ANSWER_SETS, *_ANSWER_KEYS).agg(
        F.grouping_id().alias("set_id"),
        F.count(F.lit(1)).alias("people"),
        F.avg("age").alias("mean_age"),
        F.stddev_samp("age").alias("std_age"),
        F.max("age").alias("max_age"),
        F.avg("hours_per_week").alias("mean_hours"),
        F.min("hours_per_week").alias("min_hours"),
        F.count_if(high).alias("high"),
        F.count_if(known).alias("known"),
        F.avg(F.when(F.col("sex") == "Male", F.col("age"))).alias("male_mean_age"),
        F.try_divide(F.count_if(F.col("native_country") == "United-States"), F.count("native_country"))
        .cast("double").alias("us_share"),
        F.avg(F.when(high, F.coalesce(F.col("education").isin(DEGREES), F.lit(False)).cast("double")))
        .alias("educated_share"),
        F.avg(F.when(married & known, high.cast("double"))).alias("married_share"),
        F.avg(F.when(~married & known, high.cast("double"))).alias("unmarried_share"),
    )
    # Written once: every answer below reads this small table instead of re-running the scan.
    grouped = materialize(aggregated, "census-answers")

    def part(keys: list[str]) -> DataFrame:
        present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys], F.lit(True))
        return grouped.where((F.col("set_id") == _set_id(keys)) & present)

    def rows(q: int, df: DataFrame, item: F.Column, value: F.Column) -> DataFrame:
        return df.select(F.lit(q).alias("question"), item.cast("string").alias("item"),
                         value.cast("string").alias("answer"))

    whole = part([])
    by_group = part(["age_group"])
    earners = by_group.where(F.col("high") > 0)
    top_group = earners.orderBy(F.col("high").desc(), F.col("age_group")).limit(1)
    longest = part(["hours_per_week"]).orderBy(F.col("hours_per_week").desc()).limit(1)
    occupations = part(["occupation"])
    parts = [
        rows(1, part(["sex"]), F.col("sex"), F.col("people")),
        rows(2, whole, F.lit("mean_age_male"), F.col("male_mean_age")),
        rows(3, whole, F.lit("share_united_states"), F.col("us_share")),
        rows(4, part(["salary"]), F.concat(F.col("salary"), F.lit(" mean_age")), F.col("mean_age")),
        rows(5, part(["salary"]), F.concat(F.col("salary"), F.lit(" std_age")), F.col("std_age")),
        rows(6, whole, F.lit("educated_share_of_high_earners"), F.col("educated_share")),
        rows(7, part(["race", "sex"]).where((F.col("race") == "Asian-Pac-Islander") & (F.col("sex") == "Male")),
             F.lit("max_age_asian_pac_islander_male"), F.col("max_age")),
        rows(8, whole, F.lit("married_share"), F.col("married_share")),
        rows(8, whole, F.lit("unmarried_share"), F.col("unmarried_share")),
        rows(8, whole, F.lit("higher"), F.when(F.col("married_share") > F.col("unmarried_share"), "married")
             .otherwise("not married")),
        rows(9, longest, F.lit("max_hours"), F.col("hours_per_week")),
        rows(9, longest, F.lit("workers"), F.col("people")),
        rows(9, longest, F.lit("high_income_share"),
             F.when(F.col("known") > 0, F.col("high") / F.col("known")).otherwise(F.lit(0.0))),
        rows(10, part(["native_country", "salary"]), F.concat_ws(" ", "native_country", "salary"),
             F.col("mean_hours")),
        rows(11, by_group, F.col("age_group"), F.col("people")),
        rows(12, earners, F.col("age_group"), F.col("high")),
        rows(13, top_group, F.lit("top_age_group"), F.col("age_group")),
        rows(14, occupations, F.col("occupation"), F.col("people")),
        rows(14, occupations.where((F.col("mean_age") <= 40) & (F.col("min_hours") > 5)),
             F.lit("passes_age_and_hours_test"), F.col("occupation")),
    ]
    return reduce(DataFrame.unionByName, parts)


#: People whose record number is divisible by this are held out.
HOLD_OUT = 5
NUMBERS = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
CATEGORY_FEATURES = 1 << 12


def _features(census: DataFrame) -> DataFrame:
    """People as vectors: numbers as they are, on a log scale and in steps, and categories by their hash.

    ``?`` and NULL are categories of their own, so no one is left out.
    """
    number = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    columns = {f"{c}_value": number(c) for c in NUMBERS}
    columns |= {f"{c}_log": F.log1p(F.greatest(number(c), F.lit(0.0))) for c in NUMBERS}
    columns |= {f"{c}_step": F.coalesce(F.floor(number(c) / 5).cast("string"), F.lit("none")) for c in ("age", "education_num", "hours_per_week")}
    columns |= {f"{c}_name": F.coalesce(F.col(c), F.lit("none")) for c in CATEGORICAL if c != "salary"}
    hasher = FeatureHasher(inputCols=list(columns), outputCol="features", numFeatures=CATEGORY_FEATURES)
    return hasher.transform(census.select("record_id", "salary", *[v.alias(k) for k, v in columns.items()])).select("record_id", "salary", "features")


def income_model(census: DataFrame, hold_out: int = HOLD_OUT) -> DataFrame:
    """Learn who earns more than 50K, and judge the people held out: those whose record number is divisible by ``hold_out``.

    A logistic regression over all others; neither a held-out person's salary nor anyone's record number has a part in it.
    Returns ``record_id``, the recorded ``salary``, ``probability`` of a high income and the class ``predicted``.
    """
    people = saved(_features(census), "people")
    held = F.col("record_id") % hold_out == 0
    known = people.where(~held & F.col("salary").isNotNull()).withColumn("label", _high())
    model = LogisticRegression(maxIter=60, regParam=0.002, family="binomial").fit(known)
    probability = vector_to_array("probability")[1]
    judged = model.transform(people.where(held)).select("record_id", "salary", probability.alias("probability"))
    return judged.withColumn("predicted", F.when(F.col("probability") >= 0.5, HIGH_INCOME).otherwise("<=50K"))


def _census(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "census")


def run_sex_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sex_counts(_census(spark, folder))


def run_male_mean_age(spark: SparkSession, folder: str) -> DataFrame:
    return male_mean_age(_census(spark, folder))


def run_country_share(spark: SparkSession, folder: str) -> DataFrame:
    return country_share(_census(spark, folder))


def run_age_by_income(spark: SparkSession, folder: str) -> DataFrame:
    return age_by_income(_census(spark, folder))


def run_educated_share(spark: SparkSession, folder: str) -> DataFrame:
    return educated_share(_census(spark, folder))


def run_age_profile(spark: SparkSession, folder: str) -> DataFrame:
    return age_profile(_census(spark, folder))


def run_marriage_income(spark: SparkSession, folder: str) -> DataFrame:
    return marriage_income(_census(spark, folder))


def run_max_hours(spark: SparkSession, folder: str) -> DataFrame:
    return max_hours(_census(spark, folder))


def run_hours_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return hours_by_country(_census(spark, folder))


def run_age_groups(spark: SparkSession, folder: str) -> DataFrame:
    return age_groups(_census(spark, folder))


def run_earners_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    return earners_by_age_group(_census(spark, folder))


def run_occupation_counts(spark: SparkSession, folder: str) -> DataFrame:
    return occupation_counts(_census(spark, folder))


def run_occupation_filter(spark: SparkSession, folder: str) -> DataFrame:
    return occupation_filter(_census(spark, folder))


def run_value_shares(spark: SparkSession, folder: str) -> DataFrame:
    return value_shares(_census(spark, folder))


def run_hours_by_occupation(spark: SparkSession, folder: str) -> DataFrame:
    return hours_by_occupation(_census(spark, folder))


def run_first_rows(spark: SparkSession, folder: str) -> DataFrame:
    return first_rows(_census(spark, folder))


def run_answers(spark: SparkSession, folder: str) -> DataFrame:
    return answers(_census(spark, folder))


def run_income_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate who earns more than 50K, and report the area under the ROC curve over the people held out."""
    judged = saved(income_model(_census(spark, folder)), "judged-people")
    quality = roc_area(judged, "probability", F.col("salary") == HIGH_INCOME).first()
    print(f"area under the ROC curve over {quality.positives + quality.negatives} held-out people: {quality.area}")
    return judged
