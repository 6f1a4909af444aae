"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, folder of tables) and returns the documents it keeps, with their columns; the last returns
the packed pieces.  Between stages the rows are written as Parquet and read again, so a lost executor costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import exact_duplicates, language, packing, repeated_passages, tokens, weighted_minhash
from quarry.session import saved


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or in no known language."""
    return language.without_unknown(docs, language.learn(docs))


def _kept(docs: DataFrame, groups: DataFrame) -> DataFrame:
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def one_of_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _kept(docs, exact_duplicates.exact_duplicates(docs, exact_duplicates.older_half(docs)))


def one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _kept(docs, weighted_minhash.near_duplicates(docs))


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that repeat from the texts, and count the characters anew."""
    return repeated_passages.without_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.packed(docs, tokens.tokenizer_file(packing.TOKENIZER))


STAGES = [
    ("known language", known_language),
    ("one of equal texts", one_of_equal),
    ("one of similar texts", one_of_similar),
    ("without repeated passages", without_repeats),
    ("packed sequences", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), "pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
