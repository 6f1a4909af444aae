"""Language identification: held-out accuracy on the sample tables, and odd texts."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm.language import identify, learn, ngram_counts, run_identify

SCHEMA = "doc_id bigint, text string, lang string, score string"


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = run_identify(spark, sf001).join(docs, "doc_id")
    right, rows, rejected = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"), F.sum(F.col("rejected").cast("int"))).first()
    assert rows > 200 and right > 0.98 and rejected == 0


def test_texts_are_counted_alone():
    both = ngram_counts(pa.array(["Ab, c", "ünd  ab", None, ""]))
    assert (both[0] == ngram_counts(pa.array(["ab c"]))[0]).all()
    assert (both[1] == ngram_counts(pa.array(["ünd ab"]))[0]).all()
    assert (both[2] == both[3]).all()


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, t, lang, "x") for i in range(30) for lang, t in (("en", f"the cat and the dog {i}"), ("de", f"die katze und der hund {i}"))]
    return learn(spark.createDataFrame([*rows, (99, None, "en", "x"), (98, "le chat", None, "x")], SCHEMA))


def test_odd_texts(spark, model):
    texts = {1: None, 2: "", 3: "123 !?", 4: "the " * 50_000, 5: "катюша ходила", 6: "und der", 7: "THE DOG"}
    found = {r.doc_id: r for r in identify(spark.createDataFrame([(i, t, "fr", "x") for i, t in texts.items()], SCHEMA), model, 0.2).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4, 6, 7)] == ["und", "und", "und", "en", "de", "en"]
    assert [found[i].rejected for i in range(1, 8)] == [True, True, True, False, True, False, False]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_a_language_of_copies_is_learned(spark):
    """Invented texts; one language has many copies of one text, the others have many texts."""
    words = {"en": "the cat and the dog", "de": "die katze und der hund", "fr": "le chat avec le chien"}
    rows = [(i, f"{t} {i}", lang, "x") for i in range(300) for lang, t in words.items()]
    copies = [(i, "un gatto insieme al cane", "it", "x") for i in range(3000)]
    model = learn(spark.createDataFrame(rows + copies, SCHEMA), sample_rows=40)
    assert set(model.languages) == {"de", "en", "fr", "it"} and model.languages.count("it") == 1
    assert identify(spark.createDataFrame(copies[:1], SCHEMA), model).first().lang_pred == "it"


def test_nothing_to_learn_from_and_no_rows(spark, model):
    empty = spark.createDataFrame([], SCHEMA)
    assert identify(empty, model).count() == 0
    assert identify(spark.createDataFrame([(1, "the", "en", "x")], SCHEMA), learn(empty)).first().lang_pred == "und"


def test_unlearned_languages_are_rejected(spark, sf001):
    """Polish, Finnish and Turkish sentences, and letters made up at random for the test."""
    letters = random.Random(3)
    texts = [
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
        "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar. Akıl ve vicdana sahiptirler.",
        " ".join("".join(letters.choices("abcdefghijklmnopqrstuvwxyz", k=letters.randrange(2, 9))) for _ in range(2000)),
    ]
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = identify(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA), learn(docs)).collect()
    assert [x.rejected for x in found] == [True] * 4
