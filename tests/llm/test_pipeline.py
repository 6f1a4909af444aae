"""The pipeline's stages on a small corpus whose right outcome is plain."""

from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm.packing import TOKENIZER
from quarry.llm.tokens import tokenizer_file


def test_stages_keep_what_they_should(spark, tmp_path):
    words = lambda k, n=60: " ".join(f"word{(k * 7919 + i * i * 31 + i) % 9973}" for i in range(n))
    passage = "license terms apply to every copy of this text " * 6
    rows = [
        (1, words(1), "en", "a", 0),
        (2, words(1).replace(" ", "  "), "en", "a", 0),
        (3, words(1, 59) + " other", "en", "a", 0),
        (4, words(2) + ". " + passage, "en", "a", 0),
        (5, words(3) + "! " + passage, "en", "a", 0),
        (6, None, None, None, None),
        (7, "1234 !!", "en", "b", 0),
        (8, words(4), "en", None, 0),
    ]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r.doc_id: r for r in docs.collect()})
    assert [set(x) for x in left] == [{1, 2, 3, 4, 5, 8}, {1, 3, 4, 5, 8}, {1, 4, 5, 8}, {1, 4, 5, 8}]
    assert left[-1][4].text == words(2) + "." and left[-1][8].text == words(4) and left[-1][4].n_chars == len(words(2)) + 1
    packed, library = corpus_pipeline.run(spark, str(tmp_path)).collect(), Tokenizer.from_str(tokenizer_file(TOKENIZER))
    assert {r.doc_id: r.ids for r in packed} == {i: [*library.encode(r.text, add_special_tokens=False).ids, 0] for i, r in left[-1].items()}


def test_a_corpus_without_labels_or_rows(spark, tmp_path):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, _cut string"
    rows = [(1, "some words of a text", None, None, 0, "x"), (2, "!?", None, None, 0, "x"), (3, None, None, None, 0, "x")]
    frame = spark.createDataFrame(rows, schema)
    known = corpus_pipeline.known_language(spark, frame, str(tmp_path))
    assert known.columns == frame.columns and [r.doc_id for r in known.collect()] == [1]
    assert corpus_pipeline.known_language(spark, frame.limit(0), str(tmp_path)).count() == 0
