"""Token counts against the tokenizer library on whole texts."""

import random
import time

from tokenizers import Tokenizer

from quarry.llm.token_counts import TOKENIZER, count_tokens, run_token_counts, token_counts
from quarry.llm.tokens import tokenizer_file

SCHEMA = "doc_id bigint, text string, n_tokens string, n_bytes string"


def test_chunks_add_up_to_the_whole_text():
    content, rng = tokenizer_file(TOKENIZER), random.Random(11)
    library = Tokenizer.from_str(content)
    pieces = ["the", " ", "  ", "\n", " \n ", "don't", "we'll", "1234", "été", "日本語", "...", "<|endoftext|>", "\t", "xyz" * 30, "\x1c", "。", "汉字，", "x'll", "'s", "|>", "e\u0301", "ก็", " "]
    for _ in range(150):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(120)))
        expected = len(library.encode(text, add_special_tokens=False))
        for chunk, overlap in ((7, 1), (40, 3), (200, 16)):
            assert count_tokens(library, text, chunk, overlap) == expected, repr(text)


def test_documents_and_odd_texts(spark, sf001):
    library = Tokenizer.from_str(tokenizer_file(TOKENIZER))
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    expected = {r.doc_id: len(library.encode(r.text or "", add_special_tokens=False)) for r in docs.collect()}
    found = run_token_counts(spark, sf001).collect()
    assert {r.doc_id: r.n_tokens for r in found} == expected
    assert all(r.over_limit == (r.n_tokens > 512) for r in found)
    odd = {1: None, 2: "", 3: "é", 4: " a" * 50_000, 5: "a" * 9_000}
    found = {r.doc_id: r for r in token_counts(spark.createDataFrame([(i, t, "x", "y") for i, t in odd.items()], SCHEMA), tokenizer_file(TOKENIZER), chunk=1000).collect()}
    assert [(found[i].n_bytes, found[i].n_tokens) for i in (1, 2, 4)] == [(0, 0), (0, 0), (100_000, 50_000)]
    assert found[3].n_bytes == 2 and found[5].n_tokens == len(library.encode(odd[5]))


def test_long_texts_without_spaces_take_time_in_proportion():
    library, rng = Tokenizer.from_str(tokenizer_file(TOKENIZER)), random.Random(5)
    letters = "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(400_000))
    for text in (letters, "，".join(letters[i : i + 50] for i in range(0, len(letters), 50)), letters[:150_000] + "。" + letters[150_000:]):
        start = time.perf_counter()
        expected = len(library.encode(text, add_special_tokens=False))
        middle = time.perf_counter()
        assert count_tokens(library, text) == expected
        assert time.perf_counter() - middle < 3 * (middle - start) + 1
