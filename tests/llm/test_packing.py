"""Packing: ids as the tokenizer gives them, gapless sequences, and nearly no waste."""

import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quarry.llm.packing import TOKENIZER, WordIds, fullest, make_plan, packed, run_packed
from quarry.llm.tokens import part_encoder, tokenizer_file

SCHEMA = "doc_id bigint, text string, length string, task string"


def test_fullest_combination_equals_brute_force():
    rng = np.random.default_rng(5)
    for _ in range(200):
        lengths = sorted({int(x): int(rng.integers(1, 4)) for x in rng.integers(1, 30, 4)}.items())
        room = int(rng.integers(0, 70))
        best = max(s for c in product(*(range(n + 1) for _, n in lengths)) if (s := sum(k * x for (k, _), x in zip(lengths, c, strict=True))) <= room)
        chosen = fullest(lengths, room)
        assert sum(k * n for k, n in chosen.items()) == best
        assert all(n <= dict(lengths)[k] for k, n in chosen.items())


def test_plan_places_every_piece_once():
    counts = Counter(np.random.default_rng(2).integers(1, 65, 3000).tolist())
    plan = make_plan(counts, 64)
    assert max(plan.sequence) + 1 >= sum(k * n for k, n in counts.items()) / 64
    assert make_plan({}, 64).length == []


def check(rows, texts, room):
    """Ids, cuts and places of all pieces; gives the number of sequences and of tokens."""
    library = Tokenizer.from_str(tokenizer_file(TOKENIZER))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert by_doc.keys() == texts.keys()
    for i, text in texts.items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        cuts = [ids[k : k + room] for k in range(0, len(ids), room)]
        got = sorted((r.piece, r.start, r.length, r.ids if "ids" in r else r.ids_crc32) for r in by_doc[i])
        assert got == [(k, k * room, len(c), c if "ids" in by_doc[i][0] else zlib.crc32(np.array(c, "<u4").tobytes())) for k, c in enumerate(cuts)]
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= room
    return len(by_sequence), sum(r.length for r in rows)


def test_odd_texts(spark):
    texts = {1: None, 2: "", 3: "Don't  STOP\n\nnow\t1234!!", 4: "a " * 500, 5: "<|endoftext|> x<|startoftext|>", 6: "é é ＡΣ ΟΔΟΣ", 7: "x" * 3000, 8: "\x1c\x85 　b"}
    frame = spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()], SCHEMA)
    rows = packed(frame, tokenizer_file(TOKENIZER), 64).collect()
    assert all(len(r.ids) == r.length for r in rows)
    check(rows, texts, 64)
    assert packed(frame.limit(0), tokenizer_file(TOKENIZER)).count() == 0


def test_words_are_encoded_once_whatever_follows_them():
    """Made-up text: a word before a comma, a full stop or a line break is the same piece as before a space."""
    words = WordIds(part_encoder(tokenizer_file(TOKENIZER)))
    asked, encode_new = [], words.encode_new
    words.encode_new = lambda data, begins, sizes: asked.extend(bytes(data[a : a + n]) for a, n in zip(begins, sizes, strict=True)) or encode_new(data, begins, sizes)
    text = "so a word, a word. a word; a word\na word! don't <|endoftext|>, x\u0301=\u0338 \u0301y  'll 's,'s"
    library = Tokenizer.from_str(tokenizer_file(TOKENIZER))
    for _ in range(2):
        ids, begins = words.encode(pa.array([text, None, text]))
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids * 2
        assert begins.tolist() == [0, len(ids) // 2, len(ids) // 2, len(ids)]
    assert asked.count(b" word") == 1 and len(asked) == len(set(asked))


def test_sample_documents_leave_nearly_no_space(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    sequences, tokens = check(run_packed(spark, sf001).collect(), texts, 2048)
    assert sequences <= -(-tokens // 2048) + 1
