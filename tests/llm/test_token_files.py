"""Token files: the library's ids, order and starts over all files, and reads that skip what can't match."""

import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from quarry.llm.token_files import END_ID, TOKENIZER, read_token_files, run_token_files, with_starts, write_token_files
from quarry.llm.tokens import tokenizer_file


def check(rows, texts):
    """``rows``: id, start, number of ids and the ids or their checksum."""
    library, start = Tokenizer.from_str(tokenizer_file(TOKENIZER)), 0
    assert [r[0] for r in sorted(rows)] == sorted(texts)
    for doc_id, at, n_tokens, ids in sorted(rows):
        want = [*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, END_ID]
        assert (at, n_tokens) == (start, len(want))
        assert ids == (want if isinstance(ids, list) else zlib.crc32(np.array(want, "<u4").tobytes())), repr(texts[doc_id])[:80]
        start += n_tokens


def test_made_up_texts(spark, tmp_path):
    rng = random.Random(1)
    signs = ["a", "Be", " ", " ", "  ", "\n", "\t", "　", "\x85", "\x1c", "'s", "1", "é", "<|endoftext|>", "中", "!", "”", "😀", "\x01"]
    texts = [None, "", " ", "   ", "中文" * 5000, "x" * 9000] + ["".join(rng.choices(signs, k=rng.randint(1, 14))) for _ in range(1500)]
    frame = spark.createDataFrame([(i * 7 % 1506, t, 0, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, part int, ids string")
    path = str(tmp_path / "tokens")
    write_token_files(frame.repartition(5), tokenizer_file(TOKENIZER), path)
    stored = read_token_files(spark, path)
    check([tuple(r) for r in with_starts(stored, path).collect()], {r.doc_id: r.text for r in frame.collect()})
    files = sorted(Path(path).glob("*.orc"))
    ids = [orc.read_table(f)["doc_id"].to_pylist() for f in files]
    assert [i for x in ids for i in x] == list(range(1506))

    write_token_files(frame.limit(0), tokenizer_file(TOKENIZER), path + "-empty")
    assert with_starts(read_token_files(spark, path + "-empty"), path + "-empty").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sample_documents(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    check([tuple(r) for r in run_token_files(spark, folder).collect()], {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()})


def test_search_reads_few_row_groups(spark, tmp_path):
    path = str(tmp_path / "tokens")
    docs = spark.range(0, 60_000, 2).selectExpr("id as doc_id", "repeat(cast(id as string), 20) as text")
    write_token_files(docs, tokenizer_file(TOKENIZER), path)

    def rows_read(condition):
        found = read_token_files(spark, path).where(condition)
        count = len(found.collect())
        plan = found._jdf.queryExecution().executedPlan()
        scan = plan.collectLeaves().head()
        return count, scan.metrics().apply("numOutputRows").value()

    count, read = rows_read("doc_id = 31000")
    assert count == 1 and read <= 1024
    # The id would lie within a row group, but the Bloom filter says that it isn't there.
    assert rows_read("doc_id = 31001") == (0, 0)
