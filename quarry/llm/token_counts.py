"""Token counts of whole texts, with huge ones encoded in overlapping chunks.

A chunk that begins in the middle of a word is encoded wrongly at first, and soon falls in step with its predecessor.  The
counts are spliced where a token ends in both chunks and the text itself proves a boundary: a letter or digit before
punctuation, or a visible character before a space.  Byte-level splitting starts anew there, so everything after it has the
same tokens in either chunk.  An overlap without such a place is widened, and so is a chunk that has none at all, so
that no text is encoded over and over.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import texts
from quarry.llm.tokens import STABLE_CUT, PartEncoder, part_encoder, tokenizer_file

TOKENIZER = "byte_bpe_50k.json"
#: Characters of a chunk, and of the first overlap that is tried.
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 64
#: Ends at a proven boundary.  Only letters and punctuation that every version of Unicode knows as such: Latin, Cyrillic, kana,
#: Chinese and Korean letters; ASCII, ideographic and full-width punctuation.
PROVEN = re.compile(
    r"[0-9A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0400-\u0481\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3]"
    r"(?=[!-/:-@\[-`{-~\u3001\u3002\uff01\uff0c\uff1a\uff1b\uff1f])|\S(?= )"
)
#: The number of tokens that a document may have without being marked.
LIMIT = 512


def _token_ends(tokenizer: Tokenizer, text: str, begin: int, end: int) -> np.ndarray:
    """The place in the text where each token of a chunk ends."""
    offsets = tokenizer.encode(text[begin:end], add_special_tokens=False).offsets
    return np.fromiter((x[1] for x in offsets), np.int64, len(offsets)) + begin


def _chunk_end(text: str, begin: int, after: int, size: int) -> int:
    """Where a chunk ends that holds a proven boundary behind ``after``; the end of the text if there is none."""
    end = begin + size
    while end < len(text) and not PROVEN.search(text, after, end):
        after, end = max(after, end - 2), 2 * end - begin
    return min(end, len(text))


def _overlap_begin(text: str, after: int, end: int, width: int) -> int:
    """Where an overlap of at least this width begins that holds a proven boundary."""
    while end - width > after and not PROVEN.search(text, end - width, end):
        width *= 2
    return max(after, end - width)


def count_tokens(tokenizer: Tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """The tokens of one text, encoded chunk by chunk."""
    # A special string within the text is whole in one of two chunks if their overlap is at least as long.
    least = max((len(x.content) for x in tokenizer.get_added_tokens_decoder().values()), default=0)
    overlap, chunk = max(overlap, least), max(chunk, 2 * least)
    total, counted, end = 0, 0, _chunk_end(text, 0, 0, chunk)
    ends = _token_ends(tokenizer, text, 0, end)
    while end < len(text):
        width = overlap
        while True:
            begin = _overlap_begin(text, counted, end, width)
            further = _chunk_end(text, begin, end, end - begin + chunk)
            ahead = _token_ends(tokenizer, text, begin, further)
            places = np.array([x.end() for x in PROVEN.finditer(text, begin, end)], np.int64)
            common = np.intersect1d(np.intersect1d(ends, ahead), places[places > counted])
            if len(common) or begin == counted:
                break
            width = 2 * (end - begin)
        if len(common):
            total += int(np.searchsorted(ends, common[0], "right") - np.searchsorted(ends, counted, "right"))
            counted = int(common[0])
        end, ends = further, ahead
    return total + int(len(ends) - np.searchsorted(ends, counted, "right"))


def _counts(content: str, chunk: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = part_encoder(content)
        for batch in texts.blocks(batches):
            values = [t or "" for t in batch.column("text").to_pylist()]
            parts = [STABLE_CUT.split(t) if len(t) <= chunk else [] for t in values]
            short = [len(x) // 4 for x in encoder.encode(parts)]
            counts = [n if len(t) <= chunk else count_tokens(encoder.tokenizer, t, chunk) for t, n in zip(values, short, strict=True)]
            sizes = np.diff(texts.text_bytes(batch.column("text"))[1])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return run


def token_counts(docs: DataFrame, tokenizer: str, limit: int = LIMIT, chunk: int = CHUNK_CHARS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row, as the tokenizer's library counts the whole text.

    ``tokenizer`` is the content of a byte-level tokenizer file.  NULL and empty texts have no tokens; special strings within texts
    are handled in the library's default way, and none are added.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = docs.mapInArrow(_counts(tokenizer, chunk), "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents."""
    return token_counts(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file(TOKENIZER))
