"""Token ids of a corpus in ORC files, in order of document id.

Each file holds a contiguous range of documents.  The ids are a run-length encoded integer column; every stripe has an index of
its row groups and a Bloom filter on the document ids, so many tasks can read one file, and a search for some documents
skips the stripes and row groups that can't hold them.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import texts
from quarry.llm.tokens import PartEncoder, part_encoder, tokenizer_file
from quarry.session import saved, scratch_path

TOKENIZER = "byte_bpe_50k.json"
#: The id that ends a document.
END_ID = 2
#: Stripes are read by different tasks; a row group is the least that a search reads.
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(16 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
#: Ids that a worker remembers; then it starts anew.
REMEMBERED_IDS = 8_000_000
#: Longer pieces of text aren't remembered.
LONGEST_PIECE = 256
#: White-space characters by the number of their UTF-8 bytes, each as one number.
_BLANKS = {n: [int.from_bytes(b) for c in range(0x3001) if chr(c).isspace() and len(b := chr(c).encode()) == n] for n in (1, 2, 3)}

_STORED = "doc_id bigint, part int, at bigint, n_tokens bigint, ids array<int>"


def _token_bytes(encoder: PartEncoder) -> np.ndarray:
    """How many bytes of text each id stands for: byte-level pieces have one character for every byte."""
    tokenizer = encoder.tokenizer
    sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for piece, number in tokenizer.get_vocab().items():
        sizes[number] = len(piece)
    for number, token in tokenizer.get_added_tokens_decoder().items():
        sizes[number] = len(token.content.encode())
    return sizes


class PieceIds:
    """Ids of the pieces that texts are made of, each encoded once and kept end to end in one array.

    Texts are cut only where byte-level splitting starts anew whatever stands around: before a space next to a visible character,
    around a single line break, and before punctuation after a letter or digit (unless a special token holds that sign).
    Remembered pieces are found by a 64-bit hash.
    """

    def __init__(self, encoder: PartEncoder) -> None:
        self.encoder, self.token_bytes = encoder, _token_bytes(encoder)
        signs = np.arange(128, dtype=np.uint8)
        self.visible, self.letter = np.zeros(256, bool), np.zeros(256, bool)
        self.visible[33:127] = True
        # First bytes of characters none of which is white space.
        self.opens = self.visible.copy()
        self.opens[0xC3:0xE0] = self.opens[0xE4:0xF5] = True
        self.letter[:128] = [chr(x).isalnum() for x in signs]
        kept = "'" + "".join(t.content for t in encoder.tokenizer.get_added_tokens_decoder().values())
        self.punctuation = self.visible & ~self.letter & ~np.isin(np.arange(256), [ord(c) for c in kept if c.isascii()])
        self.clear()

    def clear(self) -> None:
        self.hashes, self.begins, self.sizes = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def cut(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the pieces of texts begin; ``at`` is where the texts do."""
        starts, visible = np.zeros(len(data) + 1, bool), self.visible[data]
        # A neighbour in another text does no harm, since a piece begins there anyway.
        starts[1:-2] = (data[1:-1] == 32) & (visible[:-2] | self.opens[data[2:]])
        starts[1:-1] |= self.letter[data[:-1]] & self.punctuation[data[1:]]
        line = np.flatnonzero((data[1:-1] == 10) & visible[:-2] & visible[2:]) + 1
        line = line[~np.isin(line, at) & ~np.isin(line + 1, at)]
        starts[line] = starts[line + 1] = True
        starts[at] = True
        return np.flatnonzero(starts[:-1])

    def encode_new(self, data: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode new pieces: all ids, where each piece's begin, and how many there are.

        They stand in one text with line breaks between them, whose ids belong to no piece.
        """
        ends = np.cumsum(sizes + 1)
        text = np.full(int(ends[-1]), 10, np.uint8)
        inside = np.ones(len(text), bool)
        inside[ends - 1] = False
        text[inside] = data[_ranges(begins, sizes)]
        (found,) = self.encoder.tokenizer.encode_batch_fast([text[:-1].tobytes().decode()], add_special_tokens=False)
        ids = np.array(found.ids, np.uint32)
        upto = np.concatenate([[0], np.cumsum(self.token_bytes[ids])])
        first, last = np.searchsorted(upto, ends - sizes - 1), np.searchsorted(upto, ends - 1)
        return ids, first, last - first

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text begins (one more entry at the end)."""
        if len(self.ids) > REMEMBERED_IDS:
            self.clear()
        data, at = texts.text_bytes(column)
        if not len(data):
            return np.empty(0, np.uint32), at
        begins = self.cut(data, at)
        sizes = np.diff(np.append(begins, len(data)))
        hashes = _hashes(data, begins, sizes)
        distinct, sample, numbers = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        inner = place < len(self.hashes)
        new[inner] = self.hashes[place[inner]] != distinct[inner]
        if new.any():
            where = sample[new]
            begin, size = begins[where], sizes[where]
            # White space at a piece's ends (other than one space before it) would join the line breaks.
            text_begin = begin + (data[begin] == 32) * (size > 1)
            plain = ~(_blank(data, text_begin) | _blank(data, begin + size, ending=True))
            first, count, found, total = np.zeros(len(where), np.int64), np.zeros(len(where), np.int64), [self.ids], len(self.ids)
            for group in [np.flatnonzero(plain), *np.flatnonzero(~plain)[:, None]]:
                if len(group):
                    ids, first[group], count[group] = self.encode_new(data, begin[group], size[group])
                    first[group] += total
                    found.append(ids)
                    total += len(ids)
            self.ids = np.concatenate(found)
            known = [np.insert(old, place[new], x) for old, x in zip((self.hashes, self.begins, self.sizes), (distinct[new], first, count), strict=True)]
            self.hashes, self.begins, self.sizes = known
            place = np.searchsorted(self.hashes, distinct)
        numbers = place[numbers]
        counts = self.sizes[numbers]
        upto = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[_ranges(self.begins[numbers], counts)], upto[np.searchsorted(begins, at)]


def _blank(data: np.ndarray, places: np.ndarray, ending: bool = False) -> np.ndarray:
    """Whether a white-space character begins at each place, or ends there."""
    out = np.zeros(len(places), bool)
    for width, codes in _BLANKS.items():
        code = np.zeros(len(places), np.int64)
        for k in range(width):
            code = code << 8 | data[np.minimum(places + (k - width if ending else k), len(data) - 1)]
        out |= np.isin(code, codes)
    return out


def _ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1]) + np.repeat(begins - ends + sizes, sizes)


def _hashes(data: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each piece; long pieces get one of their own each time."""
    up, down = texts.powers(len(data))
    sums = np.add.reduceat((data + np.uint64(1)) * up, begins) * down[begins]
    long = np.flatnonzero(sizes > LONGEST_PIECE)
    sums[long] = np.random.default_rng(len(data)).integers(0, 1 << 63, len(long), np.uint64)
    return texts.mix(sums)


def _encoded(content: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, part, before = PieceIds(part_encoder(content)), TaskContext.get().partitionId(), 0
        for batch in texts.blocks(batches):
            ids, begins = pieces.encode(batch.column("text"))
            ids = np.insert(ids, begins[1:], end_id).astype(np.int32)
            begins = begins + np.arange(len(begins))
            columns = {
                "doc_id": batch.column("doc_id"),
                "part": pa.array(np.full(len(batch), part, np.int32)),
                "at": pa.array(begins[:-1] + before),
                "n_tokens": pa.array(np.diff(begins)),
                "ids": pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(ids)),
            }
            before += int(begins[-1])
            yield pa.RecordBatch.from_pydict(columns)

    return run


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode every text and write the ids to new ORC files in the folder ``path``.

    A document is its text's ids, as the tokenizer's library gives them for the whole text, and ``end_id``; NULL and empty texts have
    the end id alone.  ``tokenizer`` is the content of a byte-level tokenizer file.  Documents are in ascending order of ``doc_id``
    (NULL first) from file to file and within each; rows that repeat a ``doc_id`` are all kept, next to each other.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(_encoded(tokenizer, end_id), _STORED).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """What ``write_token_files`` wrote: ``doc_id, part, at, n_tokens, ids``.

    ``part`` numbers the files in order, and ``at`` counts the ids before the document in its file.  Filters on ``doc_id`` skip
    whole files, stripes and row groups.
    """
    return spark.read.schema(_STORED).orc(path)


def with_starts(rows: DataFrame, path: str) -> DataFrame:
    """Rows with ``part`` and ``at`` get ``start``, the number of ids of all documents before, in their place.

    Only the files' sizes are summed up over the corpus, one row for each file.
    """
    sizes = read_token_files(rows.sparkSession, path).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = saved(sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before")), "file-starts")
    kept = [c for c in rows.columns if c not in ("part", "at")]
    return rows.join(before, "part").select(kept[0], (F.col("before") + F.col("at")).alias("start"), *kept[1:])


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with a checksum in place of their ids."""
    for batch in batches:
        ids = batch.column("ids")
        data, at = ids.flatten().to_numpy().astype("<u4"), ids.offsets.to_numpy() - ids.offsets[0].as_py()
        sums = [zlib.crc32(data[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
        yield batch.set_column(batch.schema.get_field_index("ids"), "ids_crc32", pa.array(sums, pa.int64()))


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents, read them back, and give each document's place and checksum."""
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file(TOKENIZER), path)
    sums = read_token_files(spark, path).mapInArrow(_checksums, "doc_id bigint, part int, at bigint, n_tokens bigint, ids_crc32 bigint")
    return with_starts(sums, path)
