"""Chat transcripts as training windows of a bounded number of tokens.

A window is a span of whole turns, chosen by running token sums.  Windows after the first repeat the system turn
and some of the turns before, for context; only assistant texts that appear for the first time are trained on.
Control strings that stand in a turn's own text are escaped, so a window can always be read back.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import STABLE_CUT, PartEncoder, part_encoder

TOKENIZER = "byte_bpe_50k.json"
#: Tokens of a window, and at most how many of them repeat earlier turns (besides the system turn).
WINDOW_TOKENS = 2048
HISTORY_TOKENS = 512

_TURN = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.S)
_WINDOW = "conv_id bigint, window bigint, text string, n_tokens bigint, repeated_turns int, loss array<struct<start: bigint, stop: bigint>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def escape(text: str) -> str:
    r"""Put one more backslash into every ``<|``, ``<\|``, ..., so that no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def formatted(role: str, text: str) -> tuple[str, int, int]:
    """A turn in the template, and where its text begins and ends."""
    head, body = f"<|role|>{escape(role)}<|text|>", escape(text)
    return f"{head}{body}<|end|>\n", len(head), len(head) + len(body)


def read_turns(window: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a window."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(window)]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(x.to_pylist() for x in batch.columns), strict=True)


def _window(conv_id: int, number: int, turns: list[tuple], repeated: int) -> tuple:
    loss, at = [], 0
    for k, (role, (text, start, stop), _) in enumerate(turns):
        if role == "assistant" and k >= repeated:
            loss.append({"start": at + start, "stop": at + stop})
        at += len(text)
    return conv_id, number, "".join(t[1][0] for t in turns), sum(t[2] for t in turns), repeated, loss


def _conversation(conv_id: int, rows: Iterator[tuple], encoder: PartEncoder, room: int, history: int) -> Iterator[tuple]:
    """The windows of one conversation, whose turns come one by one; only the turns of a window are held."""
    turns, sums, repeated, number, system = [], [0], 0, 0, []
    for k, (_, _, role, text) in enumerate(rows):
        role = role or ""
        shape = formatted(role, text or "")
        new = role, shape, len(encoder.encode([STABLE_CUT.split(shape[0])])[0]) // 4
        if len(turns) > repeated and sums[-1] + new[2] > room:
            yield _window(conv_id, number, turns, repeated)
            spare = min(history, room - new[2] - sum(t[2] for t in system))
            since = bisect_left(sums, sums[-1] - max(spare, 0))
            turns = system + turns[max(since, len(system)) :]
            repeated, number, sums = len(turns), number + 1, [0]
            for turn in turns:
                sums.append(sums[-1] + turn[2])
        if k == 0 and role == "system":
            system = [new]
        turns.append(new)
        sums.append(sums[-1] + new[2])
    yield _window(conv_id, number, turns, repeated)


def _windows(content: str, room: int, history: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held = part_encoder(content), []
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int32(), _SPANS]
        names = ["conv_id", "window", "text", "n_tokens", "repeated_turns", "loss"]

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held, strict=True), types, strict=True)], names)

        for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
            for window in _conversation(conv_id, rows, encoder, room, history):
                held.append(window)
                if len(held) == 256:
                    yield batch()
                    held.clear()
        if held:
            yield batch()

    return run


def windows(turns: DataFrame, tokenizer: str, room: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """Training windows: ``conv_id, window, text, n_tokens, repeated_turns, loss``.

    ``turns`` has ``conv_id, turn, role, text``; a conversation's rows are ordered by turn (NULL first), then role and text, and
    repeated rows are turns of their own.  NULL roles and texts are empty; rows without conv_id form one conversation.  ``loss`` holds the
    character spans to train on, ``repeated_turns`` counts the turns at the beginning that an earlier window has.  A turn that
    alone exceeds ``room`` gets a window that does too.  Turns stream through a task, so a conversation may have any length.
    """
    turns = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), "role", "text")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_windows(tokenizer, room, history), _WINDOW)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for conv_id, found in groupby(_rows(batches), itemgetter(0)):
        turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
        for _, _, text, repeated, spans in found:
            chars += len(text)
            for role, said in read_turns(text)[repeated:]:
                turns.update(f"{role}\n{said}\n".encode())
                n_turns += 1
            for span in spans:
                said = unescape(text[span["start"] : span["stop"]])
                loss.update(said.encode())
                loss_chars += len(said)
        rows.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
    if rows:
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def digests(found: DataFrame) -> DataFrame:
    """What each conversation's windows say when read back: ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.

    Every turn counts once, as role, line break, text, line break; loss is all text that is trained on.
    """
    found = found.select("conv_id", "window", "text", "repeated_turns", "loss").repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return found.mapInArrow(_digests, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
