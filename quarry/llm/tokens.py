"""Token ids of many texts, with the parts between spaces encoded once.

A tokenizer of the kind used here never joins text across certain places, so a text's ids are those of its parts, one
after the other, and a worker encodes each different part once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

from tokenizers import Tokenizer

#: Characters of parts that a worker remembers; then it starts anew.
REMEMBERED_CHARS = 10_000_000
#: Between a visible character and a space: byte-level splitting starts a new word there, whatever surrounds it.
STABLE_CUT = re.compile(r"(?<=\S)(?= )")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names.

    The driver reads it and sends the content along with the tasks.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class PartMemory:
    """Encodes texts part by part and remembers the parts; a subclass says how parts are encoded."""

    def __init__(self) -> None:
        self.ids: dict[str, bytes] = {}
        self.chars = 0

    def encode_new(self, parts: list[str]) -> Iterator[bytes]:
        raise NotImplementedError

    def learn(self, parts: list[list[str]]) -> None:
        """Encode the parts that aren't remembered yet."""
        if self.chars > REMEMBERED_CHARS:
            self.ids.clear()
            self.chars = 0
        new = [x for x in set(chain.from_iterable(parts)) if x not in self.ids]
        self.ids.update(zip(new, self.encode_new(new), strict=True))
        self.chars += sum(map(len, new))

    def encode(self, parts: list[list[str]]) -> list[bytes]:
        """The ids of each list of parts, as little-endian 32-bit integers."""
        self.learn(parts)
        return [b"".join(map(self.ids.__getitem__, x)) for x in parts]


class PartEncoder(PartMemory):
    """Encodes parts with a tokenizer's default handling of special strings."""

    def __init__(self, content: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode_new(self, parts: list[str]) -> Iterator[bytes]:
        for found in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False):
            yield array("I", found.ids).tobytes()


@lru_cache(maxsize=4)
def part_encoder(content: str) -> PartEncoder:
    """One encoder per worker process and tokenizer."""
    return PartEncoder(content)
