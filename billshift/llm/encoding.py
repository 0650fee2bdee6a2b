"""Byte-level BPE ids of whole texts, as the tokenizers library gives them.

The vocabulary is read from the tokenizers library's JSON file and run by
tiktoken, which gives the same ids several times faster.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np

# How byte-level BPE cuts a text into pieces before it merges bytes.
PIECES = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def read_definition(path: str) -> str:
    """The tokenizer's JSON text, read where the job is started."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_characters() -> dict[str, int]:
    """The byte that each character stands for in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, and the other bytes,
    in ascending order, for the characters from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteEncoder:
    """Encodes texts with the vocabulary of a byte-level BPE definition."""

    def __init__(self, definition: str):
        import tiktoken

        parts = json.loads(definition)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        of = byte_characters()
        vocabulary = parts["model"]["vocab"]
        ranks = {bytes(of[c] for c in token): i for token, i in vocabulary.items() if token not in self.special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=self.special)

    def encode(self, text: str) -> np.ndarray:
        """The text's ids as unsigned 32-bit integers; special tokens in it get their own id."""
        if any(s in text for s in self.special):
            return np.asarray(self.encoding.encode(text, allowed_special="all"), dtype="<u4")
        return self.encoding.encode_to_numpy(text, disallowed_special=())


@lru_cache(maxsize=2)
def byte_encoder(definition: str) -> ByteEncoder:
    """The worker's encoder for a definition, kept from task to task."""
    return ByteEncoder(definition)
