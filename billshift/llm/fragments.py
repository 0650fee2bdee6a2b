"""BPE with word ends: encoding by forced boundaries, and decoding.

Two bytes that stand side by side in no token of the vocabulary can never be
merged, so a word may be cut between them for certain.  The fragments are
encoded independently and their ids concatenated, which gives what encoding
the whole word gives; fragments recur far more often than words.

Texts: null counts as empty, and an empty text has no ids.  Repeated rows are
encoded one by one, an empty table gives an empty table, and the result holds
only the named columns, so other columns of the input can't clash with them.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billshift.llm.common import map_rows
from billshift.llm.encoding import byte_characters

WORD_END = "</w>"
# Stands for the word end among bytes; no UTF-8 text contains it.
END_BYTE = b"\xff"
# Distinct words and fragments a worker remembers before it starts afresh.
REMEMBERED = 300_000


# str.split() also cuts at these four, which aren't white space in Unicode.
SEPARATORS = re.compile("[\x1c-\x1f]")
SPACES = re.compile(r"(?:(?![\x1c-\x1f])\s)+")


def normalized(text: str) -> str:
    """Composed and in lower case, character by character."""
    if text.isascii():
        return text.lower()
    # Elsewhere lower() gives a capital sigma at a word's end its final form.
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class FragmentEncoder:
    """Encodes and decodes with a tokenizers definition whose tokens mark word ends."""

    def __init__(self, definition: str):
        import regex
        import tiktoken

        parts = json.loads(definition)
        added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.added = added
        self.at_added = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        self.pieces = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

        vocabulary = {t: i for t, i in parts["model"]["vocab"].items() if t not in added}
        of = byte_characters()
        as_bytes = {
            i: bytes(of[c] for c in t.removesuffix(WORD_END)) + END_BYTE * t.endswith(WORD_END)
            for t, i in vocabulary.items()
        }
        self.joined = {pair for token in as_bytes.values() for pair in zip(token, token[1:])}
        # A word's last byte first joins its end mark; from there on, merges follow the vocabulary's order.
        order = sorted(as_bytes, key=lambda i: (len(as_bytes[i].removesuffix(END_BYTE)) > 1, i))
        ranks = {END_BYTE: 0} | {as_bytes[i]: rank for rank, i in enumerate(order, 1)}
        self.id_of_rank = {ranks[b]: i for i, b in as_bytes.items()}
        missing = [bytes([b]) for b in range(256) if bytes([b]) not in ranks]
        ranks |= {b: len(ranks) + i for i, b in enumerate(missing)}
        self.merge = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._encode_single_piece
        self.tokens = {i: t for t, i in (vocabulary | added).items()}
        self.of_fragment: dict[bytes, list[int]] = {}
        self.of_unit: dict[str, list[int]] = {}

    def fragments(self, word: bytes) -> list[bytes]:
        """The word, cut between bytes that no token holds side by side."""
        joined = self.joined
        cuts = [i for i, pair in enumerate(zip(word, word[1:]), 1) if pair not in joined]
        if not cuts:
            return [word]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def _unit(self, unit: str) -> list[int]:
        """Ids of a run of text without white space or special tokens."""
        ids: list[int] = []
        known = self.of_fragment
        unit = normalized(unit)
        for piece in [unit] if unit.isalpha() else self.pieces.findall(unit):
            for fragment in self.fragments(piece.encode() + END_BYTE):
                found = known.get(fragment)
                if found is None:
                    found = [self.id_of_rank[r] for r in self.merge(fragment)]
                    if len(known) > REMEMBERED:
                        known.clear()
                    known[fragment] = found
                ids += found
        return ids

    def encode(self, text: str) -> list[int]:
        """The text's ids; special tokens standing in it get their own id."""
        if self.at_added is not None and any(t in text for t in self.added):
            parts = self.at_added.split(text)
            return [i for part in parts for i in ([self.added[part]] if part in self.added else self.encode(part))]
        ids: list[int] = []
        known = self.of_unit
        for unit in SPACES.split(text) if SEPARATORS.search(text) else text.split():
            found = known.get(unit)
            if found is None:
                found = self._unit(unit)
                if len(known) > REMEMBERED:
                    known.clear()
                if len(unit) < 100:
                    known[unit] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> str:
        """The tokens of the ids, joined by spaces; the definition names no other decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def fragment_encoder(definition: str) -> FragmentEncoder:
    return FragmentEncoder(definition)


def encode_and_decode(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode its ids again.

    Returns ``doc_id``, ``ids`` (array of int) and ``decoded`` (string), one
    row per input row.
    """

    def rows(batches: Iterator[dict]):
        coder = fragment_encoder(definition)
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = coder.encode(text)
                yield doc, ids, coder.decode(ids)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return map_rows(texts, rows, "doc_id long, ids array<int>, decoded string", batch=500)
