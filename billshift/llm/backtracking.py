"""Byte-level BPE by backtracking over longest matches, and decoding.

An automaton finds, for every place in a piece of text, the longest token
that starts there.  The encoder takes it if it goes with the token before,
tries the token's shorter prefixes if not, and gives back the last token when
none of them fits; places that led nowhere are never entered again, so the
work grows with the piece's length.  Two tokens go together when merging
their joined bytes by rank gives the same two tokens, which is remembered.  A
sequence of which all neighbours go together is the one that merging the
whole piece gives.

Texts: null counts as empty, and an empty text has no ids.  Repeated rows are
encoded one by one, an empty table gives an empty table, and the result holds
only the named columns, so other columns of the input can't clash with them.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billshift.llm.common import map_rows

# How a text is split into pieces, which are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Distinct pieces, and pairs of tokens, that a worker remembers before it starts afresh.
REMEMBERED = 1_000_000


def characters(of_class: str) -> set[str]:
    """The characters that tiktoken counts to a class of a split pattern, such as ``\\p{L}``."""
    import tiktoken

    single = {bytes([b]): b for b in range(256)}
    found = tiktoken.Encoding("class", pat_str=of_class, mergeable_ranks=single, special_tokens={})
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    blocks = (every[i : i + 50_000] for i in range(0, len(every), 50_000))
    return {c for block in blocks for c in bytes(found.encode_ordinary(block)).decode()}


@lru_cache(maxsize=1)
def disputed_characters() -> tuple[frozenset[str], dict[int, str]]:
    """Characters that the regex package and tiktoken class differently, and for each a stand-in of tiktoken's class.

    The two follow different versions of Unicode, so this concerns characters that the newer one has added.
    """
    import regex

    letters, digits = characters(r"\p{L}"), characters(r"\p{N}")
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    disputed = letters.symmetric_difference(regex.findall(r"\p{L}", every))
    disputed |= digits.symmetric_difference(regex.findall(r"\p{N}", every))
    return frozenset(disputed), {ord(c): "é" if c in letters else "0" if c in digits else "!" for c in disputed}


class BacktrackingEncoder:
    """Encodes and decodes with a file of ranks: a base64 token and its rank a line."""

    def __init__(self, ranks: str):
        import ahocorasick
        import regex

        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.sizes = list(map(len, self.tokens))
        # For each token the longest other one that it starts with.
        self.shorter = [
            next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), -1)
            for token in self.tokens
        ]
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            # Latin-1 gives each byte the character of its number.
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.split = regex.compile(SPLIT).findall
        self.known: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}
        self.made_of: dict[int, tuple[int, int]] = {}

    def halves(self, token: int) -> tuple[int, int]:
        """The two tokens that merging joins last to make this one: neighbours of lowest rank go first."""
        found = self.made_of.get(token)
        if found is None:
            whole, ranks = self.tokens[token], self.ranks
            parts = [whole[i : i + 1] for i in range(len(whole))]
            while len(parts) > 2:
                joined = [ranks.get(a + b, token) for a, b in zip(parts, parts[1:])]
                at = joined.index(min(joined))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            found = self.made_of[token] = (ranks[parts[0]], ranks[parts[1]])
        return found

    def go_together(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens as they are, side by side.

        The merges are taken back, last one first.  Whenever the tokens that
        then meet could have been joined before the merge just taken back, they
        would have been.  Of equal merges the left one comes first.
        """
        asked = left * len(self.tokens) + right
        tokens, sizes, known = self.tokens, self.sizes, self.ranks
        next_merge = len(known)
        while True:
            if known.get(tokens[left] + tokens[right], next_merge) < next_merge:
                found = False
                break
            if sizes[left] > 1 and (left > right or sizes[right] == 1):
                next_merge, left = left, self.halves(left)[1]
            elif sizes[right] > 1:
                next_merge, right = right + 1, self.halves(right)[0]
            else:
                found = True
                break
        if len(self.pairs) > REMEMBERED:
            self.pairs.clear()
        self.pairs[asked] = found
        return found

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        sizes, pairs, count, length = self.sizes, self.pairs, len(self.tokens), len(piece)
        longest = [0] * length
        for last, token in self.automaton.iter(piece.decode("latin-1")):
            longest[last + 1 - sizes[token]] = token
        ids: list[int] = []
        leads_nowhere = set()
        at, before, token = 0, -1, longest[0]
        while True:
            end = at + sizes[token]
            if end not in leads_nowhere:
                fits = before < 0 or pairs.get(before * count + token)
                if fits or fits is None and self.go_together(before, token):
                    ids.append(token)
                    if end == length:
                        return ids
                    at, before, token = end, token, longest[end]
                    continue
            token = self.shorter[token]
            if token < 0:
                # Nothing fits here: go back to the token before, which the next turn will shorten.
                leads_nowhere.add(at)
                token = ids.pop()
                at -= sizes[token]
                before = ids[-1] if ids else -1

    def pieces(self, text: str) -> list[str]:
        if text.isascii():
            return self.split(text)
        disputed, stand_ins = disputed_characters()
        if disputed.isdisjoint(text):
            return self.split(text)
        found, at = [], 0
        for piece in self.split(text.translate(stand_ins)):
            found.append(text[at : at + len(piece)])
            at += len(piece)
        return found

    def encode(self, text: str) -> np.ndarray:
        """The text's ids; strings of special tokens in it are ordinary text."""
        pieces, known = self.pieces(text), self.known
        found = list(map(known.get, pieces))
        if None in found:
            for i, ids in enumerate(found):
                if ids is None:
                    piece = pieces[i]
                    # The same new piece may have come before in this text.
                    found[i] = ids = known.get(piece) or np.array(self.encode_piece(piece.encode()), "<i4").tobytes()
                    if len(piece) < 100:
                        known[piece] = ids
            if len(known) > REMEMBERED:
                known.clear()
        return np.frombuffer(b"".join(found), "<i4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def backtracking_encoder(ranks: str) -> BacktrackingEncoder:
    """The worker's encoder for a file of ranks, kept from task to task."""
    return BacktrackingEncoder(ranks)


def encode_and_decode_bytes(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode its ids again.

    Returns ``doc_id``, ``ids`` (array of int) and ``decoded`` (binary), one
    row per input row.
    """

    def rows(batches: Iterator[dict]):
        coder = backtracking_encoder(ranks)
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = coder.encode(text)
                yield doc, ids, coder.decode(ids)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return map_rows(texts, rows, "doc_id long, ids array<int>, decoded binary", batch=500)
