r"""Personal data: patterns propose spans, validators confirm them, context weighs them.

Kinds, in the order in which spans are listed:

- ``email``, ``ip`` (each part at most 255), ``card`` (13 to 19 digits that
  pass the Luhn check) and ``phone`` (a plus sign and 9 to 15 digits).  A
  validated span of these kinds always stays.
- ``iban``: country code, two check digits and 11 to 30 further characters
  that pass the mod-97 check.
- ``ssn``: three, two and four digits joined by hyphens, none of the groups
  all zeros.  Many part numbers look the same, so it stays only if a word such
  as "social" or "SSN" stands near it.

A span's score starts from its kind, rises for a validator that rarely passes
by chance and for context words near by, and falls for words that speak against
it ("order", "version").  Spans of one kind don't overlap; those of different
kinds may.  Offsets count code points, the end is exclusive.

Null and empty texts have no spans, texts are searched whole, repeated rows are
searched one by one, and an empty table gives an empty table.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billshift.llm.common import map_rows, ship_package

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn")

# Possessive parts and look-behinds keep the search linear on very long runs of one kind of character.
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
SSN = re.compile(r"(?<![0-9-])(?!000)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

# Score before context: how seldom text passes the pattern and validator by chance.
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "ssn": 0.3}
FOR = {
    "email": re.compile(r"\b(?:e-?mail|contact|write|mailto)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|host|server|client)\b", re.I),
    "card": re.compile(r"\b(?:card|credit|visa|mastercard|payment|pay)\b", re.I),
    "phone": re.compile(r"\b(?:phone|call|tel|mobile|fax|whatsapp)\b", re.I),
    "iban": re.compile(r"\b(?:iban|bank|account|transfer)\b", re.I),
    "ssn": re.compile(r"\b(?:ssn|social|security)\b", re.I),
}
AGAINST = re.compile(r"\b(?:order|version|part|serial|example|isbn)\b", re.I)
NEAR = 50
CONTEXT_WEIGHT = 0.3
KEEP_FROM = 0.5


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def passes_mod97(iban: str) -> bool:
    turned = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """As a search for local part, ``@`` and domain, but started from each ``@``."""
    free = 0
    for found in AT_DOMAIN.finditer(text):
        start = found.start()
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < found.start():
            yield start, found.end()
            free = found.end()


def _spans(text: str, digits_in: bool) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    if not digits_in:
        return
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() >= 13 else ""
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", m.start(), m.end()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                yield "phone", m.start(), m.end()
    at = 0
    while m := IBAN.search(text, at):
        number = m[0]
        at = m.start() + 1  # another number may start within what only looked like one
        while number:  # words in capitals or another number may follow the number
            if len(number.replace(" ", "")) >= 15 and passes_mod97(number.replace(" ", "")):
                at = m.start() + len(number)
                yield "iban", m.start(), at
                break
            number = number.rpartition(" ")[0]
    for m in SSN.finditer(text):
        yield "ssn", m.start(), m.end()


DIGIT = re.compile("[0-9]")


def personal_spans(text: str) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` of each span, by kind and then start."""
    found = []
    for kind, start, end in _spans(text, DIGIT.search(text) is not None):
        around = text[max(0, start - NEAR) : start] + " " + text[end : end + NEAR]
        weight = bool(FOR[kind].search(around)) - bool(AGAINST.search(around))
        score = min(1.0, max(0.0, PRIOR[kind] + CONTEXT_WEIGHT * weight))
        if kind in BASE_KINDS or score >= KEEP_FROM:
            found.append((kind, start, end, round(score, 2)))
    return found


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans``, an array of (kind, start, end, score), for every row."""

    def rows(batches: Iterator[dict]):
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                spans = personal_spans(text)
                yield doc, [dict(zip(("kind", "start", "end", "score"), s)) for s in spans]

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return map_rows(texts, rows, "doc_id long, spans array<struct<kind: string, start: int, end: int, score: double>>")


def masked_text(text: str) -> str:
    """The text with each stretch of personal data replaced by its kind, such as ``[EMAIL]``."""
    parts, at = [], 0
    for start, end, kind in sorted((s, -e, k) for k, s, e, _ in personal_spans(text)):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, -end)
    return "".join(parts) + text[at:]


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data masked in ``text_col``; null texts stay null, other columns as they are."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(masked_text, na_action="ignore")

    ship_package(docs.sparkSession)
    return docs.withColumn(text_col, mask(text_col))
