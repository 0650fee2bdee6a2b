"""The ready-made jobs on a table of odd rows, against plain versions of what they return."""

import hashlib
import os
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
import tokenizers

from billshift.llm import jobs
from tests.llm import documents

TEXTS = [t or "" for t in documents.odd_texts()]
BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Made-up contact and card data.
PERSONAL = "Mail a.b@ex-ample.co.uk or 10.0.0.256 and 10.0.0.25, card 4111 1111 1111 1111 not 4111 1111 1111 1112; +49 (30) 1234-5678, +12 3"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with ascending ids, the last row twice."""
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = documents.table(spark, [*documents.odd_texts(), PERSONAL])
    docs.union(docs.where(f"doc_id = {len(TEXTS)}")).write.parquet(f"{path}/documents.parquet")
    return path


ALL = [*TEXTS, PERSONAL, PERSONAL]
IDS = [*range(len(TEXTS) + 1), len(TEXTS)]


def rows(df, *columns):
    assert df.columns[: len(columns)] == list(columns)
    return Counter(tuple(r)[: len(columns)] for r in df.collect())


def library(name):
    encoder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder.no_truncation()
    encoder.no_padding()
    return encoder


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_copies(spark, folder):
    same = {}
    for i, text in zip(IDS, ALL):
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text), []).append(i)
    expected = Counter()
    for text, ids in same.items():
        for place, i in enumerate(sorted(ids)):
            expected[i, min(ids), len(ids), place == 0, sha(text)] += 1
    assert rows(jobs.exact_copies(spark, folder), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == expected


def test_word_end_bpe(spark, folder):
    encoder = library("word_bpe_49k.json")
    expected = Counter()
    for i, text in zip(IDS, ALL):
        ids = encoder.encode(text, add_special_tokens=False).ids
        expected[i, len(ids), sha(" ".join(map(str, ids))), sha(encoder.decode(ids, skip_special_tokens=False))] += 1
    assert rows(jobs.encoded_fragments(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_token_files_and_packing(spark, folder):
    encoder = library("byte_bpe_50k.json")
    ids = [np.array([*encoder.encode(t, add_special_tokens=False).ids, 0], dtype="<u4") for t in ALL]
    starts = np.cumsum([0, *map(len, ids)])
    expected = Counter((i, int(start), len(own), zlib.crc32(own.tobytes())) for i, start, own in zip(IDS, starts, ids))
    assert rows(jobs.token_files(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32") == expected

    packed = jobs.packed_sequences(spark, folder)
    places = rows(packed, "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
    pieces, expected = Counter(), Counter()
    for doc, piece, start, length, crc, _, _ in places:
        pieces[doc, piece, start, length, crc] += 1
    for i, own in zip(IDS, ids):
        first = len(own) % 2048 or 2048
        for piece, start in enumerate([0, *range(first, len(own), 2048)]):
            part = own[start : start + (2048 if piece else first)]
            expected[i, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert pieces == expected
    # No packing needs fewer sequences than all tokens fill.
    assert len({p[5] for p in places}) == -(-sum(map(len, ids)) // 2048)


def test_personal_data(spark, folder):
    def plausible(kind, found):
        digits = [int(c) for c in found if c.isdigit()]
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        if kind == "card":
            doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    expected = Counter()
    for i, text in zip(IDS, ALL):
        spans = {k: [m.span() for m in re.finditer(p, text) if plausible(k, m[0])] for k, p in BASE.items()}
        listed = ",".join(f"{k}:{a}:{b}" for k, found in spans.items() for a, b in found)
        expected[i, *map(len, spans.values()), sha(listed)] += 1
    found = jobs.personal_data(spark, folder)
    assert rows(found, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == expected


def test_language_scores(spark, folder):
    split = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), t)), None] for t in ALL]
    held_out = [zlib.crc32(str(i).encode()) % 7 == 2 for i in IDS]
    counts = Counter(word for words, out in zip(split, held_out) if not out for word in words)
    total, known = counts.total(), len(counts)
    found = jobs.language_scores(spark, folder)
    exact = rows(found, "doc_id", "held_out", "n_tokens", "n_known", "train_tokens")
    assert exact == Counter((i, out, len(w), sum(x in counts for x in w), total) for i, out, w in zip(IDS, held_out, split))
    base = {r["doc_id"]: r["base_score"] for r in found.collect()}
    for i, words in zip(IDS, split):
        assert base[i] == pytest.approx(sum(log10((counts[x] + 1) / (total + known + 1)) for x in words), rel=1e-6)


def test_fingerprints(spark, folder):
    found = jobs.fingerprints(spark, folder)
    got = rows(found.select("doc_id", "n_chars", "edited_sha256"), "doc_id", "n_chars", "edited_sha256")
    edited = [t[: len(t) - len(t) // 2] + after[: len(t) // 2] for t, after in zip(ALL, [*ALL[1:], ALL[0]])]
    assert got == Counter(zip(IDS, map(len, ALL), map(sha, edited)))
    same = {}
    for r in found.collect():
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
        same.setdefault(ALL[r["doc_id"]], set()).add(r["fingerprint"])
    assert all(len(prints) == 1 for prints in same.values())
