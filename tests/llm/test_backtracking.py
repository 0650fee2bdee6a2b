"""The backtracking encoder gives tiktoken's ids, and its ids give back the text."""

import hashlib
import os
import random

import pytest
import tiktoken

from billshift.llm.backtracking import SPLIT, BacktrackingEncoder, encode_and_decode_bytes
from billshift.llm.jobs import encoded_bytes
from tests.llm import documents


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(ranks):
    known = BacktrackingEncoder(ranks).ranks
    return tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=known, special_tokens={})


def test_ids_equal_the_librarys(ranks, library):
    coder, rng = BacktrackingEncoder(ranks), random.Random(3)
    # The last two characters of the second alphabet are newer than tiktoken's version of Unicode.
    alphabets = ["ab", "aeiou 's'll", "==== -_\n\t", "日本🎉é ́½x࢏౜", "0123456789 ", "the and ing"]
    for _ in range(5000):
        text = "".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randint(0, 60)))
        assert coder.encode(text).tolist() == library.encode_ordinary(text)
        assert coder.decode(coder.encode(text)) == text.encode()


def test_a_long_piece_takes_linear_work(ranks):
    coder = BacktrackingEncoder(ranks)
    calls = []
    plain = coder.go_together
    coder.go_together = lambda left, right: calls.append(1) or plain(left, right)
    counts = []
    for length in (2_000, 20_000):
        calls.clear()
        coder.encode_piece(b"aaaaab" * length)
        counts.append(len(calls))
    assert counts[1] < 11 * counts[0]


def test_odd_texts_and_repeated_rows(spark, ranks, library):
    texts = documents.odd_texts() + ["<|endoftext|> said", "one"]
    found = encode_and_decode_bytes(documents.table(spark, texts), ranks).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
    assert encode_and_decode_bytes(documents.table(spark, texts).limit(0), ranks).count() == 0


def test_job_returns_digests(spark, library, scratch):
    texts = documents.odd_texts()
    documents.table(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    digest = lambda data: hashlib.sha256(data).hexdigest()
    expected = []
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        expected.append((i, len(ids), digest(" ".join(map(str, ids)).encode()), digest((text or "").encode())))
    found = encoded_bytes(spark, scratch)
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert sorted(map(tuple, found.collect())) == expected
