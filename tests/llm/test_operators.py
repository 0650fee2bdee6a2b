"""Each corpus operator against a plain version of its rule, on small odd tables."""

import hashlib
import os
import re
import zlib
from collections import Counter
from itertools import combinations
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from billshift.llm import components, token_files
from billshift.llm.encoding import read_definition
from billshift.llm.exact import mark_copies
from billshift.llm.fragments import encode_and_decode
from billshift.llm.language_model import score_texts
from billshift.llm.near import near_duplicates
from billshift.llm.packing import pack, plan_sequences, token_pieces
from billshift.llm.pii import find_personal_data, masked_text, passes_mod97, personal_spans
from billshift.llm.quality import score_quality, train_quality
from billshift.llm.sketches import SENTENCE, compare_with_edits
from billshift.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tests.llm import documents

TEXTS = documents.odd_texts()
FOLDER = os.environ["TOKENIZER_DIR"]
SPACE = re.compile(r"[\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def docs(spark):
    return documents.table(spark, TEXTS).cache()


def by_id(df):
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def words(text):
    return [w for w in SPACE.split((text or "").translate(LOWER)) if w]


def test_empty_tables_stay_empty(spark, docs):
    empty = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    definition = read_definition(f"{FOLDER}/byte_bpe_50k.json")
    results = [
        mark_copies(empty),
        near_duplicates(empty),
        find_personal_data(empty),
        score_toxicity(empty, train_toxicity(empty, labels)),
        score_quality(empty, train_quality(empty, labels.withColumn("quality", F.col("toxic")))),
        encode_and_decode(empty, read_definition(f"{FOLDER}/word_bpe_49k.json")),
        pack(token_pieces(empty, definition)),
        token_files.read_token_files(*token_files.write_token_files(empty, definition)),
        compare_with_edits(empty),
        score_texts(empty, F.lit(False)),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_exact_copies(docs):
    marked = mark_copies(docs)
    assert marked.columns == [c for c in docs.columns if c != "kept"] + ["keep_id", "group_size", "kept", "text_sha256"]
    found = by_id(marked)
    same = {}
    for i, text in enumerate(TEXTS):
        same.setdefault(SPACE.sub(" ", text or ""), []).append(i)
    for text, ids in same.items():
        for i in ids:
            row = found[i]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (ids[0], len(ids), i == ids[0])
            assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_exact_copies_keep_one_of_repeated_rows(docs):
    found = mark_copies(docs.union(docs).union(docs.select(F.lit(None).cast("long"), *docs.columns[1:])))
    kept = found.where("kept").groupBy("text_sha256").count()
    assert {r["count"] for r in kept.collect()} == {1}


def plain_groups(texts):
    sets = []
    for text in texts:
        w = words(text)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return sets, group


def test_near_duplicates(docs):
    found = by_id(near_duplicates(docs))
    sets, group = plain_groups(TEXTS)
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(TEXTS))
    }


def test_near_duplicates_in_a_large_group_of_edits(spark, monkeypatch):
    import random

    rng = random.Random(1)
    base = [f"w{i}" for i in range(80)]
    edited = []
    for _ in range(150):
        copy = base.copy()
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(80)] = f"e{rng.random()}"
        edited.append(" ".join(copy))
    monkeypatch.setattr("billshift.llm.near.BLOCK_SHINGLES", 2_000)  # several blocks
    found = by_id(near_duplicates(documents.table(spark, edited)))
    assert [found[i]["component_id"] for i in range(150)] == plain_groups(edited)[1]


def test_components_of_long_chains_take_few_rounds(spark, monkeypatch):
    links = [(i, i + 1) for i in range(1, 300)] + [(1000, 1000 + i) for i in range(1, 50)] + [(7, 7), (2000, 2001)]
    rounds = []
    plain = components.saved
    monkeypatch.setattr(components, "saved", lambda df, name: rounds.append(name) or plain(df, name))
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = {i: 1 for i in range(1, 301)} | {i: 1000 for i in range(1000, 1050)} | {2000: 2000, 2001: 2000}
    assert {r["node"]: r["component"] for r in found.collect()} == expected
    assert rounds.count("joined") < 40


def test_fragments_equal_the_library(docs):
    path = f"{FOLDER}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    found = by_id(encode_and_decode(docs, read_definition(path)))
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["ids"] == ids
        assert found[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def library_ids():
    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    return [np.array(library.encode(t or "", add_special_tokens=False).ids + [0], dtype="<u4") for t in TEXTS]


def test_token_files_round_trip(docs):
    definition = read_definition(f"{FOLDER}/byte_bpe_50k.json")
    blocks, codes = token_files.write_token_files(docs, definition)
    files = blocks.select(F.input_file_name().alias("file"), "start", "doc_ids").collect()
    in_files = [doc for r in sorted(files, key=lambda r: (r["file"], r["start"])) for doc in r["doc_ids"]]
    assert in_files == sorted(in_files) and len({r["file"] for r in files}) > 1
    found = by_id(token_files.read_token_files(blocks, codes))
    start = 0
    for i, ids in enumerate(library_ids()):
        assert (found[i]["start"], bytes(found[i]["ids"])) == (start, ids.tobytes())
        start += len(ids)


@pytest.mark.parametrize("counts", [[0], [0, 3], [1, 1, 1], [2**i for i in range(40)], [5] * 700 + [10**9]])
def test_huffman_codes(counts):
    counts = np.array(counts)
    lengths = token_files.code_lengths(counts)
    assert lengths.max() <= token_files.MAX_BITS and ((lengths > 0) == (counts > 0)).all()
    assert (0.5 ** lengths[lengths > 0].astype(float)).sum() <= 1
    used = np.flatnonzero(counts)
    if len(used):
        ids = np.random.default_rng(0).choice(used, 1_000).astype("<u4")
        bits, checkpoints = token_files.encode_block(ids, lengths, token_files.canonical_codes(lengths))
        assert (token_files.Decoder(lengths).decode(bits, checkpoints, len(ids)) == ids).all()


def test_packing(docs):
    pieces = token_pieces(docs, read_definition(f"{FOLDER}/byte_bpe_50k.json")).cache()
    rows = pack(pieces.drop("ids")).collect()
    ids = library_ids()
    parts = {(r["doc_id"], r["piece"]): bytes(r["ids"]) for r in pieces.collect()}
    assert len(parts) == len(rows)
    for i in range(len(TEXTS)):
        own = sorted(k for k in parts if k[0] == i)
        assert b"".join(parts[k] for k in own) == ids[i].tobytes()
        assert all(len(parts[k]) == 4 * 2048 for k in own[1:])
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_two_shorter_pieces_replace_one():
    # Greedy filling leaves a gap of one beside 6 and 3; 2 and 2 close it.
    plan = plan_sequences({6: 1, 3: 1, 2: 2}, 10)
    assert plan[0] == (1, {6: 1, 2: 2})


def test_personal_data(docs):
    # Addresses and numbers made up for the test; the card and bank numbers are published examples.
    text = (
        "Write to ann.b@mail.example.org, call +44 (0)20 7946 0958, from 10.0.0.255 or 10.0.0.256. "
        "Card 4111 1111 1111 1111, not 4111 1111 1111 1112. IBAN GB82 WEST 1234 5698 7654 32 THANKS. Part 123-45-6789."
    )
    assert [(k, text[a:b]) for k, a, b, _ in personal_spans(text)] == [
        ("email", "ann.b@mail.example.org"),
        ("ip", "10.0.0.255"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+44 (0)20 7946 0958"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert passes_mod97("GB82WEST12345698765432") and not passes_mod97("GB83WEST12345698765432")
    assert "social security" in masked_text("social security 123-45-6789") and "6789" not in masked_text("SSN 123-45-6789")
    assert masked_text("a@b.c@d.e") == "[EMAIL]@d.e"
    assert all(r["spans"] == [] for r in find_personal_data(docs).collect())


@pytest.mark.parametrize(
    "text, numbers",
    [
        # Published example numbers in sentences made up for the test.
        ("GB82 WEST 1234 5698 7654 32 DE89 3704 0044 0532 0130 00", ["GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00"]),
        ("Ref AB12 IBAN GB82 WEST 1234 5698 7654 32", ["GB82 WEST 1234 5698 7654 32"]),
        ("AB12 CD34 GB82WEST12345698765432 THANKS DE89370400440532013000", ["GB82WEST12345698765432", "DE89370400440532013000"]),
    ],
)
def test_bank_numbers_after_codes_and_other_numbers(text, numbers):
    assert [text[a:b] for kind, a, b, _ in personal_spans(text) if kind == "iban"] == numbers
    assert not any(number in masked_text(text) for number in numbers)


def test_toxicity_on_held_out_documents(spark):
    import random

    rng = random.Random(2)
    rows = []
    for i in range(600):
        toxic = i % 5 == 0
        sentences = [documents.sentence(rng) for _ in range(8)]
        if toxic:
            sentences[3] += " " + rng.choice(["vileword", "badword", "slur"])
        rows.append((i, ". ".join(sentences), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(docs, docs.where("doc_id < 400").select("doc_id", "toxic"))
    found = by_id(score_toxicity(docs, model))
    for i, text, toxic in rows[400:]:
        assert (found[i]["score"] >= 0.5) == bool(toxic)
        if toxic:
            (one,) = found[i]["sentences"]
            assert re.search("vileword|badword|slur", text[one["start"] : one["end"]])
    assert ToxicityModel(leak=0.1).score([]) == pytest.approx(0.1)


def test_language_scores(spark):
    import random

    rng = random.Random(3)
    # Two invented languages whose words end differently, so that context tells something.
    texts = [" ".join(rng.choice("bdfgk") + rng.choice("aeiou") + rng.choice(end) for _ in range(80)) for end in (["st", "nt"], ["mo", "lo"]) * 100]
    texts += [None, "", "\n", "Unseen words"]
    docs = documents.table(spark, texts)
    found = by_id(score_texts(docs, F.col("doc_id") % 4 == 1))
    tokens = [words(t) + ["\n"] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 4 != 1 for w in t)
    total = sum(counts.values())
    for i, t in enumerate(tokens):
        row = found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(t), sum(w in counts for w in t), total)
        assert row["base_score"] == pytest.approx(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t))
    held_out = [r for r in found.values() if r["held_out"]]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_fingerprints(docs):
    found = by_id(compare_with_edits(docs))
    passages = lambda t: {p for p in t.split("\n") + re.findall(SENTENCE, t) if p.strip(" ")}
    alike = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    texts = [t or "" for t in TEXTS]
    for i, text in enumerate(texts):
        following = texts[(i + 1) % len(texts)]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        row = found[i]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row["near_edited"] == pytest.approx(alike(passages(text), passages(edited)))
        assert row["near_next"] == pytest.approx(alike(passages(text), passages(following)))
    assert len({found[i]["fingerprint"] for i in (0, 1)}) == 1


@pytest.mark.parametrize("stop", [". ", " "])
def test_fingerprints_tell_small_from_large_late_changes(spark, stop):
    import random

    rng = random.Random(9)
    text, other = (stop.join(documents.sentence(rng) for _ in range(120)) for _ in range(2))
    changes = [text[:-1] + "#", text[:400] + other[400:], text[:50] + "put in " + text[50:]]
    found = by_id(compare_with_edits(documents.table(spark, [t for change in changes for t in (text, change)])))
    late, all_after, early = (found[i]["near_next"] for i in (0, 2, 4))
    assert late > 0.9 and all_after < 0.1 and early > 0.75


def test_quality_views_teach_each_other(spark, docs):
    import random

    rng = random.Random(8)
    texts, good = [], []
    for i in range(900):
        text = documents.sentence(rng, 80)
        good.append(i % 3 > 0)
        if i % 3 == 0:
            text = "".join(w + "$$ " for w in text.split()) if i % 2 else " ".join([text.split()[0]] * 80)
        texts.append(text)
    pages = documents.table(spark, texts).withColumn("source", F.lit(None).cast("string"))
    labels = spark.createDataFrame([(i, int(good[i])) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = train_quality(pages, labels)
    found = by_id(score_quality(pages, model))
    right = [(found[i]["score"] >= 0.5) == good[i] for i in range(300, 900)]
    assert sum(right) >= 0.97 * len(right)
    # Odd texts all get a score, and repeated rows the same one.
    odd = score_quality(docs.union(docs), model).collect()
    assert len(odd) == 2 * len(TEXTS) and len({tuple(r) for r in odd}) == len(TEXTS)
    assert all(0 <= r["score"] <= 1 for r in odd)


def test_quality_without_both_labels(spark, docs):
    labels = spark.createDataFrame([(4, 0), (5, 0)], "doc_id long, quality int")
    assert {r["score"] for r in score_quality(docs, train_quality(docs, labels)).collect()} == {0.0}
    assert {r["score"] for r in score_quality(docs, train_quality(docs, labels.where("false"))).collect()} == {1.0}
