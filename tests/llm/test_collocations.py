"""Mined phrases equal those of a plain count of all phrases, with and without words beyond the dictionaries."""

import random
import re
from collections import Counter, defaultdict

import pytest

from billshift.llm import collocations
from tests.llm import documents


def plain_phrases(texts, least, top=2000):
    """By language; ``texts`` holds (lang, text)."""
    counts = defaultdict(Counter)
    for lang, text in texts:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", folded):
            words = re.findall(r"[^ \t]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n = sum(count for phrase, count in f.items() if len(phrase) == 1)
        longer = Counter()
        for phrase, count in f.items():
            if len(phrase) == 3 and count >= least:
                for part in (phrase[:2], phrase[1:]):
                    longer[part] = max(longer[part], count)
        found = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and not (longer[phrase] and 100 * longer[phrase] >= 50 * a):
                cuts = [(10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


def made_up():
    rng = random.Random(4)
    texts = [(rng.choice(["en", "de", None]), text) for text in documents.odd_texts()]
    words = ["the", "The", "of", "a", "ÉTÉ", "été", "in\x1cfact", "new", "york", "city", "日本", "x y", *documents.WORDS]
    for _ in range(400):
        said = rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randint(0, 60))
        text = "".join(word + rng.choice([" "] * 8 + ["\t", "  ", ". ", ",", "\n", ";"]) for word in said)
        texts.append((rng.choice(["en", "en", "de", None]), text))
    return texts


@pytest.mark.parametrize("held", [None, (7, 20), (0, 0)])
def test_phrases_equal_plain_count(spark, monkeypatch, held):
    if held is not None:
        monkeypatch.setattr(collocations, "WORDS_HELD", held[0])
        monkeypatch.setattr(collocations, "PAIRS_HELD", held[1])
    texts = made_up()
    rows = [(i, lang, text, 5, "x") for i, (lang, text) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, n int, word string").repartition(5)
    found = collocations.mine_phrases(docs, least=5, top=60)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain_phrases(texts, 5, 60)


def test_tiles_count_like_sorting():
    import numpy as np

    rng = np.random.default_rng(1)
    a, b = (np.minimum(rng.geometric(0.002, 600_000), 3000) - 1 for _ in range(2))
    count = lambda columns: sorted(zip(*(c.tolist() for c in columns)))
    assert count(collocations.count_tiles(a, b)) == count(collocations.runs(a, b))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.mine_phrases(docs).count() == 0
