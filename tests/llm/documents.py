"""Small document tables for the corpus tests; all texts are made up for them."""

import random

SCHEMA = "doc_id long, text string, kept boolean, length int, ids string, _run int"

WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "sun") for b in ("ra", "ven", "dol", "x", "pim", "os")]


def sentence(rng, count=12):
    return " ".join(rng.choice(WORDS) for _ in range(count))


def odd_texts():
    """Null, empty, blank, short, very long, repeated and near-repeated texts."""
    rng = random.Random(5)
    base = [sentence(rng, 60) for _ in range(6)]
    texts = [None, "", " ", "\n\t ", "one", "One", "a b c d e", "A b\tc d  e"]
    texts += base + base[:3] + [t.replace(" ", "  ", 3) for t in base[:2]]
    texts += [t + " added at the end" for t in base[:4]]
    texts += [". ".join(sentence(rng) for _ in range(30)) + ".\n" + sentence(rng) for _ in range(8)]
    texts += ["x" * 30_000, "7" * 5_000, " ".join(["again"] * 9_000), "é́ ΑΣΣ ½ 日本語 全角 🎉 \x1c y", "line\r\n\nnext \x0b one"]
    return texts


def table(spark, texts, first=0):
    """Documents with ascending ids, and further columns whose names operators use themselves."""
    rows = [(first + i, text, None, i, "x", 3) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
