"""Toxicity by multiple-instance learning from document labels.

Labels say which documents are toxic, not which sentences.  Each sentence gets
a probability from the cue words in it, and a document's probability is the
noisy-or of its sentences: it is toxic unless every sentence is harmless and
the small chance of a toxic document without any cue (the leak) doesn't hold.
Training follows the gradient of the documents' likelihood down to the
sentences, so the model learns where the offence lies and can point to it.

The classifier is fitted on a bounded sample of labelled rows (``SAMPLE_DOCS``,
chosen by a hash of the id); cue words are those that stand significantly more
often in the sample's toxic documents, however many these are.  Scoring covers every text as a whole.

Null and empty texts score the leak alone.  Rows with a null label or id aren't
learned from; of contradicting labels for one id the toxic one counts.  Without
labels every document scores 0.  Repeated rows are scored one by one, and an
empty table gives an empty table.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billshift.llm.common import map_rows, sample_labels

SAMPLE_DOCS = 20_000
# A word is a cue from this log-likelihood ratio on; with 25, chance makes less than one cue of a million words.
SIGNIFICANT = 25.0
STEPS = 400
TOXIC_FROM = 0.5

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")


@dataclass
class ToxicityModel:
    leak: float = 0.0
    bias: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """``(start, end, probability)`` of each sentence that holds a cue word."""
        found = []
        weights = self.weights
        if not weights.keys().isdisjoint(WORD.findall(text.lower())):
            for sentence in SENTENCE.finditer(text):
                cues = {w for w in WORD.findall(sentence[0].lower()) if w in weights}
                if cues:
                    odds = self.bias + sum(weights[w] for w in cues)
                    found.append((sentence.start(), sentence.end(), float(1 / (1 + np.exp(-odds)))))
        return found

    def score(self, sentences: list[tuple[int, int, float]]) -> float:
        harmless = 1 - self.leak
        for _, _, probability in sentences:
            harmless *= 1 - probability
        return 1 - harmless


def _labelled_sample(docs: DataFrame, labels: DataFrame, sample_docs: int) -> DataFrame:
    labels = sample_labels(labels, "toxic", F.max, sample_docs)
    # About ``sample_docs`` rows of two numbers, whatever the size of the tables.
    docs = docs.select("doc_id", "text")
    return docs.join(F.broadcast(labels), "doc_id").select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic")
    )


def _cue_words(sample: DataFrame, toxic: int, other: int) -> list[str]:
    def rows(batches: Iterator[dict]):
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                counts[label > 0].update(set(WORD.findall(text.lower())))
        for word in counts[1]:
            yield word, counts[1][word], 0
        for word in counts[0]:
            yield word, 0, counts[0][word]

    words = map_rows(sample, rows, "word string, toxic long, other long", batch=50_000)
    words = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    share = toxic / (toxic + other)
    part = lambda n, expected: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / expected)).otherwise(0.0)
    both = F.col("toxic") + F.col("other")
    ratio = 2 * (part("toxic", both * share) + part("other", both * (1 - share)))
    words = words.where(F.col("toxic") > both * share).withColumn("surplus", ratio).where(F.col("surplus") >= SIGNIFICANT)
    return [r["word"] for r in words.orderBy("word").collect()]


def _sentence_cues(sample: DataFrame, cues: list[str]) -> list[tuple[int, list[list[int]]]]:
    """For each sampled document its label and the cue numbers of each sentence with a cue."""
    number = {word: i for i, word in enumerate(cues)}

    def rows(batches: Iterator[dict]):
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                found = [{number[w] for w in WORD.findall(s.lower()) if w in number} for s in SENTENCE.findall(text)]
                yield int(label > 0), [sorted(s) for s in found if s]

    return [(r["toxic"], r["cues"]) for r in map_rows(sample, rows, "toxic int, cues array<array<int>>").collect()]


def _fit(bags: list[tuple[int, list[list[int]]]], cues: list[str]) -> ToxicityModel:
    silent = [label for label, sentences in bags if not sentences]
    leak = sum(silent) / max(1, len(silent))
    bags = [b for b in bags if b[1]]
    if not bags:
        return ToxicityModel(leak=leak)
    label = np.array([b[0] for b in bags], dtype=bool)
    doc = np.array([i for i, (_, sentences) in enumerate(bags) for _ in sentences])
    pairs = [(s, cue) for s, cues_in in enumerate(c for _, sentences in bags for c in sentences) for cue in cues_in]
    sentence, cue = np.array(pairs).T
    weights, bias = np.full(len(cues), 2.0), -1.0
    square_w, square_b = np.full(len(cues), 1e-8), 1e-8
    for _ in range(STEPS):
        odds = bias + np.bincount(sentence, weights[cue], len(doc))
        p = 1 / (1 + np.exp(-odds))
        harmless = (1 - leak) * np.exp(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-12)), len(bags)))
        pull = np.where(label, harmless / np.maximum(1 - harmless, 1e-12), -1.0)[doc] * p
        grad_w = np.bincount(cue, pull[sentence], len(cues)) - 0.05 * weights
        grad_b = pull.sum() - 0.05 * bias
        square_w += grad_w**2
        square_b += grad_b**2
        weights += 0.5 * grad_w / np.sqrt(square_w)
        bias += 0.5 * grad_b / np.sqrt(square_b)
    return ToxicityModel(leak, float(bias), {w: float(x) for w, x in zip(cues, weights)})


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Fit the model on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic)."""
    sample = _labelled_sample(docs, labels, sample_docs).cache()
    try:
        counts = {r["toxic"]: r["count"] for r in sample.groupBy((F.col("toxic") > 0).cast("int").alias("toxic")).count().collect()}
        toxic, other = counts.get(1, 0), counts.get(0, 0)
        if not toxic or not other:
            return ToxicityModel(leak=float(toxic > 0))
        cues = _cue_words(sample, toxic, other)
        return _fit(_sentence_cues(sample, cues), cues)
    finally:
        sample.unpersist()


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` and ``sentences``: the offending ones as (start, end, score)."""

    def rows(batches: Iterator[dict]):
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                found = model.sentences(text)
                offending = [dict(zip(("start", "end", "score"), s)) for s in found if s[2] >= TOXIC_FROM]
                yield doc, model.score(found), offending

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return map_rows(texts, rows, "doc_id long, score double, sentences array<struct<start: int, end: int, score: double>>")


def is_toxic(text_col: str, model: ToxicityModel) -> Column:
    """Whether a text scores as toxic, for filtering a table with all its columns."""

    @F.pandas_udf("boolean")
    def toxic(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(lambda t: model.score(model.sentences(t)) >= TOXIC_FROM).astype(bool)

    return toxic(text_col)
