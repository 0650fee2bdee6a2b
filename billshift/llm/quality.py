"""Document quality by co-training two views of each page.

One classifier reads a page's text (its three-byte sequences), the other only
its metadata: source, language, size, size when compressed, line length and the
shares of capitals and marks.  Both start from labelled documents.  In each
round every other document that one view is sure of becomes an example for the
other view, so each learns from what only its partner can see.  At the end the
views' calibrated log odds are combined into one score.

Both classifiers compare how often a feature occurs in good and in poor
documents.  That takes sums only, which Spark adds up over all documents; the
driver holds one number per feature slot and class.  Labelled documents keep
half of the weight, however many others join them.

Labels are learned from a bounded sample (``SAMPLE_DOCS``, chosen by a hash of
the id), a third of which serves to calibrate.  Rows with a null label or id
aren't learned from; of contradicting labels for one id the lower one counts.
Without labels of both kinds every document scores the share of good ones (1
without any label).  Null texts count as empty ones, which are scored by their
metadata and the text view's answer to an empty page.  Null or absent metadata
is a value of its own.  Repeated rows are scored one by one, and an empty table
gives an empty table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billshift.llm.common import arrow_schema, map_rows, sample_labels, saved, ship_package

SAMPLE_DOCS = 20_000
ROUNDS = 3
# How sure a view must be of a document to teach it to the other view.
CONFIDENT = 0.95
GOOD_FROM = 0.5
METADATA = ("source", "lang")

TEXT_SLOTS = 1 << 16
PAGE_SLOTS = 1 << 12
# Each document adds this much to a view's sums, in whole numbers, so that their order doesn't matter.
UNIT = 1 << 24

CAPITALS = np.isin(np.arange(256), np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
MARKS = np.isin(np.arange(256), np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", np.uint8))


def text_slots(data: bytes) -> np.ndarray:
    """The slot of each three-byte sequence of a text between line ends."""
    b = np.frombuffer(b"\n\n" + data + b"\n", np.uint8).astype(np.uint32)
    grams = b[:-2] << 16 | b[1:-1] << 8 | b[2:]
    return grams * np.uint32(2654435761) >> np.uint32(16)


def page_slots(data: bytes, metadata: tuple) -> np.ndarray:
    """The slots of a page's metadata and measures, the same number for every page."""
    size = len(data)
    b = np.frombuffer(data, np.uint8)
    part = lambda n: int(20 * n / max(1, size))
    scale = int(log2(size + 1))
    facts = [
        *metadata,
        scale,
        (scale, part(len(zlib.compress(data, 1)))),
        int(log2(size / (data.count(b"\n") + 1) + 1)),
        part(np.count_nonzero(CAPITALS[b])),
        part(np.count_nonzero(MARKS[b])),
    ]
    return np.array([zlib.crc32(repr(fact).encode()) % PAGE_SLOTS for fact in enumerate(facts)])


@dataclass
class View:
    """Evidence per feature slot, and the line that turns its mean into log odds."""

    evidence: np.ndarray
    slope: float = 0.0
    offset: float = 0.0

    def mean(self, slots: np.ndarray) -> float:
        return float(self.evidence[slots].mean())

    def odds(self, slots: np.ndarray) -> float:
        return self.slope * self.mean(slots) + self.offset


@dataclass
class QualityModel:
    """Log odds of a good document: a weighted sum of both views' log odds, and a constant."""

    views: tuple[View, ...] = ()
    weights: list[float] = field(default_factory=lambda: [0.0, 0.0, 0.0])
    fallback: float = 1.0

    def scores(self, data: bytes, metadata: tuple) -> tuple[float, float, float]:
        """The combined score, the text view's and the metadata view's."""
        if not self.views:
            return (self.fallback,) * 3
        odds = [view.odds(slots) for view, slots in zip(self.views, (text_slots(data), page_slots(data, metadata)))]
        return tuple(float(_share(x)) for x in (np.dot(self.weights, [*odds, 1.0]), *odds))


def _share(odds: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def _logistic(x: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of ``x``'s columns and a constant, by Newton's method with a slight pull to 0."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    pull = np.diag([*[1e-2] * (x.shape[1] - 1), 1e-6])
    for _ in range(50):
        p = _share(x @ weights)
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + pull, x.T @ (good - p) - pull @ weights)
        weights = weights + np.clip(step, -5, 5)
    return weights


def _pages(docs: DataFrame, metadata: tuple[str, ...], *more: str) -> DataFrame:
    """Texts and their metadata as one array, whatever else the table holds."""
    known = [F.col(c).cast("string") if c in docs.columns else F.lit(None).cast("string") for c in metadata]
    facts = F.array(*known) if known else F.array().cast("array<string>")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), facts.alias("facts"), *more
    )


def _sums(pages: DataFrame, model: QualityModel | None) -> np.ndarray:
    """Per slot (the text view's, then the metadata view's) the weight of poor and of good examples.

    Without a model the examples are labelled by ``good``; with one, each view
    gets those that the other is sure of.
    """
    ship_package(pages.sparkSession)
    columns = "slot int, poor long, good long"
    schema = arrow_schema(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, TEXT_SLOTS + PAGE_SLOTS), dtype=np.int64)
        for batch in batches:
            rows = batch.to_pydict()
            for i, (text, facts) in enumerate(zip(rows["text"], rows["facts"])):
                data = text.encode()
                slots = text_slots(data), page_slots(data, tuple(facts))
                if model is None:
                    taught = (rows["good"][i],) * 2
                else:
                    sure = [_share(view.odds(s)) for view, s in zip(model.views, slots)]
                    taught = [int(p > 0.5) if max(p, 1 - p) >= CONFIDENT else None for p in reversed(sure)]
                for label, found, first in zip(taught, slots, (0, TEXT_SLOTS)):
                    if label is not None:
                        np.add.at(sums[label], found + first, max(1, UNIT // len(found)))
        used = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *map(pa.array, sums[:, used])], schema=schema)

    found = pages.mapInArrow(run, columns).groupBy("slot").agg(F.sum("poor"), F.sum("good")).toPandas().to_numpy()
    sums = np.zeros((2, TEXT_SLOTS + PAGE_SLOTS))
    if len(found):
        sums[:, found[:, 0]] = found[:, 1:].T
    return sums


def _evidence(labelled: np.ndarray, taught: np.ndarray | None) -> np.ndarray:
    """Log ratio of each slot's share among good documents to that among poor ones."""
    shares = []
    for label in (0, 1):
        sources = [s[label] / s[label].sum() for s in (labelled, taught) if s is not None and s[label].any()]
        shares.append(np.mean(sources, axis=0) + 0.1 / labelled.shape[1])
    return np.log(shares[1] / shares[0])


def _calibrated(labelled: np.ndarray, taught: np.ndarray | None, trial: DataFrame) -> QualityModel:
    """Both views from their sums, calibrated and combined on labelled documents that the sums leave out."""
    parts = slice(0, TEXT_SLOTS), slice(TEXT_SLOTS, None)
    views = tuple(View(_evidence(labelled[:, p], None if taught is None else taught[:, p])) for p in parts)

    def rows(batches: Iterator[dict]):
        for batch in batches:
            for text, facts, good in zip(batch["text"], batch["facts"], batch["good"]):
                data = text.encode()
                yield good, views[0].mean(text_slots(data)), views[1].mean(page_slots(data, tuple(facts)))

    # At most a third of the labelled sample, three numbers each.
    found = map_rows(trial, rows, "good int, text double, page double").orderBy("text", "page", "good").toPandas()
    good = found["good"].to_numpy(float)
    means = found[["text", "page"]].to_numpy()
    for view, mean in zip(views, means.T):
        view.slope, view.offset = map(float, _logistic(mean[:, None], good))
    odds = np.column_stack([view.slope * mean + view.offset for view, mean in zip(views, means.T)])
    return QualityModel(views, [float(w) for w in _logistic(odds, good)])


def train_quality(
    docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = METADATA, sample_docs: int = SAMPLE_DOCS, rounds: int = ROUNDS
) -> QualityModel:
    """Fit the model on ``docs`` (doc_id, text, metadata) with ``labels`` (doc_id, quality)."""
    chosen = sample_labels(labels, "quality", F.min, sample_docs)
    chosen = chosen.select(F.col("doc_id").alias("_labelled"), (F.col("quality") > 0).cast("int").alias("good"))
    # About ``sample_docs`` rows of two numbers, whatever the size of the tables.
    pages = _pages(docs, metadata).join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled"), "left")
    sample = saved(pages.where("good IS NOT NULL").withColumn("trial", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0), "labelled")
    counts = {(r["trial"], r["good"]): r["count"] for r in sample.groupBy("trial", "good").count().collect()}
    if len(counts) < 4:
        good = sum(n for (_, label), n in counts.items() if label)
        return QualityModel(fallback=good / sum(counts.values()) if counts else 1.0)
    trial = sample.where("trial")
    labelled = _sums(sample.where("NOT trial"), None)
    model = _calibrated(labelled, None, trial)
    others = pages.where("good IS NULL").select("text", "facts")
    for _ in range(rounds):
        model = _calibrated(labelled, _sums(others, model), trial)
    return model


def score_quality(docs: DataFrame, model: QualityModel, metadata: tuple[str, ...] = METADATA) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and each view's own score."""

    def rows(batches: Iterator[dict]):
        for batch in batches:
            for doc, text, facts in zip(batch["doc_id"], batch["text"], batch["facts"]):
                yield doc, *model.scores(text.encode(), tuple(facts))

    return map_rows(_pages(docs, metadata), rows, "doc_id long, score double, text_score double, page_score double")
