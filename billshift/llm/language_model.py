"""Scoring texts with a hashed maximum-entropy language model.

A token's probability is that of its class after the tokens before it, times
that of the token within its class:

- Classes come from a token's last two bytes; the end of a text has its own.
- The class follows a softmax over hashed features: the token before (n-gram),
  the one before that (skip), and the classes of both and of the next two back.
- Within a class, tokens follow their counts, with one added to each and one
  for all unseen tokens together.

The softmax is trained on every training text once, in ``ROUNDS`` parts.  In
each round all tasks start from the same weights, take gradient steps on their
own texts, and their changes are averaged, feature by feature.

Token counts cover the whole corpus, and no task holds the whole vocabulary:
documents are dealt out in chunks, and each chunk gets the counts of its own
tokens beside its texts.

Tokens are runs of anything but ASCII white space, in lower case for A to Z,
and one end of text.  Null and empty texts have the end alone.  Rows without an
id are learned from, repeated rows count each time, and without training texts
every token is unseen.  An empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billshift.llm.common import arrow_schema, map_rows, saved, ship_package, shuffle_partitions

SUFFIX_CLASSES = 32
CLASSES = SUFFIX_CLASSES + 1
END_CLASS = SUFFIX_CLASSES
END = np.int64(0x656E64)
BUCKETS = 4096
FEATURES = 1 + 4 * BUCKETS
ROUNDS = 3
BATCH_TOKENS = 2048
STEP = 0.5
SLICES = 16


def tokens(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and class of each token of a UTF-8 text, the end included."""
    words = text.lower().split()  # of bytes: A to Z and ASCII white space only
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words)).view(np.int64)
    endings = np.frombuffer(b"".join([w[-2:].rjust(2) for w in words]), dtype="<u2").astype(np.uint32)
    classes = (endings * np.uint32(2654435761) >> np.uint32(16)) % SUFFIX_CLASSES
    return np.append(hashes, END), np.append(classes, END_CLASS).astype(np.int64)


def features(hashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Rows of the weights that are on for each token: a constant one and four of its context."""
    size = len(hashes)
    before = lambda values, back: np.concatenate([np.full(min(back, size), -1), values[: size - back] if size > back else values[:0]])
    one, two, three = (before(classes, back) + 1 for back in (1, 2, 3))
    context = [before(hashes, 1), before(hashes, 2), one * (CLASSES + 1) + two, two * (CLASSES + 1) + three]
    rows = [1 + i * BUCKETS + values % BUCKETS for i, values in enumerate(context)]
    return np.stack([np.zeros(size, dtype=np.int64), *rows], axis=1)


def class_probabilities(weights: np.ndarray, on: np.ndarray) -> np.ndarray:
    odds = weights[on[:, 0]]
    for column in range(1, on.shape[1]):
        odds += weights[on[:, column]]
    np.exp(odds - odds.max(axis=1, keepdims=True), out=odds)
    return odds / odds.sum(axis=1, keepdims=True)


def gathered(texts: Iterable[bytes], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]]:
    """Hashes, classes and features of several texts at a time, and how many tokens each has."""
    parts: list[tuple] = []
    held = 0
    for text in texts:
        hashes, classes = tokens(text)
        parts.append((hashes, classes, features(hashes, classes)))
        held += len(hashes)
        if held >= size:
            yield *map(np.concatenate, zip(*parts)), [len(p[0]) for p in parts]
            parts, held = [], 0
    if parts:
        yield *map(np.concatenate, zip(*parts)), [len(p[0]) for p in parts]


def _local_steps(weights: np.ndarray, texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Change of the weights by steps on these texts, and how often each feature was on."""
    start, weights = weights, weights.copy()
    squares = np.full(FEATURES, 1.0, dtype=np.float32)
    seen = np.zeros(FEATURES, dtype=np.float32)
    for _, all_classes, all_on, _ in gathered(texts, BATCH_TOKENS):
        for at in range(0, len(all_classes), BATCH_TOKENS):
            classes, on = all_classes[at : at + BATCH_TOKENS], all_on[at : at + BATCH_TOKENS]
            error = -class_probabilities(weights, on)
            error[np.arange(len(classes)), classes] += 1
            for column in range(on.shape[1]):
                order = np.argsort(on[:, column], kind="stable")
                rows = on[order, column]
                firsts = np.flatnonzero(np.diff(rows, prepend=-1))
                rows, times = rows[firsts], np.diff(firsts, append=len(order))
                gradient = np.add.reduceat(error[order], firsts, axis=0)
                squares[rows] += (gradient**2).sum(axis=1)
                weights[rows] += STEP * gradient / np.sqrt(squares[rows])[:, None]
                seen[rows] += times
    return weights - start, seen


def train_classes(texts: DataFrame, shares: np.ndarray) -> np.ndarray:
    """Weights (feature, class) of the class softmax, from all of ``texts`` (doc_id, text as binary).

    ``shares`` are the classes' shares of all tokens, from which training starts.
    """
    weights = np.zeros((FEATURES, CLASSES), dtype=np.float32)
    weights[0] = np.log(shares)
    edges = np.linspace(0, FEATURES, SLICES + 1).astype(int)

    for number in range(ROUNDS):
        shared = weights

        def learn(batches: Iterator[dict]):
            change, seen = _local_steps(shared, (text for batch in batches for text in batch["text"]))
            change = np.concatenate([change * seen[:, None], seen[:, None]], axis=1)
            if seen[0]:
                for i, (a, b) in enumerate(zip(edges, edges[1:])):
                    yield i, change[a:b].tobytes()

        def add(batches: Iterator[dict]):
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for i, change in zip(batch["slice"], batch["change"]):
                    sums[i] = sums.get(i, 0) + np.frombuffer(change, dtype=np.float32).astype(np.float64)
            for i, total in sums.items():
                yield i, total.astype(np.float32).tobytes()

        part = texts.where(F.pmod(F.xxhash64("doc_id", F.lit("round")), F.lit(ROUNDS)) == number).select("text")
        changes = map_rows(part, learn, "slice int, change binary")
        weights = shared.copy()
        # SLICES rows, which together are as large as the weights.
        for row in map_rows(changes.repartition(SLICES, "slice"), add, "slice int, change binary").collect():
            total = np.frombuffer(row["change"], dtype=np.float32).reshape(-1, CLASSES + 1)
            weights[edges[row["slice"]] : edges[row["slice"] + 1]] += total[:, :-1] / np.maximum(total[:, -1:], 1)
    return weights


def _chunk_counts(texts: DataFrame) -> DataFrame:
    """``chunk``, ``word`` (hash), ``class`` and ``n`` (times in the chunk's training texts) of each chunk's tokens."""
    schema = arrow_schema("chunk int, word long, class int, n long")

    def counted(chunk: int, parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        hashes, classes, learned = map(np.concatenate, zip(*parts))
        words, first, at = np.unique(hashes, return_index=True, return_inverse=True)
        n = np.bincount(at, learned, len(words)).astype(np.int64)
        columns = [np.full(len(words), chunk, np.int32), words, classes[first].astype(np.int32), n]
        yield from pa.Table.from_arrays([pa.array(c) for c in columns], schema=schema).to_batches(100_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, parts = None, []
        for batch in batches:
            for now, held_out, text in zip(*(batch[c].to_pylist() for c in ("chunk", "held_out", "text"))):
                if now != chunk and parts:
                    yield from counted(chunk, parts)
                    parts = []
                chunk = now
                hashes, classes = tokens(text)
                parts.append((hashes, classes, np.full(len(hashes), not held_out)))
        if parts:
            yield from counted(chunk, parts)

    ship_package(texts.sparkSession)
    dealt = texts.select("chunk", "held_out", "text").repartition("chunk").sortWithinPartitions("chunk")
    return dealt.mapInArrow(run, "chunk int, word long, class int, n long")


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows that aren't ``held_out`` and score all of them.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by token
    counts alone) and ``score`` (log10 probability by the model).
    """
    chunks = 2 * shuffle_partitions(docs.sparkSession)
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.pmod(F.xxhash64(id_col, F.lit("chunk")), F.lit(chunks)).cast("int").alias("chunk"),
    )
    of_word = Window.partitionBy("word")
    counts = _chunk_counts(texts).withColumns({"count": F.sum("n").over(of_word), "first": F.min("chunk").over(of_word)})
    counts = saved(counts.where(F.col("count") > 0), "word-counts")
    # One row for each class.
    totals = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count_if(F.col("chunk") == F.col("first")).alias("v")).collect()
    seen, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in totals:
        seen[row["class"]], distinct[row["class"]] = row["n"], row["v"]
    all_tokens = int(seen.sum())
    log_total = float(np.log10(seen.sum() + distinct.sum() + 1))
    log_class = np.log10(seen + distinct + 1)
    weights = train_classes(texts.where(~F.col("held_out")), (seen + 1) / (seen + 1).sum())

    def scored(docs_in: list, words: np.ndarray, count: np.ndarray):
        ids = iter(docs_in)
        for hashes, classes, on, sizes in gathered((text for _, _, text in docs_in), BATCH_TOKENS):
            if len(words):
                at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                times = np.where(words[at] == hashes, count[at], 0)
            else:
                times = np.zeros(len(hashes), dtype=np.int64)
            log_count = np.log10(times + 1.0)
            chosen = np.concatenate(
                [
                    class_probabilities(weights, on[i : i + BATCH_TOKENS])[np.arange(len(on[i : i + BATCH_TOKENS])), classes[i : i + BATCH_TOKENS]]
                    for i in range(0, len(on), BATCH_TOKENS)
                ]
            )
            model = np.log10(np.maximum(chosen.astype(np.float64), 1e-30)) + log_count - log_class[classes]
            starts = np.cumsum(sizes) - sizes
            sums = [np.add.reduceat(x, starts) for x in (times > 0, log_count - log_total, model)]
            for size, known, base, score in zip(sizes, *sums):
                doc, out, _ = next(ids)
                yield doc, out, size, int(known), all_tokens, float(base), float(score)

    result = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    schema = arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, parts, words, count = None, [], np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            column = {name: batch[name] for name in batch.schema.names}
            runs = column["chunk"].to_numpy() * 2 + column["is_text"].to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(np.diff(runs)) + 1), len(runs)]
            for a, b in zip(edges, edges[1:]):
                now, is_text = divmod(int(runs[a]), 2)
                if now != chunk:
                    chunk, parts, words, count = now, [], np.zeros(0, np.int64), np.zeros(0, np.int64)
                part = {name: values.slice(a, b - a) for name, values in column.items()}
                if not is_text:
                    parts.append((part["word"].to_numpy(), part["count"].to_numpy()))
                    continue
                if parts:
                    words, count = map(np.concatenate, zip(*parts))
                    order = np.argsort(words)
                    words, count, parts = words[order], count[order], []
                docs_in = list(zip(*(part[c].to_pylist() for c in ("doc_id", "held_out", "text"))))
                rows = list(scored(docs_in, words, count))
                yield pa.RecordBatch.from_arrays([pa.array(v, type=f.type) for v, f in zip(zip(*rows), schema)], schema=schema)

    known = counts.select("chunk", F.lit(False).alias("is_text"), "word", "count")
    both = known.unionByName(
        texts.withColumns({"is_text": F.lit(True), "word": F.lit(0).cast("long"), "count": F.lit(0).cast("long")}),
        allowMissingColumns=True,
    )
    return both.repartition("chunk").sortWithinPartitions("chunk", "is_text").mapInArrow(run, result)
