"""Near duplicates: an inverted join of MinHash signature coordinates.

Two documents are linked if their sets of five-word shingles overlap by at
least ``SIMILARITY``; groups are the connected components of the links.

1. Documents with equal sets form one class, and a class gets a signature of
   ``COORDINATES`` minima.  Linked classes agree in about three quarters of
   them; with the default numbers fewer than one in a million such pairs
   agrees in less than ``MATCHES``.
2. Classes are posted under each (coordinate, value) pair.  A class that shares
   fewer than ``MATCHES`` of its pairs with anything has no partner and goes.
   The others keep a prefix: all but the ``MATCHES - 1`` most common of their
   shared pairs.  Two classes that collide often enough still meet in some pair
   of their prefixes, while the long lists of common passages are skipped.
3. Posting lists are merged under a leader, the member with the most
   collisions, so classes that meet in many lists are compared once.
4. Within each merged list, collisions are counted per pair of classes.  Pairs with
   ``MATCHES`` or more are kept, and full shingle sets confirm them.  Long lists are
   split into blocks, each pair of blocks is one piece of work, and what leaves
   it is a spanning tree of its links, never all pairs.

Words are runs of anything but ASCII white space, in lower case for A to Z.  A
text of fewer than five words is one shingle.  Null and empty texts, and rows
without an id, have no partner and are kept.  Rows that repeat an id share its
group and are kept or dropped together.  An empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billshift.llm.common import map_rows, saved
from billshift.llm.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.75
COORDINATES = 48
MATCHES = 20
# Shingles in a block of a long list; two blocks are compared at a time.
BLOCK_SHINGLES = 300_000

_rng = np.random.Generator(np.random.PCG64(20240229))
WORD_FACTORS = _rng.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
FACTORS = _rng.integers(1, 2**63, COORDINATES, dtype=np.uint64) | np.uint64(1)
SHIFTS = _rng.integers(1, 2**63, COORDINATES, dtype=np.uint64)


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a UTF-8 text."""
    words = text.lower().split()  # of bytes: A to Z and ASCII white space only
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    if len(words) < SHINGLE_WORDS:
        return (hashes * WORD_FACTORS[: len(words)]).sum(keepdims=True) + np.uint64(len(words)) if words else hashes
    last = len(words) - SHINGLE_WORDS + 1
    mixed = np.zeros(last, dtype=np.uint64)
    for i, factor in enumerate(WORD_FACTORS):
        mixed += hashes[i : i + last] * factor
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of the set under each of ``COORDINATES`` hash functions."""
    smallest = np.full(COORDINATES, 2**32 - 1, dtype=np.uint64)
    for at in range(0, len(shingles), 2048):
        mixed = (shingles[at : at + 2048, None] * FACTORS + SHIFTS) >> np.uint64(32)
        smallest = np.minimum(smallest, mixed.min(axis=0))
    return smallest.astype(np.uint32).view(np.int32)


def linked_groups(sets: list[np.ndarray], signatures: np.ndarray, similarity: float = SIMILARITY) -> np.ndarray:
    """The number of each set's group, where groups are connected by links.

    Sets are posted under each coordinate and value of their ``signatures``.
    Pairs that collide there ``MATCHES`` times are compared as a whole.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    pairs = signatures.astype(np.int64) + (np.arange(COORDINATES) << 32)
    posting = np.unique(pairs, return_inverse=True)[1].reshape(count, COORDINATES)
    posted = np.argsort(posting, axis=None, kind="stable") // COORDINATES
    ends = np.cumsum(np.bincount(posting.ravel()))
    begins = np.concatenate([[0], ends[:-1]])
    group = np.arange(count)
    done = np.zeros(count, dtype=bool)

    def compare(one: int) -> None:
        collisions = np.bincount(np.concatenate([posted[begins[p] : ends[p]] for p in posting[one]]), minlength=count)
        close = np.flatnonzero(collisions >= MATCHES)
        theirs = np.concatenate([sets[i] for i in close])
        own = sets[one]
        found = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
        shared = np.add.reduceat(found, np.cumsum(sizes[close]) - sizes[close], dtype=np.int64)
        linked = close[100 * shared >= round(100 * similarity) * (sizes[close] + sizes[one] - shared)]
        group[np.isin(group, group[linked])] = group[one]
        done[one] = True

    compare(int((ends - begins)[posting].sum(axis=1).argmax()))
    # Members of the largest group needn't be compared with each other, all others with everything.
    while (left := np.flatnonzero(~done & (group != np.bincount(group).argmax()))).size:
        compare(int(left[0]))
    return group


def _classes(docs: DataFrame) -> DataFrame:
    def rows(batches: Iterator[dict]):
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                shingles = shingle_set(text)
                key = xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None
                yield doc, len(shingles), key, signature(shingles).tolist() if len(shingles) else None

    return map_rows(docs, rows, "doc_id long, n_shingles long, set_key binary, signature array<int>")


def _prefixes(classes: DataFrame) -> DataFrame:
    """``pair``, ``doc_id`` and ``collisions`` of the postings that are kept."""
    pair = F.col("pos").cast("long") * (1 << 32) + F.col("col")
    postings = classes.select("doc_id", F.posexplode("signature")).select("doc_id", pair.alias("pair"))
    shared = saved(postings.groupBy("pair").agg(F.count(F.lit(1)).alias("posted")).where("posted > 1"), "pairs")
    posted = postings.join(shared, "pair").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("posted", "pair"))).alias("pairs"))
    posted = posted.where(F.size("pairs") >= MATCHES).select(
        "doc_id",
        F.aggregate("pairs", F.lit(0).cast("long"), lambda total, p: total + p["posted"]).alias("collisions"),
        F.explode(F.slice("pairs", 1, F.size("pairs") - (MATCHES - 1))).alias("kept"),
    )
    return posted.select("kept.pair", "doc_id", "collisions")


def _work(prefixes: DataFrame, classes: DataFrame) -> DataFrame:
    """``leader``, ``low``, ``high``, ``doc_id`` and ``signature``: what to compare with what."""
    leaders = prefixes.groupBy("pair").agg(
        F.max(F.struct("collisions", -F.col("doc_id"))).alias("most"), F.count(F.lit(1)).alias("posted")
    )
    leaders = saved(leaders.where("posted > 1").select("pair", (-F.col("most.col2")).alias("leader")), "leaders")
    members = saved(prefixes.join(leaders, "pair").select("leader", "doc_id").distinct().join(classes, "doc_id"), "members")
    blocks = F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")
    lists = saved(members.groupBy("leader").agg(blocks), "lists")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own"))
    )
    dealt = members.join(lists, "leader").withColumn("own", own).withColumn("other", F.explode(others))
    return dealt.select("leader", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "doc_id", "signature")


def _confirmed(work: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect each piece of work's groups."""

    def links(docs_in: list[int], sets: list[np.ndarray], signatures: list[np.ndarray]):
        if len(docs_in) > 1:
            ids = np.array(docs_in)
            group = linked_groups(sets, np.array(signatures))
            for number in np.flatnonzero(np.bincount(group) > 1):
                inside = ids[group == number]
                for doc in inside[inside != inside.min()]:
                    yield int(inside.min()), int(doc)

    def rows(batches: Iterator[dict]):
        piece, docs_in, sets, signatures = None, [], [], []
        for batch in batches:
            for *now, doc, coordinates, text in zip(*(batch[c] for c in ("leader", "low", "high", "doc_id", "signature", "text"))):
                if now != piece:
                    yield from links(docs_in, sets, signatures)
                    piece, docs_in, sets, signatures = now, [], [], []
                docs_in.append(doc)
                sets.append(shingle_set(text))
                signatures.append(np.array(coordinates, dtype=np.int32))
        yield from links(docs_in, sets, signatures)

    keys = ["leader", "low", "high"]
    # Both sides grow with the corpus, so neither is ever broadcast.
    pieces = work.hint("merge").join(texts, "doc_id").repartition(*keys).sortWithinPartitions(*keys)
    return map_rows(pieces, rows, "a long, b long", batch=50_000)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    rows = saved(_classes(texts), "signatures")
    able = rows.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
    classes = able.groupBy("set_key").agg(F.min_by(F.struct("doc_id", "n_shingles", "signature"), "doc_id").alias("one"))
    classes = saved(classes.select("set_key", "one.*"), "classes")
    prefixes = saved(_prefixes(classes), "prefixes")
    work = saved(_work(prefixes, classes.select("doc_id", "n_shingles", "signature")), "work")
    groups = connected_components(_confirmed(work, texts))
    found = classes.join(groups, classes["doc_id"] == groups["node"], "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("component_id")
    )
    joined = rows.join(saved(found, "groups"), "set_key", "left")
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.coalesce("component_id", "doc_id"))
    return joined.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
