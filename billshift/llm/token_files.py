"""Token-id files: canonical length-limited Huffman codes in independent blocks.

Files are Parquet with one row per block of whole documents, in ascending
order of ``(part, block)`` and so of document id:

- ``part`` and ``block`` number the blocks, ``start`` counts the ids before it;
- ``doc_ids`` and ``lengths`` list its documents and their numbers of ids;
- ``bits`` holds the ids' codes, most significant bit first;
- ``checkpoints`` gives the bit at which every ``STRIDE``-th id begins.

A second table, ``codes``, gives each id's code length; code values follow from
the lengths (shorter codes first, then smaller ids).  Code lengths come from
the counts of all ids.  Because of the checkpoints a block is decoded in many
places at once, by looking up the next bits in a table.

Documents: null counts as empty text (the end token alone).  A null id comes
first, repeated rows are written as often as they occur, and an empty table
gives files without rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billshift.llm.common import map_rows, range_bucket, saved, shuffle_partitions
from billshift.llm.encoding import byte_encoder

END_ID = 0
MAX_BITS = 16
STRIDE = 128
BLOCK_IDS = 1 << 20


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Huffman code length of each id, at most ``max_bits``, by package-merge; 0 for unused ids."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    max_bits = max(max_bits, int(len(used) - 1).bit_length())
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    level, single = weights, [np.ones(len(used), dtype=bool)]
    for _ in range(max_bits - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        level = np.concatenate([weights, pairs])
        order = np.argsort(level, kind="stable")
        level = level[order]
        single.append(order < len(used))
    take = 2 * len(used) - 2
    for alone in reversed(single):
        symbols = int(alone[:take].sum())
        lengths[used[:symbols]] += 1
        take = 2 * (take - symbols)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    longest = int(lengths.max(initial=1))
    steps = np.uint64(1) << (longest - lengths[order]).astype(np.uint64)
    codes = np.zeros(len(lengths), dtype=np.uint64)
    codes[order] = (np.cumsum(steps) - steps) >> (longest - lengths[order]).astype(np.uint64)
    return codes


def encode_block(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, list[int]]:
    """The ids' codes as bytes, and the bit at which every ``STRIDE``-th one begins."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    begins = ends - size
    # Each code lies in the 64 bits from the 32-bit word in which it begins.
    shifted = codes[ids] << (64 - (begins & 31) - size).astype(np.uint64)
    word = begins >> 5
    firsts = np.flatnonzero(np.diff(word, prepend=-1))
    wide = np.zeros(int(word[-1]) + 2, dtype=np.uint64)
    wide[word[firsts]] = np.bitwise_or.reduceat(shifted, firsts)
    words = wide >> np.uint64(32)
    words[1:] |= wide[:-1] & np.uint64(0xFFFFFFFF)
    return words.astype(">u4").tobytes(), begins[::STRIDE].tolist()


class Decoder:
    """Decodes blocks with a table from the next bits to an id and its code length."""

    def __init__(self, lengths: np.ndarray):
        self.bits = int(lengths.max(initial=1))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        spans = 1 << (self.bits - lengths[order].astype(np.int64))
        self.ids = np.zeros(1 << self.bits, dtype="<u4")
        self.sizes = np.ones(1 << self.bits, dtype=np.int64)
        self.ids[: spans.sum()] = np.repeat(order, spans)
        self.sizes[: spans.sum()] = np.repeat(lengths[order], spans)

    def decode(self, bits: bytes, checkpoints: list[int], count: int) -> np.ndarray:
        words = np.frombuffer(bits, dtype=">u4").astype(np.uint64)
        wide = words << np.uint64(32)
        wide[:-1] |= words[1:]
        at = np.asarray(checkpoints, dtype=np.int64)
        out = np.empty((STRIDE, len(at)), dtype="<u4")
        down = np.uint64(64 - self.bits)
        for step in range(STRIDE):
            # Past its end the last stretch reads padding, which is cut off below.
            word = np.minimum(at >> 5, len(wide) - 1)
            seen = ((wide[word] << (at & 31).astype(np.uint64)) >> down).astype(np.int64)
            out[step] = self.ids[seen]
            at = at + self.sizes[seen]
        return out.T.reshape(-1)[:count]


def ordered_ids(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts in ascending id order: ``part``, ``doc_id``, ``before`` (ids before it in the part), ``ids``."""

    def rows(batches: Iterator[dict]):
        encoder = byte_encoder(definition)
        part, before = None, 0
        for batch in batches:
            for now, doc, text in zip(batch["part"], batch["doc_id"], batch["text"]):
                ids = np.append(encoder.encode(text), np.uint32(END_ID))
                if now != part:
                    part, before = now, 0
                yield part, doc, before, ids.astype("<u4").tobytes()
                before += len(ids)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    parts = 4 * shuffle_partitions(docs.sparkSession)
    texts = texts.withColumn("part", range_bucket(texts, "doc_id", parts))
    return map_rows(
        texts.repartition("part").sortWithinPartitions("part", "doc_id"),
        rows,
        "part int, doc_id long, before long, ids binary",
    )


def write_token_files(docs: DataFrame, definition: str) -> tuple[DataFrame, DataFrame]:
    """Encode ``docs`` and write blocks and codes to the shared folder; returns both tables as read back."""
    spark = docs.sparkSession
    tokens = saved(ordered_ids(docs, definition), "token-ids", compression="zstd")

    def count(batches: Iterator[dict]):
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                found = np.bincount(np.frombuffer(ids, dtype="<u4"))
                total = np.pad(total, (0, max(0, len(found) - len(total))))
                total[: len(found)] += found
        for i in np.flatnonzero(total):
            yield int(i), int(total[i])

    counted = map_rows(tokens.select("ids"), count, "id int, n long", batch=50_000).groupBy("id").agg(F.sum("n").alias("n"))
    counted = counted.toPandas()  # one row per id of the vocabulary at most
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, dtype=np.int64)
    counts[counted["id"].to_numpy(dtype=np.int64)] = counted["n"].to_numpy(dtype=np.int64)
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)
    listed = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    code_table = saved(spark.createDataFrame(listed, "id int, bits int").coalesce(1), "token-codes")

    sizes = tokens.groupBy("part").agg(F.sum(F.octet_length("ids") / 4).cast("long").alias("_n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = {r["part"]: r["start"] for r in sizes.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("start")).collect()}

    def blocks(batches: Iterator[dict]):
        part, block, start, gathered, docs_in, size = None, 0, 0, [], [], 0

        def finished():
            ids = np.concatenate(gathered)
            bits, checkpoints = encode_block(ids, lengths, codes)
            return part, block, start, docs_in, [len(x) for x in gathered], bits, checkpoints

        for batch in batches:
            for now, doc, before, ids in zip(batch["part"], batch["doc_id"], batch["before"], batch["ids"]):
                if gathered and (now != part or size >= BLOCK_IDS):
                    yield finished()
                    gathered, docs_in, size = [], [], 0
                if not gathered:
                    part, block, start = now, before, starts[now] + before
                gathered.append(np.frombuffer(ids, dtype="<u4"))
                docs_in.append(doc)
                size += len(gathered[-1])
        if gathered:
            yield finished()

    schema = "part int, block long, start long, doc_ids array<long>, lengths array<int>, bits binary, checkpoints array<long>"
    # Four parts or so make a file, and files follow each other in ascending order of the ids.
    files = F.greatest(F.floor(F.col("part") / 4), F.lit(0)).cast("int")
    written = map_rows(tokens, blocks, schema, batch=8).repartitionById(2 * shuffle_partitions(spark), files)
    return saved(written.sortWithinPartitions("part", "block"), "token-blocks", compression="none"), code_table


def read_token_files(blocks: DataFrame, code_table: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian unsigned 32-bit) per document."""
    listed = code_table.toPandas()
    lengths = np.zeros(int(listed["id"].max()) + 1 if len(listed) else 1, dtype=np.uint8)
    lengths[listed["id"].to_numpy(dtype=np.int64)] = listed["bits"].to_numpy(dtype=np.uint8)

    def rows(batches: Iterator[dict]):
        decoder = Decoder(lengths)
        for batch in batches:
            for start, docs_in, sizes, bits, checkpoints in zip(*(batch[c] for c in ("start", "doc_ids", "lengths", "bits", "checkpoints"))):
                ids = decoder.decode(bits, checkpoints, sum(sizes))
                at = 0
                for doc, size in zip(docs_in, sizes):
                    yield doc, start + at, ids[at : at + size].tobytes()
                    at += size

    return map_rows(blocks.drop("part", "block"), rows, "doc_id long, start long, ids binary")
