"""Packing token pieces into sequences of a fixed size: best two fit.

A sequence is filled greedily, each time with the longest piece that still
fits.  Then its smallest piece gives way to two unpacked pieces if together
they fill the gap more tightly.

How pieces pack depends on their lengths alone, and there are no more lengths
than the sequence size.  So the plan is made from the number of pieces of each
length, in bounded memory however large the corpus, and a choice of lengths is
repeated as long as there are pieces for it.  The pieces then take the planned
places in parallel by their rank among the pieces of their length; ranks are
dealt out over (length, salt) groups, so a common length isn't one task's work.

Documents: null counts as empty text (the end token alone).  Repeated rows are
packed as often as they occur, with equal ``doc_id`` and ``piece``.  An empty
table gives an empty table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billshift.llm.common import map_rows, shuffle_partitions
from billshift.llm.encoding import byte_encoder

SEQUENCE_TOKENS = 2048
END_ID = 0


def token_pieces(
    docs: DataFrame, definition: str, size: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode whole texts, append the end id and cut what is longer than ``size``.

    Returns ``doc_id``, ``piece``, ``start`` (ids of the document before the
    piece), ``length`` and ``ids`` (little-endian unsigned 32-bit).  Only the
    first piece of a cut document is shorter than ``size``.
    """

    def rows(batches: Iterator[dict]):
        encoder = byte_encoder(definition)
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encoder.encode(text), np.uint32(END_ID)).astype("<u4")
                first = len(ids) % size or size
                starts = [0, *range(first, len(ids), size)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    yield doc, piece, start, end - start, ids[start:end].tobytes()

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return map_rows(texts, rows, "doc_id long, piece int, start long, length long, ids binary")


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, dict[int, int]]]:
    """``(times, {length: pieces of it})`` for each distinct way in which a sequence is filled."""
    free = np.zeros(size + 1, dtype=np.int64)
    for length, count in counts.items():
        free[length] = count
    lengths = np.arange(size + 1)
    plan = []
    while free.any():
        chosen: Counter[int] = Counter()
        gap = size
        while gap and (fits := np.flatnonzero(free[: gap + 1])).size:
            longest = int(fits[-1])
            taken = min(int(free[longest]), gap // longest)
            chosen[longest] += taken
            free[longest] -= taken
            gap -= taken * longest
        if gap:
            smallest = min(chosen)
            room = gap + smallest
            # For every length a, the longest other piece that fits beside it.
            present = np.where(free > 0, lengths, 0)[: room + 1]
            floor = np.maximum.accumulate(present)
            beside = floor[room - lengths[: room + 1]]
            beside = np.where((beside == lengths[: room + 1]) & (free[beside] < 2), 0, beside)
            filled = np.where((present > 0) & (beside > 0), present + beside, 0)
            a = int(filled.argmax())
            if filled[a] > smallest:
                chosen[smallest] -= 1
                free[smallest] += 1
                for length in (a, int(beside[a])):
                    chosen[length] += 1
                    free[length] -= 1
        chosen = +chosen
        times = 1 + min(int(free[length]) // n for length, n in chosen.items())
        for length, n in chosen.items():
            free[length] -= (times - 1) * n
        plan.append((times, dict(chosen)))
    return plan


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``piece`` and ``length``.

    ``pieces`` is read three times; pass a saved table.
    """
    spark = pieces.sparkSession
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shuffle_partitions(spark))).cast("int")
    pieces = pieces.withColumn("_salt", salt)
    groups = pieces.groupBy("length", "_salt").agg(F.count(F.lit(1)).alias("_n"))
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("_n").alias("n")).collect()}

    places, ranked, sequences = [], Counter(), 0
    for times, chosen in plan_sequences(counts, size):
        offset = 0
        for length, each in chosen.items():
            places.append((length, ranked[length], ranked[length] + times * each, each, sequences, offset))
            ranked[length] += times * each
            offset += length * each
        sequences += times
    schema = "length long, _from long, _to long, _each long, _sequence long, _offset long"
    # At most a few rows for each length and way to fill a sequence: bounded by ``size``, not by the corpus.
    table = F.broadcast(spark.createDataFrame(places, schema))

    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("length", "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")
    ranks = pieces.withColumn("_rank", F.row_number().over(within) - 1).join(groups, ["length", "_salt"])
    ranks = ranks.withColumn("_rank", F.col("_rank") + F.col("_before"))
    here = (ranks["length"] == table["length"]) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    nth = F.col("_rank") - F.col("_from")
    return (
        ranks.join(table, here)
        .drop(table["length"])
        .withColumn("sequence_id", F.col("_sequence") + F.floor(nth / F.col("_each")))
        .withColumn("offset", F.col("_offset") + nth % F.col("_each") * F.col("length"))
        .drop("_salt", "_rank", "_before", "_from", "_to", "_each", "_sequence", "_offset")
    )
