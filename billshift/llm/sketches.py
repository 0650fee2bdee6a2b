"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches.

A text is broken into passages: its lines and its sentences, so that texts of
one line have several too.  Sentences of over ``LONGEST`` characters, and text
without any full stop, are cut further after words with certain endings, so that
the cuts after an insertion soon fall where they fell before.  Each distinct
passage becomes a 64-bit key, put into one cell in each of three tables; a cell
holds the number of its keys and their exclusive or.

Subtracting two fingerprints cell by cell leaves the passages that differ.
Peeling takes out a cell with a single key, removes that key from its other
cells, and goes on until nothing is left.  If the sketch is too small for the
difference, the passages of that pair are dealt out to several sketches and
peeled again, with more of them each time until all are recovered.  The
likeness of two texts is the share of their passages that they have in common.

Everything is built from SQL functions.  Null counts as empty text; empty texts
have no passages and are alike.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billshift.llm.common import range_bucket, saved, shuffle_partitions

LONGEST = 400
IN_SENTENCE = r"[^.!?。！？\n]"
# A whole sentence or the end of one, or else a stretch of a longer one.
SENTENCE = (
    rf"{IN_SENTENCE}{{1,{LONGEST}}}+(?!{IN_SENTENCE})"
    rf"|{IN_SENTENCE}{{80,{LONGEST}}}?(?<=[ados]\x20)"
    rf"|{IN_SENTENCE}{{{LONGEST}}}"
)
TABLE_CELLS = 32
# Keys are first dealt to this many groups of cells, then to the cells of their group.
GROUPS = 4
ROUNDS = 16
# Differing passages that a sketch of three tables holds with little risk.
COMFORTABLE = 24
MOST_PARTS = 64
CHECK_BITS = 0xFFFFFF

# Where the cells' keys have their cell number: (bits to shift, number) of each cell.
PLACES = "array(%s)" % ", ".join(
    f"named_struct('shift', {24 + 13 * table}, 'at', {at}L)" for table in range(3) for at in range(TABLE_CELLS)
)


GROUPED_PLACES = "array(%s)" % ", ".join(
    f"named_struct('shift', {24 + 13 * table}, 'at', {group}L, 'places', slice({PLACES}, {1 + table * TABLE_CELLS + group * TABLE_CELLS // GROUPS}, {TABLE_CELLS // GROUPS}))"
    for table in range(3)
    for group in range(GROUPS)
)


def _falls(key: str, place: str) -> str:
    return f"(shiftrightunsigned({key}, {place}.shift) & {TABLE_CELLS - 1}L) = {place}.at"


def passage_keys(text: Column) -> Column:
    """Keys of the distinct passages: 40 bits of a digest and 24 that check them."""
    parts = F.concat(F.split(text, r"\n"), F.regexp_extract_all(text, F.lit(SENTENCE), F.lit(0)))
    digests = F.transform(F.filter(parts, lambda p: F.trim(p) != ""), lambda p: F.xxhash64(p).bitwiseAND(~CHECK_BITS))
    return F.array_distinct(F.transform(digests, lambda d: d.bitwiseOR(F.xxhash64(d).bitwiseAND(CHECK_BITS))))


def sketch(signed: str) -> str:
    """SQL for the cells of an array of (n, key), where n is 1 for a key put in and -1 for one taken out."""
    group = f"shiftrightunsigned(shiftrightunsigned(k.key, g.shift) & {TABLE_CELLS - 1}L, {(TABLE_CELLS // GROUPS).bit_length() - 1})"
    grouped = f"transform({GROUPED_PLACES}, g -> named_struct('places', g.places, 'keys', filter({signed}, k -> {group} = g.at)))"
    return f"""flatten(transform({grouped}, g -> transform(g.places, place -> aggregate(
        filter(g.keys, k -> {_falls("k.key", "place")}),
        named_struct('n', 0, 'key', 0L),
        (cell, k) -> named_struct('n', cell.n + k.n, 'key', cell.key ^ k.key)))))"""


def subtracted(a: str, b: str) -> str:
    return f"zip_with({a}, {b}, (x, y) -> named_struct('n', x.n - y.n, 'key', x.key ^ y.key))"


def peeled(cells: str) -> str:
    """SQL for the number of keys recovered from a difference, or null if some remain."""
    single = f"""array_distinct(filter(state.cells, c ->
        abs(c.n) = 1 AND (xxhash64(c.key & ~{CHECK_BITS}L) & {CHECK_BITS}L) = (c.key & {CHECK_BITS}L)))"""
    without = subtracted("state.cells", sketch("taken"))
    return f"""aggregate(sequence(1, {ROUNDS}), named_struct('cells', {cells}, 'found', 0, 'going', true),
        (state, round) -> if(NOT state.going, state, element_at(transform(array({single}), taken ->
            if(size(taken) = 0, named_struct('cells', state.cells, 'found', state.found, 'going', false),
                named_struct('cells', {without}, 'found', state.found + size(taken), 'going', true))), 1)),
        state -> if(forall(state.cells, c -> c.n = 0 AND c.key = 0L), state.found, NULL))"""


def _signed(keys: str, n: int) -> str:
    return f"transform({keys}, k -> named_struct('n', {n}, 'key', k))"


def packed(cells: str) -> Column:
    """A sketch as bytes: for each cell one of its count and eight of its keys."""
    return F.expr(f"unhex(array_join(transform({cells}, c -> lpad(hex(c.n & 255), 2, '0') || lpad(hex(c.key), 16, '0')), ''))")


def recovered(pairs: DataFrame) -> DataFrame:
    """``id`` and ``found``, the number of differing keys, for pairs (id, a, b) whose first sketch was too small."""
    left = pairs.select("id", F.expr(f"concat({_signed('a', 1)}, {_signed('b', -1)})").alias("keys"))
    attempt, done = 0, []
    while True:
        attempt += 1
        parts = f"least({MOST_PARTS}, greatest(4, ceil(size(keys) / {COMFORTABLE})))"
        dealt = f"transform(sequence(0, {parts} - 1), part -> filter(keys, k -> pmod(xxhash64(k.key, {attempt}), {parts}) = part))"
        groups = left.select("id", F.explode(F.expr(dealt)).alias("keys"))
        groups = groups.withColumn("found", F.expr(peeled(sketch("keys"))))
        groups = saved(groups.withColumn("keys", F.when(F.col("found").isNull(), F.col("keys"))), "peeled")
        done.append(groups.where("found IS NOT NULL").select("id", "found"))
        left = groups.where("found IS NULL").select("id", "keys")
        if left.isEmpty():
            return reduce(DataFrame.union, done).groupBy("id").agg(F.sum("found").alias("found"))


def with_next(docs: DataFrame, facts: dict[str, Column]) -> DataFrame:
    """Add ``facts`` on each text, and the next document's text and facts as ``next`` and ``next_<fact>``.

    Documents follow each other by ``doc_id``, and the first follows the last.
    They are dealt out by ranges of the id, and the first document of each
    range is also put at the end of the range before it.  Facts are found once
    the documents have moved, so only texts are shuffled.
    """
    docs = docs.withColumn("_range", range_bucket(docs, "doc_id", 4 * shuffle_partitions(docs.sparkSession)))
    firsts = [tuple(r) for r in docs.groupBy("_range").agg(F.min("doc_id")).orderBy("_range").collect()]
    follows = [(first, before[0]) for (_, first), before in zip(firsts, firsts[-1:] + firsts[:-1])]
    # One row for each range.
    follows = F.broadcast(docs.sparkSession.createDataFrame(follows, "_first long, _before int"))
    ends = docs.join(follows, F.col("doc_id").eqNullSafe(F.col("_first")))
    ends = ends.select("doc_id", "text", F.col("_before").alias("_range"), F.lit(True).alias("_end"))
    dealt = docs.withColumn("_end", F.lit(False)).unionByName(ends)
    dealt = dealt.repartition("_range").sortWithinPartitions("_range", "_end", "doc_id", "text")
    for name, fact in facts.items():
        dealt = dealt.withColumn(name, fact)
    order = Window.partitionBy("_range").orderBy("_end", "doc_id", "text")
    following = {"next": F.lead("text").over(order)} | {f"next_{name}": F.lead(name).over(order) for name in facts}
    return dealt.withColumns(following).where(~F.col("_end")).drop("_range", "_end")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text and an edited version, and compare it with that and with the next document.

    The edit replaces the last half of a text by as much of the next document's
    beginning.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    cells = lambda keys: F.expr(sketch(_signed(keys, 1)))
    texts = with_next(texts, {"keys": passage_keys(F.col("text")), "cells": cells("keys")})
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next", F.lit(1), half))
    rows = texts.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        edited.alias("edited"),
        *[F.col(f"{before}{kind}").alias(f"{name}_{kind}") for name, before in (("text", ""), ("next", "next_")) for kind in ("keys", "cells")],
    )
    rows = rows.withColumns({"edited_sha256": F.sha2("edited", 256), "edited_keys": passage_keys(F.col("edited"))})
    rows = rows.withColumn("edited_cells", cells("edited_keys"))
    keys = [f"{name}_keys" for name in ("text", "edited", "next")]
    found = {f"{name}_found": F.expr(peeled(subtracted("text_cells", f"{name}_cells"))) for name in ("edited", "next")}
    rows = rows.withColumns(found).select(
        F.monotonically_increasing_id().alias("id"),
        "doc_id",
        "n_chars",
        "edited_sha256",
        packed("text_cells").alias("fingerprint"),
        packed("edited_cells").alias("edited_fingerprint"),
        *[F.size(name).alias(f"n_{name}") for name in keys],
        *found,
        # Only pairs that must be tried again need their keys.
        *[F.when(F.expr("edited_found IS NULL OR next_found IS NULL"), F.col(name)).alias(name) for name in keys],
    )
    rows = saved(rows, "fingerprints")
    again = [
        rows.where(F.col(f"{name}_found").isNull()).select(
            F.struct("id", F.lit(name).alias("with")).alias("id"), F.col("text_keys").alias("a"), F.col(f"{name}_keys").alias("b")
        )
        for name in ("edited", "next")
    ]
    late = recovered(again[0].union(again[1])).groupBy("id.id").agg(
        *[F.max(F.when(F.col("id.with") == name, F.col("found"))).alias(f"{name}_late") for name in ("edited", "next")]
    )
    rows = rows.join(late, "id", "left")

    def likeness(name: str) -> Column:
        total = F.col("n_text_keys") + F.col(f"n_{name}_keys")
        differing = F.coalesce(f"{name}_found", f"{name}_late", F.lit(0))
        return F.when(total == 0, 1.0).otherwise((total - differing) / (total + differing))

    return rows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.base64("fingerprint").alias("fingerprint"),
        F.base64("edited_fingerprint").alias("edited_fingerprint"),
        likeness("edited").alias("near_edited"),
        likeness("next").alias("near_next"),
    )
