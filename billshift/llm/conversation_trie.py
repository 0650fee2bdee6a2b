"""The prefix trie of a set of conversations, without building it node by node.

A node is a distinct sequence of first turns, and its members are the
conversations that start with it.  The trie shows how often a corpus repeats
its openings, each of which need be processed only once.

Equal conversations are first collapsed into one weighted sequence with the
list of those that end there.  A sequence that no longer one starts with is a
leaf.  Nodes are then counted from the sequences that start with them.  A
prefix is known by 128 bits of hashes, so texts are neither moved nor
compared.  A node belongs to the sequence of its smallest member; that
sequence also owns the nodes below it on its way, which turns sums over the
distinct nodes of a subtree into sums over its sequences.

Input: turns (``conv_id``, ``turn``, ``role``, ``text``) and, where some
conversations may have no turns, a table of all ids.  Turns are taken in order
of ``turn`` (null first); turns of one number follow in an order that depends
on their contents alone.  A null role or text counts as empty, repeated rows
are repeated turns, and rows without an id are left out.  Conversations
without turns belong to the root only.  Without any conversation there is no
node.  Other columns of the input are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billshift.llm.common import map_rows, saved

# Ids that differ only in their last bits are listed together, so no single list grows without bound.
LISTED_BITS = 16
NODE = ["a", "b", "depth"]


def prefixes(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation and number of first turns, from none to all.

    ``a`` and ``b`` identify the prefix, ``above_a`` and ``above_b`` the one
    that is a turn shorter.  ``size`` is the UTF-8 size of the last turn's text,
    ``total`` that of all texts so far, and ``whole`` marks the last row.
    """
    conv = F.col("conv_id").cast("long").alias("conv_id")
    content = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    rows = turns.where("conv_id IS NOT NULL").select(
        conv,
        F.lit(1).alias("part"),
        "turn",
        F.xxhash64(F.lit(1), *content).alias("x"),
        F.xxhash64(F.lit(2), *content).alias("y"),
        F.octet_length(content[1]).cast("long").alias("size"),
    )
    roots = (turns if ids is None else ids).where("conv_id IS NOT NULL").select(conv).distinct()
    nothing = F.lit(None)
    roots = roots.select("conv_id", F.lit(0), nothing, nothing.cast("long"), nothing.cast("long"), F.lit(0).cast("long"))

    order = Window.partitionBy("conv_id").orderBy("part", F.col("turn").asc_nulls_first(), "x", "y")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.union(roots).withColumn("depth", F.row_number().over(order).cast("long") - 1)
    # A turn's place is part of its hash, so the exclusive or of the hashes tells orders apart.
    placed = placed.withColumn("a", F.bit_xor(F.xxhash64("depth", "x")).over(so_far))
    placed = placed.withColumn("b", F.bit_xor(F.xxhash64("depth", "y")).over(so_far))
    return placed.select(
        "conv_id",
        *NODE,
        F.lag("a").over(order).alias("above_a"),
        F.lag("b").over(order).alias("above_b"),
        "size",
        F.sum("size").over(so_far).alias("total"),
        F.lead("depth").over(order).isNull().alias("whole"),
    )


def end_lists(whole: DataFrame) -> DataFrame:
    """Per sequence the SHA-256 of its conversations' ids, in ascending order and joined by commas.

    Ids are joined in lists of bounded length first; a sequence's lists then
    pass one by one, in order, through the digest.
    """
    block = F.shiftright("conv_id", LISTED_BITS).alias("block")
    listed = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    lists = whole.groupBy(*NODE, block).agg(listed.alias("ids"))
    lists = lists.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "ids")

    def digests(batches: Iterator[dict]):
        node, digest = None, None
        for batch in batches:
            for *at, ids in zip(*(batch[name] for name in NODE), batch["ids"]):
                if at == node:
                    digest.update(b",")
                elif node is not None:
                    yield *node, digest.hexdigest()
                if at != node:
                    node, digest = at, hashlib.sha256()
                digest.update(ids.encode())
        if node is not None:
            yield *node, digest.hexdigest()

    return map_rows(lists, digests, "a long, b long, depth long, ends_sha256 string")


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie.

    ``conv_id`` is the node's smallest member, ``depth`` its number of turns
    and ``parent_conv_id`` the smallest member of the node above (null for the
    root).  ``n_convs`` counts members, ``n_children`` the nodes right below and
    ``n_leaves`` the childless nodes of the subtree, itself included.
    ``saved_bytes`` sums over the subtree what each node's last text need not be
    repeated: its size times all members but one.  ``ends_sha256`` digests the
    ids of the conversations that end at the node.
    """
    rows = saved(prefixes(turns, ids), "prefixes")
    whole = rows.where("whole")
    sequences = whole.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"), F.first("total").alias("all_bytes")
    )
    sequences = saved(sequences, "sequences")

    # Each distinct sequence once, prefix by prefix.
    alike = sequences.select("conv_id", "weight", "all_bytes", F.col("depth").alias("length"))
    distinct = rows.join(alike, "conv_id")
    owners = distinct.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.max(F.col("depth") < F.col("length")).alias("goes_on"),
        F.first(F.col("total") - F.col("size")).alias("bytes_above"),
    )
    owners = saved(owners, "owners")
    leaves = sequences.join(owners.where("goes_on"), NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    owned = owners.groupBy("conv_id").agg(F.min(F.struct("depth", "bytes_above")).alias("first_owned"))
    known = saved(alike.join(leaves, "conv_id", "left").join(owned, "conv_id", "left"), "known-sequences")

    above = F.col("total") - F.col("size")
    owned_above = F.greatest(above, F.col("first_owned.bytes_above"))
    owned_bytes = F.when(F.col("first_owned").isNotNull(), F.col("all_bytes") - owned_above).otherwise(0)
    child_owned = (F.col("depth") < F.col("length")) & (F.col("first_owned.depth") <= F.col("depth") + 1)
    nodes = rows.join(known, "conv_id").groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.first("above_a").alias("above_a"),
        F.first("above_b").alias("above_b"),
        F.sum("weight").alias("n_convs"),
        F.count_if(child_owned).alias("n_children"),
        F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * (F.col("all_bytes") - above) - owned_bytes).alias("saved_bytes"),
    )
    parents = owners.select(
        F.col("a").alias("above_a"), F.col("b").alias("above_b"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id")
    )
    nodes = saved(nodes.join(end_lists(whole), NODE, "left"), "nodes")
    return nodes.join(parents, ["above_a", "above_b", "depth"], "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_bytes",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
