"""Exact duplicates by a tree merge of sorted digest runs.

Every document goes to one of ``RUNS`` runs by its id.  A run lists each
digest once, with its smallest id and its number of rows.  In each round runs
are merged ``FAN_IN`` at a time: run ``r`` meets the runs whose numbers differ
only in the round's digit, their entries are sorted by digest and id, and of equal
digests the first entry, with the smallest id, survives.  The last round leaves one run, still spread over all tasks by
digest.  An entry keeps the numbers of the first runs it came from (``RUNS`` at
most), so the answer goes back to the documents by (digest, run), and a digest
that a third of all rows share is spread over as many tasks as there are runs.

An entry is verified at each level: two rows count as equal only if their
SHA-256, a second hash and the length of the text all agree.

Texts are equal when identical after replacing each run of white space
(space, tab, line feed, vertical tab, form feed, carriage return) by one space.
Null and empty texts are equal to each other.  Rows that repeat an id and text
count as copies, and one of them is kept; a null id is kept only where no copy
has an id.  An empty table gives an empty table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUNS = 256
FAN_IN = 16
ENTRY = ["_digest", "_check", "_length"]


def normalized_text(text: str | Column) -> Column:
    column = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(column, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def digest_runs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with each row's digest columns and the number of its first run."""
    text = normalized_text(text_col)
    return docs.withColumns(
        {
            "_digest": F.unhex(F.sha2(text, 256)),
            "_check": F.xxhash64(text),
            "_length": F.length(text),
            "_run": F.pmod(F.xxhash64(F.col(id_col), F.lit("run")), F.lit(RUNS)).cast("int"),
        }
    )


def merge_runs(rows: DataFrame, id_col: str) -> DataFrame:
    """One entry per digest over all runs: smallest id, number of rows and first runs."""
    level = rows.groupBy(*ENTRY, "_run").agg(F.min(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    level = level.withColumn("_from", F.array("_run"))
    # Sorted by digest, equal entries of the merged runs follow each other, the smallest id first: FAN_IN at most.
    alike = Window.partitionBy("_run", *ENTRY).orderBy(F.asc_nulls_last("keep_id"))
    whole = alike.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = RUNS
    while left > 1:
        left = -(-left // FAN_IN)
        level = (
            level.withColumn("_run", F.floor(F.col("_run") / FAN_IN).cast("int"))
            .withColumns(
                {
                    "_place": F.row_number().over(alike),
                    "group_size": F.sum("group_size").over(whole),
                    "_from": F.flatten(F.collect_list("_from").over(whole)),
                }
            )
            .where("_place = 1")
            .drop("_place")
        )
    return level.drop("_run")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every row.

    ``keep_id`` is the smallest id among the rows with an equal text.  Columns
    of ``docs`` with one of these names are replaced.
    """
    docs = docs.drop(*{"keep_id", "group_size", "kept", "text_sha256"} - {id_col, text_col})
    # Columns that share a name with a working column step aside for the time being.
    aside = {c: f"given {c}" for c in docs.columns if c.lower() in (*ENTRY, "_run", "_from")}
    docs = docs.withColumnsRenamed(aside)
    rows = digest_runs(docs, id_col, text_col)
    groups = merge_runs(rows, id_col).withColumn("_run", F.explode("_from")).drop("_from")
    keys = [*ENTRY, "_run"]
    alike = reduce(lambda a, b: a & b, [F.col(f"rows.{k}") == F.col(f"groups.{k}") for k in keys])
    found = rows.alias("rows").join(groups.alias("groups"), alike).select("rows.*", "keep_id", "group_size")
    # Copies that repeat the kept id lie in one run, so numbering them needs no further shuffle.
    repeats = Window.partitionBy(*keys, id_col).orderBy(F.lit(0))
    first = F.row_number().over(repeats) == 1
    return found.withColumns(
        {"kept": F.col(id_col).eqNullSafe(F.col("keep_id")) & first, "text_sha256": F.lower(F.hex("_digest"))}
    ).drop(*keys).withColumnsRenamed({new: old for old, new in aside.items()})
