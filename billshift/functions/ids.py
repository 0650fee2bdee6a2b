"""Distributed numbering of new rows (for example new ledger ids).

A global ``row_number()`` without a partition would move every row into one
task.  Instead rows are grouped into fixed-width buckets of their first
(non-negative integer) ordering key; each bucket numbers its rows with a
partitioned window, and bucket offsets come from a prefix sum over the small
table of per-bucket counts (one row per non-empty bucket).  The result is
deterministic: the same input always gets the same ids, which a restarted run
relies on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_WIDTH = 1 << 20


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    start: Column | int,
    id_col: str = "id",
    bucket_width: int = BUCKET_WIDTH,
) -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... in the order of ``order``.

    ``order[0]`` must be a non-negative integer column; ties on the whole
    ordering get distinct ids in an unspecified order.
    """
    first = order[0]
    start_col = start if isinstance(start, Column) else F.lit(int(start)).cast("bigint")
    bucketed = df.withColumn("_bucket", F.floor(F.col(first) / F.lit(bucket_width)))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per non-empty bucket: at most (key range / bucket width) rows.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("_bucket").orderBy(*[F.col(c) for c in order])
    numbered = bucketed.withColumn("_rank", F.row_number().over(within))
    out = numbered.join(offsets, "_bucket").withColumn(
        id_col, (start_col + F.col("_offset") + F.col("_rank")).cast("bigint")
    )
    return out.drop("_bucket", "_offset", "_rank")
