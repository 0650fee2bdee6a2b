"""Exactly-once sinks for streaming aggregates, built on ``foreachBatch``.

Each micro-batch of updated groups is written once into the sink folder and
committed in its commit log (see ``billshift.sources.storage``).  When a
restarted query replays a batch whose write was already committed, the
write is skipped; a write that was stopped halfway leaves an uncommitted
attempt that readers ignore.  The current table keeps, per key, the row of
the latest committed batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billshift.sources.storage import RunFolder, open_run

EPOCH_PREFIX = "batch-"


SNAPSHOT_PREFIX = "snapshot-"


class KeyedUpdateSink:
    """Upsert sink: ``(batch, epoch)`` in, latest row per key out.

    Every ``compact_every`` batches the current table is written once more as
    a snapshot, so reading the table only merges the latest snapshot with the
    batches committed after it, however long the stream has run.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], compact_every: int = 50):
        self.spark = spark
        self.root = root
        self.keys = list(keys)
        self.compact_every = compact_every
        self._open: RunFolder | None = None

    def _folder(self) -> RunFolder:
        # The commit log is read once per process; later commits update it in
        # memory, so a batch does not re-read a log that grows with the stream.
        if self._open is None:
            self._open = open_run(self.spark, self.root, "sink")
        return self._open

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        folder = self._folder()
        name = f"{EPOCH_PREFIX}{epoch_id:012d}"
        if not folder.done(name):
            folder.write(name, batch.withColumn("_epoch", F.lit(epoch_id).cast("bigint")), count_rows=False)
        snapshot = f"{SNAPSHOT_PREFIX}{epoch_id:012d}"
        if self.compact_every and (epoch_id + 1) % self.compact_every == 0 and not folder.done(snapshot):
            current = self._current(folder, with_epoch=True)
            if current is not None:
                folder.write(snapshot, current, count_rows=False)

    def _current(self, folder: RunFolder, with_epoch: bool = False) -> DataFrame | None:
        snapshots = sorted(n for n in folder.commits if n.startswith(SNAPSHOT_PREFIX))
        start = int(snapshots[-1][len(SNAPSHOT_PREFIX):]) if snapshots else -1
        names = [
            n for n in folder.commits if n.startswith(EPOCH_PREFIX) and int(n[len(EPOCH_PREFIX):]) > start
        ]
        paths = [folder.commits[n][0] for n in sorted(names)]
        if snapshots:
            paths.insert(0, folder.commits[snapshots[-1]][0])
        if not paths:
            return None
        rows = self.spark.read.parquet(*paths)
        latest = Window.partitionBy(*self.keys).orderBy(F.col("_epoch").desc())
        out = rows.withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") == 1).drop("_rank")
        return out if with_epoch else out.drop("_epoch")

    def table(self, schema) -> DataFrame:
        """The latest row per key over all committed batches."""
        current = self._current(self._folder())
        if current is None:
            return self.spark.createDataFrame([], schema)
        return current
