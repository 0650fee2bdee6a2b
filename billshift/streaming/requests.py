"""Applying adjustment requests as they arrive on a stream.

Each micro-batch of request rows is de-duplicated, checked, put in request
order and applied in one pass to the tables the batch before left (see
``billshift.plans.queue``).  The tables that a batch changes are committed in
the state folder under the batch id, so a replayed batch is skipped and a
restarted stream continues from the last committed tables.  Requests seen in
an earlier batch are not applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billshift.plans.params import DEFAULT_AS_OF
from billshift.plans.queue import REPORT_DDL, apply_requests
from billshift.plans.steps import Steps
from billshift.sources.schemas import ADJUST_REQUESTS
from billshift.sources.storage import open_run
from billshift.sources.tables import BillingTables
from billshift.streaming.ledger import StreamFolders, file_stream

STATE_TABLES = ("services", "invoices", "account_transactions")


class RequestApplier:
    """``foreachBatch`` function holding the current tables in a state folder."""

    def __init__(self, spark: SparkSession, tables: BillingTables, state_root: str, as_of: str = DEFAULT_AS_OF):
        self.spark = spark
        self.initial = tables
        self.state_root = state_root
        self.as_of = as_of
        self._open = None

    def _folder(self):
        # Read the commit log once per process; commits update it in memory.
        if self._open is None:
            self._open = open_run(self.spark, self.state_root, "state")
        return self._open

    def _batches(self, folder) -> list[str]:
        return sorted(n[: -len("-report")] for n in folder.commits if n.endswith("-report"))

    def current(self) -> BillingTables:
        """The tables after the last committed batch."""
        folder = self._folder()
        newest = {}
        for batch in self._batches(folder):
            newest |= {t: f"{batch}-{t}" for t in STATE_TABLES if folder.done(f"{batch}-{t}")}
        return self.initial.replace(**{t: folder.read(name) for t, name in newest.items()})

    def reports(self) -> DataFrame:
        folder = self._folder()
        names = [f"{b}-report" for b in self._batches(folder)]
        if not names:
            return self.spark.createDataFrame([], REPORT_DDL)
        return self.spark.read.parquet(*[folder.commits[n][0] for n in names])

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        folder = self._folder()
        name = f"batch-{epoch_id:012d}"
        if folder.done(f"{name}-report"):
            return
        known = self.reports().select("request_id")
        fresh = batch.join(known, "request_id", "left_anti").select(*batch.columns)
        steps = Steps()
        result = apply_requests(self.current(), fresh, self.as_of, steps.keep)
        written = {**result.changed, "report": result.report}
        folder.write_many({f"{name}-{table}": df for table, df in written.items()}, count_rows=False)
        steps.release()


def stream_requests(
    spark: SparkSession,
    tables: BillingTables,
    path: str,
    folders: StreamFolders,
    as_of: str = DEFAULT_AS_OF,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start (or restart) the request stream; returns the query and applier."""
    applier = RequestApplier(spark, tables, folders.output("requests"), as_of)
    stream = file_stream(spark, path, ADJUST_REQUESTS, max_files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(applier)
        .option("checkpointLocation", folders.checkpoint("requests"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(), applier
