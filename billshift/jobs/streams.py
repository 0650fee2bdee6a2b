"""Streaming jobs: each reads its table as a file stream until caught up.

Checkpoints and outputs go under
``<spark.checkpoint.dir>/billshift-streams/<fresh id>``; a long-running
deployment starts the same functions with ``available_now=False`` and a fixed
folder, and restarts resume from the checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billshift.jobs import AS_OF
from billshift.jobs.common import fresh_run_id, tables
from billshift.sources.storage import shared_root
from billshift.sources.tables import table_path
from billshift.streaming import ledger
from billshift.streaming.requests import stream_requests


def _folders(spark: SparkSession, kind: str) -> ledger.StreamFolders:
    return ledger.StreamFolders(shared_root(spark, "billshift-streams", fresh_run_id(kind)))


def _stream_path(source: str, name: str) -> str:
    # A glob, so that a table stored as a single file streams like a folder.
    return table_path(source, name) + "*"


def ledger_stream_balances(spark: SparkSession, source: str) -> DataFrame:
    """Approved ledger totals per client and currency, from the ledger stream."""
    folders = _folders(spark, "balances")
    query, sink = ledger.stream_ledger_balances(spark, _stream_path(source, "account_transactions"), folders)
    query.awaitTermination()
    return sink.table(ledger.BALANCE_SCHEMA)


def ledger_stream_dedup(spark: SparkSession, source: str) -> DataFrame:
    """The ledger stream without repeated gateway callbacks."""
    folders = _folders(spark, "dedup")
    queries, sink = ledger.stream_ledger_dedup(spark, _stream_path(source, "account_transactions"), folders)
    for q in queries:
        q.awaitTermination()
    return ledger.dedup_table(spark, folders, sink)


def billing_stream_daily(spark: SparkSession, source: str) -> DataFrame:
    """Daily billing totals per currency, from the invoice stream."""
    folders = _folders(spark, "daily")
    query, sink = ledger.stream_billing_daily(spark, _stream_path(source, "invoices"), folders)
    query.awaitTermination()
    return sink.table(ledger.DAILY_SCHEMA)


def request_stream_run(spark: SparkSession, source: str) -> DataFrame:
    """Apply the request stream to the billing tables; the final services."""
    t = tables(
        spark,
        source,
        "pricings",
        "package_names",
        "package_pricing",
        "services",
        "invoices",
        "service_invoices",
        "service_fields",
        "account_transactions",
    )
    folders = _folders(spark, "requests")
    query, applier = stream_requests(spark, t, _stream_path(source, "adjust_requests"), folders, AS_OF)
    query.awaitTermination()
    return applier.current()["services"]
