"""Streaming jobs over the account ledger and the invoices."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billshift.sources.schemas import ACCOUNT_TRANSACTIONS, INVOICES
from billshift.streaming.sinks import KeyedUpdateSink

TOTAL = T.DecimalType(38, 4)


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


@dataclass
class StreamFolders:
    """Where a streaming job keeps its checkpoints and its output."""

    root: str

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def output(self, name: str) -> str:
        return f"{self.root}/output/{name}"


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on the executors' disks rather than in their memory.

    A query takes the session's options when it starts, so they are put back at once.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, STATE_ON_DISK)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def _run(query_df: DataFrame, sink, checkpoint: str, mode: str, available_now: bool):
    writer = query_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(sink) if callable(sink) else writer.format("parquet").option("path", sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


BALANCE_SCHEMA = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("entries", T.LongType()),
        T.StructField("amount", TOTAL),
        T.StructField("last_added", T.TimestampNTZType()),
    ]
)


def ledger_balances(transactions: DataFrame) -> DataFrame:
    """Running approved totals per client and currency (a streaming aggregate)."""
    return (
        transactions.where(F.col("status") == "approved")
        .groupBy("client_id", "currency")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.sum("amount").cast(TOTAL).alias("amount"),
            F.max("date_added").alias("last_added"),
        )
    )


def stream_ledger_balances(
    spark: SparkSession, path: str, folders: StreamFolders, available_now: bool = True, max_files_per_trigger=None
):
    """Start (or restart) the balance stream; returns the query and its sink."""
    sink = KeyedUpdateSink(spark, folders.output("balances"), ["client_id", "currency"])
    stream = file_stream(spark, path, ACCOUNT_TRANSACTIONS, max_files_per_trigger)
    query = _run(ledger_balances(stream), sink, folders.checkpoint("balances"), "update", available_now)
    return query, sink


def first_by_gateway_ref(transactions: DataFrame) -> DataFrame:
    """Per non-NULL gateway_ref, the whole row with the smallest id."""
    cols = [c for c in ACCOUNT_TRANSACTIONS.fieldNames()]
    return (
        transactions.where(F.col("gateway_ref").isNotNull())
        .groupBy("gateway_ref")
        .agg(F.min_by(F.struct(*cols), F.col("id")).alias("row"))
    )


def without_repeated_callbacks(transactions: DataFrame) -> DataFrame:
    """A whole ledger reduced the same way: the first row per gateway reference, and all rows without one."""
    first = first_by_gateway_ref(transactions).select("row.*")
    return first.unionByName(transactions.where(F.col("gateway_ref").isNull()).select(*first.columns))


def stream_ledger_dedup(
    spark: SparkSession, path: str, folders: StreamFolders, available_now: bool = True, max_files_per_trigger=None
):
    """Start the two dedup queries: rows with a gateway reference are reduced
    to their smallest id per reference; rows without one pass straight to a
    Parquet file sink.  One entry per reference is kept for good, on disk."""
    stream = file_stream(spark, path, ACCOUNT_TRANSACTIONS, max_files_per_trigger)
    sink = KeyedUpdateSink(spark, folders.output("dedup_referenced"), ["gateway_ref"])
    with state_on_disk(spark):
        q1 = _run(first_by_gateway_ref(stream), sink, folders.checkpoint("dedup_referenced"), "update", available_now)
    plain = file_stream(spark, path, ACCOUNT_TRANSACTIONS, max_files_per_trigger).where(F.col("gateway_ref").isNull())
    q2 = _run(plain, folders.output("dedup_unreferenced"), folders.checkpoint("dedup_unreferenced"), "append", available_now)
    return (q1, q2), sink


def dedup_table(spark: SparkSession, folders: StreamFolders, sink: KeyedUpdateSink) -> DataFrame:
    """The kept ledger rows: first row per gateway reference, plus the rest."""
    schema = T.StructType([T.StructField("gateway_ref", T.StringType()), T.StructField("row", ACCOUNT_TRANSACTIONS)])
    kept = sink.table(schema).select("row.*")
    plain = spark.read.schema(ACCOUNT_TRANSACTIONS).parquet(folders.output("dedup_unreferenced"))
    return kept.unionByName(plain)


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("bill_date", T.DateType()),
        T.StructField("currency", T.StringType()),
        T.StructField("invoices", T.LongType()),
        T.StructField("total", TOTAL),
        T.StructField("paid", TOTAL),
        T.StructField("open_invoices", T.LongType()),
    ]
)


def daily_billing(invoices: DataFrame) -> DataFrame:
    """Per billing day and currency: counts, sums and open invoices.

    A late invoice lands in the group of its own billing date.
    """
    return invoices.groupBy(F.to_date("date_billed").alias("bill_date"), "currency").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("total").cast(TOTAL).alias("total"),
        F.sum("paid").cast(TOTAL).alias("paid"),
        F.count_if((F.col("status") == "active") & (F.col("paid") < F.col("total"))).alias("open_invoices"),
    )


def stream_billing_daily(
    spark: SparkSession, path: str, folders: StreamFolders, available_now: bool = True, max_files_per_trigger=None
):
    sink = KeyedUpdateSink(spark, folders.output("daily"), ["bill_date", "currency"])
    stream = file_stream(spark, path, INVOICES, max_files_per_trigger)
    query = _run(daily_billing(stream), sink, folders.checkpoint("daily"), "update", available_now)
    return query, sink
