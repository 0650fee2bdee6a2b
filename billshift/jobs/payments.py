"""Jobs on billed periods, payments and credit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billshift.jobs import AS_OF
from billshift.jobs.common import EXTENSION_TABLES, fresh_run_id, runs_root, tables, unpaid_links
from billshift.operators import cycles, settlement, unpaid
from billshift.sources.storage import RunFolder
from billshift.sources.tables import read_table
from billshift.streaming.ledger import without_repeated_callbacks


def billing_gaps_and_overlaps(spark: SparkSession, source: str) -> DataFrame:
    """Days that a service was never billed for, or more than once."""
    return cycles.gaps_and_overlaps(read_table(spark, source, "renewal_cycles"))


def past_extension_effect(spark: SparkSession, source: str) -> DataFrame:
    """Late bills before and after each past extension, of its services and of all others."""
    names = ("runs", "run_commits", "renewal_cycles", "services", "package_names", "package_pricing")
    return cycles.extension_effect(*[read_table(spark, source, name) for name in names])


def payment_delay_forecast(spark: SparkSession, source: str) -> DataFrame:
    """How late each service will pay; the forecast's errors are stored beside it as ``forecast_errors``."""
    folder = RunFolder(spark, runs_root(spark), fresh_run_id("delays")).open({"mode": "payment delays"}, resume=False)
    forecast = folder.write("forecast", cycles.payment_delays(read_table(spark, source, "renewal_cycles")))
    folder.write("forecast_errors", cycles.delay_errors(forecast))
    return forecast.select("service_id", "last_start", "backtest_days", "next_days")


def match_payments_to_invoices(spark: SparkSession, source: str) -> DataFrame:
    """The payment behind each invoice with a paid amount, if there is one."""
    t = tables(spark, source, "invoices", "account_transactions")
    return settlement.match_payments(t["invoices"], without_repeated_callbacks(t["account_transactions"]))


def settle_invoices_from_credit(spark: SparkSession, source: str) -> DataFrame:
    """Pay open invoices from clients' credit after an extension's repairs, and publish invoices and ledger."""
    t = tables(spark, source, *EXTENSION_TABLES)
    links, ledger = unpaid_links(t), t["account_transactions"]
    invoices = unpaid.void_invoices(t["invoices"], links)
    ledger = unpaid.append_credits(ledger, unpaid.refund_partial_payments(links, AS_OF, unpaid.max_transaction_id(ledger)))
    folder = RunFolder(spark, runs_root(spark), fresh_run_id("settle")).open({"mode": "settle", "as_of": AS_OF}, resume=False)
    settled = folder.write("settled", settlement.settle_from_credit(invoices, ledger))
    folder.write_many(
        {
            "invoices": settlement.settled_invoices(invoices, settled, AS_OF),
            "account_transactions": settlement.settled_ledger(ledger, settled, AS_OF),
        }
    )
    return settled.select("invoice_id", "client_id", "applied", "paid")
