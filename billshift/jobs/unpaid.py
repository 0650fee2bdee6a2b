"""Jobs of the unpaid-renewal repair, on the given tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billshift.jobs import AS_OF, TOP_CLIENTS
from billshift.jobs.common import EXTENSION_TABLES, extension_params, fresh_run_id, runs_root, tables, unpaid_links
from billshift.operators import reports, unpaid, verify
from billshift.plans.extension import run_extension

UNPAID_TABLES = ("services", "package_names", "package_pricing", "service_invoices", "invoices")
OUTPUT_COLUMNS = [
    "service_id",
    "invoice_id",
    "client_id",
    "total",
    "paid",
    "balance",
    "currency",
    "date_last_renewed",
    "date_renews",
]


def _links(spark: SparkSession, source: str) -> DataFrame:
    return unpaid_links(tables(spark, source, *UNPAID_TABLES))


def unpaid_renewals(spark: SparkSession, source: str) -> DataFrame:
    """Every renewal link from an active selected service to an open invoice."""
    return _links(spark, source).select(*OUTPUT_COLUMNS)


def unpaid_summary(spark: SparkSession, source: str) -> DataFrame:
    """Counts of unpaid links: all, partly paid, and rollback-able."""
    return unpaid.unpaid_summary(_links(spark, source))


def unpaid_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Before-image of the rollback, one row per unpaid link."""
    return unpaid.unpaid_snapshot(_links(spark, source))


def refund_partial_payments(spark: SparkSession, source: str) -> DataFrame:
    """One credit per partly paid unpaid invoice, to its lowest service's client."""
    t = tables(spark, source, *UNPAID_TABLES, "account_transactions")
    start = unpaid.max_transaction_id(t["account_transactions"])
    return unpaid.refund_partial_payments(unpaid_links(t), AS_OF, start)


def refund_partial_payments_per_link(spark: SparkSession, source: str) -> DataFrame:
    """Publish an extension run that credits each partly paid unpaid link; the rows it added to the ledger."""
    t = tables(spark, source, *EXTENSION_TABLES)
    run = run_extension(t, extension_params(per_link_credits=True), root=runs_root(spark), run_id=fresh_run_id("extend"))
    added = run.transactions.join(t["account_transactions"].select("id"), "id", "left_anti")
    return added.select(*unpaid.CREDIT_COLUMNS)


def void_invoices(spark: SparkSession, source: str) -> DataFrame:
    """The invoices table with every unpaid-link invoice voided."""
    t = tables(spark, source, *UNPAID_TABLES)
    return unpaid.void_invoices(t["invoices"], unpaid_links(t))


def rollback_unpaid_renewals(spark: SparkSession, source: str) -> DataFrame:
    """The services table with unpaid renewals rolled back to the last renewal."""
    t = tables(spark, source, *UNPAID_TABLES)
    return unpaid.rollback_unpaid_renewals(t["services"], unpaid_links(t))


def verify_unpaid_rollback(spark: SparkSession, source: str) -> DataFrame:
    """Rows of the rollback snapshot that now hold their last renewal date."""
    t = tables(spark, source, *UNPAID_TABLES)
    links = unpaid_links(t)
    rolled = unpaid.rollback_unpaid_renewals(t["services"], links)
    return verify.verify_rollback(unpaid.unpaid_snapshot(links), rolled)


def unpaid_fix_log(spark: SparkSession, source: str) -> DataFrame:
    """Before and after renewal date per rollback snapshot row."""
    t = tables(spark, source, *UNPAID_TABLES)
    links = unpaid_links(t)
    rolled = unpaid.rollback_unpaid_renewals(t["services"], links)
    return verify.change_log(unpaid.unpaid_snapshot(links), rolled)


def collateral_voids(spark: SparkSession, source: str) -> DataFrame:
    """Links that lose their invoice to the repair without being in it."""
    t = tables(spark, source, *UNPAID_TABLES)
    return reports.collateral_voids(t["service_invoices"], unpaid_links(t))


def multi_credit_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Invoices a per-link refund would credit more than once."""
    return reports.multi_credit_invoices(_links(spark, source))


def outstanding_balance_by_client(spark: SparkSession, source: str) -> DataFrame:
    """Open balance of the invoices the repair would void, per client and currency."""
    return reports.outstanding_balance_by_client(_links(spark, source))


def top_clients_by_outstanding(spark: SparkSession, source: str) -> DataFrame:
    """The ten client-currency pairs with the largest such balance."""
    return reports.top_clients_by_outstanding(_links(spark, source), TOP_CLIENTS)


def client_credit_totals(spark: SparkSession, source: str) -> DataFrame:
    """Partial-payment credits per client and currency in both credit modes."""
    return reports.client_credit_totals(_links(spark, source))


def credit_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Credits of the unpaid repair in both modes against the paid amounts voided."""
    return reports.credit_reconciliation(_links(spark, source))
