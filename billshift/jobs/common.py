"""Shared setup of the ready-made jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billshift.jobs import AS_OF, DAYS, EXCLUDE_IDS, KEYWORD, SERVER_MAX, SERVER_MIN
from billshift.operators import packages, scopes, unpaid
from billshift.plans.params import CompensationParams, ExtensionParams
from billshift.sources.storage import RunFolder, new_run_id, shared_root
from billshift.sources.tables import BillingTables, read_tables

# The tables that decide what an extension changes; a full run also appends to the ledger.
DECIDING_TABLES = ["pricings", "package_names", "package_pricing", "services", "invoices", "service_invoices"]
EXTENSION_TABLES = [*DECIDING_TABLES, "account_transactions"]
COMPENSATION_TABLES = ["package_names", "package_pricing", "services", "service_fields"]


def tables(spark: SparkSession, source: str, *names: str) -> BillingTables:
    return read_tables(spark, source, names or None)


def extension_params(**overrides) -> ExtensionParams:
    base = dict(keyword=KEYWORD, exclude_ids=EXCLUDE_IDS, days=DAYS, as_of=AS_OF)
    base.update(overrides)
    return ExtensionParams(**base)


def compensation_params(**overrides) -> CompensationParams:
    base = dict(keyword=KEYWORD, server_min=SERVER_MIN, server_max=SERVER_MAX, days=DAYS, as_of=AS_OF)
    base.update(overrides)
    return CompensationParams(**base)


def selected(t: BillingTables) -> DataFrame:
    """The extension's packages: keyword matches minus the exclusions."""
    return packages.select_packages(t["package_names"], KEYWORD, EXCLUDE_IDS)


def compensated(t: BillingTables) -> DataFrame:
    """The compensation's packages: keyword matches, no exclusions."""
    return packages.match_packages(t["package_names"], KEYWORD)


def eligible(t: BillingTables, services: DataFrame | None = None) -> DataFrame:
    svc = t["services"] if services is None else services
    return scopes.eligible_services(svc, t["package_pricing"], selected(t), AS_OF)


def unpaid_links(t: BillingTables) -> DataFrame:
    return unpaid.unpaid_renewals(
        t["services"], t["package_pricing"], t["service_invoices"], t["invoices"], selected(t)
    )


def plan_links(t: BillingTables) -> DataFrame:
    return scopes.selected_links(t["package_pricing"], selected(t), t["pricings"])


def server_scope(t: BillingTables) -> DataFrame:
    return scopes.server_range_services(
        t["services"], t["package_pricing"], t["service_fields"], compensated(t), SERVER_MIN, SERVER_MAX
    )


def runs_root(spark: SparkSession) -> str:
    return shared_root(spark, "billshift-runs")


def quarantined(rows: DataFrame, kind: str) -> DataFrame:
    """Store rejected rows as a table of a new run folder and return them read back."""
    spark = rows.sparkSession
    folder = RunFolder(spark, runs_root(spark), fresh_run_id("quarantine")).open({"mode": "quarantine"}, resume=False)
    return folder.write(kind, rows)


def fresh_run_id(kind: str) -> str:
    return new_run_id(kind)
