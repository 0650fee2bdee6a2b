"""Jobs over the queue of adjustment requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billshift.jobs import AS_OF
from billshift.jobs.common import fresh_run_id, quarantined, runs_root, tables
from billshift.operators import requests
from billshift.plans import queue
from billshift.plans.queue import run_request_queue
from billshift.sources.tables import read_table

QUEUE_TABLES = (
    "pricings",
    "package_names",
    "package_pricing",
    "services",
    "invoices",
    "service_invoices",
    "service_fields",
)


def request_validation(spark: SparkSession, source: str) -> DataFrame:
    """Whether each request may run, and the first rule it breaks; rejected ones go to a quarantine table."""
    given = read_table(spark, source, "adjust_requests")
    quarantined(requests.rejected_requests(given), "rejected_requests")
    return requests.request_validation(given)


def request_queue_run(spark: SparkSession, source: str) -> DataFrame:
    """Apply the valid requests in order and publish the tables they change; the final services."""
    given = tables(spark, source, *QUEUE_TABLES, "account_transactions")
    requested = read_table(spark, source, "adjust_requests")
    return run_request_queue(given, requested, AS_OF, root=runs_root(spark), run_id=fresh_run_id("queue")).services


def request_queue_ledger(spark: SparkSession, source: str) -> DataFrame:
    """Apply and publish the queue; each credit in the new ledger with the request that granted it."""
    given = tables(spark, source, *QUEUE_TABLES, "account_transactions")
    requested = read_table(spark, source, "adjust_requests")
    return run_request_queue(given, requested, AS_OF, root=runs_root(spark), run_id=fresh_run_id("queue")).credits


def confirmed_requests_run(spark: SparkSession, source: str) -> DataFrame:
    """Apply and publish the confirmed requests of a log; each moved renewal date with the requests that moved it."""
    given = tables(spark, source, *QUEUE_TABLES, "account_transactions")
    events = read_table(spark, source, "request_events")
    return run_request_queue(given, events, AS_OF, root=runs_root(spark), run_id=fresh_run_id("confirmed")).moved


def request_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Pairs of queued requests that would shift the same services."""
    given = tables(spark, source, "package_names", "package_pricing", "services", "service_fields")
    return queue.request_overlap(given, read_table(spark, source, "adjust_requests"), AS_OF)


def request_queue_report(spark: SparkSession, source: str) -> DataFrame:
    """Per request: whether it ran, services changed and invoices voided."""
    return run_request_queue(tables(spark, source, *QUEUE_TABLES), read_table(spark, source, "adjust_requests"), AS_OF).report
