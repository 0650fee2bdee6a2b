"""Workflow jobs: full runs, their reports, publishing and restarts.

Parameters: keyword SLC, exclude package 3 (extension), server range 10 to
20 (compensation), now 2026-07-01 00:00:00, days 7.  Jobs that publish write
under the shared run folder with a fresh run id.  The restart jobs take their
run id from the argument or the session option ``spark.billshift.runId``, so a
job that was stopped goes on where it was when it is started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billshift.jobs import AS_OF, DAYS
from billshift.jobs.common import (
    COMPENSATION_TABLES,
    DECIDING_TABLES,
    EXTENSION_TABLES,
    compensation_params,
    extension_params,
    fresh_run_id,
    plan_links,
    runs_root,
    selected,
    tables,
    unpaid_links,
)
from billshift.operators import anomalies, forecast, notices, reports, scopes, unpaid
from billshift.plans.checks import check_extension
from billshift.plans.compensation import run_compensation
from billshift.plans.extension import DR3 as SHIFTED
from billshift.plans.extension import (
    changed_dates,
    find_changes,
    report_frame,
    run_extension,
    service_changes,
    services_at,
    shifted_services,
)
from billshift.plans.restart import run_until_complete
from billshift.plans.steps import Steps
from billshift.plans.undo import undo_extension
from billshift.sources import publish
from billshift.sources.schemas import BILLING_SCHEMAS
from billshift.sources.storage import RunFolder, open_run
from billshift.sources.tables import BillingTables, read_table, read_tables

RUN_ID_OPTION = "spark.billshift.runId"


def backup_tables(spark: SparkSession, source: str) -> DataFrame:
    """Compressed, run-stamped copy of the eight billing tables; the manifest."""
    t = read_tables(spark, source, BILLING_SCHEMAS)
    return publish.backup_tables(t, runs_root(spark), fresh_run_id("backup"))


def _published_extension(spark: SparkSession, source: str, **overrides):
    t = tables(spark, source, *EXTENSION_TABLES)
    return run_extension(t, extension_params(**overrides), root=runs_root(spark), run_id=fresh_run_id("extend"))


def extension_run(spark: SparkSession, source: str) -> DataFrame:
    """Full extension run (both repairs), published; the new services table."""
    return _published_extension(spark, source).services


def extension_run_unpaid_only(spark: SparkSession, source: str) -> DataFrame:
    """Extension run with only the unpaid repair, published; new services."""
    return _published_extension(spark, source, fix_abnormal=False).services


def extension_run_abnormal_only(spark: SparkSession, source: str) -> DataFrame:
    """Extension run with only the run-ahead repair, published; new services."""
    t = tables(spark, source, "pricings", "package_names", "package_pricing", "services")
    params = extension_params(fix_unpaid=False)
    return run_extension(t, params, root=runs_root(spark), run_id=fresh_run_id("extend")).services


def extension_run_no_repairs(spark: SparkSession, source: str) -> DataFrame:
    """Extension run with both repairs declined, published; new services."""
    t = tables(spark, source, "package_names", "package_pricing", "services")
    params = extension_params(fix_unpaid=False, fix_abnormal=False)
    return run_extension(t, params, root=runs_root(spark), run_id=fresh_run_id("extend")).services


def compensation_run(spark: SparkSession, source: str) -> DataFrame:
    """Full compensation run, published; the new services table."""
    t = tables(spark, source, *COMPENSATION_TABLES)
    return run_compensation(t, compensation_params(), root=runs_root(spark), run_id=fresh_run_id("compensate")).services


def verify_published_run(spark: SparkSession, source: str) -> DataFrame:
    """Publish an extension run and check its stored tables against its backup; what each step wrote as stated."""
    t, root, name = tables(spark, source, *EXTENSION_TABLES), runs_root(spark), fresh_run_id("extend")
    run_extension(t, extension_params(), root=root, run_id=name, check=check_extension)
    return open_run(spark, root, name).read("checks")


def undo_extension_run(spark: SparkSession, source: str) -> DataFrame:
    """Undo an extension run after a compensation run; per changed service its dates and whether it was restored."""
    root = runs_root(spark)
    # Each run backs up the tables that it is given, so it gets those that it works on.
    extended = run_extension(tables(spark, source, *EXTENSION_TABLES), extension_params(), root=root, run_id=fresh_run_id("extend"))
    given = tables(spark, source, *COMPENSATION_TABLES).replace(services=extended.services)
    later = run_compensation(given, compensation_params(), root=root, run_id=fresh_run_id("compensate"))
    now = {"services": later.services, "invoices": extended.invoices, "account_transactions": extended.transactions}
    return undo_extension(now, root, extended.run_id, fresh_run_id("undo")).changes


def _restartable(spark: SparkSession, kind: str, run_id: str | None, start):
    """Start a run, or go on with the one that carries the given id, until it is complete."""
    given = run_id or spark.conf.get(RUN_ID_OPTION, None)
    name = given or fresh_run_id(kind)
    return run_until_complete(lambda resume: start(name, resume), resume=given is not None)


def extension_run_restart(spark: SparkSession, source: str, run_id: str | None = None) -> DataFrame:
    """Extension run that is started again after a failure until complete.

    Each start with the same run id resumes from the last committed write;
    once the audit table is committed a further start changes nothing.
    """
    t, root = tables(spark, source, *EXTENSION_TABLES), runs_root(spark)
    start = lambda name, resume: run_extension(t, extension_params(), root=root, run_id=name, resume=resume)
    return _restartable(spark, "extend", run_id, start).services


def compensation_run_restart(spark: SparkSession, source: str, run_id: str | None = None) -> DataFrame:
    """Compensation run that is started again after a failure until complete."""
    t, root = tables(spark, source, *COMPENSATION_TABLES), runs_root(spark)
    start = lambda name, resume: run_compensation(t, compensation_params(), root=root, run_id=name, resume=resume)
    return _restartable(spark, "compensate", run_id, start).services


def publish_run_tables(spark: SparkSession, source: str) -> DataFrame:
    """Publish an extension run; manifest of its services, invoices and ledger."""
    run = _published_extension(spark, source)
    return open_run(spark, runs_root(spark), run.run_id).manifest(["services", "invoices", "account_transactions"])


def merge_service_changes(spark: SparkSession, source: str) -> DataFrame:
    """Merge the renewal-date changes of an extension run into services by id."""
    t, trace = _planned_extension(spark, source)
    folder = RunFolder(spark, runs_root(spark), fresh_run_id("merge")).open({"mode": "merge"}, resume=False)
    changes = folder.write("service_changes", changed_dates(trace))
    return folder.write("services", publish.merge_service_changes(t["services"], changes))


def audit_log_extension(spark: SparkSession, source: str) -> DataFrame:
    """Audit trail of a published extension run."""
    return _published_extension(spark, source).audit


def audit_log_compensation(spark: SparkSession, source: str) -> DataFrame:
    """Audit trail of a published compensation run."""
    t = tables(spark, source, *COMPENSATION_TABLES)
    return run_compensation(t, compensation_params(), root=runs_root(spark), run_id=fresh_run_id("compensate")).audit


def _planned_extension(spark: SparkSession, source: str) -> tuple[BillingTables, DataFrame]:
    """The tables that decide an extension and its trace; nothing is computed or written yet."""
    t = tables(spark, source, *DECIDING_TABLES)
    return t, find_changes(t, extension_params()).trace


def _eligible_after(spark: SparkSession, source: str) -> tuple[BillingTables, DataFrame]:
    t, trace = _planned_extension(spark, source)
    services = services_at(trace, t["services"].columns, SHIFTED)
    return t, scopes.eligible_services(services, t["package_pricing"], selected(t), AS_OF)


def renewal_stats_after(spark: SparkSession, source: str) -> DataFrame:
    """Count and renewal range of the eligible services after the full run."""
    return scopes.renewal_stats(_eligible_after(spark, source)[1])


def renewal_listing_after(spark: SparkSession, source: str) -> DataFrame:
    """Eligible services with English names and new dates after the full run."""
    t, scope = _eligible_after(spark, source)
    return scopes.renewal_listing(scope, t["package_names"])


def eligible_after_repairs(spark: SparkSession, source: str) -> DataFrame:
    """Extension scope after both repairs (no shift), with the scope before."""
    t = tables(spark, source, *DECIDING_TABLES)
    links = unpaid_links(t)
    rolled = unpaid.rollback_unpaid_renewals(t["services"], links)
    repaired = anomalies.repair_abnormal_renewals(rolled, plan_links(t))
    pkgs = selected(t)
    was = scopes.eligible_services(t["services"], t["package_pricing"], pkgs, AS_OF).select(
        "service_id", F.lit(True).alias("was_eligible")
    )
    now = scopes.eligible_services(repaired, t["package_pricing"], pkgs, AS_OF)
    return now.join(was, "service_id", "left").select(
        "service_id", "date_renews", F.coalesce(F.col("was_eligible"), F.lit(False)).alias("was_eligible")
    )


def unlisted_changed_services(spark: SparkSession, source: str) -> DataFrame:
    """Services the run shifts that its English listing leaves out."""
    t, trace = _planned_extension(spark, source)
    unlisted = reports.unlisted_services(shifted_services(trace), t["package_names"])
    return unlisted.select("service_id", "package_id", "date_renews")


def extension_run_report(spark: SparkSession, source: str) -> DataFrame:
    """Step totals of a full extension run as one row."""
    params, steps = extension_params(), Steps()
    try:
        found = find_changes(tables(spark, source, *DECIDING_TABLES), params, steps.keep)
        return report_frame(spark, found.totals(params))
    finally:
        steps.release()


def compensation_run_report(spark: SparkSession, source: str) -> DataFrame:
    """Totals of a compensation run as one row."""
    t = tables(spark, source, *COMPENSATION_TABLES)
    run = run_compensation(t, compensation_params(), backup=False)
    run.release()
    return run.report_frame()


def client_notices(spark: SparkSession, source: str) -> DataFrame:
    """Per client that an extension run affects: moved renewal dates, voided invoices and credits."""
    t = tables(spark, source, *DECIDING_TABLES)
    found = find_changes(t, extension_params())
    links = found.unpaid
    voided = links.select("invoice_id", F.col("invoice_client_id").alias("client_id")).distinct()
    credits = unpaid.invoice_credits(links).withColumnRenamed("paid", "amount")
    return notices.client_notices(service_changes(found.trace), voided, credits, t["package_names"])


def renewal_revenue_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Renewals and revenue per month and currency for a year, without and with the extension."""
    t = tables(spark, source, "pricings", "package_names", "package_pricing", "services")
    return forecast.renewal_revenue(t["services"], t["package_pricing"], t["pricings"], selected(t), AS_OF, DAYS)


def run_history(spark: SparkSession, source: str) -> DataFrame:
    """Every published run with its parameters and the commit times of its tables."""
    return reports.run_history(read_table(spark, source, "runs"), read_table(spark, source, "run_commits"))
