"""The extension workflow.

Order of work, each step seeing the result of the step before:

1. select packages by keyword, minus exclusions (an empty selection fails);
2. unpaid repair (optional): find unpaid renewal links, credit partial
   payments, void their invoices, roll the renewal dates back;
3. run-ahead repair (optional): reset renewal dates that ran past their
   cycle, judged on the dates left by step 2;
4. shift every eligible renewal date, eligibility judged after the repairs;
5. publish services, invoices and the ledger, verify every step on the
   services table as it was written, then store the step totals and, last,
   the audit table.

Steps 2 to 4 change only ``date_renews``, so they are computed in one pass
over ``services``: the *trace* holds, per service, the date after each step
and whether each step applied.  It needs one left join to the
de-duplicated unpaid service ids and one lookup of the (small) package
catalog; every step total comes from a single aggregation over the trace.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billshift.functions.columns import calendar_gap, cycle_limit, null_safe_differs, shift_days
from billshift.operators import audit, packages, scopes, unpaid
from billshift.plans.params import ExtensionParams
from billshift.plans.steps import Check, Steps
from billshift.sources.storage import RunFolder
from billshift.sources.tables import BillingTables

REPORT_FIELDS = [
    "packages",
    "eligible_before",
    "unpaid",
    "partial",
    "fixable",
    "credits",
    "voided",
    "rolled_back",
    "unpaid_matched",
    "abnormal",
    "abnormal_matched",
    "affected",
    "matched",
    "mismatched",
    "earliest",
    "latest",
]

CHANGE = ("service_id", "before_date", "after_date")

REPORT_DDL = (
    "packages bigint, eligible_before bigint, unpaid bigint, partial bigint, fixable bigint, "
    "credits bigint, voided bigint, rolled_back bigint, unpaid_matched bigint, abnormal bigint, "
    "abnormal_matched bigint, affected bigint, matched bigint, mismatched bigint, "
    "earliest timestamp_ntz, latest timestamp_ntz"
)

# Trace columns: the renewal date after each step, and the step flags.
DR0, DR1, DR2, DR3 = "date_renews", "_dr_unpaid", "_dr_repaired", "_dr_shifted"
LINKS, ROLLED, ABNORMAL, ELIGIBLE = "_unpaid_links", "_rolled", "_abnormal", "_eligible"


def extension_trace(
    services: DataFrame,
    plan_links: DataFrame,
    unpaid_links: DataFrame | None,
    params: ExtensionParams,
) -> DataFrame:
    """Services with the renewal date after each step and the step flags.

    ``_unpaid_links`` counts the unpaid links of the service (0 when none);
    the date columns hold the value after the unpaid rollback, after the
    run-ahead repair and after the shift.
    """
    rows = scopes.with_links(services, plan_links, "left")
    if unpaid_links is not None:
        per_service = unpaid_links.groupBy(F.col("service_id").alias("_key")).agg(
            F.count(F.lit(1)).alias(LINKS)
        )
        rows = rows.join(per_service, rows["id"] == per_service["_key"], "left").drop("_key")
        links = F.coalesce(F.col(LINKS), F.lit(0))
    else:
        links = F.lit(0)
    dlr = F.col("date_last_renewed")
    rows = rows.withColumn(LINKS, links.cast("bigint"))
    rows = rows.withColumn(ROLLED, (F.col(LINKS) > 0) & dlr.isNotNull())
    rows = rows.withColumn(DR1, F.when(F.col(ROLLED), dlr).otherwise(F.col(DR0)))
    abnormal = scopes.is_abnormal(F.col(DR1)) if params.fix_abnormal else F.lit(False)
    rows = rows.withColumn(ABNORMAL, F.coalesce(abnormal, F.lit(False)))
    rows = rows.withColumn(DR2, F.when(F.col(ABNORMAL), dlr).otherwise(F.col(DR1)))
    eligible = scopes.is_eligible(params.as_of, F.col(DR2))
    rows = rows.withColumn(ELIGIBLE, F.coalesce(eligible, F.lit(False)))
    return rows.withColumn(
        DR3, F.when(F.col(ELIGIBLE), shift_days(F.col(DR2), params.days)).otherwise(F.col(DR2))
    )


def is_touched() -> Column:
    """Whether a step of the run looks at the service; all others keep their row and count nowhere."""
    return (F.col(LINKS) > 0) | F.col(ABNORMAL) | F.col(ELIGIBLE)


@dataclass
class Findings:
    """What an extension changes: selected packages, unpaid links, the trace and its touched rows."""

    packages: DataFrame
    unpaid: DataFrame | None
    trace: DataFrame
    touched: DataFrame

    def totals(self, params: ExtensionParams) -> dict[str, Any]:
        """The total of every step; an empty package selection fails."""
        report: dict[str, Any] = dict.fromkeys(REPORT_FIELDS)
        report["packages"] = self.packages.count()
        if report["packages"] == 0:
            raise packages.NoPackagesSelected(f"keyword {params.search!r} leaves no package")
        if self.unpaid is not None:
            partial = F.col("paid") > 0
            credits = F.count_if(partial) if params.per_link_credits else F.count_distinct(F.when(partial, F.col("invoice_id")))
            summary = self.unpaid.agg(
                F.count(F.lit(1)).alias("unpaid"),
                F.count_if(partial).alias("partial"),
                F.count_if(F.col("date_last_renewed").isNotNull()).alias("fixable"),
                credits.alias("credits"),
                F.count_distinct("invoice_id").alias("voided"),
            )
            report.update(summary.first().asDict())
        report.update(trace_report(self.touched, params))
        if not params.fix_unpaid:
            report["rolled_back"] = report["unpaid_matched"] = None
        if not params.fix_abnormal:
            report["abnormal"] = report["abnormal_matched"] = None
        return report


def find_changes(
    tables: BillingTables, params: ExtensionParams, keep: Callable[[DataFrame], DataFrame] = lambda df: df
) -> Findings:
    """Declare what the extension changes in ``tables``; nothing is computed yet.

    ``keep`` is applied to each working set that several later steps read.
    """
    pkgs = keep(packages.select_packages(tables["package_names"], params.search, params.exclude_ids))
    services, pricing = tables["services"], tables["package_pricing"]
    if params.fix_abnormal:
        plan_links = scopes.selected_links(pricing, pkgs, tables["pricings"])
    else:
        plan_links = scopes.selected_links(pricing, pkgs)
    links = None
    if params.fix_unpaid:
        links = keep(unpaid.unpaid_renewals(services, pricing, tables["service_invoices"], tables["invoices"], pkgs))
    trace = extension_trace(services, plan_links, links, params)
    # The whole trace is read once, to write the new table; only the touched rows are worth keeping.
    return Findings(pkgs, links, trace, keep(trace.where(is_touched())))


def changed_dates(trace: DataFrame) -> DataFrame:
    """id and new date_renews of the services whose renewal date the extension changes."""
    return trace.where(null_safe_differs(F.col(DR0), F.col(DR3))).select("id", F.col(DR3).alias("date_renews"))


def service_changes(trace: DataFrame) -> DataFrame:
    """The services whose renewal date the extension changes, with their client, package and both dates."""
    return trace.where(null_safe_differs(F.col(DR0), F.col(DR3))).select(
        "client_id", F.col("id").alias("service_id"), "package_id", F.col(DR0).alias("before_date"), F.col(DR3).alias("after_date")
    )


def shifted_services(trace: DataFrame) -> DataFrame:
    """service_id, package_id and new date_renews of the services that the last step shifts."""
    return trace.where(F.col(ELIGIBLE)).select(
        F.col("id").alias("service_id"), "package_id", F.col(DR3).alias("date_renews")
    )


def services_at(trace: DataFrame, columns: list[str], renews: str) -> DataFrame:
    """The services table with ``date_renews`` taken from a trace column."""
    return trace.select(*[F.col(renews).alias(c) if c == DR0 else F.col(c) for c in columns])


def verify_stored(trace: DataFrame, stored: DataFrame, days: int) -> dict[str, int]:
    """Check each step on a services table read back after it was written.

    The trace holds the before-images.  A repaired service must carry its last
    renewal date, moved on by ``days`` if it was shifted as well; a shifted one
    must lie exactly ``days`` after its date before the shift.  A shifted
    service without a stored date counts as mismatched.
    """
    touched = trace.where(is_touched())
    found = stored.select(F.col("id").alias("_sid"), F.col("date_renews").alias("_stored"))
    dlr, el = F.col("date_last_renewed"), F.col(ELIGIBLE)
    reset = F.col("_stored") == F.when(el, shift_days(dlr, days)).otherwise(dlr)
    shifted = F.coalesce(calendar_gap(F.col(DR2), F.col("_stored")) == days, F.lit(False))
    row = (
        touched.join(found, touched["id"] == found["_sid"], "left")
        .agg(
            F.sum(F.when(reset, F.col(LINKS)).otherwise(0)).alias("unpaid_matched"),
            F.count_if(F.col(ABNORMAL) & reset).alias("abnormal_matched"),
            F.count_if(el & shifted).alias("matched"),
            F.count_if(el & ~shifted).alias("mismatched"),
        )
        .first()
    )
    return {name: int(value or 0) for name, value in row.asDict().items()}


def trace_report(trace: DataFrame, params: ExtensionParams) -> dict[str, Any]:
    """Every per-service step total in one aggregation over the trace."""
    dlr = F.col("date_last_renewed")
    moved = calendar_gap(F.col(DR2), F.col(DR3))
    el = F.col(ELIGIBLE)
    row = trace.agg(
        F.count_if(scopes.is_eligible(params.as_of, F.col(DR0))).alias("eligible_before"),
        F.count_if(F.col(ROLLED)).alias("rolled_back"),
        F.sum(F.when(F.col(DR1) == dlr, F.col(LINKS)).otherwise(0)).alias("unpaid_matched"),
        F.count_if(F.col(ABNORMAL)).alias("abnormal"),
        F.count_if(F.col(ABNORMAL) & (F.col(DR2) == dlr)).alias("abnormal_matched"),
        F.count_if(el).alias("affected"),
        F.count_if(el & (moved == params.days)).alias("matched"),
        F.count_if(el & (moved != params.days)).alias("mismatched"),
        F.min(F.when(scopes.is_eligible(params.as_of, F.col(DR3)), F.col(DR3))).alias("earliest"),
        F.max(F.when(scopes.is_eligible(params.as_of, F.col(DR3)), F.col(DR3))).alias("latest"),
        F.count_if(null_safe_differs(F.col(DR0), F.col(DR3))).alias("changed"),
    ).first()
    out = row.asDict()
    out["unpaid_matched"] = int(out["unpaid_matched"] or 0)
    return out


def _events(trace: DataFrame, event: str, flag: Column, before: str, after: str) -> DataFrame:
    rows = trace.where(flag).select(
        F.col("id").alias("service_id"), F.col(before).alias("before_date"), F.col(after).alias("after_date")
    )
    return audit.audit_events(event, rows, *CHANGE)


def _audit_events(found: Findings, params: ExtensionParams) -> list[DataFrame]:
    trace = found.touched
    events = [audit.audit_events("PACKAGE", found.packages, "package_id")]
    if params.fix_unpaid:
        events.append(audit.audit_events("UNPAID", found.unpaid, "service_id", "invoice_id"))
        # One UNPAID_FIX row per snapshot row, i.e. per unpaid link.
        per_link = trace.where(F.col(LINKS) > 0).withColumn(
            "_copy", F.explode(F.array_repeat(F.lit(1), F.col(LINKS).cast("int")))
        )
        events.append(_events(per_link, "UNPAID_FIX", F.lit(True), DR0, DR1))
    if params.fix_abnormal:
        abnormal = trace.where(F.col(ABNORMAL)).select(F.col("id").alias("service_id"))
        events.append(audit.audit_events("ABNORMAL", abnormal, "service_id"))
        events.append(_events(trace, "ABNORMAL_FIX", F.col(ABNORMAL), DR1, DR2))
    events.append(_events(trace, "SHIFT", F.col(ELIGIBLE), DR2, DR3))
    return events


def report_frame(spark: SparkSession, report: dict[str, Any]) -> DataFrame:
    """The step totals as one row."""
    return spark.createDataFrame([tuple(report.get(k) for k in REPORT_FIELDS)], REPORT_DDL)


@dataclass
class ExtensionRun:
    """What an extension run produced.

    ``services``, ``invoices`` and ``transactions`` are the new versions of
    the tables; the other frames are the findings of each step; ``report``
    holds the step totals the operator's log shows.
    """

    params: ExtensionParams
    run_id: str | None
    packages: DataFrame
    trace: DataFrame
    services: DataFrame
    invoices: DataFrame | None
    transactions: DataFrame | None
    unpaid: DataFrame | None
    credits: DataFrame | None
    audit: DataFrame
    service_columns: list[str]
    steps: Steps
    report: dict[str, Any] = field(default_factory=dict)

    @property
    def services_after_unpaid(self) -> DataFrame:
        return services_at(self.trace, self.service_columns, DR1)

    @property
    def services_after_repairs(self) -> DataFrame:
        return services_at(self.trace, self.service_columns, DR2)

    @property
    def eligible(self) -> DataFrame:
        """The shifted services with their date before the shift."""
        return self.trace.where(F.col(ELIGIBLE)).select(
            F.col("id").alias("service_id"), "client_id", "package_id", F.col(DR2).alias("date_renews")
        )

    @property
    def abnormal(self) -> DataFrame | None:
        """The run-ahead services, judged after the unpaid rollback."""
        if not self.params.fix_abnormal:
            return None
        return self.trace.where(F.col(ABNORMAL)).select(
            F.col("id").alias("service_id"),
            "date_last_renewed",
            F.col(DR1).alias("date_renews"),
            calendar_gap(F.col("date_last_renewed"), F.col(DR1)).alias("diff"),
            "period",
            "term",
            "plan_id",
            cycle_limit(F.col("period"), F.col("term")).alias("limit_days"),
            "package_id",
        )

    def release(self) -> None:
        """Drop the run's persisted working sets."""
        self.steps.release()


def run_extension(
    tables: BillingTables,
    params: ExtensionParams = ExtensionParams(),
    root: str | None = None,
    run_id: str | None = None,
    resume: bool = False,
    after_write: Callable[[str], None] | None = None,
    backup: bool = True,
    check: Check | None = None,
) -> ExtensionRun:
    """Run the extension workflow on ``tables``.

    With ``root`` and ``run_id`` the run is published under
    ``root/run_id``: every input table is backed up first, the new tables
    are committed as they are written, and the audit table is written last
    as the completion mark.  A run id that exists fails unless ``resume`` is
    set; a resumed run reads committed tables back and redoes only the rest,
    so no date is shifted twice and no credit is appended twice.  Starting a
    complete run again reads its tables back and computes nothing.

    The report of a published run holds what was found on the stored services.
    ``check`` (see ``billshift.plans.checks``) compares all stored tables with
    the backup, and its rows are stored as ``checks``.
    """
    params.validate()
    folder = None
    if root is not None:
        if run_id is None:
            raise ValueError("a published run needs a run_id")
        folder = RunFolder(tables["services"].sparkSession, root, run_id).open(params.record(), resume)
    steps = Steps(folder, after_write)
    if backup:
        tables = BillingTables(steps.backup(tables))
    columns = list(tables["services"].columns)
    ledger = tables.get("account_transactions")

    if folder is not None and folder.done("audit"):
        # The run is complete: read its tables back; its findings are computed only if someone reads them.
        found = find_changes(tables, params)
        out = {name: folder.read(name) for name in ("services", "invoices", "account_transactions") if folder.done(name)}
        credits = None
        if params.fix_unpaid:
            credits = out["account_transactions"].join(ledger.select("id"), "id", "left_anti")
        report = folder.read("report").first().asDict()
        audit_rows = folder.read("audit")
    else:
        found = find_changes(tables, params, steps.keep)
        try:
            report = found.totals(params)
        except packages.NoPackagesSelected:
            steps.release()
            raise
        published = {"services": services_at(found.trace, columns, DR3)}
        credits = None
        if params.fix_unpaid:
            start_id = unpaid.max_transaction_id(ledger)
            credits = steps.keep(
                unpaid.refund_partial_payments(found.unpaid, params.as_of, start_id, per_link=params.per_link_credits)
            )
            published["invoices"] = unpaid.void_invoices(tables["invoices"], found.unpaid)
            published["account_transactions"] = unpaid.append_credits(ledger, credits)
        out = steps.publish(published)
        if folder is not None:
            checks = verify_stored(found.touched, out["services"], params.days)
            report.update({name: n for name, n in checks.items() if report[name] is not None})
            totals = {"report": report_frame(folder.spark, report)}
            if check is not None:
                totals["checks"] = check(tables, out, params)
            steps.publish(totals)
        audit_rows = steps.publish({"audit": audit.audit_log(*_audit_events(found, params))})["audit"]
        if folder is not None:
            # Published tables are read back from the run folder; the cached
            # working sets are no longer needed (frames built on them recompute).
            steps.release()
    return ExtensionRun(
        params=params,
        run_id=run_id,
        packages=found.packages,
        trace=found.trace,
        services=out["services"],
        invoices=out.get("invoices", tables.get("invoices")),
        transactions=out.get("account_transactions", ledger),
        unpaid=found.unpaid,
        credits=credits,
        audit=audit_rows,
        service_columns=columns,
        steps=steps,
        report=report,
    )
