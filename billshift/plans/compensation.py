"""The compensation workflow.

Select the active services of the keyword's packages (no exclusions) that
carry a ``server_id`` field whose number lies in the server range, shift each
of them once by ``days``, publish, and verify what was written against the
before-image (one check per matching field).  As in the extension run, the shift, its check,
the audit rows and the change count come from one pass over ``services``
joined to the per-service count of matching fields.  An empty range changes nothing and ends
successfully.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billshift.functions.columns import calendar_gap, null_safe_differs, shift_days
from billshift.operators import audit, packages, scopes
from billshift.plans.params import CompensationParams
from billshift.plans.steps import Check, Steps
from billshift.sources.storage import RunFolder
from billshift.sources.tables import BillingTables

REPORT_DDL = (
    "matches bigint, services bigint, affected bigint, matched bigint, mismatched bigint, unlisted bigint"
)
REPORT_FIELDS = ["matches", "services", "affected", "matched", "mismatched", "unlisted"]


# Trace columns: matching server fields of the service, and its shifted date.
FIELDS, SHIFTED = "_matching_fields", "_dr_shifted"


def compensation_trace(services: DataFrame, scope: DataFrame, days: int) -> DataFrame:
    """Services with their number of matching server fields and shifted date.

    The scope is reduced to one row per service before it meets services,
    so a service with several matching fields is shifted once.
    """
    per_service = scope.groupBy(F.col("service_id").alias("_key")).agg(F.count(F.lit(1)).alias(FIELDS))
    rows = services.join(per_service, services["id"] == per_service["_key"], "left").drop("_key")
    rows = rows.withColumn(FIELDS, F.coalesce(F.col(FIELDS), F.lit(0)).cast("bigint"))
    return rows.withColumn(
        SHIFTED, F.when(F.col(FIELDS) > 0, shift_days(F.col("date_renews"), days)).otherwise(F.col("date_renews"))
    )


def trace_report(trace: DataFrame, days: int) -> dict[str, Any]:
    """Shift check per matching field, and changed services, in one aggregation."""
    moved = calendar_gap(F.col("date_renews"), F.col(SHIFTED))
    fields = F.col(FIELDS)
    row = trace.agg(
        F.sum(fields).alias("affected"),
        F.sum(F.when(moved == days, fields).otherwise(0)).alias("matched"),
        F.sum(F.when(moved != days, fields).otherwise(0)).alias("mismatched"),
        F.count_if(null_safe_differs(F.col("date_renews"), F.col(SHIFTED))).alias("changed"),
    ).first()
    return {k: int(v or 0) for k, v in row.asDict().items()}


def verify_stored(trace: DataFrame, stored: DataFrame, days: int) -> dict[str, int]:
    """Check the shift, once per matching field, on a services table read back after it was written.

    A service that lost its renewal date or its row in the write is mismatched;
    one that had no date before is neither matched nor mismatched.
    """
    touched = trace.where(F.col(FIELDS) > 0).select("id", "date_renews", FIELDS)
    found = stored.select(F.col("id").alias("_sid"), F.col("date_renews").alias("_stored"))
    shifted = F.coalesce(calendar_gap(F.col("date_renews"), F.col("_stored")) == days, F.lit(False))
    had_date = F.col("date_renews").isNotNull()
    row = (
        touched.join(found, touched["id"] == found["_sid"], "left")
        .agg(
            F.sum(F.when(shifted, F.col(FIELDS)).otherwise(0)).alias("matched"),
            F.sum(F.when(had_date & ~shifted, F.col(FIELDS)).otherwise(0)).alias("mismatched"),
        )
        .first()
    )
    return {name: int(value or 0) for name, value in row.asDict().items()}


def report_frame(spark: SparkSession, report: dict[str, Any]) -> DataFrame:
    """The totals as one row."""
    return spark.createDataFrame([tuple(report.get(k) for k in REPORT_FIELDS)], REPORT_DDL)


@dataclass
class Findings:
    """What a compensation changes: selected packages, matching server fields, the trace and its touched rows."""

    packages: DataFrame
    scope: DataFrame
    trace: DataFrame
    touched: DataFrame


def find_changes(
    tables: Mapping[str, DataFrame], params: CompensationParams, keep: Callable[[DataFrame], DataFrame] = lambda df: df
) -> Findings:
    """Declare what the compensation changes in ``tables``; nothing is computed yet."""
    services = tables["services"]
    pkgs = keep(packages.match_packages(tables["package_names"], params.search))
    scope = keep(
        scopes.server_range_services(
            services, tables["package_pricing"], tables["service_fields"], pkgs, params.server_min, params.server_max
        )
    )
    trace = compensation_trace(services, scope, params.days)
    # The whole trace is read once, to write the new table; only the touched rows are worth keeping.
    return Findings(pkgs, scope, trace, keep(trace.where(F.col(FIELDS) > 0)))


@dataclass
class CompensationRun:
    params: CompensationParams
    run_id: str | None
    packages: DataFrame
    scope: DataFrame
    trace: DataFrame
    services: DataFrame
    audit: DataFrame
    steps: Steps
    report: dict[str, Any] = field(default_factory=dict)

    def report_frame(self) -> DataFrame:
        return report_frame(self.services.sparkSession, self.report)

    def release(self) -> None:
        self.steps.release()


def run_compensation(
    tables: BillingTables,
    params: CompensationParams = CompensationParams(),
    root: str | None = None,
    run_id: str | None = None,
    resume: bool = False,
    after_write: Callable[[str], None] | None = None,
    backup: bool = True,
    check: Check | None = None,
) -> CompensationRun:
    """Run the compensation workflow; publishing and ``check`` work as in ``run_extension``."""
    params.validate()
    folder = None
    if root is not None:
        if run_id is None:
            raise ValueError("a published run needs a run_id")
        folder = RunFolder(tables["services"].sparkSession, root, run_id).open(params.record(), resume)
    steps = Steps(folder, after_write)
    if backup:
        tables = BillingTables(steps.backup(tables))

    services0 = tables["services"]
    finished = folder is not None and folder.done("audit")
    keep = (lambda df: df) if finished else steps.keep
    found = find_changes(tables, params, keep)
    pkgs, scope, trace, touched = found.packages, found.scope, found.trace, found.touched
    if finished:
        # Everything is written: read it back; the findings are computed only if someone reads them.
        services1, audit_rows = folder.read("services"), folder.read("audit")
        report = folder.read("report").first().asDict()
    else:
        if pkgs.isEmpty():
            steps.release()
            raise packages.NoPackagesSelected(f"keyword {params.search!r} matches no package")
        names = scopes.english_names(tables["package_names"]).select("package_id").distinct()
        counts = scope.join(names.withColumn("_named", F.lit(True)), "package_id", "left").agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_distinct("service_id").alias("services"),
            F.count_if(F.col("_named").isNull()).alias("unlisted"),
        )
        report = {**counts.first().asDict(), **trace_report(touched, params.days)}
        if report["matches"] == 0 and folder is not None and backup:
            # Nothing to shift: publish the backup copy instead of a new one.
            services1 = folder.alias("services", "backup_services")
        else:
            new_services = trace.select(
                *[F.col(SHIFTED).alias(c) if c == "date_renews" else F.col(c) for c in services0.columns]
            )
            services1 = steps.publish({"services": new_services})["services"]
        if folder is not None:
            report.update(verify_stored(touched, services1, params.days))
            totals = {"report": report_frame(folder.spark, report)}
            if check is not None:
                totals["checks"] = check(tables, {"services": services1}, params)
            steps.publish(totals)
        audit_rows = steps.publish({"audit": _shift_events(touched)})["audit"]
        if folder is not None:
            # Published tables are read back from the run folder; the cached
            # working sets are no longer needed (frames built on them recompute).
            steps.release()
    return CompensationRun(
        params=params,
        run_id=run_id,
        packages=pkgs,
        scope=scope,
        trace=trace,
        services=services1,
        audit=audit_rows,
        steps=steps,
        report=report,
    )


def _shift_events(trace: DataFrame) -> DataFrame:
    per_field = trace.where(F.col(FIELDS) > 0).withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(1), F.col(FIELDS).cast("int")))
    )
    changes = per_field.select(
        F.col("id").alias("service_id"), F.col("date_renews").alias("before_date"), F.col(SHIFTED).alias("after_date")
    )
    return audit.audit_events("SHIFT", changes, "service_id", "before_date", "after_date")
