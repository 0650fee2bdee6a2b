"""Undoing a published extension run without losing what was changed since.

Three states of each row are compared: the run's backup, the tables that the
run wrote, and the current ones.  A value goes back to that of the backup only
where the current one is still the run's.  So later changes survive, and
undoing a run a second time changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billshift.functions.columns import null_safe_differs
from billshift.operators import audit
from billshift.plans.steps import Steps
from billshift.sources.storage import RunFolder, open_run

UNDO_TABLES = ("services", "invoices", "account_transactions")


class RunIncomplete(ValueError):
    """The run to undo lacks its backup or its audit table, or isn't an extension."""


def changed_services(backup: DataFrame, written: DataFrame, current: DataFrame) -> DataFrame:
    """The services whose renewal date the run changed, with the date in all three states.

    ``restored`` tells whether the current date is still the run's, and
    ``date_renews`` what it is after undoing.  A service that no longer exists
    isn't restored.
    """
    date = lambda table, name: table.select(F.col("id").alias("service_id"), F.col("date_renews").alias(name))
    changed = date(backup, "original_date").join(date(written, "run_date"), "service_id")
    changed = changed.where(null_safe_differs(F.col("original_date"), F.col("run_date")))
    found = changed.join(date(current, "current_date").withColumn("_exists", F.lit(True)), "service_id", "left")
    restored = F.col("_exists").isNotNull() & F.col("current_date").eqNullSafe(F.col("run_date"))
    return found.select(
        "service_id",
        "original_date",
        "run_date",
        "current_date",
        restored.alias("restored"),
        F.when(restored, F.col("original_date")).otherwise(F.col("current_date")).alias("date_renews"),
    )


def restored_column(current: DataFrame, former: DataFrame, column: str) -> DataFrame:
    """``current`` with ``column`` replaced on the rows that ``former`` (id, value) names."""
    former = former.select(F.col("id").alias("_id"), F.col("value").alias("_value"), F.lit(True).alias("_hit"))
    joined = current.join(former, current["id"] == former["_id"], "left")
    value = F.when(F.col("_hit").isNotNull(), F.col("_value")).otherwise(F.col(column))
    return joined.select(*[value.alias(c) if c == column else F.col(c) for c in current.columns])


def reopened_invoices(backup: DataFrame, written: DataFrame, current: DataFrame) -> DataFrame:
    """``current`` with the former status of the invoices that the run voided and that are void still."""
    status = lambda table, name: table.select("id", F.col("status").alias(name))
    voided = status(backup, "value").join(status(written, "_written"), "id").where("value <> _written")
    voided = voided.join(current.where("status = 'void'").select("id"), "id", "left_semi")
    return restored_column(current, voided, "status")


def without_credits(backup: DataFrame, written: DataFrame, current: DataFrame) -> DataFrame:
    """``current`` without the ledger rows that the run added, as far as they are unchanged."""
    added = written.join(backup.select("id"), "id", "left_anti").select(*[F.col(c).alias(f"_{c}") for c in written.columns])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in written.columns if c != "id"]
    condition = current["id"] == added["_id"]
    for equal in same:
        condition &= equal
    return current.join(added, condition, "left_anti")


@dataclass
class UndoneRun:
    """The tables after undoing a run, and its services in all three states."""

    tables: dict[str, DataFrame]
    changes: DataFrame


def undo_extension(
    current: Mapping[str, DataFrame],
    root: str,
    undone_id: str,
    run_id: str,
    resume: bool = False,
    after_write: Callable[[str], None] | None = None,
) -> UndoneRun:
    """Undo the extension run ``undone_id`` on the ``current`` tables and publish them as ``run_id``.

    Besides the tables, the new run holds ``undone_services`` (every service
    that the run changed), ``left_services`` (those left as they are, since
    something changed them later) and, last, the audit table.
    """
    spark = current["services"].sparkSession
    former = open_run(spark, root, undone_id)
    if not {"backup_services", "services", "audit"} <= set(former.commits):
        raise RunIncomplete(f"run {undone_id} under {root} is no complete run with a backup")
    if former.parameters().get("mode") != "extend":
        raise RunIncomplete(f"run {undone_id} under {root} is no extension run")
    folder = RunFolder(spark, root, run_id).open({"mode": "undo", "undone": undone_id}, resume)
    steps = Steps(folder, after_write)
    names = [name for name in UNDO_TABLES if former.done(name) and name in current]
    # The undo works on a copy, so a restart sees the same tables.
    current = steps.backup({name: current[name] for name in names})
    states = lambda name: (former.read(f"backup_{name}"), former.read(name), current[name])

    changes = steps.publish({"undone_services": changed_services(*states("services"))})["undone_services"]
    restored = changes.where("restored")
    dates = restored.select(F.col("service_id").alias("id"), F.col("date_renews").alias("value"))
    tables = {"services": restored_column(current["services"], dates, "date_renews")}
    if "invoices" in names:
        tables["invoices"] = reopened_invoices(*states("invoices"))
    if "account_transactions" in names:
        tables["account_transactions"] = without_credits(*states("account_transactions"))
    written = steps.publish({**tables, "left_services": changes.where("NOT restored")})
    moved = restored.select("service_id", F.col("run_date").alias("before_date"), F.col("original_date").alias("after_date"))
    steps.publish({"audit": audit.audit_events("UNDO", moved, "service_id", "before_date", "after_date")})
    return UndoneRun({name: written[name] for name in tables}, changes)
