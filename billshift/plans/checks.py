"""Checks of a published run: its stored backup against its stored new tables.

Each step of a run states what it should have written.  The check counts how
much of that is really stored, so a lost row or a moved date lowers
``matched`` and never ``total``.  Checks only report; they undo nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billshift.functions.columns import calendar_gap, shift_days
from billshift.operators import unpaid
from billshift.plans import compensation, extension
from billshift.plans.params import CompensationParams, ExtensionParams

EXTENSION_STEPS = ["void", "credit", "rollback", "reset", "shift", "untouched"]
COMPENSATION_STEPS = ["shift", "untouched"]


def stored_alike(expected: DataFrame, stored: DataFrame, step: str) -> DataFrame:
    """How many expected rows are stored with equal values, each stored row used once.

    NULLs count as equal values.  Rows are compared by grouping, so repeated
    rows need no pairing.
    """
    columns = expected.columns
    one, none = F.lit(1).alias("_expected"), F.lit(0).alias("_expected")
    both = expected.select(*columns, one).union(stored.select(*columns, none))
    found = both.groupBy(*columns).agg(F.sum("_expected").alias("e"), F.count(F.lit(1)).alias("n"))
    matched = F.least("e", F.col("n") - F.col("e"))
    return found.agg(F.lit(step).alias("step"), F.sum("e").alias("total"), F.sum(matched).alias("matched"))


def _listed(parts: list[DataFrame], steps: list[str]) -> DataFrame:
    """One row per step with the sums of its parts, zeros included."""
    none = parts[0].sparkSession.createDataFrame([(s, 0, 0) for s in steps], "step string, total bigint, matched bigint")
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)
    return reduce(DataFrame.union, parts, none).groupBy("step").agg(total("total"), total("matched"))


def _with_stored_date(services: DataFrame, stored: DataFrame) -> DataFrame:
    found = stored.groupBy(F.col("id").alias("_sid")).agg(F.first("date_renews").alias("_stored"))
    return services.join(found, services["id"] == found["_sid"], "left")


def _dates(rows: DataFrame, steps: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Per step (weight, whether the stored date is right) its sums, in one pass over the rows."""
    sums = []
    for weight, right in steps.values():
        sums += [F.sum(weight), F.sum(F.when(right, weight).otherwise(0))]
    totals = rows.agg(*[s.alias(f"_{i}") for i, s in enumerate(sums)])
    listed = [F.struct(F.lit(s).alias("step"), F.col(f"_{2 * i}").alias("total"), F.col(f"_{2 * i + 1}").alias("matched")) for i, s in enumerate(steps)]
    return totals.select(F.inline(F.array(*listed)))


def check_extension(backup: Mapping[str, DataFrame], stored: Mapping[str, DataFrame], params: ExtensionParams) -> DataFrame:
    """``step``, ``total`` and ``matched`` of an extension, from its stored tables.

    ``void``: invoices with an unpaid link, stored as void.  ``credit``: credits
    of partial payments, present among the new ledger rows.  ``rollback`` (per
    unpaid link) and ``reset`` (per run-ahead service): the last renewal date,
    moved on if the service was shifted too.  ``shift``: the date after the
    repairs, moved on by the run's days.  ``untouched``: all other rows of the
    backed-up tables that the run published, stored as they were.
    """
    found = extension.find_changes(backup, params)
    links, ahead, shifted = F.col(extension.LINKS), F.col(extension.ABNORMAL), F.col(extension.ELIGIBLE)
    last = F.col("date_last_renewed")
    reset = F.col("_stored") == F.when(shifted, shift_days(last, params.days)).otherwise(last)
    moved = calendar_gap(F.col(extension.DR2), F.col("_stored")) == params.days
    dates = {"rollback": (links, reset), "reset": (ahead.cast("int"), reset), "shift": (shifted.cast("int"), moved)}
    columns = backup["services"].columns
    parts = [
        _dates(_with_stored_date(found.touched, stored["services"]), dates),
        stored_alike(found.trace.where(~extension.is_touched()).select(*columns), stored["services"], "untouched"),
    ]
    if found.unpaid is not None:
        voided = found.unpaid.select(F.col("invoice_id").alias("id")).distinct()
        ledger = backup["account_transactions"]
        credits = unpaid.refund_partial_payments(found.unpaid, params.as_of, 0, per_link=params.per_link_credits)
        credits = unpaid.append_credits(ledger.limit(0), credits).drop("id")
        parts += [
            stored_alike(voided.withColumn("status", F.lit("void")), stored["invoices"], "void"),
            stored_alike(backup["invoices"].join(voided, "id", "left_anti").select(*backup["invoices"].columns), stored["invoices"], "untouched"),
            stored_alike(credits, stored["account_transactions"].join(ledger, "id", "left_anti"), "credit"),
            stored_alike(ledger, stored["account_transactions"], "untouched"),
        ]
    return _listed(parts, EXTENSION_STEPS)


def check_compensation(backup: Mapping[str, DataFrame], stored: Mapping[str, DataFrame], params: CompensationParams) -> DataFrame:
    """``step``, ``total`` and ``matched`` of a compensation, from its stored services.

    ``shift``: services in range with a renewal date, stored with it moved on by
    the run's days.  ``untouched``: all others, stored as they were.
    """
    trace = compensation.find_changes(backup, params).trace
    touched = (F.col(compensation.FIELDS) > 0) & F.col("date_renews").isNotNull()
    moved = calendar_gap(F.col("date_renews"), F.col("_stored")) == params.days
    parts = [
        _dates(_with_stored_date(trace.where(touched), stored["services"]), {"shift": (F.lit(1), moved)}),
        stored_alike(trace.where(~touched).select(*backup["services"].columns), stored["services"], "untouched"),
    ]
    return _listed(parts, COMPENSATION_STEPS)
