"""Which payments paid which invoices, and paying open invoices from clients' in-house credit."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billshift.functions.columns import as_timestamp
from billshift.operators.unpaid import CREDIT_STATUS, CREDIT_TRANSACTION_TYPE_ID, CREDIT_TYPE, max_transaction_id
from billshift.sources.schemas import MONEY

EXACT = "decimal(38,4)"


def is_house_credit() -> Column:
    """Whether a ledger row is in-house credit, granted or used."""
    return F.coalesce((F.col("type") == CREDIT_TYPE) & (F.col("transaction_type_id") == CREDIT_TRANSACTION_TYPE_ID), F.lit(False))


def running(rows: DataFrame, keys: list[str], at: str, order: list[str], aggregate: Callable, join: Callable, **values: str) -> DataFrame:
    """Add running aggregates of ``values`` within ``keys``, in the order of the time ``at`` and then ``order``.

    Each month of a key is summed up by itself, and only one row a month is
    carried on to later ones.  So a client with much of the table isn't one
    task's work.  ``join`` puts a carried value and one of this month together.
    """
    rows = rows.withColumn("_month", F.trunc(at, "month"))
    months = [*keys, "_month"]
    earlier = Window.partitionBy(*keys).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*months).orderBy(at, *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = rows.groupBy(*months).agg(*[aggregate(value).alias(f"_{name}") for name, value in values.items()])
    carried = carried.select(*months, *[aggregate(f"_{name}").over(earlier).alias(f"_{name}") for name in values])
    rows = rows.withColumns({name: aggregate(value).over(within) for name, value in values.items()}).join(carried, months)
    return rows.withColumns({name: join(F.col(f"_{name}"), F.col(name)) for name in values}).drop("_month", *[f"_{name}" for name in values])


def _running_sums(rows: DataFrame, keys: list[str], at: str, order: list[str], **values: str) -> DataFrame:
    return running(rows, keys, at, order, F.sum, lambda carried, now: F.coalesce(carried, F.lit(0)) + now, **values)


def match_payments(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Each invoice with a paid amount, and the payment behind it (NULL if there is none).

    Payments are taken in order of time; each pays the earliest billed invoice
    still waiting with its client, currency and amount.  So invoices of one
    amount form a queue: the k-th payment that finds one waiting pays the k-th
    invoice.  Payments that find none are as many as the lowest level that
    invoices less payments have sunk to below zero.
    """
    keys = ["client_id", "currency", "amount"]
    facts = lambda amount, at, invoice: ("client_id", F.lower("currency").alias("currency"), F.col(amount).alias("amount"), F.col(at).alias("at"), "id", F.lit(int(not invoice)).alias("payment"))
    billed = invoices.where("paid > 0").select(*facts("paid", "date_billed", True))
    received = payments.where((F.col("status") == CREDIT_STATUS) & ~is_house_credit()).select(*facts("amount", "date_added", False))
    # An invoice billed at the very time of a payment comes first.
    order = ["payment", "id"]
    events = billed.unionByName(received).withColumn("invoice", 1 - F.col("payment"))
    events = _running_sums(events, keys, "at", order, payments="payment", invoices="invoice")
    events = events.withColumn("level", F.col("invoices") - F.col("payments"))
    events = running(events, keys, "at", order, F.min, F.least, lowest="level")
    place = F.when(F.col("payment") == 0, F.col("invoices")).otherwise(F.col("payments") + F.least("lowest", F.lit(0)))
    paying = F.when(F.col("payment") == 1, F.struct("at", "id"))
    # A payment that finds no invoice has the place of the payment before it.
    matched = events.groupBy(*keys, place.alias("place")).agg(
        F.max(F.when(F.col("payment") == 0, F.col("id"))).alias("invoice_id"), F.min(paying)["id"].alias("transaction_id")
    )
    return matched.where("invoice_id IS NOT NULL").select("invoice_id", "client_id", F.col("amount").alias("paid"), "transaction_id")


def settle_from_credit(invoices: DataFrame, transactions: DataFrame) -> DataFrame:
    """What each open invoice receives from its client's credit in its currency, earliest due first.

    Returns ``invoice_id``, ``client_id``, ``currency``, ``applied`` and the new ``paid``.
    """
    keys = ["client_id", "_currency"]
    credit = transactions.where((F.col("status") == CREDIT_STATUS) & is_house_credit()).groupBy("client_id", F.lower("currency").alias("_currency"))
    credit = credit.agg(F.sum("amount").cast(EXACT).alias("credit")).where("credit > 0")
    waiting = invoices.where("status = 'active' AND paid < total").withColumns(
        {"_currency": F.lower("currency"), "owed": (F.col("total") - F.col("paid")).cast(EXACT)}
    )
    waiting = _running_sums(waiting.join(credit, keys), keys, "date_due", ["id"], owed_so_far="owed")
    left = F.col("credit") - (F.col("owed_so_far") - F.col("owed"))
    applied = F.least(left, F.col("owed")).cast(MONEY)
    return waiting.where(left > 0).select(
        F.col("id").alias("invoice_id"), "client_id", "currency", applied.alias("applied"), (F.col("paid") + applied).cast(MONEY).alias("paid")
    )


def settled_invoices(invoices: DataFrame, settled: DataFrame, as_of: str) -> DataFrame:
    """The invoices with their new paid amounts; those now fully paid are closed."""
    found = settled.select(F.col("invoice_id").alias("_id"), F.col("paid").alias("_paid"))
    closed = F.when(F.col("_paid") == F.col("total"), as_timestamp(as_of)).otherwise(F.col("date_closed"))
    rows = invoices.join(found, invoices["id"] == found["_id"], "left")
    return rows.withColumns({"date_closed": closed, "paid": F.coalesce("_paid", "paid")}).select(*invoices.columns)


def settled_ledger(transactions: DataFrame, settled: DataFrame, as_of: str) -> DataFrame:
    """The ledger with a row for each settled invoice that takes the amount off the client's credit."""
    used = settled.select(
        (F.lit(max_transaction_id(transactions) + 1) + F.col("invoice_id")).alias("id"),
        "client_id",
        (-F.col("applied")).cast(MONEY).alias("amount"),
        "currency",
        F.lit(CREDIT_TYPE).alias("type"),
        F.lit(CREDIT_TRANSACTION_TYPE_ID).alias("transaction_type_id"),
        F.lit(CREDIT_STATUS).alias("status"),
        as_timestamp(as_of).alias("date_added"),
    )
    return transactions.unionByName(used, allowMissingColumns=True)
