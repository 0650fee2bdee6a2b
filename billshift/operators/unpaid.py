"""Unpaid renewal invoices: find, credit partial payments, void, roll back.

An unpaid link is a ``service_invoices`` row of type ``renewal`` from an
active service of a selected package to an active invoice with
``paid < total``.  Repeated link rows are kept, so counts fan out; updates
de-duplicate their keys and change each row once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billshift.functions.columns import as_timestamp
from billshift.functions.ids import number_rows
from billshift.operators.adjust import update_by_key
from billshift.operators.scopes import selected_links, with_links
from billshift.sources.schemas import MONEY

# Ledger values of an in-house credit of a partial payment.
CREDIT_TYPE = "other"
CREDIT_TRANSACTION_TYPE_ID = 4
CREDIT_STATUS = "approved"

CREDIT_COLUMNS = [
    "id",
    "client_id",
    "amount",
    "currency",
    "type",
    "transaction_type_id",
    "status",
    "date_added",
]


def unpaid_renewals(
    services: DataFrame,
    package_pricing: DataFrame,
    service_invoices: DataFrame,
    invoices: DataFrame,
    pkgs: DataFrame,
) -> DataFrame:
    """One row per unpaid link, repeats kept.

    Columns: service_id, invoice_id, client_id (the service's), total, paid,
    balance = total - paid, currency, date_last_renewed, date_renews,
    package_id and invoice_client_id (the invoice's own client).
    """
    scope = (
        with_links(services, selected_links(package_pricing, pkgs))
        .where(F.col("status") == "active")
        .select(
            F.col("id").alias("service_id"),
            "client_id",
            "date_last_renewed",
            "date_renews",
            "package_id",
        )
    )
    renewals = service_invoices.where(F.col("type") == "renewal").select("service_id", "invoice_id")
    open_invoices = invoices.where(
        (F.col("status") == "active") & (F.col("paid") < F.col("total"))
    ).select(
        F.col("id").alias("invoice_id"),
        F.col("client_id").alias("invoice_client_id"),
        "total",
        "paid",
        "currency",
    )
    return (
        renewals.join(scope, "service_id")
        .join(open_invoices, "invoice_id")
        .select(
            "service_id",
            "invoice_id",
            "client_id",
            "total",
            "paid",
            (F.col("total") - F.col("paid")).cast(MONEY).alias("balance"),
            "currency",
            "date_last_renewed",
            "date_renews",
            "package_id",
            "invoice_client_id",
        )
    )


def unpaid_summary(unpaid: DataFrame) -> DataFrame:
    """One row: unpaid links, partly paid ones, and rollback-able ones."""
    return unpaid.agg(
        F.count(F.lit(1)).alias("unpaid"),
        F.count_if(F.col("paid") > 0).alias("partial"),
        F.count_if(F.col("date_last_renewed").isNotNull()).alias("fixable"),
    )


def unpaid_snapshot(unpaid: DataFrame) -> DataFrame:
    """Before-image of the rollback: one row per unpaid link."""
    return unpaid.select(
        F.col("service_id").alias("id"),
        F.col("date_renews").alias("before_date"),
        "date_last_renewed",
    )


def max_transaction_id(transactions: DataFrame) -> int:
    """Largest ledger id in use (0 for an empty ledger); a scalar summary."""
    value = transactions.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def invoice_credits(unpaid: DataFrame, *more: str) -> DataFrame:
    """Each partly paid invoice once: its id, paid amount, currency and the client of its lowest service id.

    ``more`` names columns that are the same on all links of an invoice.
    """
    partial = unpaid.where(F.col("paid") > 0)
    return partial.groupBy("invoice_id", "paid", "currency", *more).agg(F.min_by("client_id", "service_id").alias("client_id"))


def refund_partial_payments(
    unpaid: DataFrame,
    as_of: str | dt.datetime,
    start_id: int,
    per_link: bool = False,
) -> DataFrame:
    """Ledger rows crediting partial payments of unpaid invoices.

    By default each partly paid invoice is credited once, to the client of
    its lowest in-scope service id.  ``per_link=True`` credits once per link,
    so a shared invoice is credited several times.
    New ids lie above ``start_id``: once per invoice they follow from the
    invoice id, so they need no numbering and a restart gives the same ones.
    """
    if per_link:
        credits = unpaid.where(F.col("paid") > 0).select("invoice_id", "service_id", "client_id", "paid", "currency")
        numbered = number_rows(credits, ["invoice_id", "service_id"], start_id)
    else:
        numbered = invoice_credits(unpaid).withColumn("id", F.lit(start_id + 1) + F.col("invoice_id"))
    return numbered.select(
        F.col("id").cast(T.LongType()).alias("id"),
        "client_id",
        F.col("paid").cast(MONEY).alias("amount"),
        "currency",
        F.lit(CREDIT_TYPE).alias("type"),
        F.lit(CREDIT_TRANSACTION_TYPE_ID).cast(T.IntegerType()).alias("transaction_type_id"),
        F.lit(CREDIT_STATUS).alias("status"),
        as_timestamp(as_of).alias("date_added"),
    )


def append_credits(transactions: DataFrame, credits: DataFrame) -> DataFrame:
    """The ledger followed by the new credits (missing columns are NULL)."""
    return transactions.unionByName(credits, allowMissingColumns=True)


def void_invoices(invoices: DataFrame, unpaid: DataFrame) -> DataFrame:
    """Set every invoice with an unpaid link to ``void``; nothing else moves."""
    return update_by_key(
        invoices, unpaid, "status", F.lit("void"), target_key="id", keys_key="invoice_id"
    )


def rollback_unpaid_renewals(services: DataFrame, unpaid: DataFrame) -> DataFrame:
    """Roll date_renews back to date_last_renewed for services with unpaid links.

    Services without a last renewal date keep theirs.
    """
    return update_by_key(
        services,
        unpaid,
        "date_renews",
        F.col("date_last_renewed"),
        target_key="id",
        keys_key="service_id",
        condition=F.col("date_last_renewed").isNotNull(),
    )
