"""What a run changes for each client, gathered so that one notice can be sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billshift.operators.scopes import english_names

# Ids that differ only in their last bits are listed together; a client's lists are then joined in order.
LISTED_BITS = 16


def ordered_lists(rows: DataFrame, order: str, entry: str, name: str) -> DataFrame:
    """``client_id`` and the list ``name`` of all its entries, in ascending order of the id ``order``.

    Lists of neighbouring ids are built and sorted first, each of bounded
    length, so the entries of a client with very many aren't sorted by one task.
    """
    block = F.shiftright(order, LISTED_BITS).alias("block")
    lists = rows.groupBy("client_id", block).agg(F.sort_array(F.collect_list(F.struct(order, F.col(entry).alias("entry")))).alias("part"))
    joined = F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("block", "part"))), lambda x: x["part"]))
    return lists.groupBy("client_id").agg(F.transform(joined, lambda x: x["entry"]).alias(name))


def client_notices(changed: DataFrame, voided: DataFrame, credits: DataFrame, package_names: DataFrame) -> DataFrame:
    """One row per client with an entry in any of its three lists; a list without entries is empty.

    ``changed`` holds the services with a new renewal date (client_id,
    service_id, package_id, before_date, after_date), ``voided`` the voided
    invoices (client_id, invoice_id) and ``credits`` ledger rows.  Services
    carry their package's English name and come in order of their ids, as do
    invoices; credits are summed per currency.
    """
    names = english_names(package_names).groupBy("package_id").agg(F.min("name").alias("name"))
    entry = F.struct("service_id", "name", "before_date", "after_date").alias("entry")
    services = changed.join(names, "package_id", "left").select("client_id", "service_id", entry)
    invoices = voided.select("client_id", "invoice_id", F.col("invoice_id").alias("entry"))
    sums = credits.groupBy("client_id", "currency").agg(F.sum("amount").cast("decimal(38,4)").alias("amount"))
    sums = sums.groupBy("client_id").agg(F.sort_array(F.collect_list(F.struct("currency", "amount"))).alias("credits"))
    out = ordered_lists(services, "service_id", "entry", "services")
    out = out.join(ordered_lists(invoices, "invoice_id", "entry", "invoices"), "client_id", "full").join(sums, "client_id", "full")
    lists = ("services", "invoices", "credits")
    return out.select("client_id", *[F.coalesce(name, F.array().cast(out.schema[name].dataType)).alias(name) for name in lists])
