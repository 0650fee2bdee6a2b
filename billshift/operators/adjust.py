"""Updates that return the next version of a table.

Parquet tables cannot be updated in place, so an update is a projection that
replaces one column.  Two forms exist:

* ``update_where``: the rows to change are decided by the row itself plus a
  catalog lookup (eligibility, run-ahead dates).  No shuffle of the target.
* ``update_by_key``: the rows to change come from another large table
  (unpaid links, server fields).  The keys are de-duplicated first, so a row
  matched many times changes once and the row count never changes; the
  target is then left-joined to them (broadcast if AQE measures the key set
  as small, sort-merge otherwise).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billshift.functions.columns import shift_days
from billshift.operators.scopes import is_eligible, with_links


def update_by_key(
    target: DataFrame,
    keys: DataFrame,
    column: str,
    value: Column,
    target_key: str = "id",
    keys_key: str | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Set ``column`` to ``value`` on target rows whose key is in ``keys``.

    ``condition`` further restricts the change (evaluated on target rows).
    Other columns and all other rows pass through unchanged.
    """
    hits = (
        keys.select(F.col(keys_key or target_key).alias("_key"))
        .where(F.col("_key").isNotNull())
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    joined = target.join(hits, target[target_key] == hits["_key"], "left")
    hit = F.col("_hit").isNotNull()
    if condition is not None:
        hit = hit & F.coalesce(condition, F.lit(False))
    return joined.select(
        *[
            F.when(hit, value).otherwise(F.col(c)).alias(c) if c == column else F.col(c)
            for c in target.columns
        ]
    )


def update_where(target: DataFrame, condition: Column, column: str, value: Column) -> DataFrame:
    """Set ``column`` to ``value`` where ``condition`` holds (NULL: no change)."""
    return target.withColumn(
        column, F.when(F.coalesce(condition, F.lit(False)), value).otherwise(F.col(column))
    )


def update_where_linked(
    services: DataFrame, links: DataFrame, condition: Column, column: str, value: Column
) -> DataFrame:
    """``update_where`` on services enriched with their selected catalog link."""
    enriched = with_links(services, links, "left")
    updated = update_where(enriched, condition, column, value)
    return updated.select(*services.columns)


def extend_services(
    services: DataFrame, links: DataFrame, as_of: str | dt.datetime, days: int
) -> DataFrame:
    """Shift the renewal date of every eligible service by ``days``.

    ``links`` are the selected package links (see ``selected_links``).  The
    time of day is kept; shifting by n and then by -n restores the input.
    """
    return update_where_linked(
        services, links, is_eligible(as_of), "date_renews", shift_days(F.col("date_renews"), days)
    )


def compensate_services(services: DataFrame, scope: DataFrame, days: int) -> DataFrame:
    """Shift each service of the server-range scope once (NULL stays NULL)."""
    return update_by_key(
        services,
        scope,
        "date_renews",
        shift_days(F.col("date_renews"), days),
        target_key="id",
        keys_key="service_id",
    )
