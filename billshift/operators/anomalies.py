"""Renewal dates that ran ahead of their billing cycle.

A service runs ahead when the calendar-day gap from its last renewal to its
next renewal is strictly larger than its cycle plus 30 days (months count 30
days, years 365; unknown or NULL periods use 60).  The repair resets the
renewal date to the last renewal date itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billshift.functions.columns import cycle_limit
from billshift.operators.adjust import update_where_linked
from billshift.operators.scopes import is_abnormal, renewal_gap, with_links


def abnormal_renewals(services: DataFrame, plan_links: DataFrame) -> DataFrame:
    """One row per run-ahead service.

    ``plan_links`` are the selected links with their plans (see
    ``selected_links(..., pricings)``).  Columns: service_id,
    date_last_renewed, date_renews, diff, period, term, plan_id, limit_days,
    package_id.
    """
    return (
        with_links(services, plan_links)
        .where(is_abnormal())
        .select(
            F.col("id").alias("service_id"),
            "date_last_renewed",
            "date_renews",
            renewal_gap().alias("diff"),
            "period",
            "term",
            "plan_id",
            cycle_limit(F.col("period"), F.col("term")).alias("limit_days"),
            "package_id",
        )
    )


def abnormal_count(abnormal: DataFrame) -> DataFrame:
    """One row: the number of run-ahead services (0 means skip the repair)."""
    return abnormal.agg(F.count(F.lit(1)).alias("abnormal"))


def abnormal_snapshot(abnormal: DataFrame) -> DataFrame:
    """Before-image of the repair: id, before_date, date_last_renewed."""
    return abnormal.select(
        F.col("service_id").alias("id"), F.col("date_renews").alias("before_date"), "date_last_renewed"
    )


def repair_abnormal_renewals(services: DataFrame, plan_links: DataFrame) -> DataFrame:
    """Reset date_renews to date_last_renewed on every run-ahead service.

    The rule is evaluated row by row on services enriched with their catalog
    link, so the services table is not shuffled.
    """
    return update_where_linked(
        services, plan_links, is_abnormal(), "date_renews", F.col("date_last_renewed")
    )
