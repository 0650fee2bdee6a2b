"""Renewal revenue to come, and how an extension moves it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billshift.functions.columns import PERIOD_DAYS, as_timestamp, shift_days
from billshift.operators.scopes import is_eligible, with_links

DAY = 86_400_000_000  # microseconds
TOTAL = "decimal(38,4)"


def months_from(start: dt.datetime) -> list[dt.datetime]:
    """The start, the first moment of each month in the year after it, and the end of that year."""
    firsts = [dt.datetime(start.year + (start.month + i) // 12, (start.month + i) % 12 + 1, 1) for i in range(12)]
    end = start.replace(year=start.year + 1) if (start.month, start.day) != (2, 29) else start.replace(year=start.year + 1, month=3, day=1)
    return [start, *[first for first in firsts if first < end], end]


def cycle_days(period: Column, term: Column) -> Column:
    """Days from one renewal to the next; NULL where there is no further one."""
    days = F.lit(None).cast("bigint")
    for name, length in PERIOD_DAYS.items():
        days = F.when(period == name, term.cast("bigint") * length).otherwise(days)
    return F.when(term >= 1, days)


def renewals_before(first: Column, cycle: Column, end: Column) -> Column:
    """How many renewals lie before ``end``, the first one on ``first`` and one more after each cycle."""
    gap = F.timestamp_diff("MICROSECOND", first, end)
    further = F.coalesce(F.call_function("div", gap - 1, cycle * DAY), F.lit(0))
    return F.when(gap > 0, 1 + further).otherwise(0)


def renewal_revenue(
    services: DataFrame, package_pricing: DataFrame, pricings: DataFrame, pkgs: DataFrame, as_of: str, days: int
) -> DataFrame:
    """Renewals and revenue per month and currency in the year from ``as_of``, without and with an extension.

    An active service renews on its renewal date and again after each cycle of
    its plan, until it is cancelled; each renewal brings the plan's price.
    ``pkgs`` are the packages that the extension of ``days`` selects.  Renewals
    are counted by arithmetic: services are summed per price with one column a
    month, so no row is made for a single renewal.
    """
    selected = pkgs.select("package_id", F.lit(True).alias("selected")).distinct()
    plans = pricings.select(F.col("id").alias("plan_id"), "period", "term", "price", "currency")
    links = package_pricing.join(selected, "package_id", "left").select(
        F.col("id").alias("link_id"), F.col("pricing_id").alias("plan_id"), F.when(F.col("selected"), F.col("package_id")).alias("package_id")
    )
    rows = with_links(services, links.join(plans, "plan_id")).where((F.col("status") == "active") & F.col("date_renews").isNotNull())
    before = F.col("date_renews")
    after = F.when(is_eligible(as_of), shift_days(before, days)).otherwise(before)
    rows = rows.select(
        "price", "currency", "date_canceled", cycle_days(F.col("period"), F.col("term")).alias("cycle"), before.alias("before"), after.alias("after")
    )

    limits = months_from(dt.datetime.fromisoformat(as_of))
    until = lambda limit: F.least(as_timestamp(limit), F.col("date_canceled"))
    counts = {}
    for which in ("before", "after"):
        for i, (start, end) in enumerate(zip(limits, limits[1:])):
            first = F.col(which), F.col("cycle")
            counts[f"{which}_{i}"] = F.sum(renewals_before(*first, until(end)) - renewals_before(*first, until(start)))
    sums = rows.groupBy("price", "currency").agg(*[n.alias(name) for name, n in counts.items()])
    month = lambda i: F.struct(
        F.lit(limits[i].date().replace(day=1)).alias("month"), F.col(f"before_{i}").alias("before"), F.col(f"after_{i}").alias("after")
    )
    by_month = sums.select("price", "currency", F.inline(F.array(*[month(i) for i in range(len(limits) - 1)])))
    revenue = lambda which: F.sum((F.col("price") * F.col(which)).cast(TOTAL)).cast(TOTAL).alias(f"revenue_{which}")
    return (
        by_month.where("before > 0 OR after > 0")
        .groupBy("month", "currency")
        .agg(F.sum("before").alias("renewals_before"), revenue("before"), F.sum("after").alias("renewals_after"), revenue("after"))
    )
