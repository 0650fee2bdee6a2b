"""Service scopes: which services a step of a run looks at.

A service reaches its package through ``services.pricing_id`` =
``package_pricing.id``, and its billing plan through
``package_pricing.pricing_id`` = ``pricings.id``.  The catalog side (package
links and plans) is small and does not grow with the service data, so these
joins are dimension lookups: Spark broadcasts the catalog when its measured
size is under the broadcast threshold and falls back to a sort-merge join
when it is not.  Either way the large services table is not shuffled for
eligibility or for the run-ahead rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billshift.functions.columns import as_timestamp, calendar_gap, cycle_limit, server_number


def selected_links(package_pricing: DataFrame, pkgs: DataFrame, pricings: DataFrame | None = None) -> DataFrame:
    """Package-pricing links of the selected packages, with their plan.

    Columns: link_id (what services.pricing_id holds), package_id and, when
    ``pricings`` is given, plan_id, period, term and has_plan (False when the
    link points at a plan that does not exist).
    """
    links = package_pricing.join(pkgs.select("package_id"), "package_id", "left_semi").select(
        F.col("id").alias("link_id"), "package_id", F.col("pricing_id").alias("plan_id")
    )
    if pricings is None:
        return links
    plans = pricings.select(
        F.col("id").alias("plan_id"), "period", "term", F.lit(True).alias("has_plan")
    )
    return links.join(plans, "plan_id", "left").withColumn(
        "has_plan", F.coalesce(F.col("has_plan"), F.lit(False))
    )


def with_links(services: DataFrame, links: DataFrame, how: str = "inner") -> DataFrame:
    """Services joined to the selected links on their pricing id.

    ``how='left'`` keeps every service (for updates, which must keep the row
    count); link ids are unique, so no service is duplicated.
    """
    return services.join(links, services["pricing_id"] == links["link_id"], how)


def is_eligible(as_of: str | dt.datetime, renews: Column | None = None) -> Column:
    """Active, of a selected package, renewal date set, not yet cancelled.

    A cancellation exactly at ``as_of`` excludes the service.  ``renews``
    is the renewal date to test (``date_renews`` by default).
    """
    now = as_of_column(as_of)
    renews = F.col("date_renews") if renews is None else renews
    return (
        (F.col("status") == "active")
        & F.col("package_id").isNotNull()
        & renews.isNotNull()
        & (F.col("date_canceled").isNull() | (F.col("date_canceled") > now))
    )


def as_of_column(as_of: str | dt.datetime | Column) -> Column:
    return as_of if isinstance(as_of, Column) else as_timestamp(as_of)


def renewal_gap(renews: Column | None = None) -> Column:
    """Calendar days from last renewal to next renewal."""
    renews = F.col("date_renews") if renews is None else renews
    return calendar_gap(F.col("date_last_renewed"), renews)


def is_abnormal(renews: Column | None = None) -> Column:
    """Active service of a selected package whose renewal ran ahead.

    Needs both dates and an existing plan; the gap must be strictly larger
    than the cycle limit (NULL limits never match).
    """
    renews = F.col("date_renews") if renews is None else renews
    return (
        (F.col("status") == "active")
        & F.col("package_id").isNotNull()
        & F.coalesce(F.col("has_plan"), F.lit(False))
        & F.col("date_last_renewed").isNotNull()
        & renews.isNotNull()
        & F.coalesce(renewal_gap(renews) > cycle_limit(F.col("period"), F.col("term")), F.lit(False))
    )


def eligible_services(
    services: DataFrame, package_pricing: DataFrame, pkgs: DataFrame, as_of: str | dt.datetime
) -> DataFrame:
    """One row per eligible service: service_id, client_id, package_id, date_renews."""
    links = selected_links(package_pricing, pkgs)
    return (
        with_links(services, links)
        .where(is_eligible(as_of))
        .select(F.col("id").alias("service_id"), "client_id", "package_id", "date_renews")
    )


def renewal_stats(scope: DataFrame) -> DataFrame:
    """One row: services, earliest and latest renewal date (NULL when none).

    One aggregate, computed as per-task partials plus a final merge.
    """
    return scope.agg(
        F.count(F.lit(1)).alias("services"),
        F.min("date_renews").alias("earliest"),
        F.max("date_renews").alias("latest"),
    )


def english_names(package_names: DataFrame, lang: str = "en_us") -> DataFrame:
    """package_id and name of the names in one language (exact match)."""
    return package_names.where(F.col("lang") == lang).select("package_id", "name")


def renewal_listing(scope: DataFrame, package_names: DataFrame, lang: str = "en_us") -> DataFrame:
    """Scope rows that have a name in ``lang``, earliest renewal first.

    Services of packages without such a name are left out of the listing
    (the audit trail covers them).
    """
    return (
        scope.join(english_names(package_names, lang), "package_id")
        .select("service_id", "name", "date_renews")
        .orderBy("date_renews", "service_id")
    )


def server_fields(service_fields: DataFrame) -> DataFrame:
    """Rows with key exactly ``server_id``: service_id, value, server_number."""
    return service_fields.where(F.col("key") == "server_id").select(
        "service_id", "value", server_number(F.col("value")).alias("server_number")
    )


def server_range_services(
    services: DataFrame,
    package_pricing: DataFrame,
    service_fields: DataFrame,
    pkgs: DataFrame,
    lo: int,
    hi: int,
) -> DataFrame:
    """One row per server_id field in [lo, hi] of an active selected service.

    A service with two matching fields appears twice; dates are not checked.
    Columns: service_id, server_id (raw text), server_number, date_renews,
    package_id.
    """
    fields = server_fields(service_fields).where(F.col("server_number").between(float(lo), float(hi)))
    active = with_links(services, selected_links(package_pricing, pkgs)).where(
        F.col("status") == "active"
    ).select(F.col("id").alias("service_id"), "date_renews", "package_id")
    return fields.join(active, "service_id").select(
        "service_id",
        F.col("value").alias("server_id"),
        "server_number",
        "date_renews",
        "package_id",
    )


def server_range_count(scope: DataFrame) -> DataFrame:
    """One row: matching field rows and distinct services among them."""
    return scope.agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_distinct("service_id").alias("services"),
    )


def server_listing(
    scope: DataFrame,
    services: DataFrame | None = None,
    package_names: DataFrame | None = None,
    lang: str = "en_us",
) -> DataFrame:
    """Scope rows in server-number order, then by service id.

    With ``package_names`` the listing carries the name and drops services
    without one; with ``services`` the renewal date is read from that
    (updated) table.
    """
    rows = scope
    if services is not None:
        rows = rows.drop("date_renews").join(
            services.select(F.col("id").alias("service_id"), "date_renews"), "service_id"
        )
    if package_names is not None:
        rows = rows.join(english_names(package_names, lang), "package_id")
        cols = ["service_id", "name", "server_id", "date_renews"]
    else:
        cols = ["service_id", "server_id", "date_renews"]
    return rows.orderBy("server_number", "service_id").select(*cols)
