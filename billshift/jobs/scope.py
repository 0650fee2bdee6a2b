"""Jobs on the extension scope, before any repair (now = 2026-07-01)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billshift.jobs import AS_OF, DAYS
from billshift.jobs.common import eligible, plan_links, selected, tables, unpaid_links
from billshift.operators import adjust, anomalies, reports, scopes, verify


def eligible_services(spark: SparkSession, source: str) -> DataFrame:
    """Active services of the selected packages with a renewal date, not cancelled."""
    return eligible(tables(spark, source, "services", "package_names", "package_pricing"))


def renewal_stats_before(spark: SparkSession, source: str) -> DataFrame:
    """How many services an extension would touch, and their renewal range."""
    return scopes.renewal_stats(eligible_services(spark, source))


def renewal_listing_before(spark: SparkSession, source: str) -> DataFrame:
    """Eligible services with their English package name, earliest first."""
    t = tables(spark, source, "services", "package_names", "package_pricing")
    return scopes.renewal_listing(eligible(t), t["package_names"])


def extension_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Before-image of the shift: id and renewal date per eligible service."""
    return verify.extension_snapshot(eligible_services(spark, source))


def extend_services(spark: SparkSession, source: str) -> DataFrame:
    """The services table with every eligible renewal shifted by 7 days."""
    t = tables(spark, source, "services", "package_names", "package_pricing")
    links = scopes.selected_links(t["package_pricing"], selected(t))
    return adjust.extend_services(t["services"], links, AS_OF, DAYS)


def verify_extension_shift(spark: SparkSession, source: str) -> DataFrame:
    """Check the 7-day shift against its before-image."""
    t = tables(spark, source, "services", "package_names", "package_pricing")
    links = scopes.selected_links(t["package_pricing"], selected(t))
    shifted = adjust.extend_services(t["services"], links, AS_OF, DAYS)
    return verify.verify_shift(verify.extension_snapshot(eligible(t)), shifted, DAYS)


def renewal_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Eligible services per renewal date, before and after the shift."""
    return reports.renewal_calendar(eligible_services(spark, source), DAYS)


def untranslated_packages(spark: SparkSession, source: str) -> DataFrame:
    """Selected packages without an English name, with their eligible services."""
    t = tables(spark, source, "services", "package_names", "package_pricing")
    return reports.untranslated_packages(selected(t), t["package_names"], eligible(t))


def package_scope_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per selected package: eligible services, unpaid links, run-ahead dates."""
    t = tables(
        spark, source, "services", "package_names", "package_pricing", "pricings", "service_invoices", "invoices"
    )
    abnormal = anomalies.abnormal_renewals(t["services"], plan_links(t))
    return reports.package_scope_summary(selected(t), eligible(t), unpaid_links(t), abnormal)


def package_shift_preview(spark: SparkSession, source: str) -> DataFrame:
    """Per selected package: eligible services and renewal range before and after the shift."""
    t = tables(spark, source, "services", "package_names", "package_pricing")
    return reports.package_shift_preview(selected(t), eligible(t), DAYS)
