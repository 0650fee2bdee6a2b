"""Jobs of the run-ahead renewal repair, on the given tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billshift.jobs.common import plan_links, tables
from billshift.operators import anomalies, reports, verify

ABNORMAL_TABLES = ("services", "package_names", "package_pricing", "pricings")
OUTPUT_COLUMNS = ["service_id", "date_last_renewed", "date_renews", "diff", "period", "term"]


def _abnormal(spark: SparkSession, source: str):
    t = tables(spark, source, *ABNORMAL_TABLES)
    links = plan_links(t)
    return t, links, anomalies.abnormal_renewals(t["services"], links)


def abnormal_renewals(spark: SparkSession, source: str) -> DataFrame:
    """Services whose renewal ran more than 30 days past their cycle."""
    return _abnormal(spark, source)[2].select(*OUTPUT_COLUMNS)


def abnormal_count(spark: SparkSession, source: str) -> DataFrame:
    """How many services run ahead (0 skips the repair)."""
    return anomalies.abnormal_count(_abnormal(spark, source)[2])


def abnormal_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Before-image of the run-ahead repair."""
    return anomalies.abnormal_snapshot(_abnormal(spark, source)[2])


def repair_abnormal_renewals(spark: SparkSession, source: str) -> DataFrame:
    """The services table with run-ahead renewals reset to the last renewal."""
    t, links, _ = _abnormal(spark, source)
    return anomalies.repair_abnormal_renewals(t["services"], links)


def verify_abnormal_repair(spark: SparkSession, source: str) -> DataFrame:
    """Repaired services that now hold their last renewal date."""
    t, links, abnormal = _abnormal(spark, source)
    repaired = anomalies.repair_abnormal_renewals(t["services"], links)
    return verify.verify_rollback(anomalies.abnormal_snapshot(abnormal), repaired)


def abnormal_fix_log(spark: SparkSession, source: str) -> DataFrame:
    """Before and after renewal date per repaired service."""
    t, links, abnormal = _abnormal(spark, source)
    repaired = anomalies.repair_abnormal_renewals(t["services"], links)
    return verify.change_log(anomalies.abnormal_snapshot(abnormal), repaired)


def abnormal_by_pricing(spark: SparkSession, source: str) -> DataFrame:
    """Run-ahead services per billing plan, with their excess over the limit."""
    return reports.abnormal_by_pricing(_abnormal(spark, source)[2])
