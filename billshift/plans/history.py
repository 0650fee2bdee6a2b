"""Listing the runs that the workflows have published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billshift.operators import reports
from billshift.sources.storage import run_records


def published_run_history(spark: SparkSession, root: str) -> DataFrame:
    """Every run under ``root`` with its parameters, the commit time of each table and whether it is complete."""
    return reports.run_history(*run_records(spark, root))
