"""Checks of a change against its before-image, and change logs.

Verification only reports; a mismatch never undoes anything.  Counts use
``count_if``, so an empty snapshot gives 0 rather than NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billshift.functions.columns import calendar_gap


def _after(snapshot: DataFrame, services: DataFrame) -> DataFrame:
    current = services.select(F.col("id").alias("_sid"), F.col("date_renews").alias("after_date"))
    return snapshot.join(current, snapshot["id"] == current["_sid"]).drop("_sid")


def verify_rollback(snapshot: DataFrame, services: DataFrame) -> DataFrame:
    """matched = rows whose new date_renews equals the saved last-renewed date.

    total counts every snapshot row, including those that could not be
    rolled back.
    """
    return _after(snapshot, services).agg(
        F.count_if(F.col("after_date") == F.col("date_last_renewed")).alias("matched"),
        F.count(F.lit(1)).alias("total"),
    )


def verify_shift(snapshot: DataFrame, services: DataFrame, days: int) -> DataFrame:
    """affected rows, those moved by exactly ``days`` calendar days, and others.

    A NULL renewal date is neither matched nor mismatched.
    """
    moved = calendar_gap(F.col("before_date"), F.col("after_date"))
    return _after(snapshot, services).agg(
        F.count(F.lit(1)).alias("affected"),
        F.count_if(moved == days).alias("matched"),
        F.count_if(moved != days).alias("mismatched"),
    )


def change_log(snapshot: DataFrame, services: DataFrame) -> DataFrame:
    """service_id, before_date and after_date per snapshot row."""
    return _after(snapshot, services).select(
        F.col("id").alias("service_id"), "before_date", "after_date"
    )


def extension_snapshot(scope: DataFrame) -> DataFrame:
    """Before-image of an extension shift: id and before_date per service."""
    return scope.select(F.col("service_id").alias("id"), F.col("date_renews").alias("before_date"))


def compensation_snapshot(scope: DataFrame) -> DataFrame:
    """Before-image of a compensation: one row per matching server field."""
    return scope.select(F.col("service_id").alias("id"), F.col("date_renews").alias("before_date"))
