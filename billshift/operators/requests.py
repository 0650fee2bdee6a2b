"""Adjustment requests: de-duplication and parameter checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reasons a request may not run, in the order the rules are checked.
NOT_CONFIRMED = "not_confirmed"
BAD_MODE = "bad_mode"
ZERO_DAYS = "zero_days"
BAD_RANGE = "bad_range"
MODES = ("extend", "compensate")


def latest_requests(request_events: DataFrame) -> DataFrame:
    """Each request of a log as its latest event left it (ties: the larger event id).

    ``requested_at`` is the time of that event; ``action`` and ``event_id`` are kept.
    """
    latest = F.max_by(F.struct("*"), F.struct("event_at", "event_id")).alias("latest")
    found = request_events.groupBy("request_id").agg(latest).select("latest.*")
    return found.withColumnRenamed("event_at", "requested_at")


def queue_order(requests: DataFrame) -> list[str]:
    """Requests run in order of time; ties by event if they come from a log, else by id."""
    return ["requested_at", *[c for c in ("event_id", "request_id") if c in requests.columns]]


def distinct_requests(adjust_requests: DataFrame) -> DataFrame:
    """Identical repeated request rows count once."""
    return adjust_requests.dropDuplicates()


def checked_requests(adjust_requests: DataFrame) -> DataFrame:
    """Requests with all their columns, and the first failing rule as ``reason`` (NULL if valid).

    The keyword is never a reason: NULL or empty means the default keyword.  A
    request from a log runs only if its latest event confirms it.
    """
    mode = F.col("mode")
    lo, hi = F.col("server_min"), F.col("server_max")
    bad_range = (mode == "compensate") & (
        lo.isNull() | hi.isNull() | (lo < 0) | (hi < 0) | (lo > hi)
    )
    reason = (
        F.when(~F.coalesce(mode.isin(*MODES), F.lit(False)), F.lit(BAD_MODE))
        .when(F.coalesce(F.col("days") == 0, F.lit(False)), F.lit(ZERO_DAYS))
        .when(F.coalesce(bad_range, F.lit(False)), F.lit(BAD_RANGE))
    )
    if "action" in adjust_requests.columns:
        reason = F.when(F.col("action").eqNullSafe("confirm"), reason).otherwise(NOT_CONFIRMED)
    return distinct_requests(adjust_requests).withColumn("reason", reason)


def request_validation(adjust_requests: DataFrame) -> DataFrame:
    """Per request: whether it is valid, and if not the reason."""
    return checked_requests(adjust_requests).select("request_id", F.col("reason").isNull().alias("valid"), "reason")


def rejected_requests(adjust_requests: DataFrame) -> DataFrame:
    """The invalid requests, as given, with the reason."""
    return checked_requests(adjust_requests).where("reason IS NOT NULL")


def valid_requests(adjust_requests: DataFrame) -> DataFrame:
    """The runnable requests in queue order."""
    checked = request_validation(adjust_requests).where("valid").select("request_id")
    return (
        distinct_requests(adjust_requests)
        .join(checked, "request_id", "left_semi")
        .orderBy(*queue_order(adjust_requests))
    )
