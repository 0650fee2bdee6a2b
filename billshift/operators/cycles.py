"""What billed periods tell: days billed never or twice, payment delays, and whether extensions help."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billshift.functions.columns import keyword_like

LATE_AFTER_DAYS = 7
COMPARED_DAYS = 90


def gaps_and_overlaps(cycles: DataFrame) -> DataFrame:
    """Longest stretches of days that a service was billed for never or more than once.

    Rows repeated in every column count once, and periods that don't end after
    their start not at all.  Bills are first summed to their starts less their
    ends on each day, so a service's window holds one row a day at most.
    """
    bills = cycles.dropDuplicates().where(F.col("period_end") > F.col("period_start"))
    ends = F.array(
        F.struct(F.col("period_start").alias("from_date"), F.lit(1).alias("step")),
        F.struct(F.col("period_end").alias("from_date"), F.lit(-1).alias("step")),
    )
    steps = bills.select("service_id", F.inline(ends)).groupBy("service_id", "from_date").agg(F.sum("step").alias("step"))
    days = Window.partitionBy("service_id").orderBy("from_date")
    stretches = steps.where("step != 0").select(
        "service_id", "from_date", F.lead("from_date").over(days).alias("to_date"), F.sum("step").over(days).alias("cycles")
    )
    return stretches.where("cycles != 1 AND to_date IS NOT NULL")


def bills_around(starts: DataFrame, daily: DataFrame, key: str) -> DataFrame:
    """``starts`` (``key``, ``began``) with that key's ``daily`` sums in the 90 days before and after each.

    A key's window holds its days with bills and its distinct starts, however
    many bills and runs there are.
    """
    asked = starts.distinct().select(key, F.col("began").alias("day"), F.lit(0).alias("bills"), F.lit(0).alias("late"), F.lit(True).alias("asked"))
    rows = daily.select(key, "day", "bills", "late", F.lit(False).alias("asked")).unionByName(asked)
    days = Window.partitionBy(key).orderBy(F.unix_date("day"))
    phases = {"before": days.rangeBetween(-COMPARED_DAYS, -1), "after": days.rangeBetween(0, COMPARED_DAYS - 1)}
    sums = [F.coalesce(F.sum(n).over(w), F.lit(0)).alias(f"{n}_{phase}") for phase, w in phases.items() for n in ("bills", "late")]
    return rows.select(key, F.col("day").alias("began"), "asked", *sums).where("asked").drop("asked")


def extension_effect(
    runs: DataFrame, run_commits: DataFrame, cycles: DataFrame, services: DataFrame, package_names: DataFrame, package_pricing: DataFrame
) -> DataFrame:
    """Bills and late bills in the 90 days before and after each finished extension, of its services and of all others.

    A bill is late if it was paid more than a week after its period began, or
    never.  Bills are summed per day for each keyword, each excluded package
    and all services.  A run's own bills are those of its keyword less those of
    the packages it excludes, so runs never meet the packages they select.
    """
    finished = run_commits.where("table_name = 'audit_log'").select("run_id").distinct()
    runs = runs.where("mode = 'extend'").join(finished, "run_id", "left_semi")
    runs = runs.select("run_id", F.to_date("started_at").alias("began"), keyword_like(F.col("keyword")).alias("pattern"), "exclude_ids")
    late = F.col("date_paid").isNull() | (F.col("date_paid") > F.date_add("period_start", LATE_AFTER_DAYS))
    bills = cycles.dropDuplicates().groupBy("service_id", F.col("period_start").alias("day"))
    bills = bills.agg(F.count(F.lit(1)).alias("bills"), F.count_if(late).alias("late"))
    plans = package_pricing.select(F.col("id").alias("pricing_id"), "package_id")
    owners = services.join(plans, "pricing_id").select(F.col("id").alias("service_id"), "package_id")
    per_day = lambda rows, *keys: rows.groupBy(*keys, "day").agg(F.sum("bills").alias("bills"), F.sum("late").alias("late"))
    daily = per_day(bills.join(owners, "service_id", "left"), "package_id")

    patterns = runs.select("pattern").distinct()
    found = package_names.join(patterns, F.like(F.lower("name"), F.col("pattern"))).select("pattern", "package_id").distinct()
    excluded = runs.select("run_id", "began", "pattern", F.explode(F.array_distinct("exclude_ids")).alias("package_id"))
    excluded = excluded.join(found, ["pattern", "package_id"], "left_semi")

    names = [f"{n}_{phase}" for phase in ("before", "after") for n in ("bills", "late")]
    named = lambda sums, prefix: sums.withColumnsRenamed({n: f"{prefix}_{n}" for n in names})
    everyone = bills_around(runs.select(F.lit(0).alias("all"), "began"), per_day(daily.withColumn("all", F.lit(0)), "all"), "all").drop("all")
    searched = bills_around(runs.select("pattern", "began"), per_day(daily.join(found, "package_id"), "pattern"), "pattern")
    dropped = excluded.select("package_id", "began")
    dropped = bills_around(dropped, daily.join(dropped.select("package_id").distinct(), "package_id", "left_semi"), "package_id")
    dropped = excluded.join(dropped, ["package_id", "began"]).groupBy("run_id").agg(*[F.sum(n).alias(n) for n in names])

    held = runs.join(named(everyone, "all"), "began", "left").join(named(searched, "found"), ["pattern", "began"], "left")
    held = held.join(named(dropped, "dropped"), "run_id", "left").fillna(0)
    own = lambda n: F.col(f"found_{n}") - F.col(f"dropped_{n}")
    others = lambda n: F.col(f"all_{n}") - own(n)
    return held.select("run_id", *[own(n).alias(n) for n in names], *[others(n).alias("others_" + n.removeprefix("bills_")) for n in names])


def payment_delays(cycles: DataFrame) -> DataFrame:
    """Forecast how many days after its start each service pays its next cycle, and its latest one from those before.

    The forecast is the median of the service's known delays, or that of all
    services where it has none.  ``known_days`` is the delay at ``last_start``
    (the smallest of several) and ``constant_days`` the median of all earlier
    cycles, for judging ``backtest_days``.  Delays are counted first, so no
    service's cycles are gathered one by one.
    """
    last = cycles.groupBy("service_id").agg(F.max("period_start").alias("last_start"))
    delays = cycles.dropDuplicates().join(last, "service_id").where("date_paid IS NOT NULL")
    delays = delays.groupBy("service_id", F.datediff("date_paid", "period_start").alias("days"), (F.col("period_start") == F.col("last_start")).alias("latest"))
    delays = delays.agg(F.count(F.lit(1)).alias("n"))
    earlier = F.when(~F.col("latest"), F.col("days"))
    medians = lambda: (F.percentile(earlier, 0.5, F.col("n")), F.percentile("days", 0.5, F.col("n")))
    known = F.min(F.when(F.col("latest"), F.col("days"))).alias("known_days")
    own = delays.groupBy("service_id").agg(*[m.alias(name) for m, name in zip(medians(), ("own_earlier", "own_all"))], known)
    # One row.
    everyone = F.broadcast(delays.agg(*[F.coalesce(m, F.lit(0.0)).alias(name) for m, name in zip(medians(), ("constant_days", "all_days"))]))
    return last.join(own, "service_id", "left").join(everyone).select(
        "service_id",
        "last_start",
        F.coalesce("own_earlier", "constant_days").alias("backtest_days"),
        F.coalesce("own_all", "all_days").alias("next_days"),
        "known_days",
        "constant_days",
    )


def delay_errors(forecast: DataFrame) -> DataFrame:
    """Services compared, and the mean absolute errors of the backtest and of one constant for all."""
    error = lambda guess: F.avg(F.abs(F.col("known_days") - F.col(guess)))
    return forecast.agg(F.count("known_days").alias("services"), error("backtest_days").alias("backtest_error"), error("constant_days").alias("constant_error"))
