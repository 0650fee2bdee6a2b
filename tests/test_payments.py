"""Matching payments, settling from credit and forecasting delays, against plain loops."""

import datetime as dt
import random
import threading
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from billshift.jobs import payments as jobs
from billshift.operators import cycles, settlement
from billshift.sources.schemas import ACCOUNT_TRANSACTIONS, INVOICES, RENEWAL_CYCLES
from billshift.sources.tables import read_table
from tests.conftest import source

START = dt.datetime(2026, 1, 1)


def _ledger_row(i, client, amount, at, currency="usd", type_="cc", type_id=None, status="approved"):
    values = {"id": i, "client_id": client, "amount": amount, "currency": currency, "type": type_, "transaction_type_id": type_id, "status": status, "date_added": at}
    return tuple(values.get(name) for name in ACCOUNT_TRANSACTIONS.fieldNames())


def _invoice(i, client, total, paid, at, currency="USD", status="active"):
    return (i, client, status, total, paid, currency, at, at, None)


def test_payments_match_as_in_a_loop(spark):
    rng = random.Random(4)
    at = lambda: START + dt.timedelta(days=rng.randrange(150))
    # Client 1 has most rows, and days and amounts repeat often.
    client = lambda: rng.choice([1, 1, 1, 2, 3])
    amount = lambda: Decimal(rng.choice([5, 5, 9]))
    invoices = [_invoice(i, client(), Decimal(20), rng.choice([Decimal(0), amount(), amount()]), at()) for i in range(400)]
    ledger = [_ledger_row(i, client(), amount(), at(), type_=rng.choice(["cc", "other"]), type_id=rng.choice([None, 4]), status=rng.choice(["approved"] * 4 + ["void"])) for i in range(400)]
    waiting = sorted((r for r in invoices if r[4] > 0), key=lambda r: (r[6], r[0]))
    expected = {r[0]: None for r in waiting}
    named = [dict(zip(ACCOUNT_TRANSACTIONS.fieldNames(), r)) for r in ledger]
    for p in sorted(named, key=lambda p: (p["date_added"], p["id"])):
        if p["status"] != "approved" or (p["type"] == "other" and p["transaction_type_id"] == 4):
            continue
        fits = (r[0] for r in waiting if expected[r[0]] is None and (r[1], r[4]) == (p["client_id"], p["amount"]) and r[6] <= p["date_added"])
        found = next(fits, None)
        if found is not None:
            expected[found] = p["id"]
    got = settlement.match_payments(spark.createDataFrame(invoices, INVOICES), spark.createDataFrame(ledger, ACCOUNT_TRANSACTIONS)).collect()
    assert len(got) == len(expected) and {r["invoice_id"]: r["transaction_id"] for r in got} == expected
    assert None in expected.values()


def test_settling_twice_pays_nothing_more(spark):
    due = [START + dt.timedelta(days=20 * i) for i in range(5)]
    invoices = spark.createDataFrame([_invoice(i, 1, Decimal(10), Decimal(i), due[i]) for i in range(5)] + [_invoice(9, 2, Decimal(10), Decimal(0), due[0])], INVOICES)
    credit = [_ledger_row(1, 1, Decimal(30), START, "Usd", "other", 4), _ledger_row(2, 1, Decimal("-5.5"), START, "usd", "other", 4), _ledger_row(3, 2, Decimal(-1), START, "USD", "other", 4)]
    ledger = spark.createDataFrame(credit, ACCOUNT_TRANSACTIONS)
    settled = settlement.settle_from_credit(invoices, ledger)
    assert {r["invoice_id"]: (r["applied"], r["paid"]) for r in settled.collect()} == {0: (10, 10), 1: (9, 10), 2: (Decimal("5.5"), Decimal("7.5"))}
    after = settlement.settled_invoices(invoices, settled, "2026-07-01 00:00:00"), settlement.settled_ledger(ledger, settled, "2026-07-01 00:00:00")
    assert settlement.settle_from_credit(*after).isEmpty()
    assert {r["id"] for r in after[0].where("date_closed IS NOT NULL").collect()} == {0, 1}
    ids = [r["id"] for r in after[1].collect()]
    assert len(ids) == len(set(ids)) == 6


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delay_forecast_beats_a_constant(spark, scale):
    found = cycles.delay_errors(cycles.payment_delays(read_table(spark, source(scale), "renewal_cycles"))).first()
    assert found["services"] >= 100 and found["backtest_error"] <= 0.9 * found["constant_error"]


def test_delay_backtest_ignores_the_latest_cycle(spark):
    day = lambda i: dt.date(2026, 1, 1) + dt.timedelta(days=i)
    row = lambda service, start, paid: (service, day(start), day(start + 30), Decimal(1), "USD", None if paid is None else day(start + paid))
    rows = [row(1, 0, 4), row(1, 0, 4), row(1, 30, 6), row(2, 0, None), row(3, 5, -2)]
    forecast = lambda last: {r["service_id"]: r for r in cycles.payment_delays(spark.createDataFrame([*rows, row(1, 60, last)], RENEWAL_CYCLES)).collect()}
    a, b = forecast(50), forecast(None)
    assert {s: r["backtest_days"] for s, r in a.items()} == {s: r["backtest_days"] for s, r in b.items()} == {1: 5, 2: 5, 3: 5}
    assert (a[1]["next_days"], a[3]["next_days"], a[2]["next_days"]) == (6, -2, 5)
    assert cycles.payment_delays(spark.createDataFrame([], RENEWAL_CYCLES)).isEmpty()


def test_extension_effect_never_pairs_runs_with_packages(spark):
    """Each of 20,000 runs selects all 5,000 packages but one, and each package has a bill on each of 60 days."""
    ids, began = spark.range(5000), F.lit("2026-03-01").cast("date")
    runs = spark.range(20000).select(
        F.col("id").alias("run_id"), F.lit("2026-03-01 10:00:00").cast("timestamp_ntz").alias("started_at"), F.lit("extend").alias("mode"),
        F.lit("slc").alias("keyword"), F.array(F.col("id") % 5000, F.col("id") % 5000, F.lit(None)).alias("exclude_ids"),
    )
    commits = runs.select("run_id", F.lit("audit_log").alias("table_name"))
    bills = ids.select(F.col("id").alias("service_id"), F.explode(F.sequence(F.lit(-20), F.lit(39))).alias("n"))
    bills = bills.select("service_id", F.date_add(began, "n").alias("period_start"), F.when(F.col("n") >= 0, F.date_add(began, "n")).alias("date_paid"))
    names = ids.select(F.col("id").alias("package_id"), F.lit("Web SLC").alias("name"))
    services, plans = ids.withColumn("pricing_id", F.col("id")), ids.withColumn("package_id", F.col("id"))
    stop = threading.Timer(90, spark.sparkContext.cancelAllJobs)
    stop.start()
    try:
        found = cycles.extension_effect(runs, commits, bills, services, names, plans)
        counts = ["bills_before", "late_before", "bills_after", "late_after"]
        assert found.columns == ["run_id", *counts, "others_before", "others_late_before", "others_after", "others_late_after"]
        found = [tuple(r) for r in found.groupBy(*found.columns[1:]).count().collect()]
    finally:
        stop.cancel()
    assert found == [(4999 * 20, 4999 * 20, 4999 * 40, 0, 20, 20, 40, 0, 20000)]


def test_jobs_keep_their_columns(spark):
    forecast = jobs.payment_delay_forecast(spark, source("sf0.001"))
    assert forecast.columns == ["service_id", "last_start", "backtest_days", "next_days"]
    matched = jobs.match_payments_to_invoices(spark, source("sf0.001"))
    assert dict(matched.dtypes) == {"invoice_id": "bigint", "client_id": "bigint", "paid": "decimal(19,4)", "transaction_id": "bigint"}
    assert matched.count() == read_table(spark, source("sf0.001"), "invoices").where("paid > 0").count()
