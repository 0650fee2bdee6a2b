"""Client notices, the revenue forecast and overlapping requests on small tables."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from billshift.operators import forecast, notices
from billshift.plans.queue import request_overlap
from tests import fixture_a
from tests.fixture_a import AS_OF


def test_a_client_with_most_services_gets_one_ordered_list(spark, monkeypatch):
    monkeypatch.setattr(notices, "LISTED_BITS", 2)
    day = dt.datetime(2026, 7, 1)
    changed = [(7 if i % 10 else i, i, i % 3, day, None) for i in range(200, 0, -1)]
    changed = spark.createDataFrame(changed, "client_id long, service_id long, package_id long, before_date timestamp_ntz, after_date timestamp_ntz")
    names = spark.createDataFrame([(0, "en_us", "Zero"), (1, "de_de", "Eins")], "package_id long, lang string, name string")
    voided = spark.createDataFrame([(7, i) for i in (90, 8, 12)] + [(1000, 5)], "client_id long, invoice_id long")
    credits = spark.createDataFrame([(7, Decimal("1.5"), "usd"), (7, Decimal(2), "USD"), (7, Decimal(2), "usd")], "client_id long, amount decimal(19,4), currency string")
    found = {r["client_id"]: r for r in notices.client_notices(changed, voided, credits, names).collect()}
    big = found[7]
    assert [s["service_id"] for s in big["services"]] == [i for i in range(1, 201) if i % 10]
    assert {s["name"] for s in big["services"]} == {"Zero", None}
    assert big["invoices"] == [8, 12, 90]
    assert [tuple(c) for c in big["credits"]] == [("USD", Decimal(2)), ("usd", Decimal("3.5"))]
    assert found[1000]["services"] == [] and found[1000]["credits"] == [] and found[1000]["invoices"] == [5]
    assert len(found) == 22


def test_forecast_equals_a_loop_over_renewals(spark):
    as_of, days = "2026-07-01 00:00:00", 7
    now, end = dt.datetime(2026, 7, 1), dt.datetime(2027, 7, 1)
    plans = [(1, "day", 3, "0.10", "USD"), (2, "week", 1, "5", "USD"), (3, "month", 1, "10", "eur"), (4, "year", 1, "100", "USD"), (5, None, 1, "7", "USD"), (6, "day", 0, "9", "USD"), (7, "month", None, "3", "eur")]
    dates = [now, now - dt.timedelta(microseconds=1), end, end - dt.timedelta(microseconds=1), now - dt.timedelta(days=400), now + dt.timedelta(days=31, hours=5), None]
    cancelled = [None, now, now + dt.timedelta(days=60)]
    services = [(len(plans) * 100 + i, plan[0], status, date, cancel) for i, (plan, status, date, cancel) in enumerate((p, s, d, c) for p in plans for s in ("active", "suspended") for d in dates for c in cancelled)]
    lengths = {"day": 1, "week": 7, "month": 30, "year": 365}
    expected = Counter()
    for _, link, status, date, cancel in services:
        _, period, term, price, currency = plans[link - 1]
        if status != "active" or date is None:
            continue
        moves = link != 2 and (cancel is None or cancel > now)
        for which, at in (("before", date), ("after", date + dt.timedelta(days=days) if moves else date)):
            while at < end:
                if at >= now and (cancel is None or at < cancel):
                    expected[at.date().replace(day=1), currency, which] += 1
                    expected[at.date().replace(day=1), currency, "sum", which] += Decimal(price)
                if period is None or not term:
                    break
                at += dt.timedelta(days=lengths[period] * term)
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    found = forecast.renewal_revenue(
        table(services, "id long, pricing_id long, status string, date_renews timestamp_ntz, date_canceled timestamp_ntz"),
        table([(p[0], 20 if p[0] == 2 else 10, p[0]) for p in plans], "id long, package_id long, pricing_id long"),
        table([(i, p, t, Decimal(price), c) for i, p, t, price, c in plans], "id long, period string, term int, price decimal(19,4), currency string"),
        table([(10,)], "package_id long"),
        as_of,
        days,
    ).collect()
    got = Counter()
    for r in found:
        for which in ("before", "after"):
            got[r["month"], r["currency"], which] += r[f"renewals_{which}"]
            got[r["month"], r["currency"], "sum", which] += r[f"revenue_{which}"]
    assert +got == +expected


@pytest.mark.parametrize("start", ["2024-02-29 12:00:00", "2026-12-31 23:59:59", "2026-07-01 00:00:00"])
def test_a_year_has_no_gap_between_its_months(start):
    limits = forecast.months_from(dt.datetime.fromisoformat(start))
    assert limits == sorted(set(limits)) and limits[0] == dt.datetime.fromisoformat(start)
    assert (limits[-1] - limits[0]).days in (365, 366) and all(at.day == 1 for at in limits[1:-1])


def test_overlap_joins_no_services_to_each_other(spark):
    t = fixture_a.build(spark)
    rows = [(i, dt.datetime(2024, 6, i), "extend", None, None, None, None, i, False, False, "x") for i in (1, 2, 2, 3)]
    rows += [(4, dt.datetime(2024, 6, 4), "compensate", "SLC", None, 0, 10**6, 5, False, False, "x"), (5, dt.datetime(2024, 6, 5), "extend", "none", None, None, None, 1, False, False, "x")]
    schema = "request_id long, requested_at timestamp_ntz, mode string, keyword string, exclude_ids array<bigint>, server_min int, server_max int, days int, fix_unpaid boolean, fix_abnormal boolean, submitted_by string"
    found = request_overlap(t, spark.createDataFrame(rows, schema), AS_OF)
    counts = {(r["first_request"], r["second_request"]): (r["services"], r["days"]) for r in found.collect()}
    assert set(counts) == {(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)}
    assert counts[1, 2][1] == 3 and counts[3, 4][1] == 8 and counts[1, 2][0] == counts[1, 3][0] >= counts[1, 4][0]
    plan = found._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
