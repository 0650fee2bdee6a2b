"""A long request log against a plain loop over its confirmed requests; the log is made up for the test."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from billshift.jobs.common import tables
from billshift.jobs.requests import QUEUE_TABLES
from billshift.operators.requests import NOT_CONFIRMED
from billshift.operators.scopes import server_fields
from billshift.plans.queue import apply_requests, run_request_queue
from billshift.sources.schemas import REQUEST_EVENTS
from billshift.sources.storage import open_run
from billshift.sources.tables import read_table
from tests import fixture_a
from tests.conftest import source
from tests.fixture_a import AS_OF

CYCLES = {"day": 1, "week": 7, "month": 30, "year": 365}


def made_up_log(requests=120):
    rng = random.Random(11)
    start, rows = dt.datetime(2024, 5, 1), []
    for request in range(1, requests + 1):
        for action in ["submit"] + rng.choices(["amend", "confirm", "withdraw"], [2, 6, 1], k=2):
            at = start + dt.timedelta(minutes=rng.randrange(400))
            mode = rng.choice(["extend", "extend", "compensate", "compensate", "refund"])
            keyword = rng.choice([None, "", "slc", "Salt%", "b_sis", "NYC", "a\\b"])
            excluded = rng.choice([None, [], [3], [1, None], [13, 2]])
            low = rng.choice([0, 5, 10, 12, None])
            flags = rng.random() < 0.3, rng.random() < 0.2
            rows.append((len(rows), request, at, action, mode, keyword, excluded, low, 15, rng.choice([-9, -2, 0, 3, 20]), *flags, "x"))
    return rows + rows[:20]


def like(name, keyword):
    pattern = "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in (keyword or "SLC").lower())
    return re.search(pattern, name.lower(), re.DOTALL)


def plain_queue(t, log):
    """Dates moved, with the requests that moved them, and credits (request, invoice) of a loop over the log."""
    rows = {name: [r.asDict() for r in t[name].collect()] for name in ("services", "invoices", "service_invoices", "package_names", "package_pricing", "pricings")}
    package = {r["id"]: (r["package_id"], r["pricing_id"]) for r in rows["package_pricing"]}
    plans = {r["id"]: r for r in rows["pricings"]}
    servers = [(r["service_id"], r["server_number"]) for r in server_fields(t["service_fields"]).collect()]
    services, invoices = ({r["id"]: r for r in rows[name]} for name in ("services", "invoices"))
    first = {i: s["date_renews"] for i, s in services.items()}
    moved, credits = {}, set()
    latest = {}
    for event in sorted(log, key=lambda e: (e[2], e[0])):
        latest[event[1]] = event
    for _, request, _, action, mode, keyword, excluded, low, high, days, fix_unpaid, fix_abnormal, _ in sorted(latest.values(), key=lambda e: (e[2], e[0])):
        if action != "confirm" or mode == "refund" or not days or (mode == "compensate" and low is None):
            continue
        chosen = {r["package_id"] for r in rows["package_names"] if like(r["name"], keyword)}
        if mode == "extend":
            chosen -= set(excluded or [])
        mine = [s for s in services.values() if s["status"] == "active" and package.get(s["pricing_id"], (None,))[0] in chosen]
        before = {s["id"]: s["date_renews"] for s in mine}
        if mode == "compensate":
            for s in mine:
                if s["date_renews"] and any(i == s["id"] and low <= n <= high for i, n in servers):
                    s["date_renews"] += dt.timedelta(days=days)
        else:
            ids = {s["id"] for s in mine}
            links = [r for r in rows["service_invoices"] if r["service_id"] in ids and r["type"] == "renewal" and r["invoice_id"] in invoices]
            unpaid = [(r["service_id"], invoices[r["invoice_id"]]) for r in links]
            unpaid = [(i, v) for i, v in unpaid if fix_unpaid and v["status"] == "active" and v["paid"] < v["total"]]
            for service, invoice in unpaid:
                services[service]["date_renews"] = services[service]["date_last_renewed"] or services[service]["date_renews"]
                invoice["status"] = "void"
                if invoice["paid"] > 0:
                    credits.add((request, invoice["id"]))
            for s in mine:
                plan = plans.get(package[s["pricing_id"]][1])
                if fix_abnormal and plan and s["date_renews"] and s["date_last_renewed"]:
                    limit = 30 + CYCLES[plan["period"]] * plan["term"] if plan["period"] in CYCLES else 60
                    if (s["date_renews"].date() - s["date_last_renewed"].date()).days > limit:
                        s["date_renews"] = s["date_last_renewed"]
                if s["date_renews"] and (s["date_canceled"] is None or s["date_canceled"] > dt.datetime.fromisoformat(AS_OF)):
                    s["date_renews"] += dt.timedelta(days=days)
        for s in mine:
            if s["date_renews"] != before[s["id"]]:
                moved.setdefault(s["id"], []).append(request)
    return {(i, first[i], services[i]["date_renews"], tuple(by)) for i, by in moved.items()}, credits


def test_confirmed_requests_equal_a_loop(spark, scratch):
    t, log = fixture_a.build(spark), made_up_log()
    events = spark.createDataFrame(log, REQUEST_EVENTS).repartition(3)
    run = run_request_queue(t, events, AS_OF, root=scratch, run_id="log")
    moved, credits = plain_queue(t, log)
    found = {(r["service_id"], r["before_date"], r["after_date"], tuple(r["requests"])) for r in run.moved.collect()}
    assert found == moved and max(len(r[3]) for r in moved) > 10
    assert {(r["request_id"], r["invoice_id"]) for r in run.credits.collect()} == credits != set()
    after = {r["id"]: r["date_renews"] for r in run.services.collect()}
    assert len(after) == t.services.count() and all(after[i] == date for i, _, date, _ in moved)
    folder = open_run(spark, scratch, "log")
    assert folder.rows("backup_request_events") == len(log)
    rejected = folder.read("rejected_requests")
    assert rejected.where(F.col("reason") == NOT_CONFIRMED).count() > 0
    assert run.validation.count() == 120 == rejected.count() + run.validation.where("valid").count()


def test_new_services_take_their_dates_from_the_moved_ones(spark):
    """Once the moved dates are kept, writing the services works through no request again."""
    given = tables(spark, source("sf0.001"), *QUEUE_TABLES)
    result = apply_requests(given, read_table(spark, source("sf0.001"), "adjust_requests"), keep=lambda df: df.localCheckpoint())
    assert "aggregate(" not in result.changed["services"]._jdf.queryExecution().optimizedPlan().toString()
    dates = {r["id"]: r["date_renews"] for r in given["services"].collect()}
    moved = {r["service_id"]: r["after_date"] for r in result.moved.collect()}
    assert moved and {r["id"]: r["date_renews"] for r in result.changed["services"].collect()} == dates | moved
