"""Streams: late files, restarts, and the same answer as a batch query."""

import pytest
from pyspark.sql import functions as F

from billshift.plans.params import CompensationParams, ExtensionParams
from billshift.plans.queue import run_request_queue
from billshift.sources.schemas import ADJUST_REQUESTS
from billshift.sources.tables import read_table
from billshift.streaming import ledger
from billshift.streaming.requests import stream_requests
from tests import compare, fixture_a
from tests.conftest import source
from billshift.jobs import reference_sql

SCALE = "sf0.001"


def rows(df):
    return sorted(compare.spark_rows(df), key=compare._key)


def land(df, folder, parts, seed):
    """Write ``df`` as several files, newest rows first, to imitate late arrivals."""
    pieces = df.randomSplit([1.0] * parts, seed=seed)
    for i, piece in enumerate(reversed(pieces)):
        piece.coalesce(1).write.mode("append").parquet(folder)
    return len(pieces)


@pytest.fixture()
def landing(scratch):
    return f"{scratch}/landing"


def test_balances_across_restarts(spark, scratch, landing):
    txns = read_table(spark, source(SCALE), "account_transactions")
    first, second = txns.randomSplit([0.5, 0.5], seed=7)
    folders = ledger.StreamFolders(f"{scratch}/stream")
    land(second, landing, 2, 1)  # the later half arrives first
    q, sink = ledger.stream_ledger_balances(spark, landing, folders, max_files_per_trigger=1)
    q.awaitTermination()
    land(first, landing, 3, 2)
    q, sink = ledger.stream_ledger_balances(spark, landing, folders, max_files_per_trigger=1)
    q.awaitTermination()
    # A restart with nothing new changes nothing.
    q, sink = ledger.stream_ledger_balances(spark, landing, folders)
    q.awaitTermination()
    want = compare.duck_rows(compare.duck(source(SCALE)), reference_sql("ledger_stream_balances"))
    assert compare.diff(compare.spark_rows(sink.table(ledger.BALANCE_SCHEMA)), want) is None


def test_dedup_keeps_smallest_id_however_late(spark, scratch, landing):
    txns = read_table(spark, source(SCALE), "account_transactions")
    early, late = txns.where(F.col("id") % 2 == 1), txns.where(F.col("id") % 2 == 0)
    folders = ledger.StreamFolders(f"{scratch}/stream")
    land(early, landing, 1, 1)
    queries, sink = ledger.stream_ledger_dedup(spark, landing, folders)
    for q in queries:
        q.awaitTermination()
    land(late, landing, 2, 2)
    queries, sink = ledger.stream_ledger_dedup(spark, landing, folders)
    for q in queries:
        q.awaitTermination()
    got = compare.spark_rows(ledger.dedup_table(spark, folders, sink))
    want = compare.duck_rows(compare.duck(source(SCALE)), reference_sql("ledger_stream_dedup"))
    assert compare.diff(got, want) is None


def test_daily_totals_fold_late_rows_into_their_day(spark, scratch, landing):
    inv = read_table(spark, source(SCALE), "invoices")
    folders = ledger.StreamFolders(f"{scratch}/stream")
    land(inv, landing, 4, 3)
    q, sink = ledger.stream_billing_daily(spark, landing, folders, max_files_per_trigger=1)
    q.awaitTermination()
    got = compare.spark_rows(sink.table(ledger.DAILY_SCHEMA))
    want = compare.duck_rows(compare.duck(source(SCALE)), reference_sql("billing_stream_daily"))
    assert compare.diff(got, want) is None


# Adjustment requests made up for the test: request id, minutes after
# 2024-06-02, mode, keyword, exclusions, server range, days, repairs.
REQUESTS = [
    (1, 0, "extend", None, [3], None, None, 7, True, True),
    (2, 5, "compensate", "slc", None, 10, 12, -3, False, False),
    (2, 5, "compensate", "slc", None, 10, 12, -3, False, False),
    (3, 9, "extend", "Salt%", None, None, None, 2, False, True),
    (4, 3, "refund", None, None, None, None, 5, True, True),
    (5, 12, "extend", "no such package", None, None, None, 4, True, True),
    (6, 15, "compensate", None, None, 20, 10, 1, False, False),
    (7, 20, "extend", "", [1, 2, 3, 13], None, None, 1, True, True),
]


def requests_frame(spark, subset=None):
    import datetime as dt

    base = dt.datetime(2024, 6, 2)
    data = [
        (rid, base + dt.timedelta(minutes=m), mode, kw, ex, lo, hi, d, fu, fa, "ops")
        for rid, m, mode, kw, ex, lo, hi, d, fu, fa in REQUESTS
        if subset is None or rid in subset
    ]
    return spark.createDataFrame(data, ADJUST_REQUESTS)


def test_request_validation(spark):
    from billshift.operators.requests import request_validation

    got = {r["request_id"]: (r["valid"], r["reason"]) for r in request_validation(requests_frame(spark)).collect()}
    assert got == {
        1: (True, None),
        2: (True, None),
        3: (True, None),
        4: (False, "bad_mode"),
        5: (True, None),
        6: (False, "bad_range"),
        7: (True, None),
    }


def test_queue_applies_requests_in_order(spark):
    from billshift.plans.compensation import run_compensation
    from billshift.plans.extension import run_extension

    t = fixture_a.build(spark)
    run = run_request_queue(t, requests_frame(spark), fixture_a.AS_OF)
    report = {r["request_id"]: r for r in run.report.collect()}
    assert [report[i]["applied"] for i in range(1, 8)] == [True, True, True, False, False, False, False]
    # The same steps by hand: 1, then 2, then 3; 5 and 7 select nothing.
    step1 = run_extension(t, ExtensionParams(keyword=None, exclude_ids=(3,), days=7, as_of=fixture_a.AS_OF))
    t1 = t.replace(services=step1.services, invoices=step1.invoices, account_transactions=step1.transactions)
    step2 = run_compensation(t1, CompensationParams(keyword="slc", server_min=10, server_max=12, days=-3, as_of=fixture_a.AS_OF))
    t2 = t1.replace(services=step2.services)
    step3 = run_extension(
        t2, ExtensionParams(keyword="Salt%", days=2, as_of=fixture_a.AS_OF, fix_unpaid=False, fix_abnormal=True)
    )
    assert rows(run.services) == rows(step3.services)
    assert report[1]["voided"] == 3
    changed1 = t.services.join(step1.services.withColumnRenamed("date_renews", "n"), ["id"]).where(
        ~F.col("date_renews").eqNullSafe(F.col("n"))
    ).count()
    assert report[1]["changed"] == changed1


def request_params(row, as_of="2026-07-01 00:00:00"):
    """Workflow parameters of one valid request row."""
    if row["mode"] == "extend":
        excluded = tuple(int(i) for i in (row["exclude_ids"] or []) if i is not None)
        return ExtensionParams(
            keyword=row["keyword"],
            exclude_ids=excluded,
            days=int(row["days"]),
            as_of=as_of,
            fix_unpaid=bool(row["fix_unpaid"]),
            fix_abnormal=bool(row["fix_abnormal"]),
        )
    return CompensationParams(
        keyword=row["keyword"],
        server_min=int(row["server_min"]),
        server_max=int(row["server_max"]),
        days=int(row["days"]),
        as_of=as_of,
    )


def test_queue_equals_requests_run_one_by_one(spark):
    from billshift.operators.packages import NoPackagesSelected
    from billshift.operators.requests import valid_requests
    from billshift.plans.compensation import run_compensation
    from billshift.plans.extension import run_extension
    from billshift.sources.tables import read_tables

    t = read_tables(spark, source(SCALE))
    requests = read_table(spark, source(SCALE), "adjust_requests")
    run = run_request_queue(t, requests)
    applied = set()
    for request in valid_requests(requests).collect():
        params = request_params(request)
        try:
            if isinstance(params, ExtensionParams):
                step = run_extension(t, params)
                new = {"services": step.services, "invoices": step.invoices, "account_transactions": step.transactions}
            else:
                step = run_compensation(t, params)
                new = {"services": step.services}
        except NoPackagesSelected:
            continue
        applied.add(request["request_id"])
        t = t.replace(**{name: df.checkpoint() for name, df in new.items()})
        step.release()
    assert {r["request_id"] for r in run.report.where("applied").collect()} == applied != set()
    assert rows(run.services) == rows(t.services)
    assert rows(run.tables["invoices"]) == rows(t.invoices)
    assert rows(run.tables["account_transactions"].drop("id")) == rows(t.account_transactions.drop("id"))


def test_request_stream_matches_the_queue(spark, scratch, landing):
    t = fixture_a.build(spark)
    reqs = requests_frame(spark)
    want = rows(run_request_queue(t, reqs, fixture_a.AS_OF).services)
    folders = ledger.StreamFolders(f"{scratch}/stream")
    requests_frame(spark, {1, 2, 4}).coalesce(1).write.parquet(f"{landing}/a")
    q, applier = stream_requests(spark, t, f"{landing}/*", folders, fixture_a.AS_OF)
    q.awaitTermination()
    requests_frame(spark, {2, 3, 5, 6, 7}).coalesce(1).write.parquet(f"{landing}/b")
    q, applier = stream_requests(spark, t, f"{landing}/*", folders, fixture_a.AS_OF)
    q.awaitTermination()
    assert rows(applier.current()["services"]) == want
    seen = [r["request_id"] for r in applier.reports().collect()]
    assert sorted(seen) == [1, 2, 3, 4, 5, 6, 7]


def test_sink_compaction_keeps_the_answer(spark, scratch, landing):
    txns = read_table(spark, source(SCALE), "account_transactions")
    folders = ledger.StreamFolders(f"{scratch}/stream")
    land(txns, landing, 6, 5)
    from billshift.streaming.sinks import KeyedUpdateSink

    sink = KeyedUpdateSink(spark, folders.output("balances"), ["client_id", "currency"], compact_every=2)
    stream = ledger.file_stream(spark, landing, ledger.ACCOUNT_TRANSACTIONS, max_files_per_trigger=1)
    q = (
        ledger.ledger_balances(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", folders.checkpoint("balances"))
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    want = compare.duck_rows(compare.duck(source(SCALE)), reference_sql("ledger_stream_balances"))
    assert compare.diff(compare.spark_rows(sink.table(ledger.BALANCE_SCHEMA)), want) is None
    from billshift.sources.storage import open_run

    assert any(n.startswith("snapshot-") for n in open_run(spark, folders.output("balances"), "sink").commits)
