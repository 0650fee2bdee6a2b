"""Published runs: backups, refusing a used run id, restarts, merging."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from billshift.functions.columns import as_timestamp
from billshift.jobs import requests, runs
from billshift.operators import reports
from billshift.plans import compensation, extension
from billshift.plans.compensation import run_compensation
from billshift.plans.extension import run_extension
from billshift.plans.history import published_run_history
from billshift.plans.params import CompensationParams, ExtensionParams
from billshift.plans.queue import run_request_queue
from billshift.plans.restart import run_until_complete
from billshift.sources import publish
from billshift.sources.schemas import ADJUST_REQUESTS, SchemaMismatch
from billshift.sources.storage import RunExists, RunFolder, RunParametersDiffer, claim, open_run
from billshift.sources.tables import BillingTables, read_table
from tests import compare, fixture_a
from tests.conftest import source
from tests.fixture_a import AS_OF

PARAMS = ExtensionParams(exclude_ids=(3,), as_of=AS_OF)


class Stop(Exception):
    """Stands for the job being killed after a write."""


@pytest.fixture(scope="module")
def t(spark):
    return fixture_a.build(spark)


def rows(df):
    return sorted(compare.spark_rows(df), key=compare._key)


@pytest.fixture(scope="module")
def reference(t):
    run = run_extension(t, PARAMS)
    return {
        "services": rows(run.services),
        "invoices": rows(run.invoices),
        "account_transactions": rows(run.transactions),
        "audit": rows(run.audit),
    }


def test_published_run_matches_unpublished(t, reference, scratch):
    run = run_extension(t, PARAMS, root=scratch, run_id="r1")
    assert rows(run.services) == reference["services"]
    assert rows(run.invoices) == reference["invoices"]
    assert rows(run.transactions) == reference["account_transactions"]
    folder = open_run(run.services.sparkSession, scratch, "r1")
    assert {"backup_services", "services", "invoices", "account_transactions", "audit"} <= set(folder.commits)


def test_used_run_id_is_refused(t, scratch):
    run_extension(t, PARAMS, root=scratch, run_id="r1")
    with pytest.raises(RunExists):
        run_extension(t, PARAMS, root=scratch, run_id="r1")


def test_restart_with_other_parameters_is_refused(t, scratch):
    run_extension(t, PARAMS, root=scratch, run_id="r1")
    with pytest.raises(RunParametersDiffer):
        run_extension(t, ExtensionParams(exclude_ids=(3,), as_of=AS_OF, days=8), root=scratch, run_id="r1", resume=True)


@pytest.mark.parametrize("stop_after", ["backup_services", "services", "audit"])
def test_restart_finishes_as_if_never_stopped(spark, t, reference, scratch, stop_after):
    def stop(name):
        if name == stop_after:
            raise Stop(name)

    with pytest.raises(Stop):
        run_extension(t, PARAMS, root=scratch, run_id="r1", after_write=stop)
    run = run_extension(t, PARAMS, root=scratch, run_id="r1", resume=True)
    assert rows(run.services) == reference["services"]
    assert rows(run.invoices) == reference["invoices"]
    assert rows(run.transactions) == reference["account_transactions"]
    assert rows(run.audit) == reference["audit"]
    # A further start changes nothing and writes nothing.
    log_before = spark.read.parquet(f"{scratch}/r1/_commits").count()
    again = run_extension(t, PARAMS, root=scratch, run_id="r1", resume=True)
    assert again.steps.written == []
    assert spark.read.parquet(f"{scratch}/r1/_commits").count() == log_before
    assert rows(again.services) == reference["services"]


def test_half_written_attempt_is_ignored(spark, t, reference, scratch):
    def stop(name):
        if name == "backup_services":
            raise Stop(name)

    with pytest.raises(Stop):
        run_extension(t, PARAMS, root=scratch, run_id="r1", after_write=stop)
    # Rows of a write that never committed, made up for the test.
    t.services.limit(3).write.parquet(f"{scratch}/r1/services/attempt-stopped")
    run = run_extension(t, PARAMS, root=scratch, run_id="r1", resume=True)
    assert rows(run.services) == reference["services"]


def test_run_until_complete_resumes_after_failures(t, reference, scratch):
    failures = {"left": 2}

    def flaky(name):
        if name in ("invoices", "audit") and failures["left"] > 0:
            failures["left"] -= 1
            raise Stop(name)

    run = run_until_complete(
        lambda resume: run_extension(t, PARAMS, root=scratch, run_id="r1", resume=resume, after_write=flaky)
    )
    assert failures["left"] == 0
    assert rows(run.services) == reference["services"]
    assert rows(run.transactions) == reference["account_transactions"]


def test_compensation_restart(t, scratch):
    params = CompensationParams(as_of=AS_OF)
    want = rows(run_compensation(t, params).services)

    def stop(name):
        if name == "services":
            raise Stop(name)

    with pytest.raises(Stop):
        run_compensation(t, params, root=scratch, run_id="c1", after_write=stop)
    run = run_compensation(t, params, root=scratch, run_id="c1", resume=True)
    assert rows(run.services) == want
    assert run.report["matched"] == 7


def test_empty_compensation_publishes_the_input(t, scratch):
    run = run_compensation(t, CompensationParams(as_of=AS_OF, server_min=500, server_max=600), root=scratch, run_id="c2")
    assert run.report["matches"] == 0
    assert rows(run.services) == rows(t.services)


def test_backup_round_trip(spark, t, scratch):
    manifest = {r["table_name"]: r["rows"] for r in publish.backup_tables(t, scratch, "b1").collect()}
    folder = open_run(spark, scratch, "b1")
    for name, df in t.items():
        copy = folder.read(f"backup_{name}")
        assert copy.schema.simpleString() == df.schema.simpleString()
        assert rows(copy) == rows(df)
        assert manifest[name] == df.count()
    with pytest.raises(RunExists):
        publish.backup_tables(t, scratch, "b1")


def test_merge_is_idempotent(t):
    run = run_extension(t, PARAMS)
    changes = publish.service_changes(t.services, run.services)
    once = publish.merge_service_changes(t.services, changes)
    twice = publish.merge_service_changes(once, changes)
    assert rows(once) == rows(run.services)
    assert rows(twice) == rows(once)
    assert changes.count() == changes.select("id").distinct().count()


@pytest.mark.parametrize(
    "params",
    [
        ExtensionParams(days=0),
        ExtensionParams(days=1.5),
        ExtensionParams(as_of="not a date"),
        ExtensionParams(exclude_ids=("3",)),
        CompensationParams(server_min=5, server_max=4),
        CompensationParams(server_min=-1),
        CompensationParams(days=0),
    ],
)
def test_bad_parameters_fail_before_any_work(params):
    empty = BillingTables({})
    run = run_extension if isinstance(params, ExtensionParams) else run_compensation
    with pytest.raises(ValueError):
        run(empty, params)


def test_ledger_gains_each_credit_once(t, scratch):
    run = run_extension(t, PARAMS, root=scratch, run_id="r1")
    ids = [r["id"] for r in run.transactions.collect()]
    assert len(ids) == len(set(ids)) == t.account_transactions.count() + run.report["credits"]
    credited = run.transactions.where(F.col("transaction_type_id") == 4).agg(F.sum("amount")).first()[0]
    partial = run.unpaid.where(F.col("paid") > 0).select("invoice_id", "paid").distinct().agg(F.sum("paid")).first()[0]
    assert credited == partial


def test_start_stopped_during_its_first_write_can_be_repeated(t, reference, scratch):
    # What Spark leaves of a write that was stopped before it committed.
    unfinished = Path(scratch, "r1", "_run", "_temporary", "0")
    unfinished.mkdir(parents=True)
    run = run_extension(t, PARAMS, root=scratch, run_id="r1", resume=True)
    assert rows(run.services) == reference["services"]


def test_reference_time_does_not_depend_on_the_hosts_zone(spark, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setenv("TZ", "Asia/Shanghai")
        time.tzset()
        text = spark.range(1).select(as_timestamp(AS_OF).cast("string")).first()[0]
    time.tzset()
    assert text == str(AS_OF)
    with pytest.raises(ValueError):
        as_timestamp("2026-07-01T00:00:00+00:00")


def test_queue_publishes_the_credits_it_grants(spark, t, scratch):
    request = (1, None, "extend", "SLC", [3], None, None, 7, True, False, "test")
    requests = spark.createDataFrame([request], ADJUST_REQUESTS)
    run = run_request_queue(t, requests, AS_OF, root=scratch, run_id="q1")
    folder = open_run(spark, scratch, "q1")
    added = folder.read("account_transactions").count() - t["account_transactions"].count()
    assert added > 0 and {"backup_adjust_requests", "account_transactions"} <= set(folder.commits)
    assert run.tables["account_transactions"].count() == folder.rows("account_transactions")


def test_verification_reads_what_was_written(spark, t, scratch):
    run = run_extension(t, PARAMS, root=scratch, run_id="r1")
    stored = open_run(spark, scratch, "r1").read("report").first().asDict()
    assert stored == {name: run.report[name] for name in stored}
    assert stored["mismatched"] == 0 and stored["matched"] == stored["affected"] > 0
    one = run.eligible.first()["service_id"]
    late = F.when(F.col("id") == one, F.col("date_renews") + F.expr("INTERVAL 1 DAY")).otherwise(F.col("date_renews"))
    checks = extension.verify_stored(run.trace, run.services.withColumn("date_renews", late), PARAMS.days)
    assert (checks["mismatched"], checks["matched"]) == (1, stored["matched"] - 1)
    lost = extension.verify_stored(run.trace, run.services.where(F.col("id") != one), PARAMS.days)
    assert lost["mismatched"] == 1


def test_compensation_verification_reads_what_was_written(t, scratch):
    run = run_compensation(t, CompensationParams(as_of=AS_OF), root=scratch, run_id="c1")
    unchanged = compensation.verify_stored(run.trace, t.services, run.params.days)
    assert unchanged == {"matched": 0, "mismatched": run.report["matched"]}
    assert run.report["mismatched"] == 0


def test_restart_jobs_go_on_with_a_given_run(spark):
    for job, run_id in ((runs.extension_run_restart, "again-e"), (runs.compensation_run_restart, "again-c")):
        first = job(spark, source("sf0.001"), run_id=run_id)
        log = f"{runs.runs_root(spark)}/{run_id}/_commits"
        written = spark.read.parquet(log).count()
        second = job(spark, source("sf0.001"), run_id=run_id)
        assert spark.read.parquet(log).count() == written
        assert second.inputFiles() == first.inputFiles()


@pytest.mark.parametrize("fault", ["missing", "mistyped"])
def test_one_faulty_file_fails_the_load(spark, scratch, fault):
    good = read_table(spark, source("sf0.001"), "services").coalesce(1)
    bad = good.drop("client_id") if fault == "missing" else good.withColumn("client_id", F.lit("7"))
    for part in (good, bad, good):
        part.write.mode("append").parquet(f"{scratch}/services.parquet")
    with pytest.raises(SchemaMismatch, match="client_id"):
        read_table(spark, scratch, "services", every_file=True)


def test_a_stopped_queue_publishes_each_credit_once(spark, scratch):
    given = {name: read_table(spark, source("odd"), name) for name in (*requests.QUEUE_TABLES, "account_transactions")}
    requested = read_table(spark, source("odd"), "adjust_requests")

    def stop(name):
        if name == "account_transactions":
            raise Stop(name)

    start = lambda **more: run_request_queue(BillingTables(given), requested, root=scratch, run_id="q1", **more)
    with pytest.raises(Stop):
        start(after_write=stop)
    run = start(resume=True)
    credits, ledger = run.credits, run.tables["account_transactions"]
    assert credits.count() == credits.select("invoice_id").distinct().count() > 0
    new = ledger.join(given["account_transactions"], "id", "left_anti")
    columns = ("client_id", "amount", "currency")
    assert rows(new.select(*columns)) == rows(credits.select(*columns))
    assert new.select("id").distinct().count() == new.count()
    assert ledger.count() == given["account_transactions"].count() + new.count()


def test_credits_per_link_are_in_the_published_ledger(spark, t, scratch):
    run = run_extension(t, ExtensionParams(exclude_ids=(3,), as_of=AS_OF, per_link_credits=True), root=scratch, run_id="r1")
    stored = open_run(spark, scratch, "r1").read("account_transactions")
    new = stored.join(t["account_transactions"], "id", "left_anti")
    assert new.count() == run.report["credits"] == run.unpaid.where("paid > 0").count()
    assert stored.count() == t["account_transactions"].count() + new.count()


def test_published_runs_are_listed(spark, t, scratch):
    def stop(name):
        if name == "services":
            raise Stop(name)

    run_compensation(t, CompensationParams(as_of=AS_OF), root=scratch, run_id="whole")
    with pytest.raises(Stop):
        run_extension(t, PARAMS, root=scratch, run_id="stopped", after_write=stop)
    listed = {r["run_id"]: r for r in published_run_history(spark, scratch).collect()}
    assert set(listed) == {"whole", "stopped"}
    whole, stopped = listed["whole"], listed["stopped"]
    assert whole["has_audit"] and whole["started_at"] < whole["services_at"] < whole["audit_at"]
    assert (whole["mode"], whole["server_min"], whole["exclude_ids"], whole["fix_unpaid"]) == ("compensate", 10, None, False)
    assert not stopped["has_audit"] and stopped["audit_at"] is None and stopped["exclude_ids"] == [3]


def test_one_of_two_simultaneous_starts_goes_on(spark, scratch):
    def start(number):
        try:
            RunFolder(spark, scratch, "same").open({"mode": "test"}, resume=False)
            return True
        except RunExists:
            return False

    with ThreadPoolExecutor(8) as pool:
        assert sum(pool.map(start, range(8))) == 1


def test_a_start_stopped_after_its_claim_can_be_resumed(spark, scratch):
    assert claim(spark, f"{scratch}/early/_claim") and not claim(spark, f"{scratch}/early/_claim")
    with pytest.raises(RunExists):
        RunFolder(spark, scratch, "early").open({"mode": "test"}, resume=False)
    RunFolder(spark, scratch, "early").open({"mode": "test"}, resume=True)


def test_orphans_of_large_tables_are_found_in_many_tasks(spark):
    ids = lambda *names: spark.range(20000).select(*[F.col("id").alias(name) for name in names])
    given = {"invoices": ids("id").where("id % 2 = 0"), "service_invoices": ids("service_id", "invoice_id")}
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = reports.orphan_rows(given, "service_invoices.invoice_id").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sum(r["count"] for r in found) == 10000 and len(found) == int(spark.conf.get("spark.sql.shuffle.partitions"))
