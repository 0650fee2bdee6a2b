"""Checks of published runs, and undoing them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from billshift.jobs import runs as jobs
from billshift.jobs.common import COMPENSATION_TABLES, EXTENSION_TABLES
from billshift.plans.checks import check_compensation, check_extension
from billshift.plans.compensation import run_compensation
from billshift.plans.extension import run_extension
from billshift.plans.params import CompensationParams, ExtensionParams
from billshift.plans.undo import RunIncomplete, undo_extension
from billshift.sources.storage import open_run
from tests import compare, fixture_a
from tests.conftest import source
from tests.fixture_a import AS_OF

PARAMS = ExtensionParams(exclude_ids=(3,), as_of=AS_OF)
WRITTEN = ("services", "invoices", "account_transactions")


@pytest.fixture(scope="module")
def t(spark):
    return fixture_a.build(spark)


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return str(tmp_path_factory.mktemp("runs"))


@pytest.fixture(scope="module")
def published(spark, t, root):
    run_extension(t, PARAMS, root=root, run_id="extend", check=check_extension)
    folder = open_run(spark, root, "extend")
    return {name: folder.read(name) for name in WRITTEN}, {name: folder.read(f"backup_{name}") for name in t}, folder


def counts(checks):
    return {r["step"]: (r["total"], r["matched"]) for r in checks.collect()}


def rows(df):
    return sorted(compare.spark_rows(df), key=compare._key)


def test_stored_checks_count_what_was_written(t, published):
    stored, backup, folder = published
    found = counts(folder.read("checks"))
    report = folder.read("report").first()
    assert found["void"] == (report["voided"],) * 2
    assert found["credit"] == (report["credits"],) * 2
    assert found["rollback"] == (report["unpaid"], report["unpaid_matched"])
    assert found["reset"] == (report["abnormal"], report["abnormal_matched"])
    assert found["shift"] == (report["affected"], report["matched"])
    total, matched = found["untouched"]
    assert total == matched > 0


def test_a_moved_date_or_lost_row_lowers_matched_alone(published):
    stored, backup, _ = published
    before = counts(check_extension(backup, stored, PARAMS))
    assert all(m <= n for n, m in before.values())

    def compare_with(changed):
        after = counts(check_extension(backup, {**stored, **changed}, PARAMS))
        assert {s: n for s, (n, _) in after.items()} == {s: n for s, (n, _) in before.items()}
        return sum(m for _, m in before.values()) - sum(m for _, m in after.values())

    services = stored["services"]
    late = F.when(F.col("id") == 1, F.col("date_renews") + F.expr("INTERVAL 1 DAY")).otherwise(F.col("date_renews"))
    last = lambda name: stored[name].agg(F.max("id")).first()[0]
    assert compare_with({"services": services.withColumn("date_renews", late)}) == 1
    lost = {name: stored[name].where(F.col("id") != last(name)) for name in ("invoices", "account_transactions")}
    assert compare_with(lost) == 2


def test_equal_credits_are_each_matched_once(published):
    stored, backup, _ = published
    ledger = stored["account_transactions"]
    new = ledger.join(backup["account_transactions"], "id", "left_anti")
    total, matched = counts(check_extension(backup, stored, PARAMS))["credit"]
    assert matched == total == new.count()
    twice = {**stored, "account_transactions": ledger.union(new.withColumn("id", F.col("id") + 1000).select(*ledger.columns))}
    assert counts(check_extension(backup, twice, PARAMS))["credit"] == (total, total)


def test_compensation_checks(spark, t, root):
    params = CompensationParams(as_of=AS_OF)
    run = run_compensation(t, params, root=root, run_id="compensate", check=check_compensation)
    found = counts(open_run(spark, root, "compensate").read("checks"))
    assert found["shift"][0] > 0 and all(n == m for n, m in found.values())
    assert sum(n for n, _ in found.values()) == t.services.count()
    assert counts(check_compensation(t, {"services": t.services}, params))["shift"] == (found["shift"][0], 0)


def test_undo_restores_the_input(t, root, published):
    stored = published[0]
    undone = undo_extension(stored, root, "extend", "undo-1")
    for name in WRITTEN:
        assert rows(undone.tables[name]) == rows(t[name])
    again = undo_extension(undone.tables, root, "extend", "undo-2")
    for name in WRITTEN:
        assert rows(again.tables[name]) == rows(t[name])
    assert again.changes.where("restored").count() == 0


def test_later_changes_survive(spark, t, root, published):
    stored = published[0]
    changed = {r["service_id"]: r for r in undo_extension(stored, root, "extend", "undo-3").changes.collect()}
    one, other, *rest = sorted(changed)
    later = dt.datetime(2030, 1, 1)
    services = stored["services"].withColumn(
        "date_renews", F.when(F.col("id") == one, F.lit("2030-01-01").cast("timestamp_ntz")).otherwise(F.col("date_renews"))
    )
    current = {**stored, "services": services.where(F.col("id") != other)}
    undone = undo_extension(current, root, "extend", "undo-4")
    dates = {r["id"]: r["date_renews"] for r in undone.tables["services"].collect()}
    assert dates[one] == later and other not in dates
    assert all(dates[i] == changed[i]["original_date"] for i in rest)
    left = {r["service_id"] for r in open_run(spark, root, "undo-4").read("left_services").collect()}
    assert left == {one, other}


def test_a_stopped_undo_goes_on(t, root, published):
    class Stop(Exception):
        """Stands for the job being killed after a write."""

    def stop(name):
        if name == "services":
            raise Stop

    with pytest.raises(Stop):
        undo_extension(published[0], root, "extend", "undo-5", after_write=stop)
    undone = undo_extension(published[0], root, "extend", "undo-5", resume=True)
    assert rows(undone.tables["services"]) == rows(t["services"])


def test_only_complete_extension_runs_can_be_undone(t, root, published):
    run_compensation(t, CompensationParams(as_of=AS_OF), root=root, run_id="other")
    for name in ("other", "missing"):
        with pytest.raises(RunIncomplete):
            undo_extension(published[0], root, name, "undo-6")


def test_each_run_backs_up_the_tables_it_works_on(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "runs_root", lambda _spark: str(tmp_path))
    jobs.undo_extension_run(spark, source("sf0.001"))
    commits = {run.name.split("-")[0]: open_run(spark, str(tmp_path), run.name).commits for run in tmp_path.iterdir()}
    stored = {kind: {name for name in names if name.startswith("backup_")} for kind, names in commits.items()}
    assert stored["extend"] == {f"backup_{name}" for name in EXTENSION_TABLES}
    assert stored["compensate"] == {f"backup_{name}" for name in COMPENSATION_TABLES}
