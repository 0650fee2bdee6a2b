"""Expected results on the hand-written boundary tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from billshift.operators import adjust, anomalies, packages, scopes, unpaid, verify
from billshift.plans.compensation import run_compensation
from billshift.plans.extension import run_extension
from billshift.plans.params import CompensationParams, ExtensionParams
from tests import fixture_a
from tests.fixture_a import AS_OF, ts


@pytest.fixture(scope="module")
def t(spark):
    return fixture_a.build(spark)


@pytest.fixture(scope="module")
def pkgs(t):
    return packages.select_packages(t.package_names, "SLC", [3])


def ids(df, col):
    return sorted(r[0] for r in df.select(col).collect())


def renews(services):
    return {r["id"]: r["date_renews"] for r in services.select("id", "date_renews").collect()}


def test_package_selection(t, pkgs):
    assert ids(packages.match_packages(t.package_names, "SLC"), "package_id") == [1, 2, 3, 13]
    assert ids(packages.match_packages(t.package_names, "slc"), "package_id") == [1, 2, 3, 13]
    summary = packages.package_summary(packages.match_packages(t.package_names, "SLC")).first()
    assert (summary["package_ids"], summary["package_count"]) == ("1,2,3,13", 4)
    listing = [tuple(r) for r in packages.package_listing(t.package_names, "SLC").collect()]
    assert listing == [(1, "basis slc"), (2, "slc Jahr"), (3, "SLC Legacy"), (13, "SLC Pro")]
    assert ids(pkgs, "package_id") == [1, 2, 13]


def test_empty_selection(t):
    empty = packages.match_packages(t.package_names, "no such name")
    summary = packages.package_summary(empty).first()
    assert summary["package_ids"] is None and summary["package_count"] == 0
    with pytest.raises(packages.NoPackagesSelected):
        packages.require_packages(packages.exclude_packages(packages.match_packages(t.package_names, "Legacy"), [3]))


def test_eligible(t, pkgs):
    el = scopes.eligible_services(t.services, t.package_pricing, pkgs, AS_OF)
    assert ids(el, "service_id") == [1, 2, 3, 4, 5, 6, 7, 9, 14, 15, 16]


def test_unpaid_repair(t, pkgs):
    un = unpaid.unpaid_renewals(t.services, t.package_pricing, t.service_invoices, t.invoices, pkgs)
    rows = sorted((r["service_id"], r["invoice_id"], r["balance"]) for r in un.collect())
    assert rows == [(2, 901, Decimal(20)), (3, 901, Decimal(20)), (3, 902, Decimal(10)), (4, 903, Decimal(10))]
    s = unpaid.unpaid_summary(un).first()
    assert (s["unpaid"], s["partial"], s["fixable"]) == (4, 2, 3)
    once = unpaid.refund_partial_payments(un, AS_OF, 5).collect()
    assert [(r["client_id"], r["amount"], r["currency"]) for r in once] == [(101, Decimal(10), "USD")]
    assert once[0]["id"] > 5
    assert once[0]["type"] == "other" and once[0]["transaction_type_id"] == 4 and once[0]["status"] == "approved"
    per_link = unpaid.refund_partial_payments(un, AS_OF, 5, per_link=True).collect()
    assert sorted(r["id"] for r in per_link) == [6, 7]
    voided = unpaid.void_invoices(t.invoices, un)
    assert ids(voided.where(F.col("status") == "void"), "id") == [901, 902, 903, 906]
    rolled = unpaid.rollback_unpaid_renewals(t.services, un)
    after = renews(rolled)
    assert after[2] == ts("2024-05-15") and after[3] == ts("2024-05-16")
    assert after[4] == ts("2024-06-20") and after[13] == ts("2024-06-17")
    v = verify.verify_rollback(unpaid.unpaid_snapshot(un), rolled).first()
    assert (v["matched"], v["total"]) == (3, 4)


def test_abnormal_after_rollback(t, pkgs):
    un = unpaid.unpaid_renewals(t.services, t.package_pricing, t.service_invoices, t.invoices, pkgs)
    rolled = unpaid.rollback_unpaid_renewals(t.services, un)
    links = scopes.selected_links(t.package_pricing, pkgs, t.pricings)
    ab = anomalies.abnormal_renewals(rolled, links)
    assert ids(ab, "service_id") == [6, 14, 15]
    assert {r["service_id"]: r["diff"] for r in ab.collect()} == {6: 61, 14: 61, 15: 45}
    repaired = anomalies.repair_abnormal_renewals(rolled, links)
    after = renews(repaired)
    assert after[6] == ts("2024-04-01 23:00:00") and after[14] == ts("2024-03-01") and after[15] == ts("2024-05-01")
    v = verify.verify_rollback(anomalies.abnormal_snapshot(ab), repaired).first()
    assert (v["matched"], v["total"]) == (3, 3)
    assert anomalies.abnormal_renewals(repaired, links).count() == 0


def test_extension_run(t):
    run = run_extension(t, ExtensionParams(exclude_ids=(3,), as_of=AS_OF))
    r = run.report
    assert r["packages"] == 3 and r["eligible_before"] == 11
    assert (r["unpaid"], r["partial"], r["fixable"], r["credits"], r["voided"]) == (4, 2, 3, 1, 3)
    assert (r["unpaid_matched"], r["abnormal"], r["abnormal_matched"]) == (3, 3, 3)
    assert (r["affected"], r["matched"], r["mismatched"]) == (11, 11, 0)
    assert (r["earliest"], r["latest"]) == (ts("2024-03-08"), ts("2025-01-08"))
    after = renews(run.services)
    assert after[1] == dt.datetime(2024, 6, 17, 8, 30)
    listing = scopes.renewal_listing(
        scopes.eligible_services(run.services_after_repairs, t.package_pricing, run.packages, AS_OF), t.package_names
    )
    assert 7 not in ids(listing, "service_id") and listing.count() == 10
    assert run.transactions.count() == 3
    events = {e: n for e, n in run.audit.groupBy("event").count().collect()}
    assert events == {"PACKAGE": 3, "UNPAID": 4, "UNPAID_FIX": 4, "ABNORMAL": 3, "ABNORMAL_FIX": 3, "SHIFT": 11}


def test_extension_repair_flags(t):
    results = {}
    for fu in (True, False):
        for fa in (True, False):
            run = run_extension(t, ExtensionParams(exclude_ids=(3,), as_of=AS_OF, fix_unpaid=fu, fix_abnormal=fa))
            results[(fu, fa)] = renews(run.services)
    # Without the unpaid repair service 2 keeps its date and is shifted.
    assert results[(False, False)][2] == ts("2024-06-22")
    assert results[(True, False)][2] == ts("2024-05-22")
    # Without the run-ahead repair service 14 is shifted from its old date.
    assert results[(True, False)][14] == ts("2024-05-08")
    assert results[(False, True)][14] == ts("2024-03-08")
    assert results[(True, True)][14] == ts("2024-03-08")


def test_compensation(t):
    pk = packages.match_packages(t.package_names, "SLC")
    scope = scopes.server_range_services(t.services, t.package_pricing, t.service_fields, pk, 10, 20)
    assert sorted(r["service_id"] for r in scope.collect()) == [1, 1, 2, 4, 7, 8, 10, 12]
    c = scopes.server_range_count(scope).first()
    assert (c["matches"], c["services"]) == (8, 7)
    with_names = scopes.server_listing(scope, package_names=t.package_names).collect()
    assert len(with_names) == 7 and 7 not in [r["service_id"] for r in with_names]
    shifted = adjust.compensate_services(t.services, scope, 7)
    after = renews(shifted)
    assert after[1] == dt.datetime(2024, 6, 17, 8, 30) and after[10] is None
    without = scopes.server_listing(scope, services=shifted).collect()
    assert [r["service_id"] for r in without] == [1, 1, 4, 8, 10, 7, 12, 2]
    v = verify.verify_shift(verify.compensation_snapshot(scope), shifted, 7).first()
    assert (v["affected"], v["matched"], v["mismatched"]) == (8, 7, 0)
    run = run_compensation(t, CompensationParams(as_of=AS_OF))
    assert run.report == {
        "matches": 8, "services": 7, "unlisted": 1, "affected": 8, "matched": 7, "mismatched": 0, "changed": 6
    }


def test_credit_reconciliation(t, pkgs):
    from billshift.operators import reports

    un = unpaid.unpaid_renewals(t.services, t.package_pricing, t.service_invoices, t.invoices, pkgs)
    r = reports.credit_reconciliation(un).first()
    assert (r["invoices"], r["paid"], r["credits"], r["credited"]) == (1, Decimal(10), 1, Decimal(10))
    assert (r["link_credits"], r["link_credited"], r["over_credit"]) == (2, Decimal(20), Decimal(10))
