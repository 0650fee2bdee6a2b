"""Laws of the operators, and their column rules."""

import pytest
from pyspark.sql import functions as F

from billshift.functions.columns import keyword_pattern, name_matches, plain_digits, server_number
from billshift.operators import adjust, anomalies, packages, scopes, unpaid, verify
from billshift.sources.tables import read_tables
from tests import compare
from tests.conftest import source

AS_OF = "2026-07-01 00:00:00"


@pytest.fixture(scope="module")
def t(spark):
    return read_tables(spark, source("odd"))


@pytest.fixture(scope="module")
def pkgs(t):
    return packages.select_packages(t.package_names, "SLC", [3])


def rows(df):
    return sorted(compare.spark_rows(df), key=compare._key)


def unchanged_except(before, after, column):
    other = [c for c in before.columns if c != column]
    return rows(before.select(*other)) == rows(after.select(*other))


def test_updates_keep_rows_keys_and_other_columns(t, pkgs):
    links = scopes.selected_links(t.package_pricing, pkgs)
    plan_links = scopes.selected_links(t.package_pricing, pkgs, t.pricings)
    un = unpaid.unpaid_renewals(t.services, t.package_pricing, t.service_invoices, t.invoices, pkgs)
    comp = scopes.server_range_services(
        t.services, t.package_pricing, t.service_fields, packages.match_packages(t.package_names, "SLC"), 10, 20
    )
    for updated in (
        adjust.extend_services(t.services, links, AS_OF, 7),
        anomalies.repair_abnormal_renewals(t.services, plan_links),
        unpaid.rollback_unpaid_renewals(t.services, un),
        adjust.compensate_services(t.services, comp, 7),
    ):
        assert updated.count() == t.services.count()
        assert unchanged_except(t.services, updated, "date_renews")
    voided = unpaid.void_invoices(t.invoices, un)
    assert voided.count() == t.invoices.count()
    assert unchanged_except(t.invoices, voided, "status")


def test_shift_and_back_restores(t, pkgs):
    links = scopes.selected_links(t.package_pricing, pkgs)
    there = adjust.extend_services(t.services, links, AS_OF, 7)
    # Shift the same scope back: the scope is taken before the shift.
    scope = scopes.eligible_services(t.services, t.package_pricing, pkgs, AS_OF)
    back = adjust.update_by_key(
        there, scope, "date_renews", F.timestamp_add("DAY", F.lit(-7), F.col("date_renews")), keys_key="service_id"
    )
    assert rows(back) == rows(t.services)


def test_repairs_leave_nothing_to_repair(t, pkgs):
    un = unpaid.unpaid_renewals(t.services, t.package_pricing, t.service_invoices, t.invoices, pkgs)
    assert un.count() > 0
    voided = unpaid.void_invoices(t.invoices, un)
    assert unpaid.unpaid_renewals(t.services, t.package_pricing, t.service_invoices, voided, pkgs).count() == 0
    plan_links = scopes.selected_links(t.package_pricing, pkgs, t.pricings)
    assert anomalies.abnormal_renewals(t.services, plan_links).count() > 0
    repaired = anomalies.repair_abnormal_renewals(t.services, plan_links)
    assert anomalies.abnormal_renewals(repaired, plan_links).count() == 0


def test_credits_sum_to_paid_of_partly_paid_invoices(t, pkgs):
    un = unpaid.unpaid_renewals(t.services, t.package_pricing, t.service_invoices, t.invoices, pkgs)
    start = unpaid.max_transaction_id(t.account_transactions)
    credits = unpaid.refund_partial_payments(un, AS_OF, start)
    paid = un.where(F.col("paid") > 0).select("invoice_id", "paid").distinct().agg(F.sum("paid")).first()[0]
    assert credits.agg(F.sum("amount")).first()[0] == paid
    ids = [r["id"] for r in credits.collect()]
    invoices = {r["invoice_id"] for r in un.where(F.col("paid") > 0).collect()}
    assert sorted(ids) == sorted(start + 1 + i for i in invoices)
    assert credits.join(t.account_transactions, "id", "left_semi").isEmpty()
    per_link = unpaid.refund_partial_payments(un, AS_OF, start, per_link=True)
    assert per_link.count() == un.where(F.col("paid") > 0).count()
    assert per_link.select("id").distinct().count() == per_link.count()


def test_verification_notices_a_tampered_row(t, pkgs):
    links = scopes.selected_links(t.package_pricing, pkgs)
    scope = scopes.eligible_services(t.services, t.package_pricing, pkgs, AS_OF)
    snap = verify.extension_snapshot(scope)
    shifted = adjust.extend_services(t.services, links, AS_OF, 7)
    clean = verify.verify_shift(snap, shifted, 7).first()
    assert clean["mismatched"] == 0 and clean["matched"] == clean["affected"]
    victim = scope.first()["service_id"]
    # One renewal date moved by a wrong amount, made up for the test.
    tampered = shifted.withColumn(
        "date_renews",
        F.when(F.col("id") == victim, F.timestamp_add("DAY", F.lit(1), F.col("date_renews"))).otherwise(
            F.col("date_renews")
        ),
    )
    bad = verify.verify_shift(snap, tampered, 7).first()
    assert (bad["matched"], bad["mismatched"]) == (clean["matched"] - 1, 1)
    un = unpaid.unpaid_renewals(t.services, t.package_pricing, t.service_invoices, t.invoices, pkgs)
    rolled = unpaid.rollback_unpaid_renewals(t.services, un)
    good = verify.verify_rollback(unpaid.unpaid_snapshot(un), rolled).first()
    assert verify.verify_rollback(unpaid.unpaid_snapshot(un), t.services).first()["matched"] < good["matched"]


def test_empty_scope_counts_are_zero(spark, t):
    none = packages.match_packages(t.package_names, "no package has this name")
    scope = scopes.eligible_services(t.services, t.package_pricing, none, AS_OF)
    v = verify.verify_shift(verify.extension_snapshot(scope), t.services, 7).first()
    assert (v["affected"], v["matched"], v["mismatched"]) == (0, 0, 0)
    stats = scopes.renewal_stats(scope).first()
    assert (stats["services"], stats["earliest"], stats["latest"]) == (0, None, None)


# Text the billing database reads as a number, and the number it reads.
COERCION = [
    ("12", 12.0),
    ("12abc", 12.0),
    ("abc", 0.0),
    ("", 0.0),
    (" 7", 7.0),
    ("\t7", 7.0),
    ("7.5", 7.5),
    ("1e1", 10.0),
    ("-3", -3.0),
    (".5", 0.5),
    ("0x1A", 0.0),
    ("NaN", 0.0),
    ("15 (old)", 15.0),
    ("node15", 0.0),
    ("015", 15.0),
    ("１５", 0.0),
    ("15\t", 15.0),
    (None, None),
]


def test_server_number(spark):
    df = spark.createDataFrame([(v,) for v, _ in COERCION], "value string")
    got = [r[0] for r in df.select(server_number(F.col("value"))).collect()]
    assert got == [n for _, n in COERCION]


def test_plain_digits(spark):
    values = ["015", "15", " 15", "15\t", "１５", "", None, "1.5"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    assert [r[0] for r in df.select(plain_digits(F.col("value"))).collect()] == [
        True, True, False, False, False, False, False, False
    ]


def test_keyword_matching(spark):
    names = ["SLC Basic", "xslcx", "Salt Lake", "50% off", "a_b", "axb", "back\\slash", "ÉCOLE slc"]
    df = spark.createDataFrame([(n,) for n in names], "name string")

    def hits(keyword):
        return [r[0] for r in df.where(name_matches(F.col("name"), keyword)).collect()]

    assert hits("SLC") == hits("slc") == ["SLC Basic", "xslcx", "ÉCOLE slc"]
    assert hits("%") == names
    assert hits("a_b") == ["a_b", "axb"]
    assert hits("k\\s") == ["back\\slash"]
    assert hits("école") == ["ÉCOLE slc"]
    assert keyword_pattern(None) == keyword_pattern("") == "%SLC%"


def test_exclusion_matches_whole_ids(spark):
    pk = spark.createDataFrame([(3,), (13,), (33,)], "package_id bigint")
    assert sorted(r[0] for r in packages.exclude_packages(pk, [3]).collect()) == [13, 33]
    ex = spark.createDataFrame([(13,)], "id bigint")
    assert sorted(r[0] for r in packages.exclude_packages(pk, ex).collect()) == [3, 33]
