"""Reports over the billing tables: scope summaries, data quality, balances.

All of them are grouped aggregates or anti/semi joins.  Groups keyed by a
hot value (the reseller client, a popular package, servers 1 and 48) only
hold sums and counts, which Spark combines per task before the shuffle, and
distinct counts are planned as two aggregations whose first shuffle is keyed
by the (group, value) pair, so no hot group is gathered into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billshift.functions.columns import calendar_gap, plain_digits, server_number, shift_days
from billshift.operators import scopes

TOTAL = T.DecimalType(38, 4)


def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def package_scope_summary(
    pkgs: DataFrame, eligible: DataFrame, unpaid: DataFrame, abnormal: DataFrame
) -> DataFrame:
    """Per selected package: eligible services, unpaid links, run-ahead dates.

    Each input is reduced to one row per package before the joins.
    """
    out = pkgs.select("package_id")
    for frame, name in ((eligible, "eligible"), (unpaid, "unpaid_links"), (abnormal, "abnormal")):
        out = out.join(_count_by(frame, "package_id", name), "package_id", "left")
    return out.select(
        "package_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("eligible", "unpaid_links", "abnormal")],
    )


def renewal_calendar(scope: DataFrame, days: int) -> DataFrame:
    """Eligible services per calendar renewal date, before and after a shift."""
    before = scope.select(
        F.to_date("date_renews").alias("renew_date"), F.lit(1).alias("b"), F.lit(0).alias("a")
    )
    after = scope.select(
        F.to_date(shift_days(F.col("date_renews"), days)).alias("renew_date"),
        F.lit(0).alias("b"),
        F.lit(1).alias("a"),
    )
    return (
        before.unionByName(after)
        .groupBy("renew_date")
        .agg(F.sum("b").cast("bigint").alias("before"), F.sum("a").cast("bigint").alias("after"))
    )


def abnormal_by_pricing(abnormal: DataFrame) -> DataFrame:
    """Per plan with run-ahead services: how many and by how much."""
    excess = F.col("diff") - F.col("limit_days")
    return abnormal.groupBy(F.col("plan_id").alias("pricing_id"), "period", "term").agg(
        F.count(F.lit(1)).alias("services"),
        F.max(excess).cast("int").alias("max_excess"),
        F.sum(excess).cast("bigint").alias("total_excess"),
    )


def untranslated_packages(
    pkgs: DataFrame, package_names: DataFrame, eligible: DataFrame, lang: str = "en_us"
) -> DataFrame:
    """Selected packages without a name in ``lang``, with their eligible count."""
    named = scopes.english_names(package_names, lang).select("package_id")
    missing = pkgs.select("package_id").join(named, "package_id", "left_anti")
    return missing.join(_count_by(eligible, "package_id", "eligible"), "package_id", "left").select(
        "package_id", F.coalesce(F.col("eligible"), F.lit(0)).cast("bigint").alias("eligible")
    )


def unlisted_services(
    shifted: DataFrame, package_names: DataFrame, lang: str = "en_us"
) -> DataFrame:
    """Shifted services whose package has no name in ``lang``."""
    named = scopes.english_names(package_names, lang).select("package_id")
    return shifted.join(named, "package_id", "left_anti")


def package_service_counts(services: DataFrame, package_pricing: DataFrame) -> DataFrame:
    """Services per (package, status); services without a link have NULL package."""
    links = package_pricing.select(F.col("id").alias("_link"), "package_id")
    return (
        services.join(links, services["pricing_id"] == links["_link"], "left")
        .groupBy("package_id", "status")
        .agg(F.count(F.lit(1)).alias("services"))
    )


# Child column -> (child table, parent table, parent column) of every link.
RELATIONS = [
    ("services.pricing_id", "services", "pricing_id", "package_pricing", "id"),
    ("package_pricing.pricing_id", "package_pricing", "pricing_id", "pricings", "id"),
    ("package_pricing.package_id", "package_pricing", "package_id", "package_names", "package_id"),
    ("service_invoices.service_id", "service_invoices", "service_id", "services", "id"),
    ("service_invoices.invoice_id", "service_invoices", "invoice_id", "invoices", "id"),
    ("service_fields.service_id", "service_fields", "service_id", "services", "id"),
]


# Parents that grow with the business; the package catalog stays small beside them.
LARGE_PARENTS = ("services", "invoices")


def orphan_rows(tables, relation: str) -> DataFrame:
    """Child rows of one relation whose non-NULL reference has no parent.

    Ids compress so well that Spark would merge many partitions of them into
    one task, to be sorted in its memory.  So large tables are dealt out to a
    fixed number of partitions.
    """
    for name, child, ccol, parent, pcol in RELATIONS:
        if name == relation:
            keys = tables[parent].select(F.col(pcol).alias("_ref"))
            rows = tables[child].where(F.col(ccol).isNotNull())
            if parent in LARGE_PARENTS:
                parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
                keys, rows = keys.repartition(parts, "_ref"), rows.repartition(parts, ccol)
            return rows.join(keys, rows[ccol] == keys["_ref"], "left_anti")
    raise KeyError(relation)


def all_orphans(tables) -> DataFrame:
    """The orphan rows of every relation: relation, the reference without a parent, and the row as JSON."""
    parts = [
        orphan_rows(tables, name).select(
            F.lit(name).alias("relation"), F.col(column).cast("bigint").alias("reference"), F.to_json(F.struct("*")).alias("row")
        )
        for name, _child, column, _parent, _key in RELATIONS
    ]
    return reduce(DataFrame.unionByName, parts)


def orphan_references(orphans: DataFrame) -> DataFrame:
    """Per relation, zeros included: orphan rows (repeats counted) and distinct orphan values."""
    relations = orphans.sparkSession.createDataFrame([(r[0],) for r in RELATIONS], "relation string")
    counts = orphans.groupBy("relation").agg(
        F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct("reference").alias("orphan_values")
    )
    return relations.join(counts, "relation", "left").na.fill(0)


def duplicate_links(service_invoices: DataFrame) -> DataFrame:
    """(service_id, invoice_id, type) recorded more than once, with copies."""
    return (
        service_invoices.groupBy("service_id", "invoice_id", "type")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def server_load(services: DataFrame, service_fields: DataFrame) -> DataFrame:
    """Per server number: distinct active services and field rows."""
    active = services.where(F.col("status") == "active").select(F.col("id").alias("service_id"))
    fields = scopes.server_fields(service_fields).where(F.col("server_number").isNotNull())
    return (
        fields.join(active, "service_id", "left_semi")
        .groupBy("server_number")
        .agg(F.count_distinct("service_id").alias("services"), F.count(F.lit(1)).alias("fields"))
    )


def multi_server_services(service_fields: DataFrame) -> DataFrame:
    """Services with two or more server_id rows, with distinct values."""
    return (
        service_fields.where(F.col("key") == "server_id")
        .groupBy("service_id")
        .agg(F.count(F.lit(1)).alias("fields"), F.count_distinct("value").alias("distinct_values"))
        .where(F.col("fields") >= 2)
    )


def nonnumeric_server_ids(service_fields: DataFrame) -> DataFrame:
    """Distinct (service_id, value) of server ids that are not plain digits."""
    return (
        service_fields.where((F.col("key") == "server_id") & ~plain_digits(F.col("value")))
        .select("service_id", "value")
        .distinct()
        .withColumn("server_number", server_number(F.col("value")))
    )


def outstanding_invoices(unpaid: DataFrame) -> DataFrame:
    """The distinct invoices of unpaid links with their own client and balance."""
    return unpaid.select(
        "invoice_id", F.col("invoice_client_id").alias("client_id"), "currency", "balance"
    ).distinct()


def outstanding_balance_by_client(unpaid: DataFrame) -> DataFrame:
    """Per (invoice client, currency as stored): open invoices and balance."""
    return (
        outstanding_invoices(unpaid)
        .groupBy("client_id", "currency")
        .agg(F.count(F.lit(1)).alias("invoices"), F.sum("balance").cast(TOTAL).alias("balance"))
    )


def top_clients_by_outstanding(unpaid: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` client-currency pairs with the largest outstanding balance.

    ``limit`` after ``orderBy`` plans as a distributed top-k (each task keeps
    its best ``n``); the rank is numbered over those ``n`` rows only.
    """
    order = [F.col("balance").desc(), F.col("client_id").asc(), F.col("currency").asc()]
    top = outstanding_balance_by_client(unpaid).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "client_id",
        "currency",
        "balance",
    ).orderBy("rank")


def client_credit_totals(unpaid: DataFrame) -> DataFrame:
    """Per (client, currency): credits and amount in both credit modes."""
    partial = unpaid.where(F.col("paid") > 0)
    once = partial.groupBy("invoice_id", "paid", "currency").agg(
        F.min_by("client_id", "service_id").alias("client_id")
    )
    zero = F.lit(0).cast(TOTAL)
    both = once.select(
        "client_id",
        "currency",
        F.lit(1).alias("c1"),
        F.col("paid").cast(TOTAL).alias("a1"),
        F.lit(0).alias("c2"),
        zero.alias("a2"),
    ).unionByName(
        partial.select(
            "client_id",
            "currency",
            F.lit(0).alias("c1"),
            zero.alias("a1"),
            F.lit(1).alias("c2"),
            F.col("paid").cast(TOTAL).alias("a2"),
        )
    )
    return both.groupBy("client_id", "currency").agg(
        F.sum("c1").cast("bigint").alias("credits"),
        F.sum("a1").cast(TOTAL).alias("amount"),
        F.sum("c2").cast("bigint").alias("link_credits"),
        F.sum("a2").cast(TOTAL).alias("link_amount"),
    )


def collateral_voids(service_invoices: DataFrame, unpaid: DataFrame) -> DataFrame:
    """Links to a voided invoice that are not themselves unpaid links."""
    voided = unpaid.select("invoice_id").distinct()
    in_repair = unpaid.select("service_id", "invoice_id").distinct()
    return (
        service_invoices.select("service_id", "invoice_id")
        .join(voided, "invoice_id", "left_semi")
        .distinct()
        .join(in_repair, ["service_id", "invoice_id"], "left_anti")
        .select("service_id", "invoice_id")
    )


def multi_credit_invoices(unpaid: DataFrame) -> DataFrame:
    """Invoices a per-link refund credits more than once, with the excess."""
    return (
        unpaid.where(F.col("paid") > 0)
        .groupBy("invoice_id", "paid")
        .agg(F.count(F.lit(1)).alias("links"))
        .where(F.col("links") >= 2)
        .select(
            "invoice_id",
            "links",
            "paid",
            (F.col("paid") * (F.col("links") - 1)).cast(TOTAL).alias("excess"),
        )
    )


def approx_clients_per_package(
    services: DataFrame, package_pricing: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Per package with active services: exact services, estimated clients.

    HyperLogLog++ sketches are merged per task, so a package with a huge
    client base costs a fixed-size sketch, not a set of client ids.
    """
    links = package_pricing.select(F.col("id").alias("_link"), "package_id")
    return (
        services.where(F.col("status") == "active")
        .join(links, services["pricing_id"] == links["_link"])
        .groupBy("package_id")
        .agg(
            F.count(F.lit(1)).alias("services"),
            F.approx_count_distinct("client_id", rsd).cast("double").alias("clients"),
        )
    )


def approx_renewal_gap_quantiles(
    services: DataFrame, package_pricing: DataFrame, pricings: DataFrame, accuracy: int = 100000
) -> DataFrame:
    """Per plan period: exact count, estimated median and 95th percentile gap."""
    links = package_pricing.select(F.col("id").alias("_link"), F.col("pricing_id").alias("_plan"))
    plans = pricings.select(F.col("id").alias("_plan"), "period")
    rows = (
        services.where(
            (F.col("status") == "active")
            & F.col("date_last_renewed").isNotNull()
            & F.col("date_renews").isNotNull()
        )
        .join(links, services["pricing_id"] == links["_link"])
        .join(plans, "_plan")
        .select("period", calendar_gap(F.col("date_last_renewed"), F.col("date_renews")).alias("gap"))
    )
    q = F.percentile_approx("gap", [0.5, 0.95], accuracy)
    return (
        rows.groupBy("period")
        .agg(F.count(F.lit(1)).alias("services"), q.alias("_q"))
        .select(
            "period",
            "services",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p95"),
        )
    )




def package_shift_preview(pkgs: DataFrame, eligible: DataFrame, days: int) -> DataFrame:
    """Per selected package: eligible services and their renewal range before
    and after a shift of ``days`` (NULL dates when a package has none)."""
    shifted = shift_days(F.col("date_renews"), days)
    per_package = eligible.groupBy("package_id").agg(
        F.count(F.lit(1)).alias("services"),
        F.min("date_renews").alias("earliest_before"),
        F.max("date_renews").alias("latest_before"),
        F.min(shifted).alias("earliest_after"),
        F.max(shifted).alias("latest_after"),
    )
    return pkgs.select("package_id").join(per_package, "package_id", "left").select(
        "package_id",
        F.coalesce(F.col("services"), F.lit(0)).cast("bigint").alias("services"),
        "earliest_before",
        "latest_before",
        "earliest_after",
        "latest_after",
    )


def credit_reconciliation(unpaid: DataFrame) -> DataFrame:
    """One row: partly paid invoices the repair voids and their paid amount,
    against the credits granted once per invoice and once per link, and how
    much the per-link way over-credits.  One aggregation over a tagged union."""
    partial = unpaid.where(F.col("paid") > 0)
    zero = F.lit(0).cast(TOTAL)

    def tagged(df, slot):
        cols = {"i": F.lit(0), "ip": zero, "c": F.lit(0), "cp": zero, "l": F.lit(0), "lp": zero}
        count, amount = slot
        cols[count] = F.lit(1)
        cols[amount] = F.col("paid").cast(TOTAL)
        return df.select(*[v.alias(k) for k, v in cols.items()])

    invoices = partial.select("invoice_id", "paid").distinct()
    once = partial.groupBy("invoice_id", "paid", "currency").agg(F.min_by("client_id", "service_id").alias("client_id"))
    rows = tagged(invoices, ("i", "ip")).unionByName(tagged(once, ("c", "cp"))).unionByName(tagged(partial, ("l", "lp")))
    total = rows.agg(*[F.sum(c).alias(c) for c in ("i", "ip", "c", "cp", "l", "lp")])
    return total.select(
        F.coalesce(F.col("i"), F.lit(0)).cast("bigint").alias("invoices"),
        F.coalesce(F.col("ip"), zero).cast(TOTAL).alias("paid"),
        F.coalesce(F.col("c"), F.lit(0)).cast("bigint").alias("credits"),
        F.coalesce(F.col("cp"), zero).cast(TOTAL).alias("credited"),
        F.coalesce(F.col("l"), F.lit(0)).cast("bigint").alias("link_credits"),
        F.coalesce(F.col("lp"), zero).cast(TOTAL).alias("link_credited"),
        (F.coalesce(F.col("lp"), zero) - F.coalesce(F.col("ip"), zero)).cast(TOTAL).alias("over_credit"),
    )


RUN_TABLES = {
    "services": "services_at",
    "invoices": "invoices_at",
    "account_transactions": "transactions_at",
    "audit_log": "audit_at",
}
RUN_PARAMETERS = (
    "started_at",
    "mode",
    "keyword",
    "exclude_ids",
    "server_min",
    "server_max",
    "days",
    "fix_unpaid",
    "fix_abnormal",
)


def run_history(runs: DataFrame, run_commits: DataFrame) -> DataFrame:
    """One row per published run: its parameters and when each table was first committed.

    A run without an audit table (``has_audit`` false) stopped early.  Records
    that a restart repeated don't change the first time.
    """
    first = [F.min(F.when(F.col("table_name") == name, F.col("committed_at"))).alias(at) for name, at in RUN_TABLES.items()]
    audited = F.max(F.col("table_name") == "audit_log").alias("has_audit")
    published = run_commits.groupBy("run_id").agg(*first, audited)
    started = runs.select("run_id", *RUN_PARAMETERS)
    return published.join(started, "run_id", "left").select("run_id", *RUN_PARAMETERS, *RUN_TABLES.values(), "has_audit")
