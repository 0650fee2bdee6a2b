"""Applying a queue of adjustment requests in order, in one pass over the tables.

A queue may hold any number of requests.  Their work is folded instead of run
one after the other:

- an invoice is voided by the first repairing request that selects one of its
  unpaid links, since no request reopens an invoice;
- everything else a request does depends only on the service's own row, its
  package and its server fields, so each service takes its requests in turn.

Requests reach the services through the package catalog: each package lists the
requests that select it.  The driver only reads the distinct keywords.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billshift.functions.columns import keyword_like, null_safe_differs, shift_days
from billshift.operators import scopes, unpaid
from billshift.operators.requests import latest_requests, queue_order, rejected_requests, request_validation, valid_requests
from billshift.plans.params import DEFAULT_AS_OF
from billshift.plans.steps import Steps
from billshift.plans.undo import restored_column
from billshift.sources.storage import RunFolder
from billshift.sources.tables import BillingTables

REPORT_DDL = "request_id bigint, applied boolean, changed bigint, voided bigint"
CREDITS_DDL = "request_id bigint, invoice_id bigint, client_id bigint, amount decimal(19,4), currency string"
MOVED_DDL = "service_id bigint, before_date timestamp_ntz, after_date timestamp_ntz, requests array<bigint>"

# The requests that select a service's package, in order; the places in the queue of those that void one
# of its invoices; its server numbers; the ids of those that change its renewal date; the date they leave.
REQUESTS, ROLLED, SERVERS, CHANGED, FINAL = "_requests", "_rolled", "_servers", "_changed", "_dr_final"

@dataclass
class Queue:
    """Valid requests with their ``number`` in the queue, and what the driver must know of them."""

    requests: DataFrame
    patterns: list[str]
    repairs: bool
    server_min: float | None
    server_max: float | None


def read_queue(requests: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> Queue:
    """Put the valid ones of ``requests`` in order.  One without ``days`` shifts nothing."""
    extend = F.col("mode") == "extend"
    flag = lambda name: extend & F.coalesce(F.col(name), F.lit(False))
    # One task numbers the queue: a short row per request, none per service.
    number = F.row_number().over(Window.orderBy(*queue_order(requests)))
    rows = keep(
        valid_requests(requests).select(
            number.alias("number"),
            F.col("request_id").cast("bigint").alias("request_id"),
            extend.alias("extend"),
            keyword_like(F.col("keyword")).alias("pattern"),
            F.when(extend, F.col("exclude_ids")).alias("excluded"),
            F.coalesce("days", F.lit(0)).alias("days"),
            flag("fix_unpaid").alias("fix_unpaid"),
            flag("fix_abnormal").alias("fix_abnormal"),
            F.when(~extend, F.col("server_min").cast("double")).alias("server_min"),
            F.when(~extend, F.col("server_max").cast("double")).alias("server_max"),
        )
    )
    known = rows.agg(F.collect_set("pattern"), F.max("fix_unpaid"), F.min("server_min"), F.max("server_max")).first()
    return Queue(rows, sorted(known[0]), bool(known[1]), known[2], known[3])


def selected_packages(package_names: DataFrame, queue: Queue) -> DataFrame:
    """package_id and the requests that select it, in order."""
    patterns = F.array(*map(F.lit, queue.patterns)).cast("array<string>")
    matched = F.explode(F.filter(patterns, lambda pattern: F.like(F.lower("name"), pattern))).alias("pattern")
    found = package_names.select("package_id", matched).distinct().join(queue.requests, "pattern")
    found = found.where(~F.coalesce(F.array_contains("excluded", F.col("package_id")), F.lit(False)))
    request = F.struct(*[c for c in queue.requests.columns if c not in ("pattern", "excluded")])
    return found.groupBy("package_id").agg(F.sort_array(F.collect_list(request)).alias(REQUESTS))


def voided_links(tables: BillingTables, pkgs: DataFrame, queue: Queue) -> DataFrame | None:
    """The unpaid links that each repairing request finds, with its ``number`` and id; None if none repairs."""
    if not queue.repairs:
        return None
    repairing = pkgs.select("package_id", F.filter(REQUESTS, lambda r: r["fix_unpaid"]).alias("by")).where(F.size("by") > 0)
    links = unpaid.unpaid_renewals(
        tables["services"], tables["package_pricing"], tables["service_invoices"], tables["invoices"], repairing
    ).join(repairing.select("package_id", F.col("by")[0]["number"].alias("earliest")), "package_id")
    links = links.withColumn("number", F.min("earliest").over(Window.partitionBy("invoice_id"))).drop("earliest")
    each = repairing.select("package_id", F.explode("by").alias("one")).select("package_id", "one.number", "one.request_id")
    return links.join(each, ["package_id", "number"])


def server_numbers(service_fields: DataFrame, queue: Queue) -> DataFrame | None:
    """service_id and its server numbers within reach of the queue; None without compensations."""
    if queue.server_min is None:
        return None
    found = scopes.server_fields(service_fields).where(F.col("server_number").between(queue.server_min, queue.server_max))
    return found.groupBy("service_id").agg(F.collect_set("server_number").alias(SERVERS))


def _with_servers(services: DataFrame, service_fields: DataFrame, queue: Queue) -> DataFrame:
    found = server_numbers(service_fields, queue)
    if found is None:
        return services.withColumn(SERVERS, F.lit(None).cast("array<double>"))
    return services.join(found.withColumnRenamed("service_id", "id"), "id", "left")


def _on_server(request: Column) -> Column:
    """Whether the service has a server in the range of a compensation."""
    inside = F.exists(SERVERS, lambda server: server.between(request["server_min"], request["server_max"]))
    return F.coalesce(inside, F.lit(False))


def queue_trace(tables: BillingTables, pkgs: DataFrame, links: DataFrame | None, queue: Queue, as_of: str) -> DataFrame:
    """Services with the renewal date that the queue leaves and the ids of the requests that changed it, in order."""
    rows = _with_servers(tables["services"], tables["service_fields"], queue)
    if links is None:
        rows = rows.withColumn(ROLLED, F.lit(None).cast("array<int>"))
    else:
        rolled = links.groupBy(F.col("service_id").alias("id")).agg(F.collect_set("number").alias(ROLLED))
        rows = rows.join(rolled, "id", "left")
    # The packages' lists of requests are long, so services get them last and never move with them.
    plans = scopes.selected_links(tables["package_pricing"], pkgs, tables["pricings"]).join(pkgs, "package_id")
    rows = scopes.with_links(rows, plans, "left")
    last = F.col("date_last_renewed")

    def apply(state: Column, request: Column) -> Column:
        before = state["renews"]
        rolled_back = F.when(F.array_contains(ROLLED, request["number"]) & last.isNotNull(), last).otherwise(before)
        ahead = request["fix_abnormal"] & scopes.is_abnormal(rolled_back)
        repaired = F.when(ahead, last).otherwise(rolled_back)
        extended = F.when(scopes.is_eligible(as_of, repaired), shift_days(repaired, request["days"])).otherwise(repaired)
        served = (F.col("status") == "active") & _on_server(request)
        compensated = F.when(served, shift_days(before, request["days"])).otherwise(before)
        after = F.when(request["extend"], extended).otherwise(compensated)
        changed = F.when(null_safe_differs(before, after), F.array_append(state["changed"], request["request_id"]))
        return F.struct(after.alias("renews"), F.coalesce(changed, state["changed"]).alias("changed"))

    start = F.struct(F.col("date_renews").alias("renews"), F.array().cast("array<bigint>").alias("changed"))
    # A service of no selected package has no requests and keeps its date.
    rows = rows.withColumn("_end", F.coalesce(F.aggregate(REQUESTS, start, apply), start))
    return rows.withColumn(FINAL, F.col("_end.renews")).withColumn(CHANGED, F.col("_end.changed")).drop("_end")


def moved_dates(trace: DataFrame) -> DataFrame:
    """Services whose date some request changed, with all those requests; the last may restore the first date."""
    return trace.where(F.size(CHANGED) > 0).select(
        F.col("id").alias("service_id"), F.col("date_renews").alias("before_date"), F.col(FINAL).alias("after_date"), F.col(CHANGED).alias("requests")
    )


def request_overlap(tables: BillingTables, requests: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Pairs of valid requests that would shift the same services, each judged alone and without repairs.

    ``services`` counts the common ones and ``days`` is what both would shift
    them by.  Each service lists its requests; equal lists are counted before
    they are taken apart into pairs, so services are never joined to each other.
    """
    queue = read_queue(requests)
    pkgs = selected_packages(tables["package_names"], queue)
    links = scopes.selected_links(tables["package_pricing"], pkgs).join(pkgs, "package_id")
    services = scopes.with_links(tables["services"], links).where("status = 'active' AND date_renews IS NOT NULL")
    services = _with_servers(services, tables["service_fields"], queue)
    shifts = F.filter(REQUESTS, lambda r: F.when(r["extend"], scopes.is_eligible(as_of)).otherwise(_on_server(r)))
    brief = lambda r: F.struct(r["request_id"].alias("id"), r["days"].cast("bigint").alias("days"))
    shifted = F.sort_array(F.transform(shifts, brief)).alias("shifted")
    lists = services.select(shifted).where(F.size("shifted") > 1).groupBy("shifted").agg(F.count(F.lit(1)).alias("n"))
    firsts = lists.select("shifted", "n", F.explode("shifted").alias("one"))
    pairs = firsts.select("n", "one", F.explode(F.filter("shifted", lambda r: r["id"] > F.col("one.id"))).alias("other"))
    return pairs.groupBy("one", "other").agg(F.sum("n").alias("services")).select(
        F.col("one.id").alias("first_request"),
        F.col("other.id").alias("second_request"),
        "services",
        (F.col("one.days") + F.col("other.days")).alias("days"),
    )


@dataclass
class QueueResult:
    """The tables that a queue changes, as its last request leaves them, its report and its credits.

    ``credits`` names the request and the invoice of every new ledger row, and
    ``moved`` the requests behind every changed renewal date.
    """

    changed: dict[str, DataFrame]
    report: DataFrame
    credits: DataFrame
    moved: DataFrame


def apply_requests(
    tables: BillingTables,
    requests: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    keep: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> QueueResult:
    """Apply the valid ones of ``requests`` in order; the report has a row for every request.

    The ledger gets credits only where ``tables`` hold it.  Nothing but the
    queue itself and the ledger's largest id is computed yet.  ``keep`` is
    applied to the tables that several results read: the queue, the unpaid
    links and the moved dates.
    """
    queue = read_queue(requests, keep)
    given = requests.select("request_id").distinct()
    empty = given.sparkSession.createDataFrame
    if not queue.patterns:
        none = [F.lit(False).alias("applied"), F.lit(0).cast("bigint").alias("changed"), F.lit(0).cast("bigint").alias("voided")]
        return QueueResult({}, given.select("request_id", *none), empty([], CREDITS_DDL), empty([], MOVED_DDL))
    pkgs = selected_packages(tables["package_names"], queue)
    links = voided_links(tables, pkgs, queue)
    if links is not None:
        links = keep(links)
    trace = queue_trace(tables, pkgs, links, queue, as_of)
    moved = keep(moved_dates(trace))
    # Working through a service's requests is the costly part, so the new table takes the dates from the moved ones.
    dates = moved.select(F.col("service_id").alias("id"), F.col("after_date").alias("value"))
    changed = {"services": restored_column(tables["services"], dates, "date_renews")}
    credits = empty([], CREDITS_DDL)
    one = F.lit(1).alias("n")
    events = pkgs.select(F.explode(f"{REQUESTS}.request_id").alias("request_id"), F.lit("applied").alias("event"), one)
    events = events.union(moved.select(F.explode("requests"), F.lit("changed"), one))
    if links is not None:
        changed["invoices"] = unpaid.void_invoices(tables["invoices"], links)
        credits = unpaid.invoice_credits(links, "request_id").select(
            "request_id", "invoice_id", "client_id", F.col("paid").alias("amount"), "currency"
        )
        if "account_transactions" in tables:
            ledger = tables["account_transactions"]
            new = unpaid.refund_partial_payments(links, as_of, unpaid.max_transaction_id(ledger))
            changed["account_transactions"] = unpaid.append_credits(ledger, new)
        events = events.union(links.select("request_id", "invoice_id").distinct().select("request_id", F.lit("voided"), one))
    count = lambda event: F.coalesce(F.sum(F.when(F.col("event") == event, F.col("n"))), F.lit(0)).cast("bigint")
    totals = events.groupBy("request_id").agg(
        (count("applied") > 0).alias("applied"), count("changed").alias("changed"), count("voided").alias("voided")
    )
    report = given.join(totals, "request_id", "left").fillna(False, ["applied"]).fillna(0, ["changed", "voided"])
    return QueueResult(changed, report, credits, moved)


@dataclass
class QueueRun:
    tables: BillingTables
    validation: DataFrame
    report: DataFrame
    credits: DataFrame
    moved: DataFrame

    @property
    def services(self) -> DataFrame:
        return self.tables["services"]


def run_request_queue(
    tables: BillingTables,
    requests: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    root: str | None = None,
    run_id: str | None = None,
    resume: bool = False,
    after_write: Callable[[str], None] | None = None,
) -> QueueRun:
    """Apply every valid request in order, each on the tables left before.

    ``requests`` are rows of ``adjust_requests``, or the log ``request_events``,
    of which the requests that were confirmed last run.

    Other requests are recorded with their reason and skipped; with
    ``root`` the inputs, the queue among them, are backed up once before the
    first request, and the final services, invoices, ledger, credits and moved
    dates are published with the validation table and, last, the report.
    """
    is_log = "action" in requests.columns
    if root is None:
        requests = latest_requests(requests) if is_log else requests
        result = apply_requests(tables, requests, as_of)
        return QueueRun(tables.replace(**result.changed), request_validation(requests), result.report, result.credits, result.moved)
    if run_id is None:
        raise ValueError("a published queue run needs a run_id")
    folder = RunFolder(tables["services"].sparkSession, root, run_id).open({"mode": "queue", "as_of": as_of}, resume)
    steps = Steps(folder, after_write)
    source = "request_events" if is_log else "adjust_requests"
    copies = steps.backup({**tables, source: requests})
    requests = copies.pop(source)
    tables = BillingTables(copies)
    names = [name for name in ("services", "invoices", "account_transactions") if name in tables]
    if not folder.done("report"):
        requests = steps.keep(latest_requests(requests)) if is_log else requests
        steps.publish({"request_validation": request_validation(requests), "rejected_requests": rejected_requests(requests)})
        result = apply_requests(tables, requests, as_of, steps.keep)
        steps.publish({"moved": result.moved})
        steps.publish({**{name: result.changed.get(name, tables[name]) for name in names}, "credits": result.credits})
        steps.publish({"report": result.report})
        steps.release()
    final = {name: folder.read(name) for name in names}
    return QueueRun(tables.replace(**final), *[folder.read(name) for name in ("request_validation", "report", "credits", "moved")])
