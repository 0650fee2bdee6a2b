"""Declared schemas of the billing tables.

Nullability is not part of the check: only column names and types are.
Timestamps carry no time zone, so they are TIMESTAMP_NTZ; money is
DECIMAL(19,4).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PRICINGS = _schema(
    ("id", T.LongType()),
    ("period", T.StringType()),
    ("term", T.IntegerType()),
    ("price", MONEY),
    ("currency", T.StringType()),
)

PACKAGE_NAMES = _schema(
    ("package_id", T.LongType()),
    ("lang", T.StringType()),
    ("name", T.StringType()),
)

PACKAGE_PRICING = _schema(
    ("id", T.LongType()),
    ("package_id", T.LongType()),
    ("pricing_id", T.LongType()),
)

SERVICES = _schema(
    ("id", T.LongType()),
    ("client_id", T.LongType()),
    ("pricing_id", T.LongType()),
    ("status", T.StringType()),
    ("date_added", TS),
    ("date_last_renewed", TS),
    ("date_renews", TS),
    ("date_canceled", TS),
)

INVOICES = _schema(
    ("id", T.LongType()),
    ("client_id", T.LongType()),
    ("status", T.StringType()),
    ("total", MONEY),
    ("paid", MONEY),
    ("currency", T.StringType()),
    ("date_billed", TS),
    ("date_due", TS),
    ("date_closed", TS),
)

SERVICE_INVOICES = _schema(
    ("service_id", T.LongType()),
    ("invoice_id", T.LongType()),
    ("type", T.StringType()),
)

SERVICE_FIELDS = _schema(
    ("service_id", T.LongType()),
    ("key", T.StringType()),
    ("value", T.StringType()),
    ("encrypted", T.ByteType()),
)

ACCOUNT_TRANSACTIONS = _schema(
    ("id", T.LongType()),
    ("client_id", T.LongType()),
    ("amount", MONEY),
    ("currency", T.StringType()),
    ("type", T.StringType()),
    ("transaction_type_id", T.IntegerType()),
    ("gateway_ref", T.StringType()),
    ("status", T.StringType()),
    ("date_added", TS),
)

ADJUST_REQUESTS = _schema(
    ("request_id", T.LongType()),
    ("requested_at", TS),
    ("mode", T.StringType()),
    ("keyword", T.StringType()),
    ("exclude_ids", T.ArrayType(T.LongType(), True)),
    ("server_min", T.IntegerType()),
    ("server_max", T.IntegerType()),
    ("days", T.IntegerType()),
    ("fix_unpaid", T.BooleanType()),
    ("fix_abnormal", T.BooleanType()),
    ("submitted_by", T.StringType()),
)

_PARAMETERS = [(f.name, f.dataType) for f in ADJUST_REQUESTS.fields if f.name not in ("request_id", "requested_at", "submitted_by")]

REQUEST_EVENTS = _schema(
    ("event_id", T.LongType()),
    ("request_id", T.LongType()),
    ("event_at", TS),
    ("action", T.StringType()),
    *_PARAMETERS,
    ("operator", T.StringType()),
)

RUNS = _schema(
    ("run_id", T.LongType()),
    ("started_at", TS),
    *_PARAMETERS,
)

RUN_COMMITS = _schema(
    ("run_id", T.LongType()),
    ("table_name", T.StringType()),
    ("committed_at", TS),
    ("row_count", T.LongType()),
)

RENEWAL_CYCLES = _schema(
    ("service_id", T.LongType()),
    ("period_start", T.DateType()),
    ("period_end", T.DateType()),
    ("amount", MONEY),
    ("currency", T.StringType()),
    ("date_paid", T.DateType()),
)

# The eight billing tables, in the order they are loaded and backed up.
BILLING_SCHEMAS: dict[str, T.StructType] = {
    "pricings": PRICINGS,
    "package_names": PACKAGE_NAMES,
    "package_pricing": PACKAGE_PRICING,
    "services": SERVICES,
    "invoices": INVOICES,
    "service_invoices": SERVICE_INVOICES,
    "service_fields": SERVICE_FIELDS,
    "account_transactions": ACCOUNT_TRANSACTIONS,
}

ALL_SCHEMAS: dict[str, T.StructType] = {
    **BILLING_SCHEMAS,
    "adjust_requests": ADJUST_REQUESTS,
    "request_events": REQUEST_EVENTS,
    "runs": RUNS,
    "run_commits": RUN_COMMITS,
    "renewal_cycles": RENEWAL_CYCLES,
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds one with another type."""


def check_schema(table: str, actual: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch unless every declared column exists with its type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {table}: " + "; ".join(problems))
