"""Typed audit trail of a run.

Every event is a row ``(event, service_id, invoice_id, package_id,
before_date, after_date)``; columns an event does not use are NULL.  Events
come from the snapshots, not from the name listings, so services without an
English package name are covered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("event", T.StringType(), False),
        T.StructField("service_id", T.LongType(), True),
        T.StructField("invoice_id", T.LongType(), True),
        T.StructField("package_id", T.LongType(), True),
        T.StructField("before_date", T.TimestampNTZType(), True),
        T.StructField("after_date", T.TimestampNTZType(), True),
    ]
)


def audit_events(event: str, rows: DataFrame, *columns: str) -> DataFrame:
    """Rows of one event kind carrying ``columns``; the other columns are NULL."""
    cols = []
    for f in AUDIT_SCHEMA.fields:
        if f.name == "event":
            cols.append(F.lit(event).alias("event"))
        elif f.name in columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def audit_log(*parts: DataFrame) -> DataFrame:
    """Union of event frames built with ``audit_events``."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
