"""Hand-written billing tables whose rows sit on the boundaries of the rules.

All rows are made up for the tests.  Parameters: keyword SLC, exclude
package 3, now 2024-06-01 00:00:00, days 7, server range 10 to 20.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from billshift.sources import schemas
from billshift.sources.tables import BillingTables

AS_OF = "2024-06-01 00:00:00"


def ts(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    return dt.datetime.fromisoformat(text if " " in text else text + " 00:00:00")


PACKAGE_NAMES = [
    (1, "en_us", "SLC Basic"),
    (1, "de_de", "basis slc"),
    (2, "de_de", "slc Jahr"),
    (3, "en_us", "SLC Legacy"),
    (4, "en_us", "NYC Basic"),
    (13, "en_us", "Salt Lake"),
    (13, "de_de", "SLC Pro"),
]
PRICINGS = [(1, "month", 1), (2, "year", 1), (3, "onetime", 0), (4, "week", 2), (5, "day", 10)]
PACKAGE_PRICING = [(10, 1, 1), (20, 2, 2), (30, 3, 1), (40, 4, 1), (50, 13, 3), (60, 13, 4), (70, 13, 5)]
# id, client, pricing link, status, last renewed, renews, canceled
SERVICES = [
    (1, 100, 10, "active", "2024-05-10 08:30:00", "2024-06-10 08:30:00", None),
    (2, 101, 10, "active", "2024-05-15", "2024-06-15", None),
    (3, 101, 10, "active", "2024-05-16", "2024-06-16", None),
    (4, 102, 10, "active", None, "2024-06-20", None),
    (5, 103, 10, "active", "2024-04-01", "2024-05-31 23:00:00", None),
    (6, 103, 10, "active", "2024-04-01 23:00:00", "2024-06-01 01:00:00", None),
    (7, 104, 20, "active", "2024-01-01", "2025-01-01", None),
    (8, 105, 10, "active", "2024-05-01", "2024-06-01", "2024-06-01"),
    (9, 105, 10, "active", "2024-05-02", "2024-06-02", "2024-07-01"),
    (10, 106, 10, "active", "2024-05-01", None, None),
    (11, 107, 10, "suspended", "2024-05-01", "2024-06-01", None),
    (12, 108, 30, "active", "2024-05-01", "2024-06-01", None),
    (13, 101, 40, "active", "2024-05-17", "2024-06-17", None),
    (14, 109, 50, "active", "2024-03-01", "2024-05-01", None),
    (15, 109, 60, "active", "2024-05-01", "2024-06-15", None),
    (16, 109, 70, "active", "2024-05-01", "2024-06-10", None),
]
# id, status, total, paid, currency
INVOICES = [
    (901, "active", 30, 10, "USD"),
    (902, "active", 10, 0, "USD"),
    (903, "active", 10, 0, "EUR"),
    (904, "active", 10, 0, "USD"),
    (905, "active", 10, 10, "USD"),
    (906, "void", 10, 0, "USD"),
    (907, "active", 10, 0, "USD"),
]
SERVICE_INVOICES = [
    (2, 901, "renewal"),
    (3, 901, "renewal"),
    (13, 901, "renewal"),
    (3, 902, "renewal"),
    (4, 903, "renewal"),
    (11, 904, "renewal"),
    (1, 905, "renewal"),
    (1, 906, "renewal"),
    (9, 907, "other"),
]
SERVICE_FIELDS = [
    (1, "server_id", "10"),
    (1, "server_id", "11"),
    (2, "server_id", "20"),
    (3, "server_id", "21"),
    (4, "server_id", "12abc"),
    (5, "server_id", "abc"),
    (6, "port", "15"),
    (7, "server_id", "015"),
    (8, "server_id", "13"),
    (9, "server_id", "9"),
    (10, "server_id", "14"),
    (11, "server_id", "15"),
    (12, "server_id", "16"),
    (13, "server_id", "17"),
]
# A small existing ledger, so new credit ids must follow 5.
TRANSACTIONS = [
    (1, 100, 5, "USD", "cc", None, "gw-1", "approved", "2024-05-01"),
    (5, 101, 7, "USD", "cc", None, "gw-2", "approved", "2024-05-02"),
]


def build(spark) -> BillingTables:
    money = Decimal
    frames = {
        "package_names": spark.createDataFrame(PACKAGE_NAMES, schemas.PACKAGE_NAMES),
        "pricings": spark.createDataFrame(
            [(i, p, t, money(10), "USD") for i, p, t in PRICINGS], schemas.PRICINGS
        ),
        "package_pricing": spark.createDataFrame(PACKAGE_PRICING, schemas.PACKAGE_PRICING),
        "services": spark.createDataFrame(
            [
                (i, c, p, s, ts("2023-01-01"), ts(lr), ts(r), ts(cn))
                for i, c, p, s, lr, r, cn in SERVICES
            ],
            schemas.SERVICES,
        ),
        "invoices": spark.createDataFrame(
            [
                (i, 100 + i % 7, s, money(t), money(p), cur, ts("2024-05-01"), ts("2024-05-15"), None)
                for i, s, t, p, cur in INVOICES
            ],
            schemas.INVOICES,
        ),
        "service_invoices": spark.createDataFrame(SERVICE_INVOICES, schemas.SERVICE_INVOICES),
        "service_fields": spark.createDataFrame(
            [(s, k, v, 0) for s, k, v in SERVICE_FIELDS], schemas.SERVICE_FIELDS
        ),
        "account_transactions": spark.createDataFrame(
            [(i, c, money(a), cur, ty, tt, g, st, ts(d)) for i, c, a, cur, ty, tt, g, st, d in TRANSACTIONS],
            schemas.ACCOUNT_TRANSACTIONS,
        ),
    }
    return BillingTables(frames)
