"""Built-in column expressions for the billing rules.

Everything here compiles to Catalyst expressions, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_KEYWORD = "SLC"

# Leading ASCII white space, then the longest decimal-number prefix: optional
# sign, digits with an optional fraction (or a bare fraction), optional
# exponent.  This is how the billing database reads text used as a number.
NUMERIC_PREFIX = r"^[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"

# Days per billing period used by the run-ahead rule; months count 30 days.
PERIOD_DAYS = {"day": 1, "week": 7, "month": 30, "year": 365}
# Tolerance added to a billing cycle, and the limit for unknown periods.
RUN_AHEAD_TOLERANCE_DAYS = 30
UNKNOWN_PERIOD_LIMIT_DAYS = 60


def normalize_keyword(keyword: str | None) -> str:
    """NULL or empty keyword means the default location code."""
    return DEFAULT_KEYWORD if keyword is None or keyword == "" else keyword


def keyword_pattern(keyword: str | None) -> str:
    """LIKE pattern matching the keyword anywhere in a text.

    ``%`` and ``_`` inside the keyword keep their wildcard meaning; a
    backslash is escaped so it is matched literally instead of failing.
    """
    return "%" + normalize_keyword(keyword).replace("\\", "\\\\") + "%"


def keyword_like(keyword: Column) -> Column:
    """The lower-case LIKE pattern of each row's keyword, as ``keyword_pattern`` builds it."""
    search = F.when(keyword != "", keyword).otherwise(DEFAULT_KEYWORD)
    return F.lower(F.concat(F.lit("%"), F.replace(search, F.lit("\\"), F.lit("\\\\")), F.lit("%")))


def name_matches(name: Column, keyword: str | None) -> Column:
    """Case-insensitive (Unicode lower case) LIKE match of a name.

    Both sides are lower-cased by Spark, so the folding is the same on each;
    without wildcards Catalyst turns this into a plain substring test.
    """
    return F.like(F.lower(name), F.lower(F.lit(keyword_pattern(keyword))))


def as_timestamp(value: str | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal for the run's reference time.

    The value is passed as text: a Python datetime would be read in the
    host's time zone.  Billing times have no zone, so one that has is refused.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is not None:
        raise ValueError(f"billing times have no time zone: {value.isoformat()}")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def shift_days(ts: Column, days: int | Column) -> Column:
    """Add whole days and keep the time of day (NULL stays NULL)."""
    amount = days if isinstance(days, Column) else F.lit(int(days))
    return F.timestamp_add("DAY", amount, ts)


def calendar_gap(start: Column, end: Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(end), F.to_date(start))


def cycle_limit(period: Column, term: Column) -> Column:
    """Largest allowed gap in days between last renewal and next renewal.

    A known period with a NULL term gives NULL, so the service is never
    counted as running ahead; any other or NULL period gives the fixed
    fallback limit.
    """
    expr = None
    for name, days in PERIOD_DAYS.items():
        value = term * F.lit(days) + F.lit(RUN_AHEAD_TOLERANCE_DAYS)
        expr = F.when(period == name, value) if expr is None else expr.when(period == name, value)
    return expr.otherwise(F.lit(UNKNOWN_PERIOD_LIMIT_DAYS))


def server_number(value: Column) -> Column:
    """Read a text field as a number the way the billing database does.

    The longest numeric prefix after ASCII white space is parsed as a
    double; text without one reads as 0, and NULL stays NULL.
    """
    prefix = F.regexp_extract(value, NUMERIC_PREFIX, 1)
    number = F.coalesce(prefix.try_cast("double"), F.lit(0.0))
    return F.when(value.isNull(), F.lit(None).cast("double")).otherwise(number)


def plain_digits(value: Column) -> Column:
    """True when the text is made only of ASCII digits (at least one)."""
    return F.coalesce(value.rlike("^[0-9]+$"), F.lit(False))


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when the values differ, NULL and non-NULL counting as different."""
    return ~a.eqNullSafe(b)
