"""Run parameters, validated before any Spark job starts."""

from __future__ import annotations

import datetime as dt
from dataclasses import asdict, dataclass

from billshift.functions.columns import normalize_keyword

DEFAULT_AS_OF = "2026-07-01 00:00:00"


def _check_days(days: object) -> int:
    if isinstance(days, bool) or not isinstance(days, int):
        raise ValueError(f"days must be an integer, got {days!r}")
    if days == 0:
        raise ValueError("days must not be 0")
    return days


def _check_as_of(as_of: object) -> dt.datetime:
    if isinstance(as_of, dt.datetime):
        return as_of
    try:
        return dt.datetime.fromisoformat(str(as_of))
    except ValueError:
        raise ValueError(f"as_of is not a date-time: {as_of!r}") from None


@dataclass(frozen=True)
class ExtensionParams:
    """Select packages by keyword, repair, then shift eligible renewals."""

    keyword: str | None = "SLC"
    exclude_ids: tuple[int, ...] = ()
    days: int = 7
    as_of: str = DEFAULT_AS_OF
    fix_unpaid: bool = True
    fix_abnormal: bool = True
    per_link_credits: bool = False

    def validate(self) -> "ExtensionParams":
        _check_days(self.days)
        _check_as_of(self.as_of)
        for value in self.exclude_ids:
            if isinstance(value, bool) or not isinstance(value, int):
                raise ValueError(f"excluded package ids must be integers, got {value!r}")
        if self.keyword is not None and not isinstance(self.keyword, str):
            raise ValueError(f"keyword must be text, got {self.keyword!r}")
        return self

    @property
    def search(self) -> str:
        return normalize_keyword(self.keyword)

    def record(self) -> dict:
        return {"mode": "extend", **asdict(self)}


@dataclass(frozen=True)
class CompensationParams:
    """Select services by keyword and server-id range, then shift them."""

    keyword: str | None = "SLC"
    server_min: int = 10
    server_max: int = 20
    days: int = 7
    as_of: str = DEFAULT_AS_OF

    def validate(self) -> "CompensationParams":
        _check_days(self.days)
        _check_as_of(self.as_of)
        for name in ("server_min", "server_max"):
            value = getattr(self, name)
            if isinstance(value, bool) or not isinstance(value, int) or value < 0:
                raise ValueError(f"{name} must be a non-negative integer, got {value!r}")
        if self.server_min > self.server_max:
            raise ValueError("server_min must not be larger than server_max")
        if self.keyword is not None and not isinstance(self.keyword, str):
            raise ValueError(f"keyword must be text, got {self.keyword!r}")
        return self

    @property
    def search(self) -> str:
        return normalize_keyword(self.keyword)

    def record(self) -> dict:
        return {"mode": "compensate", **asdict(self)}
