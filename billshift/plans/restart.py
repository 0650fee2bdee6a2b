"""Starting a published run again until it completes.

A published run commits each write; starting it again with the same run id
and ``resume=True`` reads the committed tables back and redoes only the rest.
``run_until_complete`` does that after a failure, a bounded number of times.
Failures that would repeat on every attempt (bad parameters, an empty
selection, a restart with other parameters) are raised at once.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from billshift.operators.packages import NoPackagesSelected
from billshift.sources.schemas import SchemaMismatch
from billshift.sources.storage import RunParametersDiffer

R = TypeVar("R")

PERMANENT = (ValueError, NoPackagesSelected, SchemaMismatch, RunParametersDiffer)


def run_until_complete(start: Callable[[bool], R], attempts: int = 3, resume: bool = False) -> R:
    """Call ``start(resume)``; after a failure call ``start(True)`` again."""
    last: BaseException | None = None
    for attempt in range(attempts):
        try:
            return start(resume or attempt > 0)
        except PERMANENT:
            raise
        except Exception as exc:  # a stopped or failed attempt; resume it
            last = exc
    assert last is not None
    raise last
