"""Keeping and publishing the tables of a run.

Small working sets (selected packages, unpaid links, credits) and the
per-service trace are persisted, so each is computed once per run even
though several reports read it; being deterministic, a lost block is simply
recomputed.  Durable writes are kept for what must survive the run: the
backups and the published tables, committed in the run folder so a restart
can resume from them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from billshift.sources.storage import RunFolder

# Compares stored tables with the backup, given (backup, stored tables, parameters): step, total, matched.
Check = Callable[[Mapping[str, DataFrame], Mapping[str, DataFrame], Any], DataFrame]


class Steps:
    def __init__(self, folder: RunFolder | None = None, after_write: Callable[[str], None] | None = None):
        self.folder = folder
        self.after_write = after_write
        self.written: list[str] = []
        self.kept: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Persist a working set for the rest of the run."""
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self.kept.append(df)
        return df

    def publish(self, frames: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write and commit tables (when the run has a folder) and return them.

        Without a folder the frames are returned as they are.
        """
        if self.folder is None:
            return dict(frames)
        already = {name for name in frames if self.folder.done(name)}
        out = self.folder.write_many(frames)
        for name in frames:
            if name not in already:
                self.written.append(name)
                if self.after_write is not None:
                    self.after_write(name)
        return out

    def backup(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Copy every input table before any change (only for published runs).

        The run then reads the copies, so it works on one consistent version
        of the inputs even if the source keeps changing.
        """
        if self.folder is None:
            return dict(tables)
        copies = self.publish({f"backup_{name}": df for name, df in tables.items()})
        return {name: copies[f"backup_{name}"] for name in tables}

    def release(self) -> None:
        """Drop the persisted working sets."""
        for df in self.kept:
            df.unpersist()
        self.kept.clear()
