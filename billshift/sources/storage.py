"""Run folders: where a run writes its tables, and how it resumes.

Layout under ``<root>/<run_id>/``:

* ``_claim``    an empty file, created first; the file system lets only one
                start create it, so of two with the same id one fails.
* ``_run``      one row with the run's parameters and its start.
* ``_commits``  the commit log, one small Parquet file appended per
                completed write: ``(name, path, rows)``.
* ``<name>/attempt-<token>``  the data of each write.  A stopped write
                leaves an attempt that no commit names; a restart writes a
                new attempt instead of touching the old one.

A write is complete only once its commit row exists, so a restarted run
reads committed tables back and redoes only the rest.  Inputs are never
written to.  The shared folder comes from the session (``spark.checkpoint.dir``)
unless the caller names one.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("rows", T.LongType(), True),
        T.StructField("committed_at", T.TimestampNTZType(), True),
    ]
)


RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("params", T.StringType(), False),
        T.StructField("started_at", T.TimestampNTZType(), True),
    ]
)


class RunExists(RuntimeError):
    """A run with this id already exists and resuming was not asked for."""


class RunParametersDiffer(RuntimeError):
    """A restart used parameters other than those the run started with."""


def shared_root(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return "/".join([base.rstrip("/"), *parts])


def new_run_id(prefix: str = "run") -> str:
    """A fresh, sortable run id."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{prefix}-{stamp}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet dataset can be opened at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it exists. Of several callers at the same moment one succeeds."""
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    system = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    try:
        if system.getScheme() == "file":
            # Hadoop's local file system looks first and creates then, which isn't exclusive.
            local = jvm.java.io.File(file.toUri().getPath())
            local.getParentFile().mkdirs()
            return local.createNewFile()
        system.create(file, False).close()
        return True
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName() or system.exists(file):
            return False
        raise


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass
class RunFolder:
    """One run's folder with its commit log."""

    spark: SparkSession
    root: str
    run_id: str
    commits: dict[str, tuple[str, int | None]] = field(default_factory=dict)

    @property
    def path(self) -> str:
        return f"{self.root.rstrip('/')}/{self.run_id}"

    def open(self, params: dict, resume: bool) -> "RunFolder":
        """Create the run, or reopen it when ``resume`` is set.

        Reopening checks that the parameters are the ones the run began with.
        A start that was stopped before it wrote them can be resumed as well.
        """
        record = json.dumps(params, sort_keys=True, default=str)
        run_path = f"{self.path}/_run"
        if path_exists(self.spark, run_path):
            if not resume:
                raise RunExists(f"run {self.run_id} already exists under {self.root}")
            stored = self.spark.read.parquet(run_path).first()["params"]
            if stored != record:
                raise RunParametersDiffer(f"run {self.run_id} was started with {stored}")
        else:
            if not claim(self.spark, f"{self.path}/_claim") and not resume:
                raise RunExists(f"run {self.run_id} was already started under {self.root}")
            frame = self.spark.createDataFrame([(self.run_id, record, now())], RUN_SCHEMA)
            frame.coalesce(1).write.mode("append").parquet(run_path)
        self.commits = self._read_commits()
        return self

    def parameters(self) -> dict:
        """The parameters that the run was started with."""
        return json.loads(self.spark.read.parquet(f"{self.path}/_run").first()["params"])

    def _read_commits(self) -> dict[str, tuple[str, int | None]]:
        log = f"{self.path}/_commits"
        if not path_exists(self.spark, log):
            return {}
        rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(log).collect()
        return {r["name"]: (r["path"], r["rows"]) for r in rows}

    def done(self, name: str) -> bool:
        return name in self.commits

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.commits[name][0])

    def rows(self, name: str) -> int | None:
        return self.commits[name][1]

    def write(
        self,
        name: str,
        df: DataFrame,
        compression: str = "zstd",
        count_rows: bool = True,
    ) -> DataFrame:
        """Write ``df`` once under this run and return it read back.

        A table already committed is read back instead of written again.
        """
        return self.write_many({name: df}, compression=compression, count_rows=count_rows)[name]

    def write_many(
        self,
        frames: Mapping[str, DataFrame],
        compression: str = "zstd",
        count_rows: bool = True,
        parallel: int = 4,
    ) -> dict[str, DataFrame]:
        """Write several independent tables and commit them together.

        The writes are submitted from a few driver threads so that small
        tables do not wait for each other; Spark runs the jobs side by side.
        One commit row per table is appended in a single write, so either
        all of them count as done or none does.
        """
        pending = [(n, df) for n, df in frames.items() if not self.done(n)]

        def one(item: tuple[str, DataFrame]) -> tuple[str, str, int | None]:
            name, df = item
            target = f"{self.path}/{name}/attempt-{uuid.uuid4().hex[:12]}"
            df.write.mode("errorifexists").option("compression", compression).parquet(target)
            rows = self.spark.read.parquet(target).count() if count_rows else None
            return name, target, rows

        if pending:
            if len(pending) == 1:
                results = [one(pending[0])]
            else:
                with ThreadPoolExecutor(max_workers=min(parallel, len(pending))) as pool:
                    results = list(pool.map(one, pending))
            at = now()
            entry = self.spark.createDataFrame(
                [(name, target, rows, at) for name, target, rows in results], COMMIT_SCHEMA
            )
            entry.coalesce(1).write.mode("append").parquet(f"{self.path}/_commits")
            for name, target, rows in results:
                self.commits[name] = (target, rows)
        return {name: self.read(name) for name in frames}

    def alias(self, name: str, existing: str) -> DataFrame:
        """Commit ``name`` as the already written table ``existing``.

        Used when a step leaves a table unchanged, so no copy is written.
        """
        if not self.done(name):
            path, rows = self.commits[existing]
            entry = self.spark.createDataFrame(
                [(name, path, rows, now())],
                COMMIT_SCHEMA,
            )
            entry.coalesce(1).write.mode("append").parquet(f"{self.path}/_commits")
            self.commits[name] = (path, rows)
        return self.read(name)

    def manifest(self, names: list[str]) -> DataFrame:
        """table_name and rows of committed tables, in the given order."""
        data = [(n, self.commits[n][1]) for n in names if n in self.commits]
        return self.spark.createDataFrame(data, "table_name string, rows bigint")


def open_run(spark: SparkSession, root: str, run_id: str) -> RunFolder:
    """Reopen a finished or stopped run for reading its committed tables."""
    folder = RunFolder(spark, root, run_id)
    folder.commits = folder._read_commits()
    return folder


# The parameters of a run that its history shows.
SHOWN = "mode string, keyword string, exclude_ids array<bigint>, server_min int, server_max int, days int, fix_unpaid boolean, fix_abnormal boolean"


def run_records(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Every run under ``root`` as rows of ``runs`` and ``run_commits``.

    All run folders are read at once; run ids are text here.
    """
    started = spark.read.schema(RUN_SCHEMA).parquet(f"{root.rstrip('/')}/*/_run")
    runs = started.select("run_id", "started_at", F.from_json("params", SHOWN).alias("p")).select("run_id", "started_at", "p.*")
    for name in ("fix_unpaid", "fix_abnormal"):
        runs = runs.withColumn(name, F.when(F.col("mode") == "compensate", False).otherwise(F.col(name)))
    commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{root.rstrip('/')}/*/_commits")
    table = F.when(F.col("name") == "audit", "audit_log").otherwise(F.col("name"))
    return runs, commits.select(
        F.regexp_extract("_metadata.file_path", "([^/]+)/_commits/", 1).alias("run_id"),
        table.alias("table_name"),
        "committed_at",
        F.col("rows").alias("row_count"),
    )
