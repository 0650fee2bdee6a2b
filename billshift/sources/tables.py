"""Scanning the billing tables (one Parquet dataset per table)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billshift.sources.schemas import ALL_SCHEMAS, BILLING_SCHEMAS, check_schema


def table_path(source: str, name: str) -> str:
    """Location of one table under a source folder."""
    return f"{source.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class BillingTables(Mapping[str, DataFrame]):
    """An immutable name-to-DataFrame mapping of billing tables.

    Workflows never change a table in place; ``replace`` returns the next
    version of the mapping with some tables swapped for new DataFrames.
    """

    frames: Mapping[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        try:
            return self.frames[name]
        except KeyError:
            raise KeyError(f"billing table {name!r} was not loaded") from None

    def __iter__(self) -> Iterator[str]:
        return iter(self.frames)

    def __len__(self) -> int:
        return len(self.frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name == "frames":
            raise AttributeError(name)
        try:
            return self.frames[name]
        except KeyError:
            raise AttributeError(name) from None

    def replace(self, **changes: DataFrame) -> "BillingTables":
        return BillingTables({**self.frames, **changes})


def read_table(spark: SparkSession, source: str, name: str, every_file: bool = False) -> DataFrame:
    """Read one table and check its declared columns and types.

    Extra columns are kept; a missing or mistyped declared column raises
    ``SchemaMismatch`` before any data is scanned.  Spark takes a table's
    schema from one of its files; ``every_file`` checks the footers of all,
    which is worth its time once when new data is taken over.
    """
    df = spark.read.parquet(table_path(source, name))
    declared = ALL_SCHEMAS.get(name)
    if declared is not None:
        check_schema(name, df.schema, declared)
        files = df.inputFiles() if every_file else []
        if len(files) > 1:
            with ThreadPoolExecutor(max_workers=16) as pool:
                for file, schema in zip(files, pool.map(lambda f: spark.read.parquet(f).schema, files)):
                    check_schema(f"{name} ({file})", schema, declared)
    return df


def read_tables(
    spark: SparkSession, source: str, names: Iterable[str] | None = None, every_file: bool = False
) -> BillingTables:
    """Read the billing tables under ``source`` (all eight by default)."""
    wanted = list(names) if names is not None else list(BILLING_SCHEMAS)
    return BillingTables({name: read_table(spark, source, name, every_file) for name in wanted})


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and the number of rows, repeats included.

    Each count is a global aggregate (partial counts per task, one final
    row), so no table rows travel to the driver.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_jdbc_tables(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    names: Iterable[str] | None = None,
    partitions: dict[str, tuple[str, int, int, int]] | None = None,
) -> BillingTables:
    """Read the billing tables from a live database over JDBC.

    ``partitions`` maps a table to ``(numeric column, lower bound, upper
    bound, number of partitions)`` so a large table is read by many tasks
    in parallel ranges (for example ``services`` on ``id``).  Every table is
    checked against its declared schema.  Parallel range reads are not one
    consistent snapshot of a changing database; back the tables up first
    (``billshift.sources.publish.backup_tables``) and run on the copy.
    """
    wanted = list(names) if names is not None else list(BILLING_SCHEMAS)
    frames = {}
    for name in wanted:
        spec = (partitions or {}).get(name)
        if spec is None:
            df = spark.read.jdbc(url, name, properties=properties)
        else:
            column, lower, upper, count = spec
            df = spark.read.jdbc(
                url,
                name,
                column=column,
                lowerBound=lower,
                upperBound=upper,
                numPartitions=count,
                properties=properties,
            )
        declared = ALL_SCHEMAS.get(name)
        if declared is not None:
            check_schema(name, df.schema, declared)
        frames[name] = df
    return BillingTables(frames)
