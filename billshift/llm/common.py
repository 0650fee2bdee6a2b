"""Helpers shared by the corpus operators."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from billshift.sources.storage import new_run_id, shared_root


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/documents.parquet")


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage: what follows survives lost executors without
    computing ``df`` again, and every later read sees the same rows.
    """
    spark = df.sparkSession
    path = shared_root(spark, "corpus", new_run_id(name))
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def range_bucket(df: DataFrame, column: str, buckets: int) -> Column:
    """The number of the range that ``column`` falls in, in ascending order.

    The cuts are approximate quantiles, so ranges hold about as many rows
    each however the values are spread; only the cuts reach the driver.
    Equal values share a range; nulls are in range -1.
    """
    value = F.col(column).cast("double")
    steps = max(1, (max(2, buckets) - 1).bit_length())
    shares = [i / 2**steps for i in range(1, 2**steps)]
    cuts = df.agg(F.percentile_approx(value, shares, 20 * 2**steps)).first()[0] or []
    cuts = F.array(*[F.lit(float(x)) for x in cuts or [0.0] * len(shares)])
    halves = F.array(*[F.lit(2**i) for i in reversed(range(steps))])
    found = F.aggregate(
        halves, F.lit(0), lambda at, step: at + F.when(F.element_at(cuts, at + step) <= value, step).otherwise(0)
    )
    return F.when(value.isNull(), F.lit(-1)).otherwise(found)


def sample_labels(labels: DataFrame, label: str, merge: Callable[[str], Column], rows: int) -> DataFrame:
    """About ``rows`` ids with their label, chosen by a hash of the id; ``merge`` settles repeated ids."""
    labels = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id").agg(merge(label).alias(label))
    share = rows / max(1, labels.count())
    position = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) / (1 << 20)
    return labels.where(position < share)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this library to the executors, once per application, for code that runs in Python there."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parents[1]
    archive = shutil.make_archive(tempfile.mkdtemp() + f"/{package.name}", "zip", package.parent, package.name)
    context.addPyFile(archive)
    _shipped.add(context.applicationId)


def map_rows(df: DataFrame, rows: Callable[[Iterator[dict]], Iterable[tuple]], schema: str, batch: int = 2000) -> DataFrame:
    """Apply a generator over each partition's rows, moved in Arrow batches.

    ``rows`` gets the partition's batches as dicts of column lists and yields
    output tuples, which are sent on in batches of about 16 MB at most.
    """
    ship_package(df.sparkSession)
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        size = 0
        for row in rows(b.to_pydict() for b in batches):
            out.append(row)
            size += sum(len(x) for x in row if isinstance(x, (bytes, str)))
            if len(out) >= batch or size > 1 << 24:
                yield _batch(out, arrow)
                out, size = [], 0
        if out:
            yield _batch(out, arrow)

    return df.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(values, type=field.type) for values, field in zip(zip(*rows), schema)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
