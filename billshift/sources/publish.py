"""Backups, published run tables and merging changes by key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billshift.functions.columns import null_safe_differs
from billshift.sources.storage import RunFolder


def backup_tables(tables: Mapping[str, DataFrame], root: str, run_id: str) -> DataFrame:
    """Write a compressed copy of every table under ``root/run_id``.

    An existing run id fails before anything is written.  Returns the
    manifest: table_name and the number of rows written.
    """
    spark = next(iter(tables.values())).sparkSession
    folder = RunFolder(spark, root, run_id).open({"mode": "backup", "tables": list(tables)}, resume=False)
    folder.write_many({f"backup_{name}": df for name, df in tables.items()})
    data = [(name, folder.rows(f"backup_{name}")) for name in tables]
    return spark.createDataFrame(data, "table_name string, rows bigint")


def service_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """id and new date_renews of services whose renewal date differs.

    NULL and non-NULL count as different.  Both tables hold the same ids.
    """
    old = before.select("id", F.col("date_renews").alias("_old"))
    new = after.select("id", "date_renews")
    return (
        new.join(old, "id")
        .where(null_safe_differs(F.col("date_renews"), F.col("_old")))
        .select("id", "date_renews")
    )


def merge_service_changes(services: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert a change set into services by id; ids not in services are ignored.

    Only date_renews of matching rows is replaced, so merging the same change
    set twice gives the same table as merging it once.
    """
    patch = changes.select(
        F.col("id").alias("_cid"), F.col("date_renews").alias("_new"), F.lit(True).alias("_hit")
    ).dropDuplicates(["_cid"])
    joined = services.join(patch, services["id"] == patch["_cid"], "left")
    return joined.select(
        *[
            F.when(F.col("_hit").isNotNull(), F.col("_new")).otherwise(F.col(c)).alias(c)
            if c == "date_renews"
            else F.col(c)
            for c in services.columns
        ]
    )
