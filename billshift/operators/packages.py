"""Package selection by name keyword.

The package catalog (names and price-plan links) is small and does not grow
with the service data, so its aggregates are cheap; the functions still stay
DataFrame-only so a very wide keyword (``%``) selects every package without
any driver-side list.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billshift.functions.columns import name_matches


class NoPackagesSelected(ValueError):
    """The keyword matched no package, or the exclusions removed them all."""


def matching_names(package_names: DataFrame, keyword: str | None) -> DataFrame:
    """The package_names rows whose name contains the keyword."""
    return package_names.where(name_matches(F.col("name"), keyword))


def match_packages(package_names: DataFrame, keyword: str | None = "SLC") -> DataFrame:
    """Distinct package_id having a name, in any language, that matches."""
    return matching_names(package_names, keyword).select("package_id").distinct()


def package_summary(pkgs: DataFrame) -> DataFrame:
    """One row: ascending comma-separated ids (NULL when empty) and count.

    The list is a report over the bounded package catalog.
    """
    ids = F.sort_array(F.collect_set("package_id"))
    joined = F.array_join(F.transform(ids, lambda x: x.cast("string")), ",")
    return pkgs.agg(
        F.when(F.count("package_id") > 0, joined).alias("package_ids"),
        F.count_distinct("package_id").alias("package_count"),
    )


def package_listing(package_names: DataFrame, keyword: str | None = "SLC") -> DataFrame:
    """Each matched package with its smallest matching name, by package id.

    Names compare lower-cased first and then by exact code points; the name
    is returned as stored.
    """
    smallest = F.min(F.struct(F.lower("name").alias("folded"), F.col("name").alias("name")))
    return (
        matching_names(package_names, keyword)
        .groupBy("package_id")
        .agg(smallest.alias("m"))
        .select("package_id", F.col("m.name").alias("name"))
        .orderBy("package_id")
    )


def exclude_packages(pkgs: DataFrame, exclude_ids: Iterable[int] | DataFrame = ()) -> DataFrame:
    """Remove whole package ids (excluding 3 keeps 13 and 33).

    A literal list becomes an ``IN`` filter that reaches the scan; a
    DataFrame of ids is removed with an anti join.
    """
    if isinstance(exclude_ids, DataFrame):
        excluded = exclude_ids.select(F.col(exclude_ids.columns[0]).cast("bigint").alias("package_id"))
        return pkgs.join(excluded, "package_id", "left_anti")
    ids = sorted({int(i) for i in exclude_ids})
    if not ids:
        return pkgs
    return pkgs.where(~F.col("package_id").isin(ids))


def select_packages(
    package_names: DataFrame,
    keyword: str | None = "SLC",
    exclude_ids: Iterable[int] | DataFrame = (),
) -> DataFrame:
    """Matched packages minus exclusions (no emptiness check)."""
    return exclude_packages(match_packages(package_names, keyword), exclude_ids)


def require_packages(pkgs: DataFrame) -> DataFrame:
    """Fail when the selection is empty, as the workflows require."""
    if pkgs.isEmpty():
        raise NoPackagesSelected("no package is left to work on")
    return pkgs
