"""Package selection jobs (keyword SLC, excluding package 3 where noted)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billshift.jobs import EXCLUDE_IDS, KEYWORD
from billshift.jobs.common import tables
from billshift.operators import packages


def match_packages(spark: SparkSession, source: str) -> DataFrame:
    """Packages with a name containing the keyword in any language."""
    return packages.match_packages(tables(spark, source, "package_names")["package_names"], KEYWORD)


def package_summary(spark: SparkSession, source: str) -> DataFrame:
    """The matched ids as one ascending list, and their count."""
    return packages.package_summary(match_packages(spark, source))


def package_listing(spark: SparkSession, source: str) -> DataFrame:
    """Each matched package with its smallest matching name."""
    return packages.package_listing(tables(spark, source, "package_names")["package_names"], KEYWORD)


def exclude_packages(spark: SparkSession, source: str) -> DataFrame:
    """Matched packages minus the excluded ids; an empty result fails."""
    return packages.require_packages(packages.exclude_packages(match_packages(spark, source), EXCLUDE_IDS))
