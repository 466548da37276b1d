"""Shared loaders for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapflat.operators.versions import current_institution_docs, current_publisher_docs
from snapflat.sources.tables import read_table


def institution_docs(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base, "institution_docs", columns)


def publisher_docs(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base, "publisher_docs", columns)


def changes(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base, "institution_changes", columns)


_VERSION_COLUMNS = ["id", "updated_date", "ingested_at"]


def current_institutions_with(spark: SparkSession, base: str, extra: list[str]) -> DataFrame:
    """Current institution versions carrying ``extra`` columns of the same row."""
    cols = list(dict.fromkeys(_VERSION_COLUMNS + ["display_name", "type", "country_code", "country_id",
                                                  "cited_by_count", "works_count"] + extra))
    return current_institution_docs(institution_docs(spark, base, cols), extra)


def current_publishers_with(spark: SparkSession, base: str, extra: list[str]) -> DataFrame:
    cols = list(dict.fromkeys(_VERSION_COLUMNS + ["display_name", "parent_publisher", "hierarchy_level",
                                                  "cited_by_count", "works_count"] + extra))
    return current_publisher_docs(publisher_docs(spark, base, cols), extra)
