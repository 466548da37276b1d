"""Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<base>/<name>.parquet``; selecting ``columns`` lets the scan prune the rest."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df
