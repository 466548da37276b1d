"""Sinks for flat tables: replace a table folder, preview rows, load into a relational database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from snapflat.plans.exports import CSV_WRITE_OPTIONS


def write_table(df: DataFrame, path: str, format: str = "parquet", files: int | None = None) -> None:
    """Replace the folder ``path`` with ``df`` as Parquet (Snappy) or CSV (round-trip safe options).

    ``files`` optionally rebalances the output into that many files; by
    default each writing task writes its own file.
    """
    out = df.repartition(files) if files else df
    writer = out.write.mode("overwrite")
    if format == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    elif format == "parquet":
        writer.parquet(path)
    else:
        writer.format(format).save(path)


def preview(df: DataFrame, n: int = 20, truncate: int = 20) -> None:
    """Print ``n`` rows with cells cut to ``truncate`` characters (an operator's eyeball check)."""
    df.show(n, truncate)


def load_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Replace ``table`` in the JDBC database at ``url`` with ``df``."""
    df.write.mode("overwrite").jdbc(url, table, properties=dict(properties or {}))
