"""Generic flattening: parent tables and unnested child tables.

Unnesting is *inner*: a null or empty array gives no row, a null element gives
one row whose fields are null, and repeated elements give repeated rows.  It is
a narrow ``Generate`` per input row, so the tables never shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflat.functions.keys import short_key


def with_key(df: DataFrame, name: str, source: str = "id") -> DataFrame:
    """Append the short key of the ``source`` URL column as ``name``."""
    return df.withColumn(name, short_key(source))


def parent_table(df: DataFrame, key: Column, columns: Sequence[str]) -> DataFrame:
    """Key followed by top-level columns, in order, unchanged."""
    return df.select(key, *[F.col(c) for c in columns])


def child_table(
    df: DataFrame,
    key: Column,
    array: str,
    fields: Mapping[str, Column | str] | None = None,
    where: Column | None = None,
    element_filter=None,
) -> DataFrame:
    """One row per element of ``array``, repeating the parent ``key``.

    ``fields`` maps output names to element fields (a field name or a Column
    built from ``F.col('_e')``); ``None`` keeps the element itself as ``_e``.
    ``element_filter`` (a lambda on the element) filters inside the array before
    the unnest, so dropped elements never become rows; ``where`` filters rows after.
    """
    arr = F.col(array)
    if element_filter is not None:
        arr = F.filter(arr, element_filter)
    exploded = df.select(key, F.explode(arr).alias("_e"))
    if fields is None:
        out = exploded
    else:
        cols = []
        for name, src in fields.items():
            c = F.col("_e").getField(src) if isinstance(src, str) else src
            cols.append(c.alias(name))
        out = exploded.select(exploded.columns[0], *cols)
    return out.where(where) if where is not None else out
