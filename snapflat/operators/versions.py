"""Latest version per key.

Snapshot rows repeat ids across partitions; the current version of a key is the
row with the latest ``updated_date``, then the latest ``ingested_at``, then the
greatest ``id``.  The choice is one ``max`` over a struct whose leading fields
are the ordering columns: an ordinary aggregate with a map-side partial step,
so even a key holding a large share of the rows is reduced before the shuffle
(no window has to sort a whole key in one task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapflat.functions.keys import short_key

VERSION_ORDER = ("updated_date", "ingested_at", "id")


def latest_by_key(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """One row per non-null ``key``: the row that is greatest by ``order``, with ``carry`` columns.

    Ties left after ``order`` are broken by the carried values, which is
    deterministic; exact repeats collapse to one row.
    """
    rest = [c for c in carry if c not in order and c != key]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_v")
    picked = df.where(F.col(key).isNotNull()).groupBy(key).agg(best)
    return picked.select(key, *[F.col("_v").getField(c).alias(c) for c in list(order) + rest])


def current_versions(docs: DataFrame, key_name: str, carry: Sequence[str]) -> DataFrame:
    """Current version of each entity document, keyed by the short key of ``id``."""
    keyed = docs.withColumn(key_name, short_key("id"))
    return latest_by_key(keyed, key_name, VERSION_ORDER, carry)


INSTITUTION_CURRENT_COLUMNS = [
    "institution_key",
    "id",
    "display_name",
    "type",
    "country_code",
    "country_id",
    "cited_by_count",
    "works_count",
    "updated_date",
    "ingested_at",
]

PUBLISHER_CURRENT_COLUMNS = [
    "publisher_key",
    "id",
    "display_name",
    "parent_key",
    "hierarchy_level",
    "cited_by_count",
    "works_count",
    "updated_date",
]


def current_institution_docs(docs: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Current institution rows: the published columns plus ``extra`` document columns."""
    carry = [c for c in INSTITUTION_CURRENT_COLUMNS[1:] if c in docs.columns] + [
        c for c in extra if c not in INSTITUTION_CURRENT_COLUMNS
    ]
    cur = current_versions(docs, "institution_key", carry)
    return cur.select("institution_key", *[c for c in INSTITUTION_CURRENT_COLUMNS[1:] + list(extra) if c in cur.columns])


def current_institutions(docs: DataFrame) -> DataFrame:
    """The current-institutions table (one row per short key)."""
    return current_institution_docs(docs).select(*INSTITUTION_CURRENT_COLUMNS)


def current_publisher_docs(docs: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Current publisher rows with ``parent_key`` and ``extra`` document columns."""
    base = ["id", "display_name", "parent_publisher", "hierarchy_level", "cited_by_count", "works_count", "updated_date", "ingested_at"]
    cur = current_versions(docs, "publisher_key", base + [c for c in extra if c not in base])
    cur = cur.withColumn("parent_key", short_key("parent_publisher"))
    return cur.select(*PUBLISHER_CURRENT_COLUMNS, *[c for c in extra if c not in PUBLISHER_CURRENT_COLUMNS])


def current_publishers(docs: DataFrame) -> DataFrame:
    """The current-publishers table (one row per short key)."""
    return current_publisher_docs(docs).select(*PUBLISHER_CURRENT_COLUMNS)
