"""Current-state tables kept up to date by merging, and differences between states."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflat.operators import tables as vt
from snapflat.operators.releases import release
from snapflat.operators.versions import INSTITUTION_CURRENT_COLUMNS, VERSION_ORDER, current_institutions, latest_by_key
from snapflat.plans.common import institution_docs
from snapflat.plans.sql_parts import CURRENT_INSTITUTION_ROWS_SQL
from snapflat.session import fresh_dir

_DOC_COLUMNS = ["id", "display_name", "type", "country_code", "country_id", "cited_by_count", "works_count",
                "updated_date", "ingested_at"]
#: Every so many merges, the current table is written as a whole.
COMPACT_AFTER = 50
_COMPARED = ["display_name", "type", "country_code", "cited_by_count", "works_count"]


def snapshot_diff(spark: SparkSession, base: str, before: dt.date = dt.date(2023, 9, 1)) -> DataFrame:
    """Institutions added or changed between the state as of ``before`` and the latest state."""
    docs = institution_docs(spark, base, _DOC_COLUMNS)
    a = current_institutions(docs.where(F.col("updated_date") <= F.lit(before)))
    b = current_institutions(docs)
    a = a.select("institution_key", *[F.col(c).alias(f"a_{c}") for c in _COMPARED], F.lit(True).alias("in_a"))
    j = b.join(a, "institution_key", "left")
    changed = None
    for c in _COMPARED:
        d = ~F.col(c).eqNullSafe(F.col(f"a_{c}"))
        changed = d if changed is None else changed | d
    status = F.when(F.col("in_a").isNull(), "added").when(changed, "changed")
    return j.select(
        "institution_key", status.alias("status"),
        F.col("a_cited_by_count").alias("cited_before"), F.col("cited_by_count").alias("cited_after"),
        F.col("a_works_count").alias("works_before"), F.col("works_count").alias("works_after"),
    ).where(F.col("status").isNotNull())


def read_current(spark: SparkSession, table_root: str) -> DataFrame:
    """The table that :func:`maintain_current_institutions` keeps: the winning row of every key over all merges."""
    rows = spark.read.parquet(*[f"{folder}/rows" for folder in _merges(spark, table_root)])
    return latest_by_key(rows, "institution_key", VERSION_ORDER, INSTITUTION_CURRENT_COLUMNS[1:]).select(*INSTITUTION_CURRENT_COLUMNS)


def _merges(spark: SparkSession, table_root: str) -> list[str]:
    """Folders of the newest compacted table and of the merges after it."""
    numbers = vt.versions(spark, table_root)
    whole = max((n for n in numbers if n % COMPACT_AFTER == 0), default=0)
    return [vt.version_path(table_root, n) for n in numbers if n >= whole]


def maintain_current_institutions(spark: SparkSession, docs: DataFrame, table_root: str, cut: dt.date) -> DataFrame:
    """Build the current table from rows up to ``cut``, then merge each later partition in date order.

    A merge adds the winning rows of files not merged yet and the names of those files, in one step,
    so a file counts once whenever it lands: late, for a date before the cut or for one that was merged
    already.  Nothing is rewritten but for every ``COMPACT_AFTER``-th merge, which also keeps the number
    of folders to read small.  An incoming row replaces a stored one only when it wins the version order.
    Returns the current table.
    """
    numbers = vt.versions(spark, table_root)
    if numbers:
        files = spark.read.parquet(*[f"{folder}/files" for folder in _merges(spark, table_root)])
        docs = docs.join(files, ["source_file", "updated_date"], "left_anti")
    early = F.col("updated_date") <= F.lit(cut)
    later = [r[0] for r in docs.where(~early).select("updated_date").distinct().orderBy("updated_date").collect()]
    steps = [] if numbers and docs.where(early).isEmpty() else [early]
    for landed in steps + [F.col("updated_date") == F.lit(date) for date in later]:
        new = docs.where(landed)
        number = numbers[-1] + 1 if numbers else 0
        rows, files = current_institutions(new), new.select("source_file", "updated_date").distinct()
        if number and number % COMPACT_AFTER == 0:
            held = _merges(spark, table_root)
            rows = latest_by_key(read_current(spark, table_root).unionByName(rows), "institution_key", VERSION_ORDER,
                                 INSTITUTION_CURRENT_COLUMNS[1:])
            files = files.unionByName(spark.read.parquet(*[f"{folder}/files" for folder in held])).distinct()
        release(spark, {"rows": rows, "files": files}, table_root, number)
        numbers.append(number)
    return read_current(spark, table_root)


def upsert_institution_partition(spark: SparkSession, base: str, cut: dt.date = dt.date(2023, 10, 1)) -> DataFrame:
    """Current institutions maintained by merging each partition after ``cut`` into the written table."""
    docs = institution_docs(spark, base, [*_DOC_COLUMNS, "source_file"])
    return maintain_current_institutions(spark, docs, fresh_dir(spark, "current-institutions"), cut)


SNAPSHOT_DIFF_SQL = f"""
WITH b AS ({CURRENT_INSTITUTION_ROWS_SQL}),
a AS ({CURRENT_INSTITUTION_ROWS_SQL.replace("FROM institution_docs WHERE", "FROM institution_docs WHERE updated_date <= DATE '2023-09-01' AND")})
SELECT b.institution_key,
       CASE WHEN a.institution_key IS NULL THEN 'added' ELSE 'changed' END AS status,
       a.cited_by_count AS cited_before, b.cited_by_count AS cited_after,
       a.works_count AS works_before, b.works_count AS works_after
FROM b LEFT JOIN a ON a.institution_key = b.institution_key
WHERE a.institution_key IS NULL OR a.display_name IS DISTINCT FROM b.display_name OR a.type IS DISTINCT FROM b.type
   OR a.country_code IS DISTINCT FROM b.country_code OR a.cited_by_count IS DISTINCT FROM b.cited_by_count
   OR a.works_count IS DISTINCT FROM b.works_count
"""
