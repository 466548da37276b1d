"""Joins over the five flat tables, taking the tables themselves.

``tables`` maps the published names (``institutions``, ``associated_institutions``,
``roles``, ``publishers``, ``publisher_roles``) to DataFrames, so the joins run
equally on freshly built tables or on tables read back from storage.  Keys
compare exactly and inner joins drop dangling keys; tables are bags, so
repeated rows multiply.  The physical strategy is left to adaptive execution.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSOCIATE_ATTRIBUTES = ("country_code", "display_name", "relationship", "type")


def institution_publishers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Which institution is which publisher, by name: institutions ⋈ roles ⋈ publishers."""
    t1 = tables["institutions"].select("institution_key", F.col("display_name").alias("institution_name"))
    t3 = tables["roles"].select("institution_key", "role_id")
    t4 = tables["publishers"].select(F.col("publisher_key").alias("role_id"), F.col("display_name").alias("publisher_name"))
    joined = t1.join(t3, "institution_key").join(t4, "role_id")
    return joined.select("institution_key", "institution_name", F.col("role_id").alias("publisher_key"), "publisher_name")


def publisher_institutions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Institutions named by publishers' roles, with the role's works: publishers ⋈ publisher_roles ⋈ institutions."""
    t4 = tables["publishers"].select("publisher_key", F.col("display_name").alias("publisher_name"))
    t5 = tables["publisher_roles"].select("publisher_key", F.col("institution_id").alias("institution_key"), "works_count")
    t1 = tables["institutions"].select("institution_key", F.col("display_name").alias("institution_name"))
    joined = t4.join(t5, "publisher_key").join(t1, "institution_key")
    return joined.select("publisher_key", "publisher_name", "institution_key", "institution_name", "works_count")


def institution_associations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each institution with the prefixed attributes of its associated institutions."""
    t1 = tables["institutions"].select("institution_key", F.col("display_name").alias("institution_name"))
    t2 = tables["associated_institutions"].select(
        "institution_key", *[F.col(c).alias(f"associated_{c}") for c in ASSOCIATE_ATTRIBUTES])
    return t1.join(t2, "institution_key")


def dangling_publisher_roles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Publisher keys named by institution publisher roles that match no publisher row."""
    keys = tables["publishers"].select(F.col("publisher_key").alias("role_id")).where(
        F.col("role_id").isNotNull()).distinct()
    dangling = tables["roles"].join(keys, "role_id", "left_anti")
    return dangling.groupBy("role_id").agg(
        F.count(F.lit(1)).alias("roles"), F.countDistinct("institution_key").alias("institutions"))


def dangling_institution_roles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Institution keys named by publishers' ``institution`` roles that match no institution row."""
    t5 = tables["publisher_roles"].where(F.col("role") == "institution")
    keys = tables["institutions"].select(F.col("institution_key").alias("institution_id")).where(
        F.col("institution_id").isNotNull()).distinct()
    dangling = t5.join(keys, "institution_id", "left_anti")
    return dangling.groupBy("institution_id").agg(
        F.count(F.lit(1)).alias("roles"), F.countDistinct("publisher_key").alias("publishers"))


def mutual_links(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Institution-publisher pairs claimed by either side, with who claims them.

    Both claim sets are tagged and unioned; one aggregation per pair (with a
    map-side partial step) replaces a full outer join.
    """
    by_inst = tables["roles"].select(
        "institution_key", F.col("role_id").alias("publisher_key"), F.lit(True).alias("i"), F.lit(False).alias("p"))
    by_pub = tables["publisher_roles"].where(F.col("role") == "institution").select(
        F.col("institution_id").alias("institution_key"), "publisher_key", F.lit(False).alias("i"), F.lit(True).alias("p"))
    claims = by_inst.unionByName(by_pub).where(F.col("institution_key").isNotNull() & F.col("publisher_key").isNotNull())
    return claims.groupBy("institution_key", "publisher_key").agg(
        F.max("i").alias("claimed_by_institution"), F.max("p").alias("claimed_by_publisher"))


def top_role_publishers(roles: DataFrame, share: float = 0.0075) -> DataFrame:
    """Publisher keys named by at least ``share`` of all institution publisher roles, with their counts.

    Counts per key combine map-side before the shuffle (a hot key costs one
    partial row per task); the total is a scalar subquery over those counts,
    which reuses the same shuffle.  Counts are exact.
    """
    counts = roles.groupBy("role_id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    top = counts.where(F.col("role_id").isNotNull() & (F.col("n") >= total * F.lit(share)))
    return top.select("role_id", F.col("n").alias("estimated_roles"))
