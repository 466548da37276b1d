"""The flat tables with merged entities gone and references pointing to the entity that lives on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflat.operators.entities import INSTITUTION_COLUMNS, PUBLISHER_ROLE, entity_tables
from snapflat.operators.releases import release
from snapflat.operators.versions import current_versions
from snapflat.plans.common import institution_docs, publisher_docs
from snapflat.plans.hierarchy import resolve_merged_ids
from snapflat.functions.keys import short_key
from snapflat.session import fresh_dir

#: Column of each table that refers to an entity, and which entity by role.
REFERENCES = {
    "roles": ("role_id", {PUBLISHER_ROLE: "publishers"}),
    "publisher_roles": ("institution_id", {"institution": "institutions", PUBLISHER_ROLE: "publishers"}),
}
KEYS = {"institutions": "institution_key", "publishers": "publisher_key"}


def _entity(roles: dict[str, str]) -> Column:
    """The entity that a row refers to by its ``role``; null if to none."""
    return F.coalesce(*[F.when(F.col("role") == role, entity) for role, entity in roles.items()])


def merged_tables(institutions: DataFrame, publishers: DataFrame, retired: DataFrame) -> dict[str, DataFrame]:
    """The five flat tables after merges; those with references have the further column ``repointed``.

    ``institutions`` and ``publishers`` are documents, one for each key; ``retired`` has ``entity``, ``id``
    and ``final_id``, the entity that an id lives on as.
    """
    def alive(docs: DataFrame, entity: str) -> DataFrame:
        gone = retired.where(F.col("entity") == entity).select(F.col("id").alias("gone"))
        return docs.join(gone, short_key(docs["id"]) == gone["gone"], "left_anti")

    tables = entity_tables(alive(institutions, "institutions"), alive(publishers, "publishers"))
    targets = retired.select(F.col("entity").alias("_entity"), F.col("id").alias("_id"), "final_id")
    for name, (column, roles) in REFERENCES.items():
        rows = tables[name]
        moved = rows.join(targets, (_entity(roles) == F.col("_entity")) & (rows[column] == F.col("_id")), "left")
        tables[name] = moved.select(*[F.coalesce("final_id", rows[c]).alias(c) if c == column else rows[c] for c in rows.columns],
                                    F.col("final_id").isNotNull().alias("repointed"))
    return tables


def publish_merged(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write :func:`merged_tables` as the next release under ``root`` and check their references.

    Returns per table its rows, those whose reference was replaced, and those whose reference is no published key.
    """
    folder = release(spark, tables, root)
    published = {name: spark.read.parquet(f"{folder}/{name}") for name in tables}
    keys = reduce(DataFrame.unionByName, [
        published[entity].select(F.lit(entity).alias("_entity"), F.col(key).alias("_key")) for entity, key in KEYS.items()])
    counts = []
    for name, rows in published.items():
        repointed = dangling = F.lit(0).cast("long")
        if name in REFERENCES:
            column, roles = REFERENCES[name]
            rows = rows.withColumn("_to", _entity(roles)).join(
                keys, (F.col("_to") == F.col("_entity")) & (F.col(column) == F.col("_key")), "left")
            repointed = F.count_if("repointed")
            dangling = F.count_if(F.col("_to").isNotNull() & F.col(column).isNotNull() & F.col("_key").isNull())
        counts.append(rows.agg(F.count(F.lit(1)).alias("row_count"), repointed.alias("repointed"), dangling.alias("dangling")).select(
            F.lit(name).alias("table_name"), "row_count", "repointed", "dangling"))
    return reduce(DataFrame.unionByName, counts)


def publish_tables_after_merges(spark: SparkSession, base: str) -> DataFrame:
    """Publish the flat tables of the current documents with the merge records applied."""
    institutions = current_versions(institution_docs(spark, base), "institution_key",
                                    ["id", *INSTITUTION_COLUMNS, "associated_institutions", "roles"])
    publishers = current_versions(publisher_docs(spark, base), "publisher_key", ["id", "cited_by_count", "display_name", "roles"])
    retired = resolve_merged_ids(spark, base).where("final_id is not null").select("entity", "id", "final_id")
    return publish_merged(spark, merged_tables(institutions, publishers, retired), fresh_dir(spark, "merged-tables"))
