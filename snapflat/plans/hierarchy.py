"""Hierarchies, families and merge chains: walks and components over key graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflat.functions.keys import short_key
from snapflat.operators import entities
from snapflat.operators.graph import connected_components, network_weights, walk_to_root
from snapflat.plans.common import current_institutions_with, current_publishers_with, institution_docs, publisher_docs
from snapflat.sources.tables import read_table


def institution_hierarchy_roots(spark: SparkSession, base: str) -> DataFrame:
    """Top-level parent of every current institution, walking ``parent`` associations."""
    cur = current_institutions_with(spark, base, ["associated_institutions"]).cache()
    edges = cur.select(
        "institution_key",
        F.explode(F.filter("associated_institutions",
                           lambda e: (e.getField("relationship") == "parent") & e.getField("id").isNotNull())).alias("e"),
    ).select(F.col("institution_key").alias("key"), short_key(F.col("e.id")).alias("target"))
    parents = edges.groupBy("key").agg(F.min("target").alias("parent"))
    walks = walk_to_root(cur.select(F.col("institution_key").alias("start")), parents)
    return walks.select(
        F.col("start").alias("institution_key"), F.col("end").alias("root_key"), F.col("steps").alias("depth"), "in_loop")


def _association_graph(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Current institutions and those they name as ``node``, and each association as ``a`` naming ``b``."""
    cur = current_institutions_with(spark, base, ["associated_institutions"])
    edges = cur.select(
        F.col("institution_key").alias("a"),
        F.explode(F.filter("associated_institutions", lambda e: e.getField("id").isNotNull())).alias("e"),
    ).select("a", short_key(F.col("e.id")).alias("b"))
    return cur.select(F.col("institution_key").alias("node")).unionByName(edges.select(F.col("b").alias("node"))), edges


def institution_family_components(spark: SparkSession, base: str) -> DataFrame:
    """Families of institutions: connected components of the association graph."""
    return _families(*_association_graph(spark, base))


def institution_network_rank(spark: SparkSession, base: str) -> DataFrame:
    """Weight of every institution in the association network, where links from well-linked ones count for more."""
    return network_weights(*_association_graph(spark, base)).withColumnRenamed("node", "node_key")


def _families(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("node_key"), F.col("component").alias("component_key"), "component_size")


def publisher_family_components(spark: SparkSession, base: str) -> DataFrame:
    """Publisher families: connected components of the parent graph, ignoring edge direction.

    Publishers named only as a parent (no current document of their own) are
    nodes too, flagged by ``has_document``; the component key is the least
    publisher key of the family.
    """
    cur = current_publishers_with(spark, base, [])
    edges = cur.where(F.col("parent_key").isNotNull()).select(
        F.col("publisher_key").alias("a"), F.col("parent_key").alias("b"))
    keys = cur.select(F.col("publisher_key").alias("node"))
    nodes = keys.unionByName(edges.select(F.col("b").alias("node")))
    fam = _families(nodes, edges)
    return fam.join(keys.withColumn("has_document", F.lit(True)).withColumnRenamed("node", "node_key"),
                    "node_key", "left").select(
        F.col("node_key").alias("publisher_key"), F.col("component_key").alias("family_key"),
        F.col("component_size").alias("family_size"), F.coalesce("has_document", F.lit(False)).alias("has_document"))


def _lineage(spark: SparkSession, base: str) -> DataFrame:
    cur = current_publishers_with(spark, base, []).cache()
    parents = cur.where(F.col("parent_key").isNotNull()).select(F.col("publisher_key").alias("key"),
                                                                  F.col("parent_key").alias("parent"))
    walks = walk_to_root(cur.select(F.col("publisher_key").alias("start")), parents)
    return walks.join(cur.withColumnRenamed("publisher_key", "start"), "start")


def publisher_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Chain of parent publishers of each current publisher, up to the top of its hierarchy."""
    return _lineage(spark, base).select(
        F.col("start").alias("publisher_key"),
        F.col("path").alias("ancestors"),
        F.col("end").alias("top_key"),
        F.col("steps").alias("depth"),
        "in_loop",
    )


def publisher_group_totals(spark: SparkSession, base: str) -> DataFrame:
    """Works and citations of each publisher hierarchy, rolled up to its top-level publisher."""
    members = _lineage(spark, base).where(~F.col("in_loop"))
    return members.groupBy(F.col("end").alias("top_key")).agg(
        F.count(F.lit(1)).alias("publishers"),
        F.coalesce(F.sum("works_count"), F.lit(0)).cast("bigint").alias("works"),
        F.coalesce(F.sum("cited_by_count"), F.lit(0)).cast("bigint").alias("citations"),
    )


def hierarchy_level_check(spark: SparkSession, base: str) -> DataFrame:
    """Publishers whose stated hierarchy level disagrees with their depth in the parent chain."""
    lin = _lineage(spark, base)
    bad = lin.where(F.col("in_loop") | F.col("hierarchy_level").isNull()
                    | (F.col("hierarchy_level") != F.col("steps")))
    return bad.select(F.col("start").alias("publisher_key"), F.col("hierarchy_level").alias("stated_level"),
                      F.col("steps").alias("computed_level"))


def _merge_targets(spark: SparkSession, base: str) -> DataFrame:
    """One target per (entity, id): the latest record, ties to the greatest target."""
    recs = read_table(spark, base, "merged_ids", ["merge_date", "entity", "id", "merge_into_id"])
    best = F.max(F.struct("merge_date", "merge_into_id")).getField("merge_into_id")
    return recs.groupBy("entity", "id").agg(best.alias("target"))


def resolve_merged_ids(spark: SparkSession, base: str) -> DataFrame:
    """Final id each retired entity lives on, following merge chains, with loop detection."""
    targets = _merge_targets(spark, base).cache()
    key = F.struct("entity", "id")
    parents = targets.select(key.alias("key"), F.struct("entity", F.col("target").alias("id")).alias("parent"))
    walks = walk_to_root(targets.select(key.alias("start")), parents)
    return walks.select(
        F.col("start.entity").alias("entity"),
        F.col("start.id").alias("id"),
        F.col("end.id").alias("final_id"),
        F.col("steps").alias("hops"),
        "in_loop",
    )


def remap_merged_publisher_roles(spark: SparkSession, base: str) -> DataFrame:
    """Institution publisher roles pointed at the publisher that now holds each merged id."""
    t3 = entities.institution_publisher_roles(institution_docs(spark, base, ["id", "roles"])).where(
        F.col("role_id").isNotNull())
    merged = resolve_merged_ids(spark, base).where(F.col("entity") == "publishers").select(
        F.col("id").alias("role_id"), "final_id", F.lit(True).alias("was_merged"))
    keys = entities.publishers(publisher_docs(spark, base, ["id", "cited_by_count", "display_name"])).select(
        F.col("publisher_key").alias("resolved_id")).where(F.col("resolved_id").isNotNull()).distinct().withColumn(
        "publisher_exists", F.lit(True))
    out = t3.join(merged, "role_id", "left").select(
        "institution_key",
        "role_id",
        F.when(F.col("was_merged"), F.coalesce("final_id", "role_id")).otherwise(F.col("role_id")).alias("resolved_id"),
        F.coalesce("was_merged", F.lit(False)).alias("was_merged"),
    )
    return out.join(keys, "resolved_id", "left").select(
        "institution_key", "role_id", "resolved_id", "was_merged",
        F.coalesce("publisher_exists", F.lit(False)).alias("publisher_exists"))


def merged_ids_with_live_docs(spark: SparkSession, base: str) -> DataFrame:
    """Retired ids that still have documents in the snapshot."""
    retired = read_table(spark, base, "merged_ids", ["entity", "id"]).distinct()
    docs = institution_docs(spark, base, ["id", "updated_date"]).select(
        F.lit("institutions").alias("entity"), short_key("id").alias("id"), "updated_date"
    ).unionByName(publisher_docs(spark, base, ["id", "updated_date"]).select(
        F.lit("publishers").alias("entity"), short_key("id").alias("id"), "updated_date"))
    return docs.join(retired, ["entity", "id"]).groupBy("entity", "id").agg(
        F.count(F.lit(1)).alias("docs"), F.max("updated_date").alias("latest_updated_date"))


MERGED_IDS_WITH_LIVE_DOCS_SQL = """
WITH r AS (SELECT DISTINCT entity, id FROM merged_ids),
d AS (SELECT 'institutions' AS entity, string_split(id, '.org/')[-1] AS id, updated_date FROM institution_docs
      UNION ALL
      SELECT 'publishers', string_split(id, '.org/')[-1], updated_date FROM publisher_docs)
SELECT d.entity, d.id, count(*) AS docs, max(updated_date) AS latest_updated_date
FROM d JOIN r ON d.entity = r.entity AND d.id = r.id GROUP BY 1, 2
"""
