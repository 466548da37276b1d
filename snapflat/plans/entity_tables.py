"""Flat tables built straight from the landed document tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflat.functions.keys import short_key
from snapflat.operators import entities
from snapflat.operators.versions import current_institutions as _current_institutions
from snapflat.operators.versions import current_publishers as _current_publishers
from snapflat.plans.common import institution_docs, publisher_docs
from snapflat.plans.sql_parts import CURRENT_INSTITUTION_ROWS_SQL, CURRENT_PUBLISHER_ROWS_SQL

INST_T1_COLUMNS = ["id"] + entities.INSTITUTION_COLUMNS


def institutions_table(spark: SparkSession, base: str) -> DataFrame:
    """Short key and seven top-level attributes of every institution document."""
    return entities.institutions(institution_docs(spark, base, INST_T1_COLUMNS))


INSTITUTIONS_TABLE_SQL = """
SELECT string_split(id, '.org/')[-1] AS institution_key, display_name, cited_by_count, country_code,
       country_id, created_date, relationship, works_count
FROM institution_docs
"""


def associated_institutions_table(spark: SparkSession, base: str) -> DataFrame:
    """One row per associated-institution element, with the parent's short key."""
    return entities.associated_institutions(institution_docs(spark, base, ["id", "associated_institutions"]))


ASSOCIATED_INSTITUTIONS_TABLE_SQL = """
SELECT string_split(id, '.org/')[-1] AS institution_key, e.country_code, e.display_name, e.relationship, e.type
FROM (SELECT id, unnest(associated_institutions) AS e FROM institution_docs)
"""


def institution_publisher_roles(spark: SparkSession, base: str) -> DataFrame:
    """Which institutions are also publishers, and under which publisher key."""
    return entities.institution_publisher_roles(institution_docs(spark, base, ["id", "roles"]))


INSTITUTION_PUBLISHER_ROLES_SQL = """
SELECT string_split(id, '.org/')[-1] AS institution_key, string_split(e.id, '.org/')[-1] AS role_id, e.role
FROM (SELECT id, unnest(roles) AS e FROM institution_docs)
WHERE e.role = 'publisher'
"""


def publishers_table(spark: SparkSession, base: str) -> DataFrame:
    """Short key, citation count and name of every publisher document."""
    return entities.publishers(publisher_docs(spark, base, ["id", "cited_by_count", "display_name"]))


PUBLISHERS_TABLE_SQL = """
SELECT string_split(id, '.org/')[-1] AS publisher_key, cited_by_count, display_name FROM publisher_docs
"""


def publisher_roles_table(spark: SparkSession, base: str) -> DataFrame:
    """Every role of every publisher, with the role's short id and own work count."""
    return entities.publisher_roles(publisher_docs(spark, base, ["id", "roles"]))


PUBLISHER_ROLES_TABLE_SQL = """
SELECT string_split(id, '.org/')[-1] AS publisher_key, string_split(e.id, '.org/')[-1] AS institution_id,
       e.role, e.works_count
FROM (SELECT id, unnest(roles) AS e FROM publisher_docs)
"""


def institution_counts_by_year_table(spark: SparkSession, base: str) -> DataFrame:
    """Yearly counts of each institution as a child table."""
    return entities.institution_counts_by_year(institution_docs(spark, base, ["id", "counts_by_year"]))


INSTITUTION_COUNTS_BY_YEAR_TABLE_SQL = """
SELECT string_split(id, '.org/')[-1] AS institution_key, e.year, e.works_count, e.cited_by_count
FROM (SELECT id, unnest(counts_by_year) AS e FROM institution_docs)
"""


def institution_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Acronyms and alternative names as one child table of name variants."""
    return entities.institution_name_variants(
        institution_docs(spark, base, ["id", "display_name_acronyms", "display_name_alternatives"])
    )


INSTITUTION_NAME_VARIANTS_SQL = """
SELECT string_split(id, '.org/')[-1] AS institution_key, 'acronym' AS name_kind, n AS name
FROM (SELECT id, unnest(display_name_acronyms) AS n FROM institution_docs)
UNION ALL
SELECT string_split(id, '.org/')[-1], 'alternative', n
FROM (SELECT id, unnest(display_name_alternatives) AS n FROM institution_docs)
"""


def institution_geo_table(spark: SparkSession, base: str) -> DataFrame:
    """Location struct of each institution document as plain columns."""
    return entities.institution_geo(institution_docs(spark, base, ["id", "geo"]))


INSTITUTION_GEO_TABLE_SQL = """
SELECT string_split(id, '.org/')[-1] AS institution_key, geo.city AS city, geo.region AS region,
       geo.country_code AS geo_country_code, geo.latitude AS latitude, geo.longitude AS longitude
FROM institution_docs
"""


def current_institutions(spark: SparkSession, base: str) -> DataFrame:
    """Newest version of each institution by short key."""
    cols = ["id", "display_name", "type", "country_code", "country_id", "cited_by_count", "works_count",
            "updated_date", "ingested_at"]
    return _current_institutions(institution_docs(spark, base, cols))


CURRENT_INSTITUTIONS_SQL = f"""
SELECT institution_key, id, display_name, type, country_code, country_id, cited_by_count, works_count,
       updated_date, ingested_at
FROM ({CURRENT_INSTITUTION_ROWS_SQL})
"""


def current_publishers(spark: SparkSession, base: str) -> DataFrame:
    """Newest version of each publisher by short key."""
    cols = ["id", "display_name", "parent_publisher", "hierarchy_level", "cited_by_count", "works_count",
            "updated_date", "ingested_at"]
    return _current_publishers(publisher_docs(spark, base, cols))


CURRENT_PUBLISHERS_SQL = f"""
SELECT publisher_key, id, display_name, parent_key, hierarchy_level, cited_by_count, works_count, updated_date
FROM ({CURRENT_PUBLISHER_ROWS_SQL})
"""


def short_entity_keys(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct entity URL in the documents, its short key and how often it occurs."""
    inst = institution_docs(spark, base, ["id", "country_id", "associated_institutions", "roles"])
    pub = publisher_docs(spark, base, ["id", "parent_publisher", "roles"])
    urls = (
        inst.select(F.explode(F.array(
            F.col("id"), F.col("country_id"))).alias("url"))
        .unionByName(inst.select(F.explode("associated_institutions.id").alias("url")))
        .unionByName(inst.select(F.explode("roles.id").alias("url")))
        .unionByName(pub.select(F.explode(F.array(F.col("id"), F.col("parent_publisher"))).alias("url")))
        .unionByName(pub.select(F.explode("roles.id").alias("url")))
    )
    counted = urls.where(F.col("url").isNotNull()).groupBy("url").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.select("url", short_key("url").alias("short_key"), "occurrences")


SHORT_ENTITY_KEYS_SQL = """
WITH urls AS (
  SELECT id AS url FROM institution_docs
  UNION ALL SELECT country_id FROM institution_docs
  UNION ALL SELECT e.id FROM (SELECT unnest(associated_institutions) AS e FROM institution_docs)
  UNION ALL SELECT e.id FROM (SELECT unnest(roles) AS e FROM institution_docs)
  UNION ALL SELECT id FROM publisher_docs
  UNION ALL SELECT parent_publisher FROM publisher_docs
  UNION ALL SELECT e.id FROM (SELECT unnest(roles) AS e FROM publisher_docs)
)
SELECT url, string_split(url, '.org/')[-1] AS short_key, count(*) AS occurrences
FROM urls WHERE url IS NOT NULL GROUP BY url
"""
