"""Joins between the flat tables and the checks on the keys they share.

Join strategy is left to adaptive execution: a side that turns out small at
run time is broadcast, and skewed keys (a few publishers and institutions are
named by very many roles) are split by the skew-join rule.  Nothing is
broadcast on a guess.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflat.functions.keys import short_key
from snapflat.functions.norm import clean_code
from snapflat.operators import entities, joins
from snapflat.plans.common import current_institutions_with, current_publishers_with, institution_docs, publisher_docs
from snapflat.plans.sql_parts import CURRENT_INSTITUTION_ROWS_SQL, CURRENT_PUBLISHER_ROWS_SQL, T1_SQL, T2_SQL, T3_SQL, T4_SQL, T5_SQL


class _LazyTables(dict):
    """The five flat tables of a data folder, each built only when a join asks for it."""

    def __init__(self, spark, base):
        super().__init__()
        self._make = {"institutions": _t1, "associated_institutions": _t2, "roles": _t3, "publishers": _t4,
                      "publisher_roles": _t5}
        self._args = (spark, base)

    def __missing__(self, name):
        self[name] = self._make[name](*self._args)
        return self[name]


def _tables(spark, base):
    return _LazyTables(spark, base)


def _t1(spark, base):
    return entities.institutions(institution_docs(spark, base, ["id"] + entities.INSTITUTION_COLUMNS))


def _t2(spark, base):
    return entities.associated_institutions(institution_docs(spark, base, ["id", "associated_institutions"]))


def _t3(spark, base):
    return entities.institution_publisher_roles(institution_docs(spark, base, ["id", "roles"]))


def _t4(spark, base):
    return entities.publishers(publisher_docs(spark, base, ["id", "cited_by_count", "display_name"]))


def _t5(spark, base):
    return entities.publisher_roles(publisher_docs(spark, base, ["id", "roles"]))


def institution_publishers(spark: SparkSession, base: str) -> DataFrame:
    """Institutions joined to the publishers they act as, by name (T1 ⋈ T3 ⋈ T4)."""
    return joins.institution_publishers(_tables(spark, base))


INSTITUTION_PUBLISHERS_SQL = f"""
SELECT t1.institution_key, t1.display_name AS institution_name, t4.publisher_key, t4.display_name AS publisher_name
FROM ({T1_SQL}) t1 JOIN ({T3_SQL}) t3 ON t1.institution_key = t3.institution_key
JOIN ({T4_SQL}) t4 ON t3.role_id = t4.publisher_key
"""


def publisher_institutions(spark: SparkSession, base: str) -> DataFrame:
    """Publishers joined to the institutions their roles name, with the role's work count (T4 ⋈ T5 ⋈ T1)."""
    return joins.publisher_institutions(_tables(spark, base))


PUBLISHER_INSTITUTIONS_SQL = f"""
SELECT t4.publisher_key, t4.display_name AS publisher_name, t1.institution_key, t1.display_name AS institution_name,
       t5.works_count
FROM ({T4_SQL}) t4 JOIN ({T5_SQL}) t5 ON t4.publisher_key = t5.publisher_key
JOIN ({T1_SQL}) t1 ON t5.institution_id = t1.institution_key
"""


def institution_associations(spark: SparkSession, base: str) -> DataFrame:
    """Each institution row joined to the prefixed attributes of its associated institutions (T1 ⋈ T2)."""
    return joins.institution_associations(_tables(spark, base))


INSTITUTION_ASSOCIATIONS_SQL = f"""
SELECT t1.institution_key, t1.display_name AS institution_name, t2.country_code AS associated_country_code,
       t2.display_name AS associated_display_name, t2.relationship AS associated_relationship,
       t2.type AS associated_type
FROM ({T1_SQL}) t1 JOIN ({T2_SQL}) t2 ON t1.institution_key = t2.institution_key
"""


def dangling_publisher_roles(spark: SparkSession, base: str) -> DataFrame:
    """Publisher keys named by institution publisher roles that match no publisher document."""
    return joins.dangling_publisher_roles(_tables(spark, base))


DANGLING_PUBLISHER_ROLES_SQL = f"""
SELECT role_id, count(*) AS roles, count(DISTINCT institution_key) AS institutions
FROM ({T3_SQL}) t3
WHERE role_id IS NULL OR role_id NOT IN (SELECT publisher_key FROM ({T4_SQL}) WHERE publisher_key IS NOT NULL)
GROUP BY role_id
"""


def dangling_institution_roles(spark: SparkSession, base: str) -> DataFrame:
    """Institution keys named by publishers' institution roles that match no institution document."""
    return joins.dangling_institution_roles(_tables(spark, base))


DANGLING_INSTITUTION_ROLES_SQL = f"""
SELECT institution_id, count(*) AS roles, count(DISTINCT publisher_key) AS publishers
FROM ({T5_SQL}) t5
WHERE role = 'institution' AND (institution_id IS NULL OR institution_id NOT IN
      (SELECT institution_key FROM ({T1_SQL}) WHERE institution_key IS NOT NULL))
GROUP BY institution_id
"""


def mutual_institution_publisher_links(spark: SparkSession, base: str) -> DataFrame:
    """Institution-publisher pairs claimed by either side, with who claims them.

    Both claim sets are tagged and unioned, then one aggregation per pair
    (with a map-side partial step) replaces a full outer join.
    """
    return joins.mutual_links(_tables(spark, base))


MUTUAL_INSTITUTION_PUBLISHER_LINKS_SQL = f"""
WITH c AS (
  SELECT institution_key, role_id AS publisher_key, true AS i, false AS p FROM ({T3_SQL})
  UNION ALL
  SELECT institution_id, publisher_key, false, true FROM ({T5_SQL}) WHERE role = 'institution')
SELECT institution_key, publisher_key, bool_or(i) AS claimed_by_institution, bool_or(p) AS claimed_by_publisher
FROM c WHERE institution_key IS NOT NULL AND publisher_key IS NOT NULL GROUP BY 1, 2
"""


def publisher_role_summary(spark: SparkSession, base: str) -> DataFrame:
    """Role counts and role works of each current publisher, from its own roles array."""
    cur = current_publishers_with(spark, base, ["roles"])
    roles = F.filter(F.coalesce(F.col("roles"), F.array()), lambda e: e.isNotNull())

    def count_where(pred):
        return F.size(F.filter(roles, pred)).cast("bigint")

    works = F.aggregate(roles, F.lit(0).cast("bigint"),
                        lambda a, e: a + F.coalesce(e.getField("works_count"), F.lit(0).cast("bigint")))
    return cur.select(
        "publisher_key",
        count_where(lambda e: e.getField("role") == "institution").alias("institution_roles"),
        count_where(lambda e: e.getField("role") == "funder").alias("funder_roles"),
        count_where(lambda e: ~F.coalesce(e.getField("role").isin("institution", "funder"), F.lit(False))).alias("other_roles"),
        works.alias("role_works"),
    )


PUBLISHER_ROLE_SUMMARY_SQL = f"""
WITH c AS ({CURRENT_PUBLISHER_ROWS_SQL}),
e AS (SELECT publisher_key, unnest(roles) AS r FROM c)
SELECT c.publisher_key,
       count(CASE WHEN r.role = 'institution' THEN 1 END) AS institution_roles,
       count(CASE WHEN r.role = 'funder' THEN 1 END) AS funder_roles,
       count(CASE WHEN r IS NOT NULL AND (r.role IS NULL OR r.role NOT IN ('institution', 'funder')) THEN 1 END) AS other_roles,
       coalesce(sum(r.works_count), 0)::BIGINT AS role_works
FROM c LEFT JOIN e ON c.publisher_key = e.publisher_key GROUP BY c.publisher_key
"""


def publisher_country_reach(spark: SparkSession, base: str) -> DataFrame:
    """Distinct institutions and countries reached by each current publisher's institution roles."""
    pubs = current_publishers_with(spark, base, ["roles"])
    named = pubs.select(
        "publisher_key",
        F.explode(F.filter("roles", lambda e: e.getField("role") == "institution")).alias("e"),
    ).select("publisher_key", short_key(F.col("e.id")).alias("institution_key"))
    inst = current_institutions_with(spark, base, []).select("institution_key", clean_code("country_code").alias("cc"))
    matched = named.join(inst, "institution_key")
    return matched.groupBy("publisher_key").agg(
        F.countDistinct("institution_key").alias("institutions"), F.countDistinct("cc").alias("countries"))


PUBLISHER_COUNTRY_REACH_SQL = f"""
WITH p AS (SELECT publisher_key, string_split(r.id, '.org/')[-1] AS institution_key
           FROM (SELECT publisher_key, unnest(roles) AS r FROM ({CURRENT_PUBLISHER_ROWS_SQL})) WHERE r.role = 'institution'),
i AS (SELECT institution_key, upper(trim(country_code)) AS cc FROM ({CURRENT_INSTITUTION_ROWS_SQL}))
SELECT publisher_key, count(DISTINCT p.institution_key) AS institutions, count(DISTINCT cc) AS countries
FROM p JOIN i ON p.institution_key = i.institution_key GROUP BY publisher_key
"""


def role_works_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Works of each current publisher's institution roles, summed per country of the named institutions.

    Identical repeated elements of one roles array count once (the array is
    deduplicated inside the row, so no shuffle is spent on it).  Elements
    whose institution matches no current institution are left out.  A hot
    publisher is spread by the partial aggregate before the shuffle.
    """
    pubs = current_publishers_with(spark, base, ["roles"])
    named = F.array_distinct(F.transform(
        F.filter("roles", lambda e: e.getField("role") == "institution"),
        lambda e: F.struct(short_key(e.getField("id")).alias("institution_key"),
                           e.getField("works_count").alias("works_count"))))
    roles = pubs.select("publisher_key", F.explode(named).alias("e")).select(
        "publisher_key", "e.institution_key", "e.works_count")
    inst = current_institutions_with(spark, base, []).select(
        "institution_key", clean_code("country_code").alias("country_code"))
    return roles.join(inst, "institution_key").groupBy("publisher_key", "country_code").agg(
        F.countDistinct("institution_key").alias("institutions"),
        F.coalesce(F.sum("works_count"), F.lit(0)).cast("bigint").alias("role_works"))


ROLE_WORKS_BY_COUNTRY_SQL = f"""
WITH p AS (SELECT DISTINCT publisher_key, string_split(r.id, '.org/')[-1] AS institution_key, r.works_count
           FROM (SELECT publisher_key, unnest(roles) AS r FROM ({CURRENT_PUBLISHER_ROWS_SQL})) WHERE r.role = 'institution'),
i AS (SELECT institution_key, upper(trim(country_code)) AS country_code FROM ({CURRENT_INSTITUTION_ROWS_SQL}))
SELECT publisher_key, i.country_code, count(DISTINCT p.institution_key) AS institutions,
       CAST(coalesce(sum(p.works_count), 0) AS BIGINT) AS role_works
FROM p JOIN i ON p.institution_key = i.institution_key GROUP BY publisher_key, i.country_code
"""


def approx_top_role_publishers(spark: SparkSession, base: str, share: float = 0.0075) -> DataFrame:
    """Publishers named by at least ``share`` of all institution publisher roles.

    One scan of the roles: counts per publisher key are combined map-side
    before the shuffle (a hot key costs one partial row per task), and the
    grand total is a scalar subquery over those counts.
    Counts are exact, which is within any approximation bound.
    """
    return joins.top_role_publishers(_t3(spark, base), share)
