"""Per-country and per-type statistics over the current institution versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapflat.functions.geo import EARTH_RADIUS_KM, great_circle_km
from snapflat.functions.keys import short_key, tail_after
from snapflat.functions.norm import clean_code, clean_label, normalized_name
from snapflat.plans.common import current_institutions_with, institution_docs
from snapflat.plans.sql_parts import CURRENT_INSTITUTION_ROWS_SQL as CUR


def institutions_per_country(spark: SparkSession, base: str) -> DataFrame:
    """Current institutions per cleaned country code with their total works and citations."""
    cur = current_institutions_with(spark, base, [])
    return (
        cur.groupBy(clean_code("country_code").alias("country_code"))
        .agg(
            F.count(F.lit(1)).alias("institutions"),
            F.coalesce(F.sum("works_count"), F.lit(0)).cast("bigint").alias("works"),
            F.coalesce(F.sum("cited_by_count"), F.lit(0)).cast("bigint").alias("citations"),
        )
    )


INSTITUTIONS_PER_COUNTRY_SQL = f"""
SELECT upper(trim(country_code)) AS country_code, count(*) AS institutions,
       coalesce(sum(works_count), 0)::BIGINT AS works, coalesce(sum(cited_by_count), 0)::BIGINT AS citations
FROM ({CUR}) GROUP BY 1
"""


def top_institutions_per_country(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` most cited current institutions of each country.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so each task forwards at most ``k`` rows per country
    and a country holding most institutions does not land whole in one task.
    """
    cur = current_institutions_with(spark, base, []).where(
        F.col("cited_by_count").isNotNull() & F.col("country_code").isNotNull()
    )
    cur = cur.withColumn("country_code", clean_code("country_code"))
    w = Window.partitionBy("country_code").orderBy(F.col("cited_by_count").desc(), F.col("institution_key").asc())
    ranked = cur.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("country_code", F.col("rank").cast("int"), "institution_key", "display_name", "cited_by_count")


TOP_INSTITUTIONS_PER_COUNTRY_SQL = f"""
SELECT * FROM (
  SELECT upper(trim(country_code)) AS country_code,
         CAST(row_number() OVER (PARTITION BY upper(trim(country_code))
                                 ORDER BY cited_by_count DESC, institution_key ASC) AS INTEGER) AS rank,
         institution_key, display_name, cited_by_count
  FROM ({CUR}) WHERE cited_by_count IS NOT NULL AND country_code IS NOT NULL)
WHERE rank <= 10
"""


def works_by_year_country(spark: SparkSession, base: str) -> DataFrame:
    """Yearly works and citations per country from the current versions' yearly counts."""
    cur = current_institutions_with(spark, base, ["counts_by_year"])
    e = cur.select(
        "institution_key",
        clean_code("country_code").alias("country_code"),
        F.explode(F.filter("counts_by_year", lambda x: x.isNotNull())).alias("e"),
    )
    return e.groupBy("country_code", F.col("e.year").alias("year")).agg(
        F.sum("e.works_count").cast("bigint").alias("works"),
        F.sum("e.cited_by_count").cast("bigint").alias("citations"),
        F.countDistinct("institution_key").alias("institutions"),
    )


WORKS_BY_YEAR_COUNTRY_SQL = f"""
SELECT country_code, e.year AS year, sum(e.works_count)::BIGINT AS works, sum(e.cited_by_count)::BIGINT AS citations,
       count(DISTINCT institution_key) AS institutions
FROM (SELECT institution_key, upper(trim(country_code)) AS country_code, unnest(counts_by_year) AS e FROM ({CUR}))
WHERE e IS NOT NULL GROUP BY 1, 2
"""


def _sum_field(arr, field: str, year: int):
    """SQL SUM of ``field`` over elements of ``year`` (null when no non-null value)."""
    vals = F.transform(
        F.filter(arr, lambda x: (x.getField("year") == year) & x.getField(field).isNotNull()),
        lambda x: x.getField(field),
    )
    total = F.aggregate(vals, F.lit(0).cast("bigint"), lambda acc, v: acc + v)
    return F.when(F.size(vals) > 0, total)


def citation_growth(spark: SparkSession, base: str) -> DataFrame:
    """Rank current institutions within their country by citation growth from 2022 to 2023."""
    cur = current_institutions_with(spark, base, ["counts_by_year"])
    cby = F.col("counts_by_year")

    def has(year: int):
        return F.exists(cby, lambda x: x.getField("year") == year)

    rows = cur.where(has(2022) & has(2023)).select(
        "institution_key",
        clean_code("country_code").alias("country_code"),
        _sum_field(cby, "cited_by_count", 2022).alias("cited_2022"),
        _sum_field(cby, "cited_by_count", 2023).alias("cited_2023"),
    )
    rows = rows.withColumn("growth", F.col("cited_2023") - F.col("cited_2022"))
    ranks = _ranks(rows, "country_code", "growth").withColumnRenamed("country_code", "_cc").withColumnRenamed(
        "growth", "_g")
    same = F.col("country_code").eqNullSafe(F.col("_cc")) & F.col("growth").eqNullSafe(F.col("_g"))
    return rows.join(ranks, same, "left").select(
        "institution_key", "country_code", "cited_2022", "cited_2023", "growth",
        F.col("rank").cast("int").alias("rank_in_country"))


def _ranks(rows: DataFrame, group: str, value: str) -> DataFrame:
    """Rank of every distinct ``value`` in its ``group``, descending, ties sharing a rank (1, 1, 3).

    The rank is one plus the number of rows with a strictly greater value, a
    running sum over the distinct values of a group.  Counting rows per
    distinct value first is an aggregate with a map-side step, so the window
    only orders distinct values, however many rows a large country holds.
    """
    counts = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(group).orderBy(F.col(value).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(group, value, (F.coalesce(F.sum("n").over(w), F.lit(0)) + 1).alias("rank"))


CITATION_GROWTH_SQL = f"""
WITH c AS (SELECT institution_key, upper(trim(country_code)) AS country_code, counts_by_year FROM ({CUR})),
y AS (
  SELECT institution_key, country_code,
         sum(CASE WHEN e.year = 2022 THEN e.cited_by_count END) AS cited_2022,
         sum(CASE WHEN e.year = 2023 THEN e.cited_by_count END) AS cited_2023,
         count(CASE WHEN e.year = 2022 THEN 1 END) AS n22, count(CASE WHEN e.year = 2023 THEN 1 END) AS n23
  FROM (SELECT institution_key, country_code, unnest(counts_by_year) AS e FROM c) GROUP BY 1, 2)
SELECT institution_key, country_code, cited_2022::BIGINT AS cited_2022, cited_2023::BIGINT AS cited_2023,
       (cited_2023 - cited_2022)::BIGINT AS growth,
       CAST(rank() OVER (PARTITION BY country_code ORDER BY cited_2023 - cited_2022 DESC) AS INTEGER) AS rank_in_country
FROM y WHERE n22 > 0 AND n23 > 0
"""


def associated_type_mix(spark: SparkSession, base: str) -> DataFrame:
    """Type of each current institution against the types of its associated institutions."""
    cur = current_institutions_with(spark, base, ["associated_institutions"])
    e = cur.select(
        "institution_key",
        clean_label("type").alias("institution_type"),
        F.explode(F.filter("associated_institutions", lambda x: x.isNotNull())).alias("e"),
    )
    return e.groupBy("institution_type", clean_label(F.col("e.type")).alias("associated_type")).agg(
        F.count(F.lit(1)).alias("associations"), F.countDistinct("institution_key").alias("institutions")
    )


ASSOCIATED_TYPE_MIX_SQL = f"""
SELECT lower(trim(type)) AS institution_type, lower(trim(e.type)) AS associated_type, count(*) AS associations,
       count(DISTINCT institution_key) AS institutions
FROM (SELECT institution_key, type, unnest(associated_institutions) AS e FROM ({CUR}))
WHERE e IS NOT NULL GROUP BY 1, 2
"""


def counts_by_year_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Total works of each current institution against the sum of its yearly work counts."""
    cur = current_institutions_with(spark, base, ["counts_by_year"])
    cby = F.col("counts_by_year")
    vals = F.transform(F.filter(cby, lambda x: x.isNotNull() & x.getField("works_count").isNotNull()),
                       lambda x: x.getField("works_count"))
    years = F.when(F.size(vals) > 0, F.aggregate(vals, F.lit(0).cast("bigint"), lambda a, v: a + v))
    rows = cur.where(F.col("works_count").isNotNull() & F.exists(cby, lambda x: x.isNotNull()))
    return rows.select(
        "institution_key",
        "works_count",
        years.alias("years_works"),
        (F.col("works_count") - years).alias("difference"),
    )


COUNTS_BY_YEAR_RECONCILE_SQL = f"""
SELECT institution_key, any_value(works_count) AS works_count, sum(e.works_count)::BIGINT AS years_works,
       (any_value(works_count) - sum(e.works_count))::BIGINT AS difference
FROM (SELECT institution_key, works_count, unnest(counts_by_year) AS e FROM ({CUR}) WHERE works_count IS NOT NULL)
WHERE e IS NOT NULL GROUP BY institution_key
"""


def country_code_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Documents whose country code disagrees with the country their country id names."""
    docs = institution_docs(spark, base, ["id", "country_code", "country_id", "updated_date"])
    bad = docs.where(
        F.col("country_code").isNotNull()
        & F.col("country_id").isNotNull()
        & (clean_code("country_code") != tail_after("country_id", "/"))
    )
    return bad.select(short_key("id").alias("institution_key"), "country_code", "country_id", "updated_date")


COUNTRY_CODE_MISMATCH_SQL = """
SELECT string_split(id, '.org/')[-1] AS institution_key, country_code, country_id, updated_date
FROM institution_docs
WHERE country_code IS NOT NULL AND country_id IS NOT NULL
  AND upper(trim(country_code)) <> string_split(country_id, '/')[-1]
"""


def duplicate_institution_names(spark: SparkSession, base: str) -> DataFrame:
    """Current institutions of one country whose names are equal after normalisation."""
    cur = current_institutions_with(spark, base, []).where(F.col("display_name").isNotNull())
    named = cur.select(
        "institution_key",
        clean_code("country_code").alias("country_code"),
        normalized_name("display_name").alias("normalized_name"),
    )
    groups = named.groupBy("country_code", "normalized_name").agg(
        F.count(F.lit(1)).alias("institutions"), F.array_sort(F.collect_list("institution_key")).alias("keys")
    )
    return groups.where(F.col("institutions") >= 2)


def colocated_institutions(spark: SparkSession, base: str, limit_km: float = 1.0) -> DataFrame:
    """Pairs of current institutions at most ``limit_km`` apart (great-circle distance).

    Points are placed on the sphere in 3-D and bucketed into cubes of side
    ``limit_km``; two points within the limit (their chord is no longer than the
    arc) lie in the same or adjacent cubes.  Each point joins the 27 cubes
    around it, an equi-join on the cube, so no pair outside neighbouring cubes
    is ever formed.
    """
    cur = current_institutions_with(spark, base, ["geo"])
    pts = cur.select(
        "institution_key",
        F.col("geo.latitude").alias("lat"),
        F.col("geo.longitude").alias("lon"),
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    phi, lmb = F.radians("lat"), F.radians("lon")
    r = F.lit(EARTH_RADIUS_KM)
    xyz = [r * F.cos(phi) * F.cos(lmb), r * F.cos(phi) * F.sin(lmb), r * F.sin(phi)]
    cells = pts.select(
        "institution_key", "lat", "lon", *[F.floor(c / F.lit(limit_km)).alias(n) for c, n in zip(xyz, "xyz")]
    )
    steps = (-1, 0, 1)
    offsets = F.array(*[
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
        for dx in steps for dy in steps for dz in steps
    ])
    near = cells.select(
        F.col("institution_key").alias("key_b"),
        F.col("lat").alias("lat_b"),
        F.col("lon").alias("lon_b"),
        "x", "y", "z",
        F.explode(offsets).alias("d"),
    ).select(
        "key_b", "lat_b", "lon_b",
        (F.col("x") + F.col("d.dx")).alias("x"),
        (F.col("y") + F.col("d.dy")).alias("y"),
        (F.col("z") + F.col("d.dz")).alias("z"),
    )
    home = cells.select(F.col("institution_key").alias("key_a"), F.col("lat").alias("lat_a"),
                        F.col("lon").alias("lon_a"), "x", "y", "z")
    pairs = home.join(near, ["x", "y", "z"]).where(F.col("key_a") < F.col("key_b"))
    dist = great_circle_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return pairs.select("key_a", "key_b", dist.alias("distance_km")).where(F.col("distance_km") <= limit_km)


COLOCATED_INSTITUTIONS_SQL = f"""
WITH p AS (SELECT institution_key AS k, geo.latitude AS lat, geo.longitude AS lon FROM ({CUR})
           WHERE geo.latitude IS NOT NULL AND geo.longitude IS NOT NULL),
d AS (SELECT a.k AS key_a, b.k AS key_b,
             2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1.0, greatest(0.0,
               pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))) AS distance_km
      FROM p a JOIN p b ON a.k < b.k AND abs(a.lat - b.lat) < 0.01)
SELECT * FROM d WHERE distance_km <= 1.0
"""


def approx_distinct_institutions_per_country(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog++ estimate (1% relative standard error) of distinct keys per country code."""
    docs = institution_docs(spark, base, ["id", "country_code"])
    return docs.groupBy(clean_code("country_code").alias("country_code")).agg(
        F.approx_count_distinct(short_key("id"), 0.01).alias("estimated_institutions")
    )


def approx_citation_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of citations per cleaned institution type."""
    cur = current_institutions_with(spark, base, []).where(F.col("cited_by_count").isNotNull())
    q = F.percentile_approx("cited_by_count", [0.5, 0.9, 0.99], 10000)
    agg = cur.groupBy(clean_label("type").alias("type")).agg(F.count(F.lit(1)).alias("institutions"), q.alias("q"))
    return agg.select("type", "institutions", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
