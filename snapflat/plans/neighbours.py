"""Institutions near each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapflat.functions.geo import EARTH_RADIUS_KM
from snapflat.operators.entities import PUBLISHER_ROLE
from snapflat.operators.nearest import nearest
from snapflat.plans.common import current_institutions_with
from snapflat.plans.sql_parts import CURRENT_INSTITUTION_ROWS_SQL

NEIGHBOURS = 3


def nearest_publishers(institutions: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` nearest publishing institutions of every institution, itself excluded.

    ``institutions`` has ``institution_key``, ``lat``, ``lon`` and the boolean ``publishes``; rows without a place take no part.
    """
    located = institutions.where("lat is not null and lon is not null")
    targets = located.where("publishes").withColumnRenamed("institution_key", "key")
    # One more than wanted, as an institution may find itself.
    near = nearest(located, targets, count + 1)
    ranks = Window.partitionBy("institution_key").orderBy("distance_km", "key")
    others = located.select("institution_key", "lat", "lon").join(near, ["lat", "lon"]).where("institution_key != key")
    return others.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= count).select(
        "institution_key", "rank", F.col("key").alias("publishing_key"), "distance_km")


def nearest_publishing_institutions(spark: SparkSession, base: str) -> DataFrame:
    """The three nearest institutions that also act as publishers, for every current institution with a place."""
    current = current_institutions_with(spark, base, ["geo", "roles"])
    publishes = F.coalesce(F.exists("roles", lambda r: r["role"] == PUBLISHER_ROLE), F.lit(False))
    return nearest_publishers(current.select(
        "institution_key", F.col("geo.latitude").alias("lat"), F.col("geo.longitude").alias("lon"), publishes.alias("publishes")))


#: Every institution beside every publishing one.
NEAREST_PUBLISHING_INSTITUTIONS_SQL = f"""
WITH located AS (
  SELECT institution_key, radians(geo.latitude) AS lat, radians(geo.longitude) AS lon,
         len(list_filter(roles, lambda r: r.role = '{PUBLISHER_ROLE}')) > 0 AS publishes
  FROM ({CURRENT_INSTITUTION_ROWS_SQL}) WHERE geo.latitude IS NOT NULL AND geo.longitude IS NOT NULL),
pairs AS (
  SELECT a.institution_key, b.institution_key AS publishing_key,
         {2 * EARTH_RADIUS_KM} * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2)
           + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS distance_km
  FROM located AS a JOIN located AS b ON b.publishes AND a.institution_key <> b.institution_key)
SELECT institution_key, row_number() OVER w AS rank, publishing_key, distance_km FROM pairs
WINDOW w AS (PARTITION BY institution_key ORDER BY distance_km, publishing_key) QUALIFY row_number() OVER w <= {NEIGHBOURS}
"""
