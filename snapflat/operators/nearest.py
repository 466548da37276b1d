"""Nearest neighbours on the globe."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapflat.functions.geo import EARTH_RADIUS_KM, great_circle_km
from snapflat.operators.graph import _cut

#: How far the first round looks, and how much further the next one does.
FIRST_KM = 5.0
WIDER = 4


def _position(reach: float) -> dict[str, Column]:
    """The position of a place in space, counted in cubes that are twice as wide as ``reach``."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return {n: F.lit(EARTH_RADIUS_KM / (2 * reach)) * c
            for n, c in (("x", F.cos(lat) * F.cos(lon)), ("y", F.cos(lat) * F.sin(lon)), ("z", F.sin(lat)))}


def _within_reach(targets: DataFrame, reach: float) -> DataFrame:
    """``targets`` in each of the eight cubes that may hold a place within ``reach`` of them."""
    held = targets.select("key", F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), *[c.alias(n) for n, c in _position(reach).items()])
    for axis in "xyz":
        # Half a cube to either side always ends in two neighbouring cubes.
        first = F.floor(F.col(axis) - 0.5)
        held = held.withColumn(axis, F.explode(F.array(first, first + 1)))
    return held


def nearest(places: DataFrame, targets: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest ``targets`` (``key``, ``lat``, ``lon``) of every distinct place (``lat``, ``lon``).

    Returns ``lat``, ``lon``, ``key`` and ``distance_km``; of equally distant targets the lesser keys count.

    Each target is copied to the eight cubes that its reach touches, and each place looks in its own cube only, so all
    it sees is ranked before it is shuffled.  It is done once ``count`` targets are within reach, since no other can be
    nearer.  The others look again with a wider reach, at last that of the whole globe.  So dense regions are searched
    in small cubes and remote places still find theirs.
    """
    here = Window.partitionBy("lat", "lon")
    # Many targets may share one place; only its least keys can be among the nearest of anything.
    targets = _cut(targets.select("key", "lat", "lon").withColumn("n", F.row_number().over(here.orderBy("key"))).where(
        F.col("n") <= count).drop("n"))
    waiting = _cut(places.select("lat", "lon").distinct())
    done, reach = [], FIRST_KM
    while True:
        looks = waiting.select("lat", "lon", *[F.floor(c).alias(n) for n, c in _position(reach).items()])
        seen = looks.join(_within_reach(targets, reach), ["x", "y", "z"]).select(
            "lat", "lon", "key", great_circle_km(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon")).alias("distance_km"))
        widest = reach >= 2 * EARTH_RADIUS_KM
        if not widest:
            # Cubes also show what is beyond reach, most of what they hold.  It settles no place, so it isn't sorted.
            seen = seen.where(F.col("distance_km") <= reach)
        ranked = seen.withColumn("n", F.row_number().over(here.orderBy("distance_km", "key"))).where(F.col("n") <= count)
        found = _cut(ranked.withColumn("found", F.max("n").over(here)))
        settled = found if widest else found.where(F.col("found") == count)
        done.append(settled.drop("n", "found"))
        if widest:
            break
        waiting = _cut(waiting.join(settled.where("n = 1").select("lat", "lon"), ["lat", "lon"], "left_anti"))
        if waiting.isEmpty():
            break
        reach *= WIDER
    return reduce(DataFrame.unionByName, done)
