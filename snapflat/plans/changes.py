"""Batch analytics over the institution change feed.

The feed is skewed (one institution holds about a tenth of the rows), so every
per-institution result is built from aggregates that combine map-side, and
the ordered scans (sessions, out-of-order arrivals) cut each institution's
timeline into time buckets before sorting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapflat.functions.time import utc_day
from snapflat.operators.changes import CHANGE_VALUES, distinct_events, keyed, winning_events
from snapflat.plans.common import changes, current_institutions_with
from snapflat.plans.sql_parts import CURRENT_INSTITUTION_ROWS_SQL as CUR_SQL

CHANGE_COLUMNS = ["change_id", "institution_id", "op", "event_time", "arrival_time", *CHANGE_VALUES]

KEY_SQL = "string_split(institution_id, '.org/')[-1]"


def institution_change_summary(spark: SparkSession, base: str) -> DataFrame:
    """Events by kind, deliveries and first and last event time per institution."""
    ch = keyed(changes(spark, base, ["change_id", "institution_id", "op", "event_time"]))
    per_event = ch.groupBy("institution_key", "change_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.max("op").alias("op"), F.max("event_time").alias("event_time"))
    return per_event.groupBy("institution_key").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("op") == "upsert", 1)).alias("upserts"),
        F.count(F.when(F.col("op") == "delete", 1)).alias("deletes"),
        F.sum("deliveries").cast("bigint").alias("deliveries"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


INSTITUTION_CHANGE_SUMMARY_SQL = f"""
SELECT {KEY_SQL} AS institution_key, count(DISTINCT change_id) AS events,
       count(DISTINCT CASE WHEN op = 'upsert' THEN change_id END) AS upserts,
       count(DISTINCT CASE WHEN op = 'delete' THEN change_id END) AS deletes,
       count(*) AS deliveries, min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM institution_changes GROUP BY 1
"""


def late_change_events(spark: SparkSession, base: str, limit_seconds: int = 3600) -> DataFrame:
    """Distinct events that reached the feed more than ``limit_seconds`` after they happened."""
    ch = changes(spark, base, ["change_id", "institution_id", "event_time", "arrival_time"])
    delay = (F.unix_micros("arrival_time") - F.unix_micros("event_time")) / F.lit(1e6)
    late = ch.withColumn("delay_seconds", delay).where(F.col("delay_seconds") > limit_seconds)
    return keyed(distinct_events(late)).select("change_id", "institution_key", "event_time", "arrival_time",
                                               "delay_seconds")


LATE_CHANGE_EVENTS_SQL = f"""
SELECT DISTINCT change_id, {KEY_SQL} AS institution_key, event_time, arrival_time,
       (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM institution_changes WHERE epoch_us(arrival_time) - epoch_us(event_time) > 3600000000
"""


def out_of_order_changes(spark: SparkSession, base: str, bucket_seconds: int = 3600) -> DataFrame:
    """Events that arrived after a strictly newer event of the same institution had arrived.

    For each event the earliest arrival among strictly later events of its
    institution is the least of (a) later events in the same time bucket and
    (b) every later bucket.  (a) is a window over one (institution, bucket)
    and (b) a running minimum over per-bucket minima, so no task ever sorts a
    whole institution's history.
    """
    ev = keyed(distinct_events(changes(spark, base, ["change_id", "institution_id", "event_time", "arrival_time"])))
    ev = ev.where(F.col("institution_key").isNotNull()).withColumn("t", F.unix_micros("event_time")).withColumn(
        "b", F.floor(F.col("t") / F.lit(bucket_seconds * 1_000_000)))
    in_bucket = Window.partitionBy("institution_key", "b").orderBy("t").rangeBetween(1, Window.unboundedFollowing)
    ev = ev.withColumn("later_here", F.min("arrival_time").over(in_bucket))
    buckets = ev.groupBy("institution_key", "b").agg(F.min("arrival_time").alias("bmin"))
    after = Window.partitionBy("institution_key").orderBy(F.col("b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("later_buckets", F.min("bmin").over(after)).drop("bmin")
    ev = ev.join(buckets, ["institution_key", "b"])
    earliest_later = F.least("later_here", "later_buckets")
    return ev.where(earliest_later < F.col("arrival_time")).select(
        "change_id", "institution_key", "event_time", "arrival_time")


OUT_OF_ORDER_CHANGES_SQL = f"""
WITH e AS (SELECT DISTINCT change_id, {KEY_SQL} AS institution_key, event_time, arrival_time FROM institution_changes)
SELECT change_id, institution_key, event_time, arrival_time FROM e
WHERE EXISTS (SELECT 1 FROM e f WHERE f.institution_key = e.institution_key
              AND f.event_time > e.event_time AND f.arrival_time < e.arrival_time)
"""


def change_counts_by_country_day(spark: SparkSession, base: str) -> DataFrame:
    """Upsert events and the institutions they touch per UTC day and country code."""
    ch = changes(spark, base, ["change_id", "institution_id", "op", "event_time", "country_code"])
    ups = keyed(distinct_events(ch.where(F.col("op") == "upsert")))
    return ups.groupBy(utc_day(F.col("event_time")).alias("event_day"), "country_code").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("institution_key").alias("institutions"))


CHANGE_COUNTS_BY_COUNTRY_DAY_SQL = f"""
WITH e AS (SELECT DISTINCT change_id, institution_id, event_time, country_code FROM institution_changes WHERE op = 'upsert')
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_day, country_code, count(*) AS events,
       count(DISTINCT {KEY_SQL}) AS institutions
FROM e GROUP BY 1, 2
"""


def change_sessions(spark: SparkSession, base: str, gap_seconds: int = 1800, bucket_seconds: int = 3600) -> DataFrame:
    """Bursts of each institution's events separated by more than ``gap_seconds`` of quiet.

    An event starts a session when the previous event of its institution is
    more than the gap earlier (or there is none); every event then belongs to
    the latest session start at or before it.  Both "previous event" and
    "latest start" are prefix scans, computed in two levels: inside one
    (institution, time bucket) with a window, and across buckets from one
    summary row per bucket.  No task ever orders a whole institution's
    history, however large a share of the feed it holds.
    """
    ev = keyed(distinct_events(changes(spark, base, ["change_id", "institution_id", "event_time"])))
    ev = ev.where(F.col("institution_key").isNotNull()).withColumn("t", F.unix_micros("event_time")).withColumn(
        "b", F.floor(F.col("t") / F.lit(bucket_seconds * 1_000_000)))
    in_bucket = Window.partitionBy("institution_key", "b").orderBy("t", "change_id")
    earlier_buckets = Window.partitionBy("institution_key").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)

    ev = ev.withColumn("prev_here", F.lag("t").over(in_bucket))
    last_seen = ev.groupBy("institution_key", "b").agg(F.max("t").alias("bmax")).withColumn(
        "prev_before", F.max("bmax").over(earlier_buckets)).drop("bmax")
    ev = ev.join(last_seen, ["institution_key", "b"])
    prev = F.coalesce(F.col("prev_here"), F.col("prev_before"))
    starts = prev.isNull() | (F.col("t") - prev > F.lit(gap_seconds * 1_000_000))
    ev = ev.withColumn("start_t", F.when(starts, F.col("t")))
    ev = ev.withColumn("start_here", F.max("start_t").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    carried = ev.groupBy("institution_key", "b").agg(F.max("start_t").alias("bstart")).withColumn(
        "start_before", F.max("bstart").over(earlier_buckets)).drop("bstart")
    ev = ev.join(carried, ["institution_key", "b"])
    session = F.coalesce(F.col("start_here"), F.col("start_before"))
    return ev.groupBy("institution_key", session.alias("sid")).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events")).select("institution_key", "session_start", "session_end", "events")


CHANGE_SESSIONS_SQL = f"""
WITH e AS (SELECT DISTINCT change_id, {KEY_SQL} AS institution_key, event_time FROM institution_changes),
g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                       OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM e WINDOW w AS (PARTITION BY institution_key ORDER BY event_time, change_id)),
n AS (SELECT *, sum(s) OVER (PARTITION BY institution_key ORDER BY event_time, change_id
                             ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT institution_key, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events
FROM n GROUP BY institution_key, sid
"""


def snapshot_with_changes(spark: SparkSession, base: str) -> DataFrame:
    """Current institutions brought up to date with each key's winning change event."""
    cur = current_institutions_with(spark, base, []).select("institution_key", *CHANGE_VALUES)
    won = winning_events(changes(spark, base, CHANGE_COLUMNS))
    both = cur.join(won.select("institution_key", "op", *[F.col(c).alias(f"new_{c}") for c in CHANGE_VALUES]),
                    "institution_key", "full")
    kept = both.where(F.col("op").isNull() | (F.col("op") == "upsert"))
    from_change = F.col("op") == "upsert"
    return kept.select(
        "institution_key",
        *[F.when(from_change, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in CHANGE_VALUES],
        F.when(from_change, F.lit("change")).otherwise(F.lit("snapshot")).alias("source"),
    )


SNAPSHOT_WITH_CHANGES_SQL = f"""
WITH c AS ({CUR_SQL}),
w AS (SELECT * FROM (
        SELECT *, {KEY_SQL} AS institution_key,
               row_number() OVER (PARTITION BY {KEY_SQL} ORDER BY event_time DESC, change_id DESC) AS rn
        FROM institution_changes WHERE op IN ('upsert', 'delete') AND institution_id IS NOT NULL) WHERE rn = 1)
SELECT coalesce(w.institution_key, c.institution_key) AS institution_key,
       CASE WHEN w.op = 'upsert' THEN w.display_name ELSE c.display_name END AS display_name,
       CASE WHEN w.op = 'upsert' THEN w.cited_by_count ELSE c.cited_by_count END AS cited_by_count,
       CASE WHEN w.op = 'upsert' THEN w.works_count ELSE c.works_count END AS works_count,
       CASE WHEN w.op = 'upsert' THEN w.country_code ELSE c.country_code END AS country_code,
       CASE WHEN w.op = 'upsert' THEN 'change' ELSE 'snapshot' END AS source
FROM c FULL OUTER JOIN w ON c.institution_key = w.institution_key
WHERE w.op IS NULL OR w.op = 'upsert'
"""
