"""Change-feed streams over the landed ``institution_changes`` table.

Each job reads the table's files as a file stream, runs until everything
available is processed and returns the resulting table.  Pointing ``source``
at a landing folder instead turns the same jobs into continuously fed ones;
their checkpoints and versioned sinks make stops and restarts safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapflat.session import fresh_dir
from snapflat.sources.tables import table_path
from snapflat.streaming import changes as sc
from snapflat.streaming import deletes


def change_files(base: str) -> str:
    """The files of the change table as a stream source, whether the table is one file or a folder of them.

    A file stream takes a folder or a pattern but no single file, so the last letter is written as a pattern.
    """
    path = table_path(base, "institution_changes")
    return f"{path[:-1]}[{path[-1]}]"


def apply_institution_changes(spark: SparkSession, base: str) -> DataFrame:
    """Current institutions after upserting and deleting by each key's winning change event."""
    work = fresh_dir(spark, "apply-changes")
    sc.apply_changes(spark, change_files(base), f"{work}/state", f"{work}/quarantine", f"{work}/checkpoint")
    return sc.current_state(spark, f"{work}/state")


def dedupe_change_stream(spark: SparkSession, base: str) -> DataFrame:
    """One row per change id with its delivery count."""
    work = fresh_dir(spark, "dedupe-changes")
    sc.dedupe_changes(spark, change_files(base), f"{work}/events", f"{work}/checkpoint")
    return sc.deduped_events(spark, f"{work}/events")


def changes_per_hour(spark: SparkSession, base: str) -> DataFrame:
    """Distinct events, upserts, deletes and institutions per hour of event time."""
    work = fresh_dir(spark, "changes-per-hour")
    sc.hourly_counts(spark, change_files(base), f"{work}/events", f"{work}/checkpoint")
    return sc.hourly_report(spark, f"{work}/events")


def watermark_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Hourly event counts emitted in append mode behind a ten-minute watermark."""
    work = fresh_dir(spark, "watermark-counts")
    sc.watermarked_counts(spark, change_files(base), f"{work}/counts", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/counts")


def final_institution_deletes(spark: SparkSession, base: str) -> DataFrame:
    """Deletes that no newer upsert revoked within a day of their arrival."""
    work = fresh_dir(spark, "final-deletes")
    deletes.report_final_deletes(spark, change_files(base), work)
    return deletes.final_deletes(spark, work)


# Winning valid event per institution key (latest event time, then greatest change id).
_WINNERS_SQL = """
SELECT * FROM (
  SELECT *, string_split(institution_id, '.org/')[-1] AS institution_key,
         row_number() OVER (PARTITION BY string_split(institution_id, '.org/')[-1]
                            ORDER BY event_time DESC, change_id DESC) AS rn
  FROM institution_changes WHERE op IN ('upsert', 'delete') AND institution_id IS NOT NULL) WHERE rn = 1
"""

APPLY_INSTITUTION_CHANGES_SQL = f"""
SELECT institution_key, display_name, cited_by_count, works_count, country_code, event_time AS last_event_time,
       change_id AS last_change_id
FROM ({_WINNERS_SQL}) WHERE op = 'upsert'
"""

DEDUPE_CHANGE_STREAM_SQL = """
SELECT change_id, any_value(institution_id) AS institution_id, any_value(op) AS op, any_value(event_time) AS event_time,
       any_value(arrival_time) AS arrival_time, count(*) AS deliveries
FROM institution_changes GROUP BY change_id
"""

CHANGES_PER_HOUR_SQL = """
WITH e AS (SELECT DISTINCT change_id, institution_id, op, event_time FROM institution_changes),
w AS (SELECT *, to_timestamp(floor(epoch_us(event_time) / 3600000000) * 3600) AS window_start FROM e)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS events,
       count(CASE WHEN op = 'upsert' THEN 1 END) AS upserts, count(CASE WHEN op = 'delete' THEN 1 END) AS deletes,
       count(DISTINCT string_split(institution_id, '.org/')[-1]) AS institutions
FROM w GROUP BY window_start
"""

FINAL_INSTITUTION_DELETES_SQL = """
WITH e AS (SELECT DISTINCT change_id, string_split(institution_id, '.org/')[-1] AS institution_key, op, event_time, arrival_time
           FROM institution_changes)
SELECT change_id, institution_key, event_time, arrival_time + INTERVAL 24 HOUR AS final_at
FROM e AS d WHERE op = 'delete' AND arrival_time + INTERVAL 24 HOUR < (SELECT max(arrival_time) FROM e)
  AND NOT EXISTS (SELECT 1 FROM e AS u WHERE u.op = 'upsert' AND u.institution_key = d.institution_key
                  AND (u.event_time > d.event_time OR u.event_time = d.event_time AND u.change_id > d.change_id)
                  AND u.arrival_time <= d.arrival_time + INTERVAL 24 HOUR)
"""
