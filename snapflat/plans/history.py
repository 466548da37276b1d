"""The past of every institution, from snapshot versions and the change feed together.

A timeline holds one state per institution and moment.  Looking at its neighbours
needs an order within an institution.  Most institutions have few versions, so each is
ordered in one place.  But one institution may hold a large share of the feed.  The
versions of such a busy one are ordered within hours, and its hours, which are few,
among each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapflat.functions.keys import short_key
from snapflat.operators.changes import distinct_events, keyed, valid_op
from snapflat.plans.common import changes, institution_docs

ATTRIBUTES = ["display_name", "country_code", "cited_by_count", "works_count"]
_DOC_COLUMNS = ["id", "display_name", "type", "country_code", "country_id", "cited_by_count", "works_count", "updated_date", "ingested_at"]
_EVENT_COLUMNS = ["change_id", "institution_id", "op", "event_time", *ATTRIBUTES]


#: A busy institution has more than one in this many versions, so there are always fewer busy ones than this.
BUSY = 1000


def _parts(versions: DataFrame) -> list[DataFrame]:
    """The ``versions`` of all ordinary institutions, and those of busy ones with their ``hour``."""
    found = versions.agg(F.expr(f"approx_top_k(institution_key, {BUSY})").alias("top"), F.count("*").alias("versions")).first()
    keys = [k["item"] for k in found["top"] if k["item"] is not None and k["count"] * BUSY > found["versions"]]
    busy = F.coalesce(F.col("institution_key").isin(keys), F.lit(False))
    return [versions.where(~busy), versions.where(busy).withColumn("hour", F.floor(F.col("at") / 3_600_000_000))]


def _group(rows: DataFrame) -> list[str]:
    """The columns whose equal ``rows`` are ordered in one place."""
    return [c for c in ("institution_key", "hour") if c in rows.columns]


def _neighbour(rows: DataFrame, value: Column, name: str, later: bool = False) -> DataFrame:
    """``rows`` with the last non-null ``value`` that the institution has before their moment, or the next row's if ``later``."""
    rows = rows.select("*", value.alias("value"), F.lit(True).alias("own"))
    if "hour" in rows.columns:
        # Every hour is given the nearest row of the institution's hour before (or after).
        order, pick, end = (F.desc, F.min_by, F.min) if later else (F.asc, F.max_by, F.max)
        ends = rows.where("value is not null").groupBy("institution_key", "hour").agg(pick("value", "at").alias("value"), end("at").alias("at"))
        hours = Window.partitionBy("institution_key").orderBy(order("hour"))
        rows = rows.unionByName(ends.withColumn("hour", F.lead("hour").over(hours)), allowMissingColumns=True)
    moments = Window.partitionBy(*_group(rows)).orderBy("at")
    earlier = moments.rangeBetween(Window.unboundedPreceding, -1)
    near = F.lead("value").over(moments) if later else F.last("value", ignorenulls=True).over(earlier)
    return rows.withColumn(name, near).where("own").drop("value", "own")


def timelines(docs: DataFrame, events: DataFrame) -> list[DataFrame]:
    """Every version with the ``state`` of its institution from its moment on (``at``, in microseconds), and the state before.

    A document counts from the start of its partition's day in UTC, the newest of a day
    wins, and an event beats it; of events at one time the greatest ``change_id`` wins.  A
    state is a struct of ``exists`` and the attributes, which are null when it was deleted.
    Versions that lost against another of the same moment have no state, and neither have
    those without a key or time.
    Ordinary and busy institutions are in separate tables.
    """
    rank = ["is_event", "change_id", "ingested_at", "id", *[c for c in _DOC_COLUMNS[1:7]]]
    versions = docs.where("id is not null").select(
        short_key("id").alias("institution_key"), (F.unix_date("updated_date") * 86_400_000_000).alias("at"),
        F.lit(True).alias("exists"), F.lit(False).alias("is_event"), F.lit(None).cast("long").alias("change_id"), *_DOC_COLUMNS[:7], "ingested_at")
    happened = keyed(events).where(valid_op()).select(
        "institution_key", F.unix_micros("event_time").alias("at"), (F.col("op") == "upsert").alias("exists"), F.lit(True).alias("is_event"),
        "change_id", *ATTRIBUTES)
    state = F.struct("exists", *[F.when(F.col("exists"), F.col(c)).alias(c) for c in ATTRIBUTES])
    found = []
    for part in _parts(versions.unionByName(happened, allowMissingColumns=True)):
        # The last version of a moment counts.  Sorted like this, the moments are in order too, so one sort is enough.
        following = F.lead("at").over(Window.partitionBy(*_group(part)).orderBy("at", *rank, "exists"))
        counts = F.expr("institution_key is not null and at is not null and (following is null or following != at)")
        found.append(_neighbour(part.withColumn("following", following).withColumn("state", F.when(counts, state)), F.col("state"), "before"))
    return found


def institution_intervals(docs: DataFrame, events: DataFrame) -> DataFrame:
    """One row for each time that an institution's attributes stayed the same: ``valid_from`` to ``valid_to`` (exclusive).

    ``valid_to`` is null for what still holds.  A deleted institution has no row until it comes back.
    """
    known = F.coalesce(F.col("before.exists"), F.lit(False))
    turn = F.col("state.exists") & ~known | ~F.col("state").eqNullSafe(F.col("before")) & known
    turns = [t.where("state is not null").where(turn).select(*_group(t), "at", "state") for t in timelines(docs, events)]
    ordinary, busy = (_neighbour(t, F.col("at"), "valid_to", later=True).where("state.exists").select(
        "institution_key", F.timestamp_micros("at").alias("valid_from"), F.timestamp_micros("valid_to").alias("valid_to"),
        *[f"state.{c}" for c in ATTRIBUTES]) for t in turns)
    return ordinary.unionByName(busy)


def events_with_state(docs: DataFrame, events: DataFrame) -> DataFrame:
    """Every valid event with the institution's state just before it, and what the event did to it."""
    known = F.coalesce(F.col("before.exists"), F.lit(False))
    same = F.lit(True)
    for c in ATTRIBUTES:
        same &= F.col(c).eqNullSafe(F.col(f"before.{c}"))
    effect = (F.when(~F.col("exists"), F.when(known, "deleted").otherwise("none"))
              .when(~known, "created").when(same, "unchanged").otherwise("changed"))
    found = []
    for t in timelines(docs, events):
        place = [*_group(t), "at", "is_event"]
        seen = t.where("is_event").select(*place, "change_id", effect.alias("effect"), *[F.col(f"before.{c}").alias(f"previous_{c}") for c in ATTRIBUTES])
        found.append(distinct_events(seen, place).select("change_id", "institution_key", F.timestamp_micros("at").alias("event_time"), "effect",
                                                         *[f"previous_{c}" for c in ATTRIBUTES]))
    return found[0].unionByName(found[1])


def institution_history(spark: SparkSession, base: str) -> DataFrame:
    """The full history of every institution as validity intervals, to be queried for any past moment."""
    return institution_intervals(institution_docs(spark, base, _DOC_COLUMNS), changes(spark, base, _EVENT_COLUMNS))


def institution_state_at_event(spark: SparkSession, base: str) -> DataFrame:
    """What each change event altered: the state before it, and its effect."""
    return events_with_state(institution_docs(spark, base, _DOC_COLUMNS), changes(spark, base, _EVENT_COLUMNS))


INSTITUTION_HISTORY_SQL = """
WITH versions AS (
  SELECT string_split(id, '.org/')[-1] AS k, updated_date::TIMESTAMP AS moment, 0 AS is_event, NULL AS change_id, ingested_at, id,
         display_name, type, country_code, country_id, cited_by_count, works_count, true AS alive
  FROM institution_docs WHERE id IS NOT NULL
  UNION ALL
  SELECT string_split(institution_id, '.org/')[-1], event_time::TIMESTAMP, 1, change_id, NULL, NULL,
         display_name, NULL, country_code, NULL, cited_by_count, works_count, op = 'upsert'
  FROM institution_changes WHERE op IN ('upsert', 'delete') AND institution_id IS NOT NULL),
winners AS (
  SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY k, moment ORDER BY is_event DESC, change_id DESC, ingested_at DESC, id DESC,
    display_name DESC NULLS LAST, type DESC NULLS LAST, country_code DESC NULLS LAST, country_id DESC NULLS LAST,
    cited_by_count DESC NULLS LAST, works_count DESC NULLS LAST) = 1),
states AS (
  SELECT k, moment, alive, CASE WHEN alive THEN {'n': display_name, 'c': country_code, 'b': cited_by_count, 'w': works_count} END AS s FROM winners),
turns AS (
  SELECT * FROM states WINDOW w AS (PARTITION BY k ORDER BY moment)
  QUALIFY row_number() OVER w = 1 OR alive <> lag(alive) OVER w OR s IS DISTINCT FROM lag(s) OVER w),
spans AS (SELECT *, lead(moment) OVER (PARTITION BY k ORDER BY moment) AS until FROM turns)
SELECT k AS institution_key, moment AS valid_from, until AS valid_to, s.n AS display_name, s.c AS country_code,
       s.b AS cited_by_count, s.w AS works_count
FROM spans WHERE alive
"""

#: The state before an event is the interval that it falls into or ends.
INSTITUTION_STATE_AT_EVENT_SQL = f"""
WITH h AS ({INSTITUTION_HISTORY_SQL}),
e AS (SELECT DISTINCT ON (change_id) *, string_split(institution_id, '.org/')[-1] AS k, event_time::TIMESTAMP AS moment
      FROM institution_changes WHERE op IN ('upsert', 'delete'))
SELECT e.change_id, e.k AS institution_key, e.event_time,
       CASE WHEN e.op = 'delete' AND h.valid_from IS NULL THEN 'none' WHEN e.op = 'delete' THEN 'deleted'
            WHEN h.valid_from IS NULL THEN 'created'
            WHEN e.display_name IS NOT DISTINCT FROM h.display_name AND e.country_code IS NOT DISTINCT FROM h.country_code
             AND e.cited_by_count IS NOT DISTINCT FROM h.cited_by_count AND e.works_count IS NOT DISTINCT FROM h.works_count
            THEN 'unchanged' ELSE 'changed' END AS effect,
       h.display_name AS previous_display_name, h.country_code AS previous_country_code,
       h.cited_by_count AS previous_cited_by_count, h.works_count AS previous_works_count
FROM e LEFT JOIN h ON h.institution_key = e.k AND h.valid_from < e.moment AND (h.valid_to IS NULL OR h.valid_to >= e.moment)
"""
