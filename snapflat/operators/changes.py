"""Change-feed operators: one event per change id and the winning event per institution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflat.functions.keys import short_key

# Operations a change event may carry; anything else (null included) is quarantined.
VALID_OPS = ("upsert", "delete")

CHANGE_VALUES = ["display_name", "cited_by_count", "works_count", "country_code"]


def distinct_events(changes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One row per change id (deliveries of one event are identical rows).

    Rows that are dealt out and sorted by ``within`` already are compared where they are, without a shuffle.
    """
    return changes.dropDuplicates([*within, "change_id"])


def keyed(changes: DataFrame) -> DataFrame:
    return changes.withColumn("institution_key", short_key("institution_id"))


def valid_op() -> Column:
    return F.coalesce(F.col("op").isin(*VALID_OPS), F.lit(False))


def winning_events(changes: DataFrame) -> DataFrame:
    """Winning valid event per institution key: latest ``event_time``, ties to the greatest ``change_id``.

    A ``max`` over a struct led by the ordering fields: the aggregate is
    combined map-side, so a key with a large share of the feed is reduced to
    one partial row per task before the shuffle.  The result is the same
    whatever order the events arrive in, which is what lets a stream apply
    the feed batch by batch and restart freely.
    """
    ev = keyed(changes).where(valid_op() & F.col("institution_key").isNotNull())
    best = F.max(F.struct("event_time", "change_id", "op", *CHANGE_VALUES)).alias("w")
    won = ev.groupBy("institution_key").agg(best)
    return won.select(
        "institution_key",
        *[F.col("w").getField(c).alias(c) for c in CHANGE_VALUES],
        F.col("w.op").alias("op"),
        F.col("w.event_time").alias("last_event_time"),
        F.col("w.change_id").alias("last_change_id"),
    )


def merge_winners(winners: DataFrame) -> DataFrame:
    """The winner per key among the winners of several batches (same columns)."""
    order = ["last_event_time", "last_change_id"]
    best = F.max(F.struct(*order, *[c for c in winners.columns if c not in ("institution_key", *order)]))
    return winners.groupBy("institution_key").agg(best.alias("w")).select("institution_key", "w.*")


APPLIED_COLUMNS = ["institution_key", *CHANGE_VALUES, "last_event_time", "last_change_id"]


def applied_state(winners: DataFrame) -> DataFrame:
    """Institutions whose winning event is an upsert, with that event's values."""
    return winners.where(F.col("op") == "upsert").select(*APPLIED_COLUMNS)
