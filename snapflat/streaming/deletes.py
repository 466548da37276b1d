"""Institution deletes that proved final: no newer upsert followed within a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapflat.operators.changes import keyed, valid_op
from snapflat.streaming.changes import _read_batches, _run, _write_batch, change_stream

DELETES = "change_id long, institution_key string, event_time timestamp, final_at timestamp"
_UPSERTS = "institution_key string, newest struct<event_time: timestamp, change_id: long>"
GRACE = "interval 24 hours"


def _unrevoked(deletes: DataFrame, upserts: DataFrame, earlier: DataFrame) -> DataFrame:
    """``deletes`` without those that a newer upsert revoked before ``final_at``.

    ``upserts`` (``institution_key``, ``at``, ``newest``) count if they arrived by then, ``earlier`` ones always.
    The newest upsert up to a moment is found within its hour and from the hours before, so that
    an institution with a large share of the feed is not sorted in one task.
    """
    delete = F.struct("event_time", "change_id").alias("deleted")
    points = upserts.unionByName(deletes.select("institution_key", F.col("final_at").alias("at"), delete), allowMissingColumns=True)
    points = points.withColumn("hour", F.floor(F.unix_seconds("at") / 3600))
    before = Window.partitionBy("institution_key").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = points.groupBy("institution_key", "hour").agg(F.max("newest").alias("of_hour")).select(
        "institution_key", "hour", F.max("of_hour").over(before).alias("of_hours_before"))
    # Ordered by time alone, the window holds all rows of the same moment.
    so_far = F.max("newest").over(Window.partitionBy("institution_key", "hour").orderBy("at"))
    known = earlier.groupBy("institution_key").agg(F.max("newest").alias("of_earlier"))
    judged = points.withColumn("newest", so_far).where("deleted is not null").join(hours, ["institution_key", "hour"]).join(
        known, "institution_key", "left")
    newer = F.greatest("newest", "of_hours_before", "of_earlier") > F.col("deleted")
    return judged.where(~F.coalesce(newer, F.lit(False))).select(
        "deleted.change_id", "institution_key", "deleted.event_time", F.col("at").alias("final_at"))


def report_final_deletes(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                         glob: str | None = None) -> None:
    """Process every change file available now and add the deletes that became final to the report below ``root``.

    A delete is final once the feed has moved on by more than a day since it arrived.  Until then it is
    kept as pending.  Files must land in the order of ``arrival_time``.  Each batch writes folders of its own,
    from those of earlier batches alone, so a batch replayed after a restart gives the same again.
    """
    def judge(batch: DataFrame, batch_id: int) -> None:
        def earlier(name: str, schema: str) -> DataFrame:
            return _read_batches(spark, f"{root}/{name}", f"{schema}, batch long").where(F.col("batch") < batch_id)

        batch = batch.persist()
        try:
            _write_batch(batch.agg(F.max("arrival_time").alias("clock")), f"{root}/clock", batch_id)
            before = earlier("clock", "clock timestamp").agg(F.max("clock").alias("before"))
            clock = batch.agg(F.max("arrival_time").alias("now")).join(before).select(F.greatest("now", "before").alias("now"), "before")
            events = keyed(batch.where(valid_op())).where("institution_key is not null")
            upserts = events.where("op = 'upsert'").select(
                "institution_key", F.col("arrival_time").alias("at"), F.struct("event_time", "change_id").alias("newest"))
            deletes = events.where("op = 'delete'").select(
                "change_id", "institution_key", "event_time", (F.col("arrival_time") + F.expr(GRACE)).alias("final_at"))
            # What became final before this batch can only be delivered again.
            deletes = deletes.join(F.broadcast(clock)).where("before is null or final_at >= before").drop("now", "before")
            pending = earlier("pending", DELETES).where(F.col("batch") == batch_id - 1).drop("batch")
            left = _unrevoked(pending.unionByName(deletes).dropDuplicates(["change_id"]), upserts, earlier("upserts", _UPSERTS))
            left = left.join(F.broadcast(clock)).withColumn("final", F.col("final_at") < F.col("now")).drop("now", "before").persist()
            _write_batch(left.where("final").drop("final"), f"{root}/final", batch_id)
            _write_batch(left.where("not final").drop("final"), f"{root}/pending", batch_id)
            _write_batch(upserts.groupBy("institution_key").agg(F.max("newest").alias("newest")), f"{root}/upserts", batch_id)
            left.unpersist()
        finally:
            batch.unpersist()

    _run(change_stream(spark, source, max_files_per_trigger, glob).writeStream.foreachBatch(judge), f"{root}/checkpoint")


def final_deletes(spark: SparkSession, root: str) -> DataFrame:
    """The deletes reported so far, each once."""
    return _read_batches(spark, f"{root}/final", DELETES).select("change_id", "institution_key", "event_time", "final_at")
