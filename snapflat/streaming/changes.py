"""Streaming jobs over the institution change feed.

Sources are file streams with a declared schema, so new files in the landing
folder are picked up batch by batch and progress lives in the checkpoint
folder.  Sinks only grow: either Spark's exactly-once file sink, or one folder
per batch that holds the batch reduced to a row per key.  A batch replayed after
a restart replaces its own folder, and readers combine the batches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapflat.functions.keys import short_key
from snapflat.operators.changes import applied_state, merge_winners, valid_op, winning_events

CHANGE_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("institution_id", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("cited_by_count", T.LongType()),
    T.StructField("works_count", T.LongType()),
    T.StructField("country_code", T.StringType()),
])


def change_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                  glob: str | None = None) -> DataFrame:
    """The change feed as a stream of Parquet files under ``source``."""
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def _write_batch(rows: DataFrame, root: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={batch_id:012d}")


def _read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Rows of all batches under ``root``; none before the first batch."""
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


_WINNERS = ("institution_key string, display_name string, cited_by_count long, works_count long, country_code string, "
            "op string, last_event_time timestamp, last_change_id long")


def apply_changes(spark: SparkSession, source: str, state_root: str, quarantine_root: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, glob: str | None = None) -> None:
    """Process every change file available now: upsert or delete each institution by its winning event.

    Each batch adds the winning event of every key in it, deletes included, so an
    older event that arrives late cannot resurrect a deleted institution.
    Events with an unknown or null op go to the quarantine table.
    """
    stream = change_stream(spark, source, max_files_per_trigger, glob)

    def add(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _write_batch(batch.where(~valid_op()), quarantine_root, batch_id)
            _write_batch(winning_events(batch), state_root, batch_id)
        finally:
            batch.unpersist()

    _run(stream.writeStream.foreachBatch(add), checkpoint)


def current_state(spark: SparkSession, state_root: str) -> DataFrame:
    """Institutions whose winning change over all batches is an upsert."""
    return applied_state(merge_winners(_read_batches(spark, state_root, _WINNERS)))


EVENT_COLUMNS = ["change_id", "institution_id", "op", "event_time", "arrival_time"]


def dedupe_changes(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, glob: str | None = None) -> None:
    """Add one row per change id of each batch, with the deliveries seen in that batch."""
    stream = change_stream(spark, source, max_files_per_trigger, glob)

    def add(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.groupBy("change_id").agg(
            *[F.max(c).alias(c) for c in EVENT_COLUMNS[1:]], F.count(F.lit(1)).alias("deliveries")), table_root, batch_id)

    _run(stream.writeStream.foreachBatch(add), checkpoint)


def deduped_events(spark: SparkSession, table_root: str) -> DataFrame:
    """One row per change id: the event's fields and its deliveries over all batches."""
    rows = _read_batches(spark, table_root, "change_id long, institution_id string, op string, event_time timestamp, "
                                            "arrival_time timestamp, deliveries long")
    return rows.groupBy("change_id").agg(*[F.max(c).alias(c) for c in EVENT_COLUMNS[1:]],
                                         F.sum("deliveries").cast("bigint").alias("deliveries"))


def hourly_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, glob: str | None = None) -> None:
    """Add every delivered event to an exactly-once file sink with its hour, however late it arrives.

    The stream keeps no state: :func:`hourly_report` counts each event once.
    """
    events = change_stream(spark, source, max_files_per_trigger, glob).select(
        "change_id", "op", "event_time", short_key("institution_id").alias("institution_key"),
        F.window("event_time", "1 hour").start.alias("window_start"))
    _run(events.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


def hourly_report(spark: SparkSession, sink: str) -> DataFrame:
    """Distinct events, upserts, deletes and institutions per hour of event time."""
    ev = spark.read.parquet(sink).dropDuplicates(["change_id"])
    return ev.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("op") == "upsert", 1)).alias("upserts"),
        F.count(F.when(F.col("op") == "delete", 1)).alias("deletes"),
        F.countDistinct("institution_key").alias("institutions"),
    ).select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
             "events", "upserts", "deletes", "institutions")


def watermarked_counts(spark: SparkSession, source: str, sink: str, checkpoint: str, delay: str = "10 minutes",
                       max_files_per_trigger: int | None = None, glob: str | None = None) -> None:
    """Events per hourly event-time window in append mode; events behind the watermark are dropped.

    A window is emitted once the watermark (latest event time seen minus
    ``delay``) passes its end, and its count is final from then on.
    """
    stream = change_stream(spark, source, max_files_per_trigger, glob)
    counts = (stream.withWatermark("event_time", delay)
              .groupBy(F.window("event_time", "1 hour"))
              .agg(F.count(F.lit(1)).alias("events")))
    out = counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "events")
    _run(out.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
