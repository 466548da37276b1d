"""Keep the institutions table current while snapshot files land, as a file stream."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflat.functions.keys import short_key
from snapflat.operators.entities import INSTITUTION_COLUMNS
from snapflat.sources.snapshot import INSTITUTION_DOC_SCHEMA, PART_GLOB, entity_path, parse_documents

STREAMED_COLUMNS = ["institution_key", *INSTITUTION_COLUMNS, "updated_date"]


@contextmanager
def _small_files(spark: SparkSession) -> Iterator[None]:
    """Session settings for reading many small compressed files, put back afterwards.

    Landed files are listed by one task per core instead of one per file.  Files are dealt to
    tasks by their size: at the default cost of opening a file, the largest all go to one task.
    """
    wanted = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(spark.sparkContext.defaultParallelism),
              "spark.sql.files.openCostInBytes": "65536"}
    before = {k: spark.conf.get(k, None) for k in wanted}
    try:
        for k, v in wanted.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def stream_institutions(spark: SparkSession, landing_root: str, table_root: str, checkpoint: str,
                        glob: str = PART_GLOB, max_files_per_trigger: int | None = None) -> None:
    """Append the institution rows of every newly landed part file to ``table_root``.

    The text file source records each processed file in the checkpoint, and the
    Parquet file sink commits each batch exactly once, so a stop at any point
    followed by a restart neither loses nor repeats a document.  The partition
    date comes from the landed file's path.
    """
    reader = (spark.readStream.format("text").option("pathGlobFilter", glob)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    with _small_files(spark):
        raw = reader.load(entity_path(landing_root, "institutions"))
        date = F.to_date(F.regexp_extract(F.col("_metadata.file_path"), r"/updated_date=(\d{4}-\d{2}-\d{2})/", 1),
                         "yyyy-MM-dd")
        lines = raw.select(F.col("value").alias("line"), date.alias("updated_date"))
        docs = parse_documents(lines, INSTITUTION_DOC_SCHEMA)
        rows = docs.select(short_key("id").alias("institution_key"), *INSTITUTION_COLUMNS, "updated_date")
        q = (rows.writeStream.format("parquet").option("path", table_root).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
        q.awaitTermination()
    if q.exception():
        raise q.exception()


def read_institutions(spark: SparkSession, table_root: str) -> DataFrame:
    """The streamed institutions table (only batches committed by the sink)."""
    return spark.read.parquet(table_root).select(*STREAMED_COLUMNS)
