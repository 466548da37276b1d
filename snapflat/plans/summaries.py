"""Small stored summaries of snapshot partitions, merged to answer questions about any range of dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapflat.functions.keys import short_key
from snapflat.plans.common import institution_docs
from snapflat.session import fresh_dir

SUMMARY = "documents long, cited long, keys binary, citations binary, updated_date date"
#: Sketch sizes: distinct counts within about 1 %, ranks within about 0.7 %.
KEYS_LOG_SIZE = 14
CITATIONS_SIZE = 400


def add_summaries(spark: SparkSession, docs: DataFrame, store: str) -> None:
    """Write a summary of every partition (``updated_date``) of ``docs`` that ``store`` lacks; stored ones stay as they are.

    A summary is one row: the number of documents and of known citation counts, a sketch of the
    distinct short keys and a sketch of the citation counts.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(store)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        docs = docs.join(stored_summaries(spark, store).select("updated_date"), "updated_date", "left_anti")
    made = docs.where("updated_date is not null").groupBy("updated_date").agg(
        F.count(F.lit(1)).alias("documents"), F.count("cited_by_count").alias("cited"),
        F.hll_sketch_agg(short_key("id"), KEYS_LOG_SIZE).alias("keys"),
        F.kll_sketch_agg_bigint("cited_by_count", CITATIONS_SIZE).alias("citations"))
    made.write.mode("append").partitionBy("updated_date").parquet(store)


def stored_summaries(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(store)


def month_ranges(summaries: DataFrame) -> DataFrame:
    """Counts and quantiles of every range of calendar months that starts and ends with a month holding rows.

    Only summaries are read.  Each range adds one month to the range before it.
    """
    month = F.trunc("updated_date", "month").alias("month")
    months = summaries.groupBy(month).agg(
        F.sum("documents").alias("documents"), F.sum("cited").alias("cited"),
        F.hll_union_agg("keys").alias("keys"), F.kll_merge_agg_bigint("citations").alias("citations"))
    first = months.agg(F.min("month").alias("first"))
    starts = months.join(F.broadcast(first), F.col("month") >= F.col("first")).withColumn(
        "from_date", F.explode(F.expr("sequence(first, month, interval 1 month)")))
    starts = starts.join(months.select(F.col("month").alias("from_date")), "from_date", "left_semi")
    so_far = Window.partitionBy("from_date").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = starts.select(
        "from_date", F.last_day("month").alias("to_date"), F.sum("documents").over(so_far).alias("documents"),
        F.sum("cited").over(so_far).alias("cited"), F.hll_union_agg("keys").over(so_far).alias("keys"),
        F.kll_merge_agg_bigint("citations").over(so_far).alias("citations"))
    quantiles = [F.when(F.col("cited") > 0, F.kll_sketch_get_quantile_bigint("citations", F.lit(q))).alias(name)
                 for name, q in (("p50", 0.5), ("p90", 0.9))]
    return ranges.select("from_date", "to_date", "documents", F.hll_sketch_estimate("keys").alias("institutions"), *quantiles)


def partition_sketches(spark: SparkSession, base: str) -> DataFrame:
    """Documents, distinct institutions and citation quantiles of every range of months, from one stored summary per partition."""
    store = fresh_dir(spark, "partition-summaries")
    add_summaries(spark, institution_docs(spark, base, ["id", "cited_by_count", "updated_date"]), store)
    return month_ranges(stored_summaries(spark, store))
