"""Helpers of the similarity joins: groups of possible partners, cut into cells of bounded size.

A join first groups rows that may be similar, by the keys they share (never by all
pairs of a bucket), then compares whole groups.  A large
group is cut into blocks, and every pair of blocks is a cell of its own, so no
task holds a whole group and each pair of rows meets in exactly one cell.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflat.llm.scan import U64, mix
from snapflat.session import fresh_dir, shared_dir

#: Links that a task holds to drop equal ones.
HELD_LINKS = 1 << 20
#: Tells the keys made of nodes from the given ones.
_OWN_KEY = U64(0x5851F42D4C957F2D)


def release(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    It does so only once the driver's JVM has collected their plans, which a mostly idle
    driver may not do before the disks of the executors are full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that lost executors cost no long recomputation."""
    shared_dir(df.sparkSession)
    release(df.sparkSession)
    return df.checkpoint()


def with_summary(rows: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with a ``summary`` that has one row for each (integer) ``key``.

    The join runs on the inverted key.  On the key itself it would run in the tasks that
    grouped the summary, where Spark can't split a key that very many rows share.
    """
    turned = summary.withColumn("turned", F.bitwise_not(key)).drop(key)
    return rows.withColumn("turned", F.bitwise_not(key)).join(turned, "turned").drop("turned")


class Scratch:
    """Tables of a job's intermediate steps, deleted when the job has saved its result."""

    def __init__(self, spark: SparkSession):
        self._spark, self._paths = spark, []

    def __enter__(self) -> Scratch:
        return self

    def __call__(self, df: DataFrame) -> DataFrame:
        """``df`` written to a new folder and read back."""
        self._paths.append(fresh_dir(self._spark, "step"))
        df.write.parquet(self._paths[-1])
        return self._spark.read.schema(df.schema).parquet(self._paths[-1])

    def __exit__(self, *_: object) -> None:
        jvm, conf = self._spark.sparkContext._jvm, self._spark.sparkContext._jsc.hadoopConfiguration()
        for path in map(jvm.org.apache.hadoop.fs.Path, self._paths):
            path.getFileSystem(conf).delete(path, True)


def components(rows: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) of every node that shares a ``key`` with another.

    ``rows`` pairs each ``node`` with its keys.  Each round replaces a node by the least one that
    it shares a key with, and drops rows that became equal and keys with one node left.  So the
    rows shrink from round to round, whatever the size of a group.
    """
    held, moves = rows.select("key", F.col("node").alias("label")), []
    with Scratch(rows.sparkSession) as scratch:
        while True:
            firsts = held.groupBy("key").agg(F.min("label").alias("next"), F.max("label").alias("last")).where("next < last")
            held = scratch(with_summary(held, firsts.drop("last"), "key"))
            release(rows.sparkSession)
            if held.isEmpty():
                break
            moves.append(scratch(held.groupBy("label").agg(F.min("next").alias("next"))))
            held = held.drop("next").join(moves[-1], "label").select("key", F.col("next").alias("label")).distinct()
        # From the last round, which moved few nodes, back to the first.
        final = held.select("label", F.col("next").alias("component"))
        for move in reversed(moves):
            further = final.withColumnRenamed("label", "next")
            final = move.join(further, "next", "left").select("label", F.coalesce("component", "next").alias("component"))
        return saved(final.withColumnRenamed("label", "node"))


def linked(links: DataFrame) -> DataFrame:
    """The :func:`components` of nodes with links ``a``, ``b``."""
    links = saved(links)
    ends = F.explode(F.array("a", "b")).alias("node")
    return components(links.select(F.col("a").alias("key"), ends).distinct())


def _distinct(links: np.ndarray) -> np.ndarray:
    """The columns of ``links``, each once."""
    links = links[:, np.lexsort(links)]
    return links[:, np.append(True, (links[:, 1:] != links[:, :-1]).any(axis=0))[:links.shape[1]]]


def once_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``key`` and ``node`` that join the same nodes as their ``keys``, with every key once a batch.

    So a key that very many nodes share has few rows.  Its other nodes share the least one, as a key of their own.
    """
    for batch in batches:
        lists = batch["keys"]
        nodes = np.repeat(batch["node"].to_numpy(), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        keys = lists.flatten().to_numpy()
        if not len(keys):
            continue
        order = np.argsort(keys)
        keys, nodes = keys[order], nodes[order]
        first = np.append(True, keys[1:] != keys[:-1])
        leasts = np.minimum.reduceat(nodes, np.flatnonzero(first))
        centers = leasts[np.cumsum(first) - 1]
        links = _distinct(np.stack([centers, nodes])[:, centers != nodes])
        centers = np.unique(links[0])
        own = mix(np.append(links[0], centers).view(U64) ^ _OWN_KEY).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(keys[first], own)),
                                          pa.array(np.concatenate([leasts, links[1], centers]))], ["key", "node"])


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from one node of each key to its others, given rows in order of their keys."""
    held, n_held, last, center = [], 0, None, 0

    def links() -> pa.RecordBatch:
        found = _distinct(np.concatenate(held, axis=1))
        return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])

    for batch in batches:
        keys, nodes = batch["key"].to_numpy(), batch["node"].to_numpy()
        if not len(keys):
            continue
        first = np.append(True, keys[1:] != keys[:-1])
        centers = np.minimum.reduceat(nodes, np.flatnonzero(first))
        if keys[0] == last:
            # A batch may end within a key.
            held.append(np.array([[center], [centers[0]]]))
        own = centers[np.cumsum(first) - 1]
        last, center = keys[-1], own[-1]
        held.append(np.stack([own, nodes])[:, own != nodes])
        n_held += held[-1].shape[1]
        if n_held >= HELD_LINKS:
            yield links()
            held, n_held = [], 0
    if n_held:
        yield links()


def candidate_groups(nodes: DataFrame, sketch: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] | None = None) -> DataFrame:
    """The :func:`components` of ``nodes`` (``node`` and an array of ``keys``) that share any of their keys.

    Most keys belong to one node.  They are shuffled only once, and what goes on are the links of the others.
    A ``node`` may stand on several rows.  With ``sketch``, which makes such batches, ``nodes`` are the rows that it
    reads.  Both steps then run in one Python process for each task instead of two.
    """
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return once_per_batch(sketch(batches) if sketch else batches)

    rows = (nodes if sketch else nodes.select("node", "keys")).mapInArrow(keyed, "key long, node long")
    dealt = rows.repartition("key").sortWithinPartitions("key")
    return linked(dealt.mapInArrow(_stars, "a long, b long").distinct())


def cells(groups: DataFrame, rows: int, weight: int) -> DataFrame:
    """Deal the nodes of ``groups`` (``node``, ``component``, ``size``) to cells of block pairs.

    A block holds about ``rows`` nodes and a total ``size`` of about ``weight``.
    Returns ``component``, ``left``, ``right``, ``node``, ``block``; a node is in
    one cell for each block of its group.
    """
    blocks = groups.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / rows), F.ceil(F.sum("size") / weight), F.lit(1)).cast("int").alias("blocks"))
    dealt = groups.join(blocks, "component").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select("component", F.least("block", "other").alias("left"),
                        F.greatest("block", "other").alias("right"), "node", "block")


def least_linked(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least id reachable from each row and column of a link matrix with row ids ``a`` and column ids ``b``.

    The matrix is dense in near copies, so its few rounds cost less than listing links.
    """
    top = np.iinfo(np.int64).max
    low_a, low_b = a.copy(), b.copy()
    while True:
        new_b = np.minimum(low_b, np.where(linked, low_a[:, None], top).min(axis=0, initial=top))
        new_a = np.minimum(low_a, np.where(linked, new_b[None, :], top).min(axis=1, initial=top))
        if np.array_equal(new_a, low_a) and np.array_equal(new_b, low_b):
            return low_a, low_b
        low_a, low_b = new_a, new_b
