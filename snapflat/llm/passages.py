"""Removal of repeated pieces of text, keeping the first occurrence of each.

A job names the pieces of every document (lines, runs of sentences) by their
place and a hash.  The occurrences are compared over the whole corpus as narrow
rows; texts move once, to meet the list of their own pieces that go.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapflat.llm.links import with_summary
from snapflat.llm.scan import Chunk, chunks

OCCURRENCES = "doc_id long, place int, key long"

#: Given a chunk and, per text, the (place, key) pairs that go, per text what is left of it and counts.
Cut = Callable[[Chunk, list[set[tuple[int, int]]]], list[pa.Array]]


def documents(docs: DataFrame) -> DataFrame:
    """The two columns that the text jobs read, whatever else the table holds."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def later_occurrences(pieces: DataFrame) -> DataFrame:
    """``doc_id`` with the ``places`` and ``keys`` of its pieces that are not the first of their ``group``.

    First is the least ``doc_id``, then the least ``place``.
    """
    firsts = pieces.groupBy("group").agg(
        F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n")).where("n > 1").select("group", "first")
    later = with_summary(pieces, firsts, "group").where(F.struct("doc_id", "place") != F.col("first"))
    return later.groupBy("doc_id").agg(F.collect_list(F.struct("place", "key")).alias("gone"))


def cut(docs: DataFrame, later: DataFrame, remove: Cut, counts: list[str]) -> DataFrame:
    """Apply ``remove`` to every document with its own list from :func:`later_occurrences`.

    Returns the columns of ``docs`` with the text that is left, and the ``counts`` that
    ``remove`` gives after the texts, in a struct column ``removal`` (which replaces one of that name).
    """
    columns = [c for c in docs.columns if c != "removal"]
    rest = F.struct(*[F.col(f"`{c}`") for c in columns if c != "text"]).alias("rest")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), rest, F.col("text").cast("string").alias("text"))
    rows = rows.join(later, "doc_id", "left").select("rest", "text", "gone")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                size = chunk.last - chunk.first
                gone = [{(g["place"], g["key"]) for g in x or ()} for x in batch["gone"].slice(chunk.first, size).to_pylist()]
                texts, *found = remove(chunk, gone)
                yield pa.RecordBatch.from_arrays(
                    [batch["rest"].slice(chunk.first, size), texts, pa.StructArray.from_arrays(found, counts)],
                    ["rest", "text", "removal"])

    removal = T.StructType([T.StructField(c, T.LongType()) for c in counts])
    schema = T.StructType([*rows.schema.fields[:2], T.StructField("removal", removal)])
    return rows.mapInArrow(run, schema).select(
        *[F.col("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in columns], "removal")
