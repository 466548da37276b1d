"""Jaccard join of documents on word n-grams by vertical partitioning.

The global order of n-grams is the order of their 64-bit hashes.  It is cut into
fragments; the overlap of two documents is counted in each fragment apart and
the partial counts are summed per pair, so a comparison never needs the whole
vocabulary of its documents at once.

Which documents meet is settled first.  Documents with equal sets count as one.
A document's least n-grams under several permutations of the order form
keys; documents that share a key, directly or through others, form a group, and
every pair within a group is counted exactly.  Two documents at the threshold
share none of the keys with a probability of about 3e-7, less above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapflat.llm.links import candidate_groups, cells, least_linked, linked, saved, with_summary
from snapflat.llm.scan import U64, Chunk, SpanHash, chunks, mix, words
from snapflat.sources.tables import read_table

WORDS = 5
PERCENT = 75
KEYS = 56
KEY_GRAMS = 5
FRAGMENT = 4096
BLOCK_ROWS = 1000
BLOCK_GRAMS = 1_000_000

_ODD = np.random.default_rng(11).integers(1, 1 << 62, 64, dtype=np.uint64) * U64(2) + U64(1)
_PERMUTE = np.random.default_rng(13).integers(1, 1 << 31, KEYS * KEY_GRAMS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def ngram_sets(chunk: Chunk, n: int = WORDS) -> Iterator[np.ndarray]:
    """The set of word n-grams of each text, as sorted hashes.

    Letters A-Z count as lower case.  A text of fewer words has its whole
    sequence as its only n-gram, one without words has none.
    """
    starts, ends, text = words(chunk)
    hashes = SpanHash(chunk.lower())(starts, ends)
    bounds = np.searchsorted(text, np.arange(chunk.last - chunk.first + 1))
    padded = np.concatenate([hashes, np.zeros(n, U64)])
    grams = np.zeros(len(hashes), U64)
    for k in range(n):
        grams += padded[k:k + len(hashes)] * _ODD[k]
    grams = mix(grams)
    for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
        if hi - lo >= n:
            yield np.unique(grams[lo:hi - n + 1])
        else:
            yield mix(np.array([(hashes[lo:hi] * _ODD[:hi - lo]).sum(dtype=U64)]) + U64(hi - lo)) if hi > lo else hashes[:0]


def set_key(grams: np.ndarray) -> bytes:
    """16 bytes that are equal for equal sets."""
    return np.array([mix(grams).sum(dtype=U64), mix(grams * _ODD[-1]).sum(dtype=U64)]).tobytes()


def _bucket_keys(grams: np.ndarray) -> np.ndarray:
    top = (grams >> U64(32)).astype(np.uint32)
    least = np.full(len(_PERMUTE), np.iinfo(np.uint32).max, np.uint32)
    for k in range(0, len(top), 512):
        np.minimum(least, (top[k:k + 512, None] * _PERMUTE).min(axis=0), out=least)
    folded = (least.astype(U64).reshape(KEYS, KEY_GRAMS) * _ODD[:KEY_GRAMS]).sum(axis=1, dtype=U64)
    return mix(folded + np.arange(KEYS, dtype=U64) * _ODD[-2]).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch["text"]):
            sets = list(ngram_sets(chunk))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].slice(chunk.first, len(sets)), batch["text_key"].slice(chunk.first, len(sets)),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_key(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([_bucket_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], ["doc_id", "text_key", "n_shingles", "set_key", "keys"])


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Common n-grams of every left and right set: partial counts per fragment of the order, summed."""
    total = np.zeros((len(left), len(right)), np.float32)
    grams = np.concatenate(left + right)
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in left + right])
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    rank = np.cumsum(np.concatenate([[0], grams[1:] != grams[:-1]]))
    common = np.bincount(rank, owner < len(left)).astype(bool) & np.bincount(rank, owner >= len(left)).astype(bool)
    place = np.cumsum(common) - 1
    owner, rank = owner[common[rank]], place[rank[common[rank]]]
    for first in range(0, int(common.sum()), FRAGMENT):
        lo, hi = np.searchsorted(rank, [first, first + FRAGMENT])
        held = np.zeros((len(left) + len(right), FRAGMENT), np.float32)
        held[owner[lo:hi], rank[lo:hi] - first] = 1
        total += held[:len(left)] @ held[len(left):].T
    return total


def _compare(cell: pa.Table) -> pa.Table:
    """Links of one cell, as the least id that each of its documents reaches."""
    cell = cell.combine_chunks()
    sets = [s for chunk in chunks(cell["text"]) for s in ngram_sets(chunk)]
    node, block = cell["node"].to_numpy(), cell["block"].to_numpy()
    keys = cell["set_key"].to_pylist()
    # An id that stands on several rows names the row with the expected set.
    own = np.array([set_key(s) == k for s, k in zip(sets, keys, strict=True)], bool)
    first, second = cell["left"][0].as_py(), cell["right"][0].as_py()
    a, b = np.flatnonzero(own & (block == first)), np.flatnonzero(own & (block == second))
    if len(a) and len(b):
        common = _overlaps([sets[i] for i in a], [sets[i] for i in b])
        size = np.array([len(s) for s in sets], np.float64)
        close = 100 * common >= PERCENT * (size[a][:, None] + size[b][None, :] - common)
        low_a, low_b = least_linked(close, node[a], node[b])
        found = np.unique(np.stack([np.concatenate([low_a, low_b]), np.concatenate([node[a], node[b]])]), axis=1)
        found = found[:, found[0] < found[1]]
    else:
        found = np.zeros((2, 0), np.int64)
    return pa.table({"a": pa.array(found[0], pa.int64()), "b": pa.array(found[1], pa.int64())})


def _groups(docs: DataFrame) -> DataFrame:
    """Per input row ``doc_id``, ``text_key`` (a hash of the text), ``n_shingles`` and its ``component`` with the least ``doc_id`` there.

    Both are null where the text has no words or its set stands on no row with a ``doc_id``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = saved(docs.withColumn("text_key", F.xxhash64("text")).mapInArrow(
        _describe, "doc_id long, text_key long, n_shingles long, set_key binary, keys array<long>"))
    # Documents with equal sets have equal keys; the least id stands for all of them.
    sets = described.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "n_shingles", "keys")).alias("least"))
    # An id may stand on several texts, so sets are told apart by their own hash.
    sets = saved(sets.select("set_key", F.xxhash64("set_key").alias("node"), F.col("least.doc_id").alias("doc_id"),
                             F.col("least.n_shingles").alias("size"), "least.keys"))
    groups = candidate_groups(sets.select("node", "keys"))
    groups = groups.join(sets.select("node", "size", "set_key", "doc_id"), "node")
    dealt = cells(groups, BLOCK_ROWS, BLOCK_GRAMS).join(groups.select("node", "set_key", "doc_id"), "node")
    texts = dealt.join(docs, "doc_id").select("component", "left", "right", "node", "block", "set_key", "text")
    links = texts.groupBy("component", "left", "right").applyInArrow(_compare, "a long, b long")
    reached = saved(sets.select("set_key", "node", "doc_id").join(linked(links), "node", "left").select(
        "set_key", "doc_id", F.coalesce("component", "node").alias("component")))
    least = reached.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = with_summary(reached.drop("doc_id"), least, "component")
    return described.select("doc_id", "text_key", "n_shingles", "set_key").join(classes, "set_key", "left").drop("set_key")


def join_similar(docs: DataFrame) -> DataFrame:
    """Link documents whose sets of 5-word shingles have a Jaccard similarity of 0.75 or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the least
    ``doc_id`` reachable through links.  A text that is null or has no word links
    with nothing; a row without ``doc_id`` takes part but never names a component.
    Equal rows give equal rows; an empty table gives an empty one.
    """
    return _groups(docs).select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group that :func:`join_similar` links, one row with the least ``doc_id``.

    Rows are judged by id and text together, as an id may stand on several rows: of equal ones one stays, and other
    texts with the id of a copy stay.  A row without ``doc_id`` always stays.
    """
    rows = _groups(docs).where("doc_id is not null and component is not null").select("doc_id", "text_key", "component").distinct()
    rows = saved(rows)
    firsts = rows.groupBy("component").agg(F.min(F.struct("doc_id", "text_key")).alias("first"), F.count("*").alias("n"))
    gone = with_summary(rows, firsts.where("n > 1").select("component", "first"), "component").where(
        F.struct("doc_id", "text_key") != F.col("first")).select("doc_id", "text_key")
    keyed = docs.withColumn("text_key", F.xxhash64(F.col("text").cast("string")))
    same = Window.partitionBy("doc_id", "text_key").orderBy("text_key")
    kept = keyed.join(gone, ["doc_id", "text_key"], "left_anti").withColumn("copy", F.row_number().over(same))
    return kept.where("copy = 1 or doc_id is null").select(*docs.columns)


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its shingle count and the near-duplicate group it belongs to."""
    return join_similar(read_table(spark, base, "documents"))
