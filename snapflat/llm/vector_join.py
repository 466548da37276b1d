"""Near-duplicate join of embeddings by spherical-cap filters.

Filters are the directions of a random product code: the vector space is turned
at random and cut into three blocks, each with its own random codewords, and
any choice of three codewords is a filter.  A vector is decoded to the filters
it exceeds a threshold on; the threshold is its own, such that exactly ``FILTERS``
exceed it, because with a common one some vectors would pass no filter at all.
Similar vectors share filters, so they are joined on them, and every pair of a
joined group is verified by its cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflat.llm.links import candidate_groups, cells, least_linked, linked, saved
from snapflat.llm.scan import U64, mix
from snapflat.sources.tables import read_table

COSINE = 0.98
PARTS = 3
FILTERS = 40
#: Filters of the code per vector of the table; unrelated vectors then rarely share one.
CODE_PER_ROW = 4000
BLOCK_ROWS = 1000

#: Places in three descending lists that can belong to the FILTERS largest sums.
_TRIPLES = np.array([t for t in product(range(FILTERS), repeat=PARTS) if np.prod(np.add(t, 1)) <= FILTERS])


@lru_cache(maxsize=4)
def _code(width: int, codewords: int) -> tuple[np.ndarray, np.ndarray]:
    """A random rotation of padded vectors, and the unit codewords of each block."""
    random = np.random.default_rng(17)
    turn, _ = np.linalg.qr(random.standard_normal((width, width)))
    words = random.standard_normal((PARTS, codewords, width // PARTS))
    return turn, words / np.linalg.norm(words, axis=2, keepdims=True)


def decode(units: np.ndarray, codewords: int) -> np.ndarray:
    """The numbers of the ``FILTERS`` best filters of each unit vector."""
    padded = np.pad(units, [(0, 0), (0, -units.shape[1] % PARTS)])
    turn, words = _code(padded.shape[1], codewords)
    blocks = (padded @ turn).reshape(len(units), PARTS, -1)
    total, numbers = np.zeros((len(units), len(_TRIPLES))), np.zeros((len(units), len(_TRIPLES)), np.int64)
    for part in range(PARTS):
        scores = blocks[:, part] @ words[part].T
        best = np.argsort(-scores, axis=1, kind="stable")[:, :FILTERS]
        total += np.take_along_axis(scores, best, axis=1)[:, _TRIPLES[:, part]]
        numbers = numbers * codewords + best[:, _TRIPLES[:, part]]
    return np.take_along_axis(numbers, np.argpartition(-total, FILTERS - 1, axis=1)[:, :FILTERS], axis=1)


def unit_vectors(column: pa.Array) -> list[np.ndarray | None]:
    """Each vector scaled to length 1 in double precision; None where it has no direction."""
    out = []
    for x in column:
        if not x.is_valid or not len(x.values) or x.values.null_count:
            out.append(None)
            continue
        v = x.values.to_numpy(zero_copy_only=False).astype(float)
        # Dividing by the largest component first keeps the squares in range.
        top = np.abs(v).max()
        out.append(v / top / np.linalg.norm(v / top) if 0 < top < np.inf else None)
    return out


def _compare(cell: pa.Table) -> pa.Table:
    """Per vector of one cell: how many others it links with here, and the least id it reaches."""
    cell = cell.combine_chunks()
    node, block, copies = (cell[c].to_numpy() for c in ("node", "block", "copies"))
    units = np.array(cell["unit"].to_pylist())
    first, second = cell["left"][0].as_py(), cell["right"][0].as_py()
    a, b = np.flatnonzero(block == first), np.flatnonzero(block == second)
    close = units[a] @ units[b].T >= COSINE
    low_a, low_b = least_linked(close, node[a], node[b])
    if first == second:
        np.fill_diagonal(close, False)
        nodes, links, low = node[a], close @ copies[b], low_a
    else:
        nodes = np.concatenate([node[a], node[b]])
        links, low = np.concatenate([close @ copies[b], copies[a] @ close]), np.concatenate([low_a, low_b])
    kept = links > 0
    return pa.table({"node": pa.array(nodes[kept], pa.int64()), "links": pa.array(links[kept], pa.int64()),
                     "low": pa.array(low[kept], pa.int64())})


def join_similar_vectors(vectors: DataFrame) -> DataFrame:
    """Link vectors of the same label whose cosine is 0.98 or more.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored.  Returns per row
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (least ``vec_id`` reachable) and
    ``kept`` (whether that is the row itself).  Rows without a label, and vectors that are null, empty, zero or
    hold null or non-finite components, link with nothing; so do vectors of different lengths.  Equal vectors
    link with each other.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                             F.col("label").cast("long").alias("label"))
    codewords = max(FILTERS, int(np.ceil((CODE_PER_ROW * max(vectors.count(), 1)) ** (1 / PARTS))))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = unit_vectors(batch["embedding"])
            labels = batch["label"].to_pylist()
            names, keys = [None] * len(units), [None] * len(units)
            usable = [i for i, u in enumerate(units) if u is not None and labels[i] is not None]
            for width in {len(units[i]) for i in usable}:
                rows = [i for i in usable if len(units[i]) == width]
                for lo in range(0, len(rows), 512):
                    part = rows[lo:lo + 512]
                    filters = decode(np.array([units[i] for i in part]), codewords).astype(U64)
                    kind = np.array([labels[i] for i in part]).astype(U64) * U64(0x9E3779B97F4A7C15) + U64(width)
                    for i, own in zip(part, mix(filters ^ mix(kind)[:, None]).view(np.int64), strict=True):
                        keys[i] = own
                        names[i] = blake2b(units[i].tobytes() + str(labels[i]).encode(), digest_size=16).digest()
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(names, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
                 pa.array([u if k is not None else None for u, k in zip(units, keys, strict=True)], pa.list_(pa.float64()))],
                ["vec_id", "name", "keys", "unit"])

    rows = saved(vectors.mapInArrow(described, "vec_id long, name binary, keys array<long>, unit array<double>"))
    # Equal vectors have equal filters; the least id stands for all of them.
    distinct = rows.where("name is not null and vec_id is not null").groupBy("name").agg(
        F.min(F.struct("vec_id", "keys", "unit")).alias("least"), F.count("*").alias("copies"))
    distinct = saved(distinct.select("name", F.col("least.vec_id").alias("node"), "copies", "least.keys", "least.unit"))
    groups = candidate_groups(distinct.select("node", "keys"))
    dealt = cells(groups.withColumn("size", F.lit(1)), BLOCK_ROWS, BLOCK_ROWS).join(distinct.select("node", "copies", "unit"), "node")
    found = saved(dealt.groupBy("component", "left", "right").applyInArrow(_compare, "node long, links long, low long"))
    reached = linked(found.where("low < node").select(F.col("low").alias("a"), F.col("node").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = distinct.select("name", "node", "copies").join(counts, "node", "left").join(reached, "node", "left").select(
        "name", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id", "name").join(classes, "name", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))


def similar_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding with its links and near-duplicate group."""
    return join_similar_vectors(read_table(spark, base, "embeddings"))
