"""Hard negatives: for an anchor and each of its positives, the best rows of other labels that score a little lower.

Candidates lie in Parquet blocks of neighbouring vectors, ordered along a Hilbert
curve within each label.  A block's zone map, the least and greatest value of
each component, bounds the score of all its rows with an anchor by interval
arithmetic.  Every anchor has windows of scores that it looks for; a block is
read for a group of anchors only if its bounds meet one of their windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapflat.llm.links import saved
from snapflat.llm.ranking import numbered
from snapflat.session import fresh_dir

#: Components are compared as whole multiples of 1 / SCALE.
SCALE = 256
POSITIVES = NEGATIVES = 5
#: A negative scores at least this percentage of the positive, and at most as much.
LEAST_PERCENT = 80

BLOCK_ROWS = 1024
#: A task compares up to this many blocks with this many anchors.
TASK_BLOCKS = 16
TASK_ANCHORS = 1 << 14
#: Anchors that are compared with a block at a time.
STEP = 2048

#: The curve runs through this many components, each cut into 2 ** CURVE_BITS cells.
CURVE_PARTS, CURVE_BITS = 12, 4

_LEAST, _GREATEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
_ROW = "vec_id long, label long, anchor boolean, curve long, vector binary"
_PACKED = ("rows array<long>, ids array<long>, labels array<long>, anchors array<boolean>, width int, vectors binary, "
           "low array<int>, high array<int>")
_ARROW_PACKED = [("rows", pa.list_(pa.int64())), ("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int64())),
                 ("anchors", pa.list_(pa.bool_())), ("width", pa.int32()), ("vectors", pa.binary()),
                 ("low", pa.list_(pa.int32())), ("high", pa.list_(pa.int32()))]
_FOUND = "anchor long, aim int, vec_id long, row long, score long"


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on a Hilbert curve of points with whole coordinates below ``2 ** bits``."""
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            on = (axis >> bit & 1).astype(bool)
            # Either turn the first axis round, or swap its lower bits with this one's.
            swap = np.where(on, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(on, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | axis >> bit & 1
    return place


def _cells(vector: np.ndarray) -> np.ndarray:
    """The cell of each leading component; cells are narrow near the usual size of a component."""
    head = np.zeros(CURVE_PARTS)
    head[:len(vector)] = vector[:CURVE_PARTS]
    usual = np.sqrt(np.mean(vector**2)) or 1.0
    return ((1 + head / (np.abs(head) + usual)) * (1 << CURVE_BITS - 1)).astype(np.int64)


def _prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable rows with whole components and their place on the curve."""
    for batch in batches:
        kept, vectors, cells = [], [], []
        for i, x in enumerate(batch["embedding"]):
            if not x.is_valid or x.values.null_count:
                continue
            v = np.floor(SCALE * x.values.to_numpy(zero_copy_only=False).astype(float))
            # Percentages of scores then fit 64-bit numbers, whatever the partner.
            if len(v) and np.isfinite(v).all() and np.abs(v).max() < 2**31 and v @ v < 2**55:
                kept.append(i)
                vectors.append(v.astype("<i4").tobytes())
                cells.append(_cells(v))
        if kept:
            rows = batch.select(["vec_id", "label", "anchor"]).take(pa.array(kept))
            curve = hilbert(np.array(cells), CURVE_BITS)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(curve), pa.array(vectors, pa.binary())],
                                             ["vec_id", "label", "anchor", "curve", "vector"])


def _packed(key: str, *carried: str):
    """A function that packs the rows with one ``key`` into a single row with their zone map."""
    def pack(rows: pa.Table) -> pa.Table:
        # Equal scores are then found in the order of vec_id.
        rows = rows.sort_by([("vec_id", "ascending"), ("row", "ascending")]).combine_chunks()
        parts = [np.frombuffer(v, "<i4") for v in rows["vector"].to_pylist()]
        width = max(map(len, parts))
        matrix = np.zeros((len(parts), width), "<i4")
        for line, part in zip(matrix, parts, strict=True):
            line[:len(part)] = part
        out = {key: rows[key][0].as_py(), "rows": rows["row"].to_pylist(), "ids": rows["vec_id"].to_pylist(),
               "labels": rows["label"].to_pylist(), "anchors": rows["anchor"].to_pylist(), "width": width, "vectors": matrix.tobytes(),
               "low": matrix.min(axis=0).tolist(), "high": matrix.max(axis=0).tolist()}
        out |= {c: rows[c].to_pylist() for c in carried}
        return pa.Table.from_pylist([out], schema=pa.schema([(key, pa.int64()), *_ARROW_PACKED, *[(c, pa.list_(_WINDOWS)) for c in carried]]))
    return pack


_WINDOWS = pa.list_(pa.list_(pa.int64()))


def _matrix(packed: dict) -> np.ndarray:
    return np.frombuffer(packed["vectors"], "<i4").reshape(-1, packed["width"]).astype(float)


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows; a shorter row counts as filled up with zeros."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    longest = np.sqrt((a**2).sum(axis=1).max(initial=0) * (b**2).sum(axis=1).max(initial=0))
    if longest < 2**52:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def bounds(a: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible score of each anchor with rows between ``low`` and ``high``, by zone.

    Widened by more than rounding could change in sums of this size.
    """
    up, down = np.maximum(a, 0), np.minimum(a, 0)
    slack = 1 + 1e-12 * (np.abs(a) @ np.maximum(np.abs(low), np.abs(high)).T)
    return up @ low.T + down @ high.T - slack, up @ high.T + down @ low.T + slack


def best(found: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns and scores of the ``count`` greatest allowed scores of each row; the first column wins a tie."""
    left = np.where(allowed, found, _LEAST)
    line = np.arange(len(left))
    columns, values = [], []
    for _ in range(min(count, left.shape[1])):
        columns.append(left.argmax(axis=1))
        values.append(left[line, columns[-1]])
        left[line, columns[-1]] = _LEAST
    return np.array(columns).T, np.array(values).T


def _own_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of every block, with the window of scores that their positives can have.

    Positives score at least as much as the last of the best rows in the anchor's own block.
    """
    for batch in batches:
        for block in batch.to_pylist():
            matrix, labels = _matrix(block), np.array(block["labels"])
            chosen = np.flatnonzero(block["anchors"])
            for lo in range(0, len(chosen), STEP):
                part = chosen[lo:lo + STEP]
                others = (labels[part, None] == labels) & (part[:, None] != np.arange(len(labels)))
                _, top = best(scores(matrix[part], matrix), others, POSITIVES)
                least = top[:, -1] if top.shape[1] == POSITIVES else np.full(len(part), _LEAST)
                vectors = [v.tobytes() for v in matrix[part].astype("<i4")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block[c][i] for i in part]) for c in ("rows", "ids", "labels")] + [
                        pa.array([True] * len(part)), pa.array(vectors, pa.binary()), pa.array([[[int(x), _GREATEST]] for x in least], _WINDOWS)],
                    ["row", "vec_id", "label", "anchor", "vector", "windows"])


def _spans(anchors: dict) -> np.ndarray:
    """Windows of every anchor as ``[anchor, window, (low, high)]``, filled up with ones that nothing meets."""
    most = max(map(len, anchors["windows"]))
    return np.array([w + [[_GREATEST, _LEAST]] * (most - len(w)) for w in anchors["windows"]], np.int64).reshape(len(anchors["windows"]), most, 2)


def _search(anchors: DataFrame, blocks: DataFrame, same: bool, count: int) -> DataFrame:
    """The ``count`` best rows in each window of each anchor, of its own label (``same``) or of others.

    Returns the row number of the ``anchor``, the upper end's place in its windows (``aim``), and the row found.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                a, spans, labels = _matrix(pair), _spans(pair), np.array(pair["labels"])
                zones = pair["zones"]
                width = min(pair["width"], max(z["width"] for z in zones))
                low, high = (np.array([(z[c] + [0] * width)[:width] for z in zones], float) for c in ("low", "high"))
                first, last = (np.array([z[c] for z in zones]) for c in ("least_label", "greatest_label"))
                needed = np.zeros(len(zones), bool)
                for lo in range(0, len(a), STEP):
                    part = slice(lo, lo + STEP)
                    least, greatest = bounds(a[part, :width], low, high)
                    own = labels[part, None]
                    fits = (own >= first) & (own <= last) if same else (own != first) | (own != last)
                    for j in range(spans.shape[1]):
                        needed |= (fits & (greatest >= spans[part, j, :1]) & (least <= spans[part, j, 1:])).any(axis=0)
                chosen = [z["block"] for z, n in zip(zones, needed, strict=True) if n]
                yield pa.RecordBatch.from_arrays([pa.array([pair["chunk"]]), pa.array([pair["task"]]), pa.array([chosen], pa.list_(pa.int64()))],
                                                 ["chunk", "task", "blocks"])

    def compare(chunk: pa.Table, near: pa.Table) -> pa.Table:
        anchors = chunk.to_pylist()[0]
        a, spans = _matrix(anchors), _spans(anchors)
        labels, rows = np.array(anchors["labels"]), np.array(anchors["rows"])
        shape = (len(a), spans.shape[1], 0)
        held = [np.zeros(shape, np.int64) for _ in range(3)]
        for i in range(len(near)):
            block = near.slice(i, 1).to_pylist()[0]
            b, others = _matrix(block), np.array(block["labels"])
            ids, numbers = np.array(block["ids"]), np.array(block["rows"])
            new = [np.zeros((*shape[:2], min(count, len(b))), np.int64) for _ in range(3)]
            for lo in range(0, len(a), STEP):
                part = slice(lo, lo + STEP)
                found = scores(a[part], b)
                fits = (labels[part, None] == others) == same
                fits &= rows[part, None] != numbers
                for j in range(shape[1]):
                    allowed = fits & (found >= spans[part, j, :1]) & (found <= spans[part, j, 1:])
                    columns, values = best(found, allowed, count)
                    for x, y in zip(new, (values, ids[columns], numbers[columns]), strict=True):
                        x[part, j] = y
            held = [np.concatenate(x, axis=2) for x in zip(held, new, strict=True)]
            # Negated by complement, since the least number has no opposite.
            order = np.lexsort((held[2], held[1], ~held[0]), axis=2)[:, :, :count]
            held = [np.take_along_axis(x, order, axis=2) for x in held]
        anchor, aim, _ = at = np.nonzero(held[0] > _LEAST)
        return pa.table([pa.array(rows[anchor]), pa.array(aim.astype(np.int32)), *[pa.array(held[k][at]) for k in (1, 2, 0)]],
                        ["anchor", "aim", "vec_id", "row", "score"])

    task = F.shiftright("block", TASK_BLOCKS.bit_length() - 1).alias("task")
    zone = F.struct("block", "width", "low", "high", F.array_min("labels").alias("least_label"), F.array_max("labels").alias("greatest_label"))
    zones = saved(blocks.groupBy(task).agg(F.collect_list(zone).alias("zones")))
    tasks = zones.agg(F.max("task")).first()[0]
    chunks = saved(anchors.groupBy("chunk").applyInArrow(_packed("chunk", "windows"), f"chunk long, {_PACKED}, windows array<array<array<long>>>"))
    # Every group of anchors looks at every zone map, but reads only the blocks that it needs.
    looks = chunks.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks or 0)))).join(zones, "task")
    needed = saved(looks.select("chunk", "task", "labels", "width", "vectors", "windows", "zones").mapInArrow(
        choose, "chunk long, task long, blocks array<long>").where("size(blocks) > 0"))
    near = needed.select(F.col("chunk").alias("for_chunk"), F.col("task").alias("for_task"), F.explode("blocks").alias("block")).join(blocks, "block")
    found = needed.select("chunk", "task").join(chunks, "chunk").groupBy("chunk", "task").cogroup(
        near.groupBy("for_chunk", "for_task")).applyInArrow(compare, _FOUND)
    order = Window.partitionBy("anchor", "aim").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor and each of its positives, up to five hard negatives.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are only for ``is_anchor``, which
    tells the anchors.  A score is the inner product of components rounded down to multiples of 1/256.  The
    positives of an anchor are the five other rows of its label that score highest; the hard negatives of a
    positive are the five rows of other labels that score highest among those with 80 to 100 % of its score.
    Ties go to the smaller ``vec_id``.  Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``, scores in multiples of 1/65536.

    Rows without id or label, and vectors that are null, empty, hold null or non-finite components or are longer
    than 2 ** 19, take no part.  A shorter vector counts as filled up with zeros.  Rows of equal ``vec_id`` are
    rows of their own.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                          F.coalesce(is_anchor, F.lit(False)).alias("anchor"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = saved(rows.where("vec_id is not null and label is not null").mapInArrow(_prepared, _ROW))
    placed = numbered(rows, [], ["label", "curve", "vec_id"]).withColumnRenamed("position", "row")
    path = fresh_dir(vectors.sparkSession, "vector-blocks")
    number = F.shiftright("row", BLOCK_ROWS.bit_length() - 1).alias("block")
    placed.withColumn("block", number).groupBy("block").applyInArrow(_packed("block"), f"block long, {_PACKED}").write.parquet(path)
    blocks = vectors.sparkSession.read.schema(f"block long, {_PACKED}").parquet(path)

    anchors = blocks.where(F.exists("anchors", lambda x: x)).mapInArrow(
        _own_block, "row long, vec_id long, label long, anchor boolean, vector binary, windows array<array<long>>")
    anchors = numbered(anchors, [], ["row"]).withColumn("chunk", F.floor(F.col("position") / TASK_ANCHORS)).drop("position")
    positives = saved(_search(anchors, blocks, True, POSITIVES).select(
        "anchor", F.col("vec_id").alias("positive_id"), F.col("row").alias("positive_row"), F.col("score").alias("positive_score")))

    # Rounded up; the window of a positive below zero is empty.
    least = F.expr(f"(positive_score * {LEAST_PERCENT} + 99) div 100")
    windows = positives.groupBy("anchor").agg(F.sort_array(F.collect_set(F.array(least, F.col("positive_score")))).alias("windows"))
    aimed = saved(anchors.drop("windows").join(windows.withColumnRenamed("anchor", "row"), "row"))
    negatives = _search(aimed, blocks, False, NEGATIVES)
    scored = aimed.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"), F.posexplode("windows").alias("aim", "window"))
    scored = scored.withColumn("positive_score", F.element_at("window", 2)).join(positives, ["anchor", "positive_score"])
    return scored.join(negatives, ["anchor", "aim"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
