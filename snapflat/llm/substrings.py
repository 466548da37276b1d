"""Removal of every byte covered by a 200-byte string that occurs more than once.

The suffixes of all texts are sorted by a radix sort that starts with the most
significant digit and stops at 200 bytes: suffixes still equal then are exactly
the repeated strings.  Two things keep the passes small.  Neighbouring suffixes
share a digit: 125 neighbours hold the same 76 bytes, and the one string of that
length in reach with the least hash (the anchor) stands for all suffixes that
choose it.  And a class of one member is dropped at once, as in any radix sort.

1. Anchors are grouped by their 76 bytes.  Most occur once and go.
2. The rest are grouped by all the text that their suffixes span.  Where that
   occurs again, all of them are repeated.
3. What is still open, mostly at the ends of repeated passages, is grouped suffix
   by suffix.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflat.llm.links import release, saved
from snapflat.llm.passages import documents
from snapflat.llm.scan import U64, Chunk, SpanHash, chunks, mix
from snapflat.sources.tables import read_table

LENGTH = 200
REACH = 125
DIGIT = LENGTH - REACH + 1
#: Contexts of one class that a task holds; a larger class is split by suffix.
CLASS_ROWS = 20_000

_PLACE = U64((1 << 24) - 1)
#: Windows looked at together, so that a place fits its bits.
_STRETCH = 1 << 23


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` neighbours."""
    size, out = 1, values
    while 2 * size <= width:
        out = np.minimum(out[:-size], out[size:])
        size *= 2
    count = len(values) - width + 1
    return np.minimum(out[:count], out[width - size:width - size + count])


def anchors(chunk: Chunk, spans: SpanHash) -> tuple[np.ndarray, np.ndarray]:
    """The places that suffixes of at least 200 bytes choose, and the text of each."""
    grams = spans.windows(DIGIT)
    found = [np.zeros(0, np.int64)]
    for lo in range(0, len(grams) - REACH + 1, _STRETCH):
        part = grams[lo:lo + _STRETCH + REACH - 1]
        places = (_least(part & ~_PLACE | np.arange(len(part), dtype=U64), REACH) & _PLACE).astype(np.int64) + lo
        start = np.arange(lo, lo + len(places))
        text = np.searchsorted(chunk.ends, start, "right")
        places = places[start + LENGTH <= chunk.ends[np.minimum(text, len(chunk.ends) - 1)]]
        found.append(places[np.append(True, places[1:] != places[:-1])] if len(places) else places)
    places = np.unique(np.concatenate(found))
    return places, np.searchsorted(chunk.ends, places, "right")


def _around(chunk: Chunk, places: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the text that the suffixes choosing an anchor can span."""
    return np.maximum(places - REACH + 1, chunk.starts[text]), np.minimum(places + LENGTH, chunk.ends[text])


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch["text"]):
            spans = SpanHash(chunk.data)
            places, text = anchors(chunk, spans)
            lo, hi = _around(chunk, places, text)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array(text + chunk.first)), pa.array((places - chunk.starts[text]).astype(np.int32)),
                pa.array(spans(places, places + DIGIT).view(np.int64)),
                pa.array(mix(spans(lo, hi) + (places - lo).astype(U64)).view(np.int64))], ["doc_id", "at", "gram", "around"])


def _own(chunk: Chunk, spans: SpanHash, i: int, listed: list[dict]) -> list[tuple[int, dict]]:
    """Entries of a document's list that its text bears out: an id on several rows may bring those of another."""
    start, end = chunk.starts[i], chunk.ends[i]
    inside = [(int(start) + x["at"], x) for x in listed if start + x["at"] + DIGIT <= end]
    if not inside:
        return []
    places = np.array([p for p, _ in inside])
    grams = spans(places, places + DIGIT).view(np.int64).tolist()
    return [(p, x) for (p, x), gram in zip(inside, grams, strict=True) if gram == x["gram"]]


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        listed = batch["wanted"]
        for chunk in chunks(batch["text"]):
            spans = SpanHash(chunk.data)
            rows = []
            for i in range(chunk.last - chunk.first):
                doc_id = batch["doc_id"][chunk.first + i].as_py()
                for place, x in _own(chunk, spans, i, listed[chunk.first + i].as_py()):
                    lo, hi = max(place - REACH + 1, int(chunk.starts[i])), min(place + LENGTH, int(chunk.ends[i]))
                    context = chunk.data[lo:hi].tobytes()
                    rows += [(x["gram"], part, x["parts"], doc_id, x["at"], place - lo, context) for part in range(x["parts"])]
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 7
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["gram", "part", "parts", "doc_id", "at", "before", "context"])


def _last_pass(rows: pa.Table) -> pa.RecordBatch:
    """For whole classes: which anchors have suffixes that another context shares, and the bytes they cover."""
    gram, part, parts, before = (rows[c].to_numpy().astype(np.int64) for c in ("gram", "part", "parts", "before"))
    lists = rows["context"].combine_chunks().cast(pa.large_binary())
    edges = np.frombuffer(lists.buffers()[1], np.int64)[lists.offset:lists.offset + len(lists) + 1]
    spans = SpanHash(np.frombuffer(lists.buffers()[2], np.uint8)[edges[0]:edges[-1]])
    edges = edges - edges[0]
    # Suffix o of a context starts o bytes before its anchor.
    least = np.maximum(LENGTH - (np.diff(edges) - before), 0)
    counts = np.maximum(before - least + 1, 0)
    owner = np.repeat(np.arange(len(rows)), counts)
    suffix = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + least[owner]
    own = suffix % parts[owner] == part[owner]
    owner, suffix = owner[own], suffix[own]
    starts = edges[owner] + before[owner] - suffix
    keys = mix(spans(starts, starts + LENGTH) + gram[owner].astype(U64) * U64(3) + suffix.astype(U64))
    _, kind, times = np.unique(keys, return_inverse=True, return_counts=True)
    again = times[kind] > 1
    owner, suffix = owner[again], suffix[again]
    heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, np.int64)
    first = np.minimum.reduceat(suffix, heads) if len(heads) else suffix
    last = np.maximum.reduceat(suffix, heads) if len(heads) else suffix
    found = rows.select(["doc_id", "at", "gram"]).take(pa.array(owner[heads])).combine_chunks()
    return pa.RecordBatch.from_arrays(
        [*(c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in found.columns),
         pa.array(last.astype(np.int32)), pa.array((LENGTH - first).astype(np.int32))],
        ["doc_id", "at", "gram", "before", "after"])


def _finish_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read rows sorted by class, and compare each class once all of it has arrived."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        gram, part = batch["gram"].to_numpy(), batch["part"].to_numpy()
        cut = int(np.flatnonzero((gram != gram[-1]) | (part != part[-1]))[-1]) + 1 if (gram[0], part[0]) != (gram[-1], part[-1]) else 0
        last = held[-1] if held else None
        if last is not None and (last["gram"][-1].as_py(), last["part"][-1].as_py()) != (gram[0], part[0]):
            yield _last_pass(pa.Table.from_batches(held))
            held = []
        if cut:
            yield _last_pass(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield _last_pass(pa.Table.from_batches(held))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch["text"]):
            spans, rows = SpanHash(chunk.data), []
            for i in range(chunk.last - chunk.first):
                start, end = int(chunk.starts[i]), int(chunk.ends[i])
                own = _own(chunk, spans, i, batch["repeated"][chunk.first + i].as_py() or [])
                depth = np.zeros(end - start + 1, np.int32)
                np.add.at(depth, [max(p - x["before"] - start, 0) for p, x in own], 1)
                np.add.at(depth, [min(p + x["after"], end) - start for p, x in own], -1)
                gone = np.cumsum(depth[:-1]) > 0
                kept = chunk.data[start:end][~gone].tobytes()
                runs = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((end - start, int(gone.sum()), runs, sha256(kept).hexdigest(), kept))
            columns = list(zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(chunk.first, len(rows)), *(pa.array(c, pa.int64()) for c in columns[:3]),
                 pa.array(columns[3], pa.string()), pa.array(columns[4], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def repeated_substrings(named: DataFrame) -> DataFrame:
    """Per ``doc_id``, the places of anchors with the number of repeated bytes before and from each."""
    rows = named.mapInArrow(_anchor_rows, "doc_id long, at int, gram long, around long")
    again = rows.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    rows = saved(rows.join(again, "gram"))
    contexts = saved(rows.groupBy("gram", "around").agg(
        F.count("*").alias("n"), F.max_by("at", "doc_id").alias("at"), F.max("doc_id").alias("doc_id")))
    whole = rows.join(contexts.where("n > 1").select("gram", "around"), ["gram", "around"]).select(
        "doc_id", "at", "gram", F.lit(REACH - 1).alias("before"), F.lit(LENGTH).alias("after"))
    open_classes = contexts.groupBy("gram").agg(F.min("n").alias("least"), F.count("*").alias("size")).where("least = 1").select(
        "gram", F.least(F.ceil(F.col("size") / CLASS_ROWS), F.lit(REACH)).cast("int").alias("parts"))
    wanted = contexts.join(open_classes, "gram").groupBy("doc_id").agg(F.collect_list(F.struct("at", "gram", "parts")).alias("wanted"))
    texts = named.join(wanted, "doc_id").mapInArrow(
        _contexts, "gram long, part int, parts int, doc_id long, at int, before int, context binary")
    partial = texts.repartition("gram", "part").sortWithinPartitions("gram", "part").mapInArrow(
        _finish_classes, "doc_id long, at int, gram long, before int, after int")
    return saved(whole.unionByName(partial).groupBy("doc_id").agg(
        F.collect_list(F.struct("at", "gram", "before", "after")).alias("repeated")))


def remove_repeated_substrings(docs: DataFrame) -> DataFrame:
    """Remove each byte covered by a 200-byte string that also starts anywhere else.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Strings are judged on the UTF-8 bytes of the
    input; they may overlap and never cross documents.  Returns per row ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept_sha256`` and ``kept``, the remaining bytes joined (a cut can fall within a
    character).  A null text is empty.  Equal rows repeat each other and lose all; a row without ``doc_id`` is
    returned whole and nothing is compared with it.
    """
    docs = documents(docs)
    repeated = repeated_substrings(docs.where("doc_id is not null"))
    release(docs.sparkSession)
    return docs.join(repeated, "doc_id", "left").select("doc_id", "text", "repeated").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def documents_without_repeated_substrings(spark: SparkSession, base: str) -> DataFrame:
    """Every document with what repeated strings take from it."""
    return remove_repeated_substrings(read_table(spark, base, "documents")).drop("kept")
