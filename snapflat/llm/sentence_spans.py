"""Removal of passages that repeat across documents, found as runs of consecutive sentences.

Every run of at least three consecutive sentences is hashed and compared over the whole
corpus.  The first occurrence of a run stays; a sentence covered by a later
occurrence goes.

Where a sentence ends depends on the words around that place alone, never on what
stands further before it, so copies of a passage are cut alike wherever they begin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from snapflat.llm.passages import OCCURRENCES, cut, documents, later_occurrences
from snapflat.llm.scan import U64, Chunk, SpanHash, chunks, words
from snapflat.sources.tables import read_table

SPAN = 3
#: A run of very short sentences goes on until it holds this many words.
LEAST_WORDS = 12
#: Most words of a sentence; longer ones are cut.
LONGEST = 14
_MARKS = ".!?。！？।؟۔…"
_CLOSERS = "\"')]}”’»」』）"
_MAY_END = np.zeros(256, bool)
_MAY_END[[m.encode()[-1] for m in _MARKS + _CLOSERS]] = True


def _width_of_last(data: np.ndarray, ends: np.ndarray, marks: str) -> np.ndarray:
    """Bytes of the one of ``marks`` that stands right before each end; 0 if none does."""
    tail = sum(data[np.maximum(ends - k - 1, 0)].astype(np.int64) << 8 * k for k in range(3))
    width = np.zeros(len(ends), np.int64)
    for code in (m.encode() for m in marks):
        width[tail & (1 << 8 * len(code)) - 1 == int.from_bytes(code)] = len(code)
    return width


def _closes_sentence(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each word ends a sentence; up to two quotes or brackets may follow the mark."""
    closes = _MAY_END[data[ends - 1]]
    ends = ends[closes]
    for _ in range(2):
        ends = ends - _width_of_last(data, ends, _CLOSERS)
    closes[closes] = _width_of_last(data, ends, _MARKS) > 0
    return closes


def _words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every word; in Chinese, Japanese, Thai and Lao each character is one."""
    starts, ends, text = words(chunk)
    data, after = chunk.data, np.append(chunk.data[1:], 0)
    unspaced = (data >= 0xE3) & (data <= 0xE9) & ((data > 0xE3) | (after > 0x80))
    unspaced |= (data == 0xE0) & (after >= 0xB8) & (after <= 0xBB)
    if not unspaced.any():
        return starts, ends, text
    every = np.union1d(starts, np.flatnonzero(unspaced))
    word = np.searchsorted(starts, every, "right") - 1
    return every, np.minimum(ends[word], np.append(every[1:], len(data))), text[word]


def sentences(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The start and text of every sentence, the number of words before it, and the hash of every word.

    A sentence ends at a full stop, question or exclamation mark of any script or at a line break.
    Among any 14 words without such an end, the one of least hash opens a sentence too.
    """
    starts, ends, text = _words(chunk)
    if not len(starts):
        return starts, text, starts, np.zeros(0, U64)
    breaks = np.concatenate([[0], np.cumsum(chunk.data == 0x0A)])
    opens = np.ones(len(starts), bool)
    opens[1:] = _closes_sentence(chunk.data, ends[:-1]) | (breaks[starts[1:]] > breaks[ends[:-1]]) | (text[1:] != text[:-1])
    hashes = SpanHash(chunk.data)(starts, ends)
    if len(starts) >= LONGEST:
        seen = np.concatenate([[0], np.cumsum(opens)])
        free = np.flatnonzero(seen[LONGEST:] == seen[:-LONGEST])
        opens[free + np.lib.stride_tricks.sliding_window_view(hashes, LONGEST)[free].argmin(axis=1)] = True
    heads = np.flatnonzero(opens)
    return starts[heads], text[heads], heads, hashes


def _spans(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and text of the sentences of a chunk, the place of each in its text, and the length and hash of
    the run it opens (hash 0: too near the end)."""
    starts, text, heads, hashes = sentences(chunk)
    each = np.arange(len(starts))
    bounds = np.append(heads, len(hashes))
    last = np.maximum(each + SPAN, np.searchsorted(bounds, heads + LEAST_WORDS))
    whole = last <= np.searchsorted(text, text, "right")
    run = np.zeros(len(starts), U64)
    # White space between words doesn't count, so the run is hashed over the hashes of its words.
    run[whole] = SpanHash(hashes.view(np.uint8))(8 * heads[whole], 8 * bounds[last[whole]]) | U64(1)
    return starts, text, each - np.searchsorted(text, text), last - each, run.view(np.int64)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["doc_id"]
        for chunk in chunks(batch["text"]):
            _, text, place, _, run = _spans(chunk)
            kept = run != 0
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(text[kept] + chunk.first)), pa.array(place[kept], pa.int32()), pa.array(run[kept])],
                ["doc_id", "place", "key"])


def _remove(chunk: Chunk, gone: list[set[tuple[int, int]]]) -> list[pa.Array]:
    starts, text, _, length, run = _spans(chunk)
    bounds = np.searchsorted(text, np.arange(len(gone) + 1))
    counts, removed, texts = np.diff(bounds), [], []
    for i, pairs in enumerate(gone):
        lo, hi = bounds[i], bounds[i + 1]
        out = np.zeros(hi - lo, bool)
        for at, key in pairs:
            if at < hi - lo and run[lo + at] == key:
                out[at:at + length[lo + at]] = True
        removed.append(int(out.sum()))
        data = chunk.data[chunk.starts[i]:chunk.ends[i]]
        if removed[-1]:
            # A sentence goes with the space behind it.
            edges = np.append(starts[lo:hi], chunk.ends[i]) - chunk.starts[i]
            data = data[np.repeat(np.append(True, ~out), np.diff(np.append(0, edges)))]
        texts.append(data.tobytes().decode())
    return [pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """Remove sentences covered by a repeated run of at least three consecutive sentences.

    ``docs`` needs ``doc_id`` and ``text``; its other columns stay.  Returns ``docs`` with
    the remaining text and a struct ``removal`` of ``n_sentences`` and ``n_removed``.  The
    occurrence in the least ``doc_id``, there the earliest, stays.  A null text
    becomes empty; a row without ``doc_id`` is returned unchanged; equal rows
    are one document.
    """
    runs = documents(docs).where("doc_id is not null").mapInArrow(_occurrences, OCCURRENCES)
    later = later_occurrences(runs.withColumnRenamed("key", "group").selectExpr("doc_id", "place", "group", "group as key"))
    return cut(docs, later, _remove, ["n_sentences", "n_removed"])


def documents_without_repeated_spans(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages that an earlier document already holds."""
    cleaned = remove_repeated_spans(read_table(spark, base, "documents", ["doc_id", "text"]))
    return cleaned.select("doc_id", "removal.n_sentences", "removal.n_removed", "text")
