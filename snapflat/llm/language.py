"""Language of texts by averaged embeddings of hashed subwords and a linear softmax.

Subwords are all runs of two, three and four bytes of the lower-cased text.  Their
embeddings and the softmax are trained together by stochastic gradient descent.
A temperature, fitted on labelled rows kept out of the descent, makes the score a
probability; from it follows the score below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflat.llm.passages import documents
from snapflat.llm.scan import U64, Chunk, SpanHash, chunks
from snapflat.sources.tables import read_table

#: The model learns from at most this many labelled rows, one of each id.
LABELLED_ROWS = 4000
FOLDS = 5
WIDTHS = (2, 3, 4)
BITS = 15
DIMENSIONS = 16
EPOCHS = 5
RATE = 0.5
#: Wanted accuracy among predictions that are not rejected.
PRECISION = 0.99


def _subwords(chunk: Chunk) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each width: the bucket of every run of bytes, and where the runs of each text start and end."""
    spans = SpanHash(chunk.lower())
    for width in WIDTHS:
        buckets = (spans.windows(width) >> U64(64 - BITS)).astype(np.int64)
        ends = np.maximum(chunk.ends - width + 1, chunk.starts)
        yield buckets, np.minimum(chunk.starts, len(buckets)), np.minimum(ends, len(buckets))


def subword_counts(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """The buckets of each text, with the share of its subwords in each."""
    out = []
    for chunk in chunks(texts):
        parts = list(_subwords(chunk))
        for i in range(chunk.last - chunk.first):
            buckets, counts = np.unique(np.concatenate([b[lo[i]:hi[i]] for b, lo, hi in parts]), return_counts=True)
            out.append((buckets, counts / max(counts.sum(), 1)))
    return out


class LanguageModel:
    """A table of scores by bucket and language: the product of embeddings and softmax weights."""

    def __init__(self, texts: pa.Array, langs: list[str], seed: int = 0):
        self.langs = sorted(set(langs))
        random = np.random.default_rng(seed)
        rows = subword_counts(texts)
        wanted = np.array([self.langs.index(x) for x in langs])
        order = random.permutation(len(rows))
        held, train = order[:len(order) // 5], order[len(order) // 5:]
        embeddings = random.normal(0, 0.1, (1 << BITS, DIMENSIONS))
        weights = random.normal(0, 0.1, (DIMENSIONS, len(self.langs)))
        for epoch in range(EPOCHS):
            rate = RATE * (1 - epoch / EPOCHS)
            for i in random.permutation(train):
                buckets, shares = rows[i]
                mean = shares @ embeddings[buckets]
                miss = _softmax(mean @ weights)
                miss[wanted[i]] -= 1
                # The mean dilutes each bucket's part by its share; the factor restores a step of useful size.
                embeddings[buckets] -= rate * 100 * np.outer(shares, weights @ miss)
                weights -= rate * np.outer(mean, miss)
        self.scores = (embeddings @ weights).astype(np.float32)
        self.temperature, self.least = 1.0, 0.0
        if len(held):
            logits = np.array([shares @ self.scores[buckets] for buckets, shares in [rows[i] for i in held]])
            self._calibrate(logits, wanted[held])

    def _calibrate(self, logits: np.ndarray, wanted: np.ndarray) -> None:
        """The temperature of least log loss, and the least score at which predictions are right often enough."""
        each = np.arange(len(wanted))
        losses = {t: -np.log(_softmax(logits / t)[each, wanted] + 1e-12).mean() for t in np.geomspace(0.1, 20, 40)}
        self.temperature = min(losses, key=losses.get)
        chances = _softmax(logits / self.temperature)
        order = np.argsort(-chances.max(axis=1))
        right = np.cumsum((chances.argmax(axis=1) == wanted)[order]) / (each + 1)
        good = np.flatnonzero(right >= PRECISION)
        self.least = float(chances.max(axis=1)[order][good[-1]]) if len(good) else 1.0

    def probabilities(self, chunk: Chunk) -> np.ndarray:
        """Probability of each language for each text of a chunk."""
        total, count = np.zeros((len(chunk.starts), len(self.langs))), np.zeros(len(chunk.starts))
        for buckets, starts, ends in _subwords(chunk):
            for k in range(len(self.langs)):
                sums = np.append(0.0, np.cumsum(self.scores[:, k][buckets], dtype=float))
                total[:, k] += sums[ends] - sums[starts]
            count += ends - starts
        return _softmax(total / np.maximum(count, 1)[:, None] / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def predict_languages(docs: DataFrame) -> DataFrame:
    """The language of every text, learned from the rows whose ``lang`` is known.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are ignored.  A fifth of the rows, by a checksum of
    ``doc_id``, is never learned from (``held_out``).  Returns per row ``doc_id``, ``held_out``, ``lang_pred``,
    ``score`` (0 to 1) and ``rejected`` (the score is too low to trust).  A text that is null or has no letter
    is ``und`` with score 0, as is every text when no row has a language.  A row without ``doc_id`` is held out.
    """
    texts = documents(docs)
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    held_out = F.coalesce(fold == 0, F.lit(True)).alias("held_out")
    labelled = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang").where("lang is not null and text is not null")
    labelled = labelled.where(~held_out)
    # Only ids are sorted; then the few texts that were picked are fetched.
    picked = labelled.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    learned = labelled.join(F.broadcast(picked), "doc_id").groupBy("doc_id").agg(F.min(F.struct("lang", "text")).alias("row"))
    learned = learned.orderBy("doc_id").select("row.text", "row.lang")
    sample = learned.toArrow()
    model = LanguageModel(sample["text"], sample["lang"].to_pylist()) if len(sample) else None

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = pc.fill_null(pc.match_substring_regex(batch["text"], r"\p{L}"), False).to_numpy(zero_copy_only=False)
            for chunk in chunks(batch["text"]):
                size = chunk.last - chunk.first
                known = lettered[chunk.first:chunk.last] & (model is not None)
                chances = model.probabilities(chunk) if model else np.zeros((size, 1))
                langs = np.array(model.langs if model else ["und"], object)[chances.argmax(axis=1)]
                score = np.where(known, chances.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(chunk.first, size), batch["held_out"].slice(chunk.first, size),
                     pa.array(np.where(known, langs, "und"), pa.string()), pa.array(score),
                     pa.array(~known | (score < (model.least if model else 1)))],
                    ["doc_id", "held_out", "lang_pred", "score", "rejected"])

    return texts.select("doc_id", "text", held_out).mapInArrow(
        predicted, "doc_id long, held_out boolean, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its predicted language."""
    return predict_languages(read_table(spark, base, "documents"))
