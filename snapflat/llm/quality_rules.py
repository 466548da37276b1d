"""Quality rules: statistics of a text, fixed limits on two of them, and an isolation forest on all.

The forest isolates points by random splits; a document that few splits suffice
to isolate is unlike the rest.  It is grown on labelled rows, and the path length
below which a document is rejected is set from their labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapflat.llm.passages import documents
from snapflat.sources.tables import read_table

MIN_WORDS = 50
REPEAT_PERCENT = 50
#: The forest is grown and calibrated on at most this many labelled rows.
LABELLED_ROWS = 6000
TREES = 100
SAMPLE = 256
#: Part of poor rows in the sample of a tree: enough to span the range of values, too few to look common.
RARE = 0.02
#: Part of the good labelled rows that the calibrated threshold may reject.
GOOD_LOST = 0.002

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SYMBOLS = re.compile(r"[#*$%&|<>]")
_CAPITALS = re.compile(r"[A-Z]")
_MARKS = re.compile(r"[^\w\s]")


def statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts of :data:`COUNTS` and the ratios that the forest looks at."""
    text = text or ""
    words = _WORD.findall(text)
    n = len(words)
    chars = sum(map(len, words))
    symbols = len(_SYMBOLS.findall(text))
    lines = [x for x in text.split("\n") if _WORD.search(x)]
    repeated_lines = len(lines) - len(set(lines))
    windows = list(zip(words, words[1:], words[2:], strict=False))
    covered = 0
    if len(set(windows)) < len(windows):
        times, end = Counter(windows), 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                covered += i + 3 - max(i, end)
                end = i + 3
    ratios = [
        chars / max(n, 1), symbols / max(n, 1), repeated_lines / max(len(lines), 1), covered / max(n, 1),
        len(_CAPITALS.findall(text)) / max(chars, 1), len(_MARKS.findall(text)) / max(n, 1),
        max(Counter(words).values(), default=0) / max(n, 1)]
    return [n, chars, symbols, repeated_lines, covered], ratios


class IsolationForest:
    """Random splits over a sample, kept as arrays so that a batch of rows walks a tree together."""

    def __init__(self, common: np.ndarray, rare: np.ndarray, seed: int = 0):
        random = np.random.default_rng(seed)
        few = min(len(rare), max(1, int(SAMPLE * RARE)))
        most = min(len(common), SAMPLE - few)
        self.sample = most + few
        self.depth = max(1, int(np.ceil(np.log2(max(self.sample, 2)))))
        self.trees = [self._grow(np.concatenate([common[random.choice(len(common), most, replace=False)],
                                                 rare[random.choice(len(rare), few, replace=False)]]), random)
                      for _ in range(TREES)]

    def _grow(self, rows: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, ...]:
        """Feature, split value, children and path length by node; a leaf is its own child."""
        feature, value, low, high, path = [], [], [], [], []

        def node(part: np.ndarray, depth: int) -> int:
            at = len(feature)
            for column, filler in ((feature, 0), (value, 0.0), (low, at), (high, at), (path, depth + _unsplit(len(part)))):
                column.append(filler)
            spread = np.flatnonzero(np.ptp(part, axis=0) > 0) if len(part) > 1 else []
            if depth < self.depth and len(spread):
                feature[at] = int(random.choice(spread))
                column = part[:, feature[at]]
                value[at] = random.uniform(column.min(), column.max())
                low[at], high[at] = node(part[column <= value[at]], depth + 1), node(part[column > value[at]], depth + 1)
            return at

        node(rows, 0)
        return tuple(map(np.array, (feature, value, low, high, path)))

    def normality(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row, divided by that of an average point of the sample."""
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for feature, value, low, high, path in self.trees:
            at = np.zeros(len(rows), int)
            for _ in range(self.depth):
                at = np.where(rows[each, feature[at]] <= value[at], low[at], high[at])
            total += path[at]
        return total / len(self.trees) / max(_unsplit(self.sample), 1)


def _unsplit(n: int) -> float:
    """Mean path length of a search among ``n`` points."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def fit(ratios: np.ndarray, good: np.ndarray) -> tuple[IsolationForest, float] | None:
    """A forest grown on good rows with a few poor ones, and its threshold: the best cut that keeps nearly all good rows.

    Without rows of both kinds there is nothing to calibrate, and the verdict is left to the fixed limits.
    """
    if good.sum() < 2 or good.all():
        return None
    forest = IsolationForest(ratios[good], ratios[~good])
    score = forest.normality(ratios)
    limit = np.quantile(score[good], GOOD_LOST)
    cuts = np.unique(score[score <= limit])
    if not len(cuts):
        return None
    caught = np.array([(score[~good] <= c).mean() - (score[good] <= c).mean() for c in cuts])
    return forest, float(cuts[caught.argmax()])


def judge(docs: DataFrame, labels: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The statistics of every text and whether it is kept.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``quality`` (1 good, 0 poor).
    Returns the columns ``carry`` of ``docs`` (default: all) and a struct ``verdict``, which replaces a column of
    that name: the :data:`COUNTS`, ``base_failed`` (fewer than 50 words, or over half of them in repeated
    three-word windows), ``kept`` and ``normality`` (null without a forest).  A null text has no words.  Rows
    without a label, equal rows and rows without ``doc_id`` are judged like any other.
    """
    chosen = labels.where("quality is not null and doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(LABELLED_ROWS)
    labelled = documents(docs).join(F.broadcast(chosen), "doc_id").select("text", "quality")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ratios = [statistics(t.as_py())[1] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(ratios, pa.list_(pa.float64())), batch["quality"]], ["ratios", "quality"])

    rows = labelled.mapInArrow(measured, "ratios array<double>, quality int").toArrow()
    order = sorted(range(len(rows)), key=lambda i: (rows["quality"][i].as_py(), rows["ratios"][i].as_py()))
    model = fit(np.array(rows["ratios"].to_pylist(), float).reshape(len(rows), -1)[order],
                rows["quality"].to_numpy()[order] == 1) if len(rows) else None

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            found = [statistics(t.as_py()) for t in batch[text]]
            counts = np.array([c for c, _ in found], np.int64)
            failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > REPEAT_PERCENT * counts[:, 0])
            score = model[0].normality(np.array([r for _, r in found])) if model else None
            kept = ~failed & (score > model[1]) if model else ~failed
            verdict = pa.StructArray.from_arrays(
                [*map(pa.array, counts.T), pa.array(failed), pa.array(kept),
                 pa.array(score) if model else pa.nulls(len(batch), pa.float64())], [*COUNTS, "base_failed", "kept", "normality"])
            yield pa.RecordBatch.from_arrays([*batch.columns[-len(carry):], verdict], [*batch.schema.names[-len(carry):], "verdict"])

    carry = [c for c in carry or docs.columns if c != "verdict"]
    # A carried text is judged as it is; a second copy would double the memory of every batch.
    text = "text" if "text" in carry and docs.schema["text"].dataType == T.StringType() else "judged text"
    judged_text = [] if text == "text" else [F.col("text").cast("string").alias(text)]
    rows = docs.select(*judged_text, *[F.col(f"`{c}`") for c in carry])
    verdict = T.StructType([*[T.StructField(c, T.LongType()) for c in COUNTS], T.StructField("base_failed", T.BooleanType()),
                            T.StructField("kept", T.BooleanType()), T.StructField("normality", T.DoubleType())])
    return rows.mapInArrow(judged, T.StructType([*rows.schema.fields[-len(carry):], T.StructField("verdict", verdict)]))


def judged_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its rule statistics and verdict."""
    judged = judge(read_table(spark, base, "documents"), read_table(spark, base, "labels"), ["doc_id"])
    return judged.select("doc_id", "verdict.*")
