"""Packing of documents into training sequences of a fixed number of tokens.

Only a document longer than a sequence is cut; all its pieces but the first are
full.  The shorter pieces are packed in rounds: every partition fills bins by
best fit and sets nearly full ones aside; what is left becomes the items of the
next, smaller round, in which bins of different partitions meet.  Bins carry
the list of their pieces, so no round needs the texts or ids again.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snapflat.llm.links import saved
from snapflat.llm.passages import documents
from snapflat.sources.tables import read_table

TOKENS = 1024
END = 2
#: A bin with a smaller gap is done.
GAP = 8
#: Bins or pieces that one task packs at a time.
TASK_ITEMS = 50_000
#: Rounds end when they save fewer bins than this part.
LEAST_GAIN = 0.002

VOCABULARY, PLAIN_VOCABULARY = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
SPECIAL = {"<|endoftext|>": 50256}
#: How this vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, offset long"
_BINS = f"size long, pieces array<struct<{_PIECE.replace(' ', ': ').replace(',: ', ', ')}>>"


@lru_cache(maxsize=1)
def encoding(folder: str) -> tiktoken.Encoding:
    """The byte-level tokenizer whose vocabulary lies in ``folder``."""
    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=1)
def plain_tokenizer(folder: str) -> Tokenizer:
    """The same vocabulary in a slower tokenizer, whose splitting has no limit."""
    return Tokenizer.from_file(os.path.join(folder, PLAIN_VOCABULARY))


def encode(text: str, folder: str) -> np.ndarray:
    """The ids of a text."""
    try:
        return encoding(folder).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        # The split pattern gives up on about a million characters of white space in a row.
        return np.array(plain_tokenizer(folder).encode(text, add_special_tokens=False).ids)


def cut(ids: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each piece of a document."""
    first = len(ids) % TOKENS or min(len(ids), TOKENS)
    edges = [0, *range(first, len(ids) + 1, TOKENS)]
    return list(zip(edges[:-1], edges[1:], strict=True))


def best_fit(sizes: np.ndarray) -> np.ndarray:
    """The bin of each item: largest items first, each into the fullest bin that has room."""
    bins = np.zeros(len(sizes), np.int64)
    by_gap: list[list[int]] = [[] for _ in range(TOKENS + 1)]
    gaps = opened = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        if room := gaps >> size:
            gap = size + (room & -room).bit_length() - 1
            bins[item] = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
        else:
            gap, bins[item] = TOKENS, opened
            opened += 1
        if gap > size:
            by_gap[gap - size].append(int(bins[item]))
            gaps |= 1 << (gap - size)
    return bins


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the bins of a partition into fewer."""
    held = [b for b in batches if len(b)]
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks()
    sizes, lists = table["size"].to_numpy(), table["pieces"].combine_chunks()
    bins = best_fit(sizes)
    order = np.argsort(bins, kind="stable")
    counts = np.diff(lists.offsets.to_numpy())
    firsts = lists.offsets.to_numpy()[:-1]
    ends = np.cumsum(counts[order])
    rows = np.arange(ends[-1]) + np.repeat(firsts[order] - (ends - counts[order]), counts[order])
    pieces = pa.RecordBatch.from_struct_array(lists.values.take(pa.array(rows)))
    lengths, owner = pieces["length"].to_numpy(), np.repeat(bins[order], counts[order])
    before = np.cumsum(lengths) - lengths
    heads = np.searchsorted(owner, np.arange(bins.max() + 2))
    columns = [pieces[name] for name in pieces.schema.names[:-1]] + [pa.array(before - before[heads[:-1]][owner])]
    packed = pa.StructArray.from_arrays(columns, fields=list(pieces.schema))
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.bincount(bins, sizes).astype(np.int64)), pa.ListArray.from_arrays(pa.array(heads, pa.int32()), packed)],
        ["size", "pieces"])


def pack(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack whole documents into sequences of at most 1024 tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A document is its token ids and an
    end id; a null text is empty.  ``tokenizers`` is the folder of the vocabulary, on every machine
    (default: the environment's TOKENIZER_DIR).  Returns one row per piece: ``doc_id``, ``piece``, ``start``
    (ids of the document before it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset`` in the sequence.  Equal rows, and rows without ``doc_id``, are packed one by one.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.append(encode(text.as_py() or "", folder), END).astype("<u4")
                rows += [(doc_id, i, a, b - a, crc32(ids[a:b])) for i, (a, b) in enumerate(cut(ids))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if i == 1 else pa.int64()) for i, c in enumerate(zip(*rows, strict=True) if rows else [[]] * 5)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    pieces = saved(documents(docs).mapInArrow(tokenized, _PIECE.removesuffix(", offset long")))
    alone = F.array(F.struct("doc_id", "piece", "start", "length", "ids_crc32", F.lit(0).cast("long").alias("offset")))
    bins = pieces.select(F.col("length").alias("size"), alone.alias("pieces"))
    done = [bins.where(F.col("size") > TOKENS - GAP)]
    left = bins.where(F.col("size") <= TOKENS - GAP)
    count = left.count()
    while count:
        parts = -(-count // TASK_ITEMS)
        # Bins of the same partition were packed together, so each round deals them anew.
        dealt = left.repartition(parts, F.xxhash64(F.lit(len(done)), "pieces"))
        packed = saved(dealt.mapInArrow(_merge, _BINS))
        done.append(packed.where(F.col("size") > TOKENS - GAP))
        left = packed.where(F.col("size") <= TOKENS - GAP)
        before, count = count, left.count()
        if parts == 1 or len(done) > 2 and count > (1 - LEAST_GAIN) * before:
            done.append(left)
            break
    sequences = done[0]
    for part in done[1:]:
        sequences = sequences.unionByName(part)
    return sequences.withColumn("sequence_id", F.monotonically_increasing_id()).select(
        "sequence_id", F.inline("pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in the packed sequences."""
    return pack(read_table(spark, base, "documents"))
