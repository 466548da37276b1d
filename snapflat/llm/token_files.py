"""Token ids in bit-packed files: every id takes only the bits that the vocabulary needs.

A folder of token files is a Parquet table.  Its part files are *shards*, in the
order of the documents; a row is a *block* of ``BLOCK_IDS`` ids (the last of a
shard may be shorter):

======== =========================================================================
shard    number of the shard; a greater one holds later documents
first    ids of the shard before this block, always a multiple of ``BLOCK_IDS``
n_ids    ids in this block
bits     width of an id
packed   the ids, ``bits`` bits each, least significant bit first, without gaps
spans    the documents in it: ``doc_id``, ``start`` (ids of the shard before the
         document), ``length`` (its ids in this block), ``left`` (its ids after it)
======== =========================================================================

Spark writes the table, so a lost executor leaves no half-written file, and the
statistics of ``shard`` and ``first`` lead a reader to the blocks of any place.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snapflat.llm.passages import documents
from snapflat.session import fresh_dir
from snapflat.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: Id after the last one of every document.
END = 1
#: A multiple of 8, so that every block ends on a whole byte whatever the width.
BLOCK_IDS = 1 << 16
#: Text that is cut into words at a time.
TEXT_BYTES = 8 << 20

BLOCKS = "shard int, first long, n_ids int, bits int, packed binary, spans array<struct<doc_id: long, start: long, length: int, left: long>>"
_CRC_POLYNOMIAL = 0xEDB88320
#: Only after letters that stay single letters when they are normalised.
_SIGNS_AT_END = r"([a-z\x{DF}-\x{F6}\x{F8}-\x{FF}])([.,;:!?]+)$"


@lru_cache(maxsize=1)
def tokenizer(folder: str) -> Tokenizer:
    """The tokenizer whose vocabulary lies in ``folder``."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core.
    return Tokenizer.from_file(os.path.join(folder, VOCABULARY))


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each."""
    raw = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return raw[:, :bits // 8].tobytes()
    wide = np.unpackbits(raw, axis=1, bitorder="little")
    return np.packbits(wide[:, :bits], bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from number ``first`` on; only their own bytes are looked at."""
    start, skip = divmod(first * bits, 8)
    raw = np.frombuffer(packed, np.uint8, -(-(skip + count * bits) // 8), start)
    if bits % 8 == 0:
        whole = np.zeros((count, 4), np.uint8)
        whole[:, :bits // 8] = raw.reshape(count, bits // 8)
        return whole.view("<u4").ravel()
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :bits] = np.unpackbits(raw, bitorder="little")[skip:skip + count * bits].reshape(count, bits)
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


def _product(a: int, b: int) -> int:
    """Product of two polynomials modulo the one of CRC-32; bit 31 is the constant term."""
    total = 0
    for power in range(31, -1, -1):
        if a >> power & 1:
            total ^= b
        b = b >> 1 ^ (_CRC_POLYNOMIAL if b & 1 else 0)
    return total


def crc_share(crc: int, after: int) -> int:
    """What a part with this CRC-32 adds to that of a whole in which ``after`` bytes follow it.

    The CRC-32 of the whole is the exclusive or of the shares of its parts.
    """
    square = 1 << 23  # One byte further: the eighth power.
    while after:
        if after & 1:
            crc = _product(crc, square)
        square, after = _product(square, square), after >> 1
    return crc


@lru_cache(maxsize=1)
def _last_ids(tokens: Tokenizer) -> np.ndarray:
    """Whether each id is the last one of a run of letters, or of a number or some signs."""
    last = np.zeros(tokens.get_vocab_size(), bool)
    last[[i for token, i in tokens.get_vocab().items() if token.endswith("</w>")]] = True
    return last


def _pool(pieces: pa.Array, tokens: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``pieces``, and the number of ids of each."""
    found = tokens.encode_batch_fast([" ".join(pieces.to_pylist())], add_special_tokens=False)[0]
    ids = np.array(found.ids, np.uint32)
    ends = np.flatnonzero(_last_ids(tokens)[ids]) + 1
    if len(ends) == len(pieces):
        return ids, np.diff(ends, prepend=0)
    # Some letters fall apart when they are normalised.  The slower call tells which piece an id is of.
    found = tokens.encode(pieces.to_pylist(), is_pretokenized=True, add_special_tokens=False)
    return np.array(found.ids, np.uint32), np.bincount(np.array(found.word_ids, np.int64), minlength=len(pieces))


def _gathered(pool: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The runs of ``pool``, of these ``sizes``, that ``order`` names one after another."""
    starts, lengths = (np.cumsum(sizes) - sizes)[order], sizes[order]
    after = np.cumsum(lengths)
    return pool[np.arange(lengths.sum()) + np.repeat(starts - after + lengths, lengths)]


def _encode_words(words: pa.Array, tokens: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``words``, and the number of ids of each."""
    # The vocabulary has small letters only, and signs after a letter are tokens of their own.
    plain = pc.if_else(pc.match_substring(words, "<|"), words, pc.ascii_lower(words))
    lists = pc.split_pattern(pc.replace_substring_regex(plain, _SIGNS_AT_END, r"\1 \2"), " ")
    pieces = lists.flatten().dictionary_encode()
    order, pieces = pieces.indices.to_numpy(zero_copy_only=False).astype(np.int64), pieces.dictionary
    letters = pc.match_substring_regex(pieces, r"^\p{L}+$")
    ids, sizes = _pool(pieces.filter(letters), tokens)
    others = tokens.encode(pieces.filter(pc.invert(letters)).to_pylist(), is_pretokenized=True, add_special_tokens=False)
    letters = letters.to_numpy(zero_copy_only=False).astype(bool)
    other_sizes = np.bincount(np.array(others.word_ids, np.int64), minlength=np.count_nonzero(~letters))
    # Pieces of letters come first in the pool.
    place = np.where(letters, np.cumsum(letters), np.count_nonzero(letters) + np.cumsum(~letters)) - 1
    sizes, order = np.append(sizes, other_sizes), place[order]
    ids = _gathered(np.append(ids, np.array(others.ids, np.uint32)), sizes, order)
    edges = np.append(0, np.cumsum(sizes[order]))[np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)))]
    return ids, np.diff(edges)


def encode_texts(texts: pa.Array, tokens: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all ``texts``, each with its end id, and the number of ids of each text.

    This vocabulary has no token with white space, so every distinct word is encoded once.
    """
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = lists.flatten().dictionary_encode()
    pool, sizes = _encode_words(words.dictionary, tokens)
    # The end id is one more word, put after those of each text.
    pool, sizes = np.append(pool, np.uint32(END)), np.append(sizes, 1)
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    order = np.insert(words.indices.to_numpy(zero_copy_only=False).astype(np.int64), ends, len(sizes) - 1)
    after = np.cumsum(sizes[order])
    return _gathered(pool, sizes, order), np.diff(after[ends + np.arange(len(ends))], prepend=0)


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """First and last (exclusive) text of runs of about ``TEXT_BYTES``; a longer text is a run of its own."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + TEXT_BYTES, "right")))
        yield first, last
        first = last


def _blocks(batches: Iterator[pa.RecordBatch], tokens: Tokenizer) -> Iterator[pa.RecordBatch]:
    """The blocks of one shard, from its documents in order."""
    shard, first = TaskContext.get().partitionId(), 0
    bits = max(1, (tokens.get_vocab_size() - 1).bit_length())
    held, n_held, spans = [], 0, []

    def block() -> pa.RecordBatch:
        row = {"shard": shard, "first": first, "n_ids": n_held, "bits": bits, "packed": pack(np.concatenate(held), bits), "spans": spans}
        return pa.RecordBatch.from_pylist([row], schema=_ARROW_BLOCKS)

    for batch in batches:
        doc_ids = batch["doc_id"].to_pylist()
        for low, high in _slices(batch["text"]):
            ids, sizes = encode_texts(batch["text"].slice(low, high - low), tokens)
            at = 0
            for doc_id, size in zip(doc_ids[low:high], sizes.tolist(), strict=True):
                start, end = first + n_held, at + size
                while at < end:
                    count = min(end - at, BLOCK_IDS - n_held)
                    held.append(ids[at:at + count])
                    at, n_held = at + count, n_held + count
                    spans.append({"doc_id": doc_id, "start": start, "length": count, "left": end - at})
                    if n_held == BLOCK_IDS:
                        yield block()
                        first, held, n_held, spans = first + BLOCK_IDS, [], 0, []
    if n_held:
        yield block()


_ARROW_BLOCKS = pa.schema([
    ("shard", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int32()), ("bits", pa.int32()), ("packed", pa.binary()),
    ("spans", pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int32()), ("left", pa.int64())])))])


def write_token_files(docs: DataFrame, path: str, tokenizers: str | None = None) -> None:
    """Encode every document and write the ids under ``path``, in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null text is empty, and an empty
    one is its end id alone.  Equal ``doc_id`` stay separate documents, in any order; a null one comes first.
    ``tokenizers`` is the folder of the vocabulary, on every machine (default: the environment's TOKENIZER_DIR).
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    ordered = documents(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(lambda batches: _blocks(batches, tokenizer(folder)), BLOCKS).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the token files: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``.

    The CRC-32 is that of the ids as little-endian 32-bit numbers.  Blocks are read in any order and by
    any task, since the shares of a document that runs over several of them are combined afterwards.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                raw = unpack(row["packed"], row["bits"], 0, row["n_ids"]).tobytes()
                at, found = 0, []
                for span in row["spans"]:
                    crc = crc32(raw[4 * at:4 * (at + span["length"])])
                    found.append((row["shard"], span["start"], span["doc_id"], span["length"], crc_share(crc, 4 * span["left"])))
                    at += span["length"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), _PARTS, strict=True)],
                                                 ["shard", "start", "doc_id", "length", "crc"])

    parts = blocks.mapInArrow(described, "shard int, start long, doc_id long, length long, crc long")
    whole = parts.groupBy("shard", "start", "doc_id").agg(F.sum("length").alias("n_tokens"), F.bit_xor("crc").alias("ids_crc32"))
    # One row per file.
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    before = F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = sizes.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    return whole.join(shards, "shard").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


_PARTS = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]


def read_ids(spark: SparkSession, path: str, shard: int, start: int, count: int) -> np.ndarray:
    """``count`` ids of a shard from number ``start`` on (fewer at its end); only their blocks are read."""
    blocks = spark.read.schema(BLOCKS).parquet(path).where(
        (F.col("shard") == shard) & (F.col("first") < start + count) & (F.col("first") > start - BLOCK_IDS))
    found = [np.zeros(0, np.uint32)]
    for row in blocks.select("first", "n_ids", "bits", "packed").orderBy("first").toLocalIterator():
        at = max(start - row["first"], 0)
        if (size := min(start + count - row["first"], row["n_ids"]) - at) > 0:
            found.append(unpack(row["packed"], row["bits"], at, size))
    return np.concatenate(found)


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Write the token files of all documents and describe each document as read back from them."""
    path = fresh_dir(spark, "token-ids")
    write_token_files(read_table(spark, base, "documents"), path)
    return read_documents(spark, path)
