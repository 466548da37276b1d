"""Bit-packed token files: exact round trips against the tokenizer."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from snapflat.llm import token_files
from snapflat.session import fresh_dir


@pytest.fixture(scope="module")
def reference() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))


@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1), max_size=50), st.data())
def test_any_width_and_place_unpacks(bits, values, data):
    ids = np.array(values, np.uint32) & np.uint32((1 << bits) - 1)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-len(ids) * bits // 8)
    first = data.draw(st.integers(0, len(ids)))
    count = data.draw(st.integers(0, len(ids) - first))
    assert np.array_equal(token_files.unpack(packed, bits, first, count), ids[first:first + count])


@given(st.lists(st.binary(max_size=40), min_size=1, max_size=6))
def test_shares_of_parts_give_the_checksum_of_the_whole(parts):
    total = 0
    for i, part in enumerate(parts):
        total ^= token_files.crc_share(zlib.crc32(part), sum(map(len, parts[i + 1:])))
    assert total == zlib.crc32(b"".join(parts))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=60), st.text(" \t\n\r\v\f\x1c\x85 ́aA'sΣσ1<|>né字", max_size=60)), min_size=1, max_size=4))
def test_words_encode_like_whole_texts(reference, texts):
    ids, sizes = token_files.encode_texts(pa.array(texts, pa.string()), reference)
    whole = [[*reference.encode(t or "", add_special_tokens=False).ids, token_files.END] for t in texts]
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == whole


class Counting:
    """A tokenizer that notes how many words it was given."""

    def __init__(self, tokens: Tokenizer):
        self.tokens, self.words = tokens, 0

    def __getattr__(self, name: str):
        return getattr(self.tokens, name)

    def encode(self, words, **options):
        self.words += len(words)
        return self.tokens.encode(words, **options)

    def encode_batch_fast(self, texts, **options):
        self.words += sum(len(text.split()) for text in texts)
        return self.tokens.encode_batch_fast(texts, **options)


def test_forms_of_a_word_are_encoded_once(reference):
    counting = Counting(reference)
    text = "Word word, WORD. word! Word; other Other, other. OTHER!"
    ids, _ = token_files.encode_texts(pa.array([text]), counting)
    assert ids.tolist() == [*reference.encode(text, add_special_tokens=False).ids, token_files.END]
    assert counting.words == 6  # Two words and four signs.


@pytest.mark.parametrize("text", ["İstanbul, İ. क़लम. some words", "<|ENDOFTEXT|> a<|endoftext|>b. É. é.", "e\u0301. ß? Ǆ! it's. 12. ."])
def test_letters_that_fall_apart_keep_their_ids(reference, text):
    ids, _ = token_files.encode_texts(pa.array([text]), reference)
    assert ids.tolist() == [*reference.encode(text, add_special_tokens=False).ids, token_files.END]


def _rows() -> list[tuple]:
    """Made-up texts: one longer than two blocks, empty ones, a repeated row and repeated ids."""
    rows = [(i, f"Text number {i} of some, <|endoftext|> it says!" * (i % 4), "x") for i in range(300, 0, -1)]
    return [*rows, (7, "other text", "x"), (300, rows[0][1], "x"), (1000, "long words " * 80_000, "y"), (1001, None, None), (1002, "", "z"),
            (None, "no id", None), (1003, "one more " + " \n" * 100_000, "y")]


def test_files_hold_every_document_in_order(spark, reference):
    path = fresh_dir(spark, "tokens")
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(5)
    token_files.write_token_files(docs, path)
    got = sorted(token_files.read_documents(spark, path).collect(), key=lambda r: r["start"])
    want = {}
    for doc_id, text, _ in rows:
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, token_files.END], "<u4")
        want.setdefault(doc_id, []).append((len(ids), zlib.crc32(ids.tobytes())))
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    assert [r["start"] for r in got] == [sum(r["n_tokens"] for r in got[:i]) for i in range(len(got))]
    for doc_id, expected in want.items():
        assert sorted((r["n_tokens"], r["ids_crc32"]) for r in got if r["doc_id"] == doc_id) == sorted(expected)


def test_any_place_can_be_read_alone(spark, reference):
    path = fresh_dir(spark, "tokens")
    text = "a few different words, 12 of them at least, repeat here again " * 12_000
    token_files.write_token_files(spark.createDataFrame([(1, text)], "doc_id long, text string"), path)
    ids = [*reference.encode(text, add_special_tokens=False).ids, token_files.END]
    shard = spark.read.parquet(path).first()["shard"]
    for start, count in [(0, 3), (token_files.BLOCK_IDS - 2, 5), (65_530, 70_000), (len(ids) - 2, 10), (len(ids) + 5, 4)]:
        assert token_files.read_ids(spark, path, shard, start, count).tolist() == ids[start:start + count]


def test_no_documents(spark):
    path = fresh_dir(spark, "tokens")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path)
    assert token_files.read_documents(spark, path).collect() == []
