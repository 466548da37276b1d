"""Text jobs against brute-force versions, on small texts made up here."""

import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from snapflat.llm import ngram_join, sentence_spans, substrings, vector_join
from snapflat.llm.scan import chunks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts(seed: int, n: int) -> list[tuple]:
    """Made-up texts with shared passages, edited copies, nulls, empty texts and repeated rows."""
    rng = random.Random(seed)
    passages = [" ".join(rng.choice("alpha beta gamma delta été über zeta eta theta iota".split()) + str(rng.randint(0, 40))
                         for _ in range(rng.randint(20, 60))) + "." for _ in range(12)]
    rows = []
    for i in range(n):
        parts = [rng.choice(passages) if rng.random() < 0.7 else " ".join(str(rng.random()) for _ in range(5))
                 for _ in range(rng.randint(0, 5))]
        words = "\n".join(parts).split(" ")
        if words and rng.random() < 0.5:
            words[rng.randrange(len(words))] = "Edited"
        rows.append((i, " ".join(words), "x"))
    return [*rows, (n, None, "x"), (n + 1, "", None), (n + 2, "one two", "x"), (n + 3, "ONE two", "x"),
            (n + 4, "a" * 700, "x"), (n + 5, " \n\t ", "x"), rows[3], rows[3]]


SCHEMA = "doc_id long, text string, removal string"


def _find(parent: dict, x: int) -> int:
    while parent[x] != x:
        x = parent[x]
    return x


def test_substrings_match_brute_force(spark):
    rows = _texts(1, 60)
    seen = Counter()
    for _, text, _ in rows:
        data = (text or "").encode()
        seen.update(data[i:i + 200] for i in range(len(data) - 199))
    want = []
    for doc_id, text, _ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 199):
            if seen[data[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        want.append((doc_id, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    got = substrings.remove_repeated_substrings(spark.createDataFrame(rows, SCHEMA)).drop("kept").collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert any(r[2] for r in want)


def test_ngram_join_matches_brute_force(spark):
    rows = _texts(2, 80)
    sets = {}
    for doc_id, text, _ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((_find(parent, a), _find(parent, b)))
                parent[y] = x
    got = {tuple(r) for r in ngram_join.join_similar(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(i, len(sets[i]), _find(parent, i)) for i in sets}


def test_sentence_spans_keep_first_occurrence(spark):
    shared = "One apple fell here. Two pears fell there. Three plums stayed up."
    rows = [(2, f"Intro two. {shared} End two.", "a"), (1, f"{shared} End one.", "a"), (3, "Only. Short.", None), (4, None, None)]
    got = {r["doc_id"]: r for r in sentence_spans.remove_repeated_spans(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1]["text"] == rows[1][1]
    assert got[2]["text"] == "Intro two. End two." and got[2]["removal"]["n_removed"] == 3
    assert got[3]["text"] == "Only. Short." and got[4]["text"] == ""


@pytest.mark.parametrize("mark, gap", [("", " "), (".", " "), ("。", "")])
def test_sentence_spans_find_passages_at_any_offset(spark, mark, gap):
    rng = random.Random(3)

    def made_up(n: int) -> str:
        letters = "天地玄黃宇宙洪荒日月盈昃辰宿列張寒來暑往秋收冬藏" if mark == "。" else "abcdefghijklmnopqrstuvwxyz"
        words = ("".join(rng.choices(letters, k=6)) for _ in range(n))
        return gap.join(w + mark * (rng.random() < 0.1) for w in words)

    rows = []
    for i in range(0, 60, 2):
        passage = made_up(60)
        rows += [(i, gap.join([made_up(20), passage, made_up(20)]), "a"), (i + 1, gap.join([made_up(33), passage, made_up(9)]), "a")]
    got = {r["doc_id"]: r["text"] for r in sentence_spans.remove_repeated_spans(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[i] == text for i, text, _ in rows[::2])
    assert all(len(got[i]) < 0.75 * len(text) for i, text, _ in rows[1::2])


@pytest.mark.parametrize("text, want", [
    ("He said “go.” Then (so they say!) all was well", 3), ("first\nsecond\n\nthird", 3), ("何？我们走。好", 3), ("क्या। हाँ", 2), ("", 0)])
def test_sentence_ends(text, want):
    assert sum(len(sentence_spans.sentences(c)[0]) for c in chunks(pa.array([text]))) == want


def test_vector_join_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((20, 16))
    vectors = np.concatenate([base, base[:8] + 0.08 * rng.standard_normal((8, 16)), base[:3], 2 * base[:2]])
    rows = [(i, v.tolist(), i % 20 % 2) for i, v in enumerate(vectors)]
    rows += [(90, None, 0), (91, [0.0] * 16, 0), (92, [float("nan")] * 16, 1), (93, base[0].tolist(), None), (94, [], 1)]
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:len(vectors)]])
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    got = {r["vec_id"]: r for r in vector_join.join_similar_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert [got[i]["n_links"] for i in range(len(vectors))] == (linked.sum(axis=1) - 1).tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(90, 95))


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    text, other = (" ".join(f"{w}{i}" for i in range(60)) for w in ("river", "stone"))
    near = text + " more"
    rows = [(1, near, "a"), (5, text, "a"), (5, other, "a"), (7, other, "a"), (5, other, "a"), (8, "", "a"), (8, "", "a"),
            (9, text.upper(), "a"), (None, "single row", "a")]
    got = ngram_join.one_of_each_group(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter(map(tuple, got)) == Counter([rows[0], rows[2], rows[5], rows[8]])
