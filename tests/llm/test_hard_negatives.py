"""Hard negatives against a comparison of all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapflat.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, row string"


def _expected(rows: list[tuple], every: int) -> set:
    usable = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v], y) for i, v, y, *_ in rows
              if i is not None and y is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    width = max(len(v) for _, v, _ in usable)
    matrix = np.array([v + [0] * (width - len(v)) for _, v, _ in usable], np.int64)
    out = set()
    for a, (anchor, _, label) in enumerate(usable):
        if anchor % every:
            continue
        scores = (matrix @ matrix[a]).tolist()
        order = sorted((b for b in range(len(usable)) if b != a), key=lambda b: (-scores[b], usable[b][0]))
        for p in [b for b in order if usable[b][2] == label][:5]:
            fits = [b for b in order if usable[b][2] != label and 80 * scores[p] <= 100 * scores[b] <= 100 * scores[p]]
            out |= {(anchor, usable[p][0], k + 1, usable[n][0], scores[p], scores[n]) for k, n in enumerate(fits[:5])}
    return out


def _check(spark, rows: list[tuple], every: int) -> set:
    got = hn.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % every == 0).collect()
    assert len(set(got)) == len(got)
    assert {tuple(r) for r in got} == _expected(rows, every)
    return set(got)


def _clustered(n: int, width: int) -> list[tuple]:
    """Made-up vectors in clusters that cross labels, every ninth a copy of the one before."""
    random = np.random.default_rng(5)
    centres = random.standard_normal((6, width))
    rows = []
    for i in range(n):
        v = rows[-1][1] if i % 9 == 8 else (centres[i % 6] + 0.4 * random.standard_normal(width)).tolist()
        rows.append((i, v, int(random.integers(0, 4)), 1, "x"))
    return rows


def test_equals_a_comparison_of_all_rows(spark):
    """Three blocks or more, and rows with nulls, non-finite components, zeros and other lengths."""
    rows = _clustered(3000, 16)
    odd = [(3000, None, 1, 1, "x"), (3010, [], 1, 1, "x"), (3020, [1.0, None], 1, 1, "x"), (3030, [float("nan")] * 16, 1, 1, "x"),
           (3040, [float("inf")] * 16, 1, 1, "x"), (3050, [0.0] * 16, 1, 1, "x"), (3060, [1.0] * 3, 2, 1, "x"), (3070, [1.0] * 16, None, 1, "x")]
    assert len(_check(spark, rows + odd, 10)) > 2000


def test_small_and_empty_tables(spark):
    _check(spark, [(0, [1.0, 0.0], 1, 1, "x"), (1, [1.0, 0.0], 1, 1, "x"), (2, [0.9, 0.0], 2, 1, "x")], 2)
    for rows in ([], [(1, [1.0], 1, 1, "x")]):
        assert hn.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect() == []


def test_repeated_rows_are_rows_of_their_own(spark):
    rows = [(0, [1.0, 0.0], 1, 1, "x"), (0, [1.0, 0.0], 1, 1, "x"), (3, [1.0, 0.0], 2, 1, "x")]
    got = hn.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 0, 1, 3, 65536, 65536)] * 2


@pytest.mark.parametrize("parts, bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_neighbours_in_turn(parts, bits):
    cells = np.array(np.meshgrid(*[range(1 << bits)] * parts)).reshape(parts, -1).T
    places = hn.hilbert(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_for_all_rows_of_a_zone():
    random = np.random.default_rng(2)
    anchors, rows = random.integers(-300, 300, (20, 8)).astype(float), random.integers(-300, 300, (50, 8)).astype(float)
    least, greatest = hn.bounds(anchors, rows.min(axis=0)[None], rows.max(axis=0)[None])
    found = hn.scores(anchors, rows)
    assert (least <= found).all() and (found <= greatest).all()


def test_large_scores_are_exact():
    a, b = np.array([[2.0**27 + 1, 1.0]]), np.array([[2.0**27 - 1, 3.0, 5.0]])
    assert hn.scores(a, b)[0, 0] == (2**27 + 1) * (2**27 - 1) + 3
