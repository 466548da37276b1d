"""Nearest publishers and misspelt names against comparisons of all pairs."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from snapflat.operators import nearest
from snapflat.plans import neighbours, spelling
from tests.conftest import assert_same_bag, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_nearest_publishers_match_all_pairs(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same_bag(neighbours.nearest_publishing_institutions(spark, base), duck(base), neighbours.NEAREST_PUBLISHING_INSTITUTIONS_SQL)


def test_remote_places_and_shared_places_find_their_nearest(spark):
    rows = [("a", 0.0, 0.0, True), ("b", 0.0, 0.0, True), ("c", 0.0, 0.0, True), ("d", 0.0, 0.0, True), ("e", 0.0, 0.0, True),
            ("far", 0.0, 180.0, False), ("pole", 90.0, 0.0, True), ("nowhere", None, 1.0, True)]
    got = neighbours.nearest_publishers(spark.createDataFrame(rows, "institution_key string, lat double, lon double, publishes boolean"))
    found = {}
    for r in sorted(got.collect(), key=lambda r: r["rank"]):
        found.setdefault(r.institution_key, []).append(r.publishing_key)
    assert found == {"a": ["b", "c", "d"], "b": ["a", "c", "d"], "c": ["a", "b", "d"], "d": ["a", "b", "c"], "e": ["a", "b", "c"],
                     "far": ["pole", "a", "b"], "pole": ["a", "b", "c"]}


def test_a_target_is_copied_to_eight_cubes_and_a_place_looks_in_one(spark):
    targets = spark.createDataFrame([("a", 50.0, 8.0), ("b", -10.0, 179.99)], "key string, lat double, lon double")
    held = {(r.key, r.x, r.y, r.z) for r in nearest._within_reach(targets, 5.0).collect()}
    assert len(held) == 16
    # All within 5 km of their target.
    places = spark.createDataFrame([("a", 50.04, 8.0), ("a", 49.98, 7.95), ("a", 50.0, 8.06), ("b", -10.0, -179.98)], "key string, lat double, lon double")
    cubes = places.select("key", *[F.floor(c) for c in nearest._position(5.0).values()])
    assert {tuple(r) for r in cubes.collect()} <= held


def test_targets_beyond_reach_are_not_ranked(spark, monkeypatch):
    """One place has its target in reach; the other shares a cube with it but only finds it with a wider reach."""
    plans, cut = [], nearest._cut

    def noted(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return cut(df)

    monkeypatch.setattr(nearest, "_cut", noted)
    places = spark.createDataFrame([(50.0, 8.0), (50.05, 8.0), (-50.0, float("nan"))], "lat double, lon double")
    targets = spark.createDataFrame([("a", 50.0, 8.0)], "key string, lat double, lon double")
    found = nearest.nearest(places, targets, 1)
    assert sorted((r.lat, r.key, round(r.distance_km)) for r in found.where("lat > 0").collect()) == [(50.0, "a", 0), (50.05, "a", 6)]
    ranked = [p for p in plans if "row_number() windowspecdefinition(lat" in p and "distance_km" in p]
    assert "<= 5.0)" in ranked[0] and "<= 20.0)" in ranked[1]
    assert not any("LeftSemi" in p for p in plans) and "LeftSemi" not in found._jdf.queryExecution().optimizedPlan().toString()


def _one_error(a, b):
    """Whether ``a`` becomes ``b`` by one insertion, removal, replacement or swap of neighbours."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) == 1:
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    if len(b) != len(a):
        return False
    wrong = [i for i in range(len(a)) if a[i] != b[i]]
    return len(wrong) == 1 or len(wrong) == 2 and wrong[1] == wrong[0] + 1 and a[wrong[0]] == b[wrong[1]] and a[wrong[1]] == b[wrong[0]]


def test_misspelt_names_match_all_pairs(spark):
    rng = random.Random(3)
    names = sorted({"".join(rng.choices("ab é𝄞", k=rng.randint(0, 6))) for _ in range(250)})
    rows = [(country, name, i + 1) for country in ("FR", None) for i, name in enumerate(names) if country or i % 3]
    want = set()
    for (c1, a, n), (c2, b, m) in combinations(rows, 2):
        if c1 == c2 and _one_error(a, b):
            want.add((c1, *((a, b, n, m) if a < b else (b, a, m, n))))
    got = spelling.one_error_apart(spark.createDataFrame(rows, "country_code string, name string, institutions long")).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_misspelt_names_are_not_broadcast_with_all_their_rests(spark):
    """A few names have many rests, so a small table doesn't make a small join."""
    names = spark.createDataFrame([("FR", f"made-up name {i}", 1) for i in range(20)], "country_code string, name string, institutions long")
    found = spelling.one_error_apart(names)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=merge" in plan
    assert found.count() == 45 + 45 + 19
