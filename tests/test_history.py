"""Institution history against SQL on the given tables and a plain version on made-up events."""

import datetime as dt
import random

import pytest

from snapflat.plans import history
from tests.conftest import assert_same_bag, duck

DOCS = ("id string, display_name string, type string, country_code string, country_id string, cited_by_count long, works_count long, "
        "updated_date date, ingested_at timestamp")
EVENTS = ("change_id long, institution_id string, op string, event_time timestamp, display_name string, country_code string, "
          "cited_by_count long, works_count long")


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(history.institution_history, history.INSTITUTION_HISTORY_SQL),
                                      (history.institution_state_at_event, history.INSTITUTION_STATE_AT_EVENT_SQL)])
def test_history_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same_bag(job(spark, base), duck(base), sql)


@pytest.mark.parametrize("busy", [1, 1000], ids=["all ordinary", "all busy"])
def test_history_matches_a_plain_version(spark, monkeypatch, busy):
    monkeypatch.setattr(history, "BUSY", busy)
    rng = random.Random(5)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    docs = [(f"https://a.org/I{rng.randint(1, 3)}", rng.choice("AB"), None, "XX", None, 1, rng.choice([1, None]),
             (start + dt.timedelta(days=d)).date(), start + dt.timedelta(days=d, seconds=i)) for i, d in enumerate(rng.choices(range(4), k=15))]
    events = [(i, f"https://a.org/I{rng.randint(1, 3)}", rng.choice(["upsert", "upsert", "delete", "Upsert", None]),
               start + dt.timedelta(hours=rng.randint(0, 90) // 3 * 3), rng.choice("AB"), "XX", 1, rng.choice([1, None])) for i in range(80)]
    events += events[:20]

    versions = {}
    for doc in docs:
        at = dt.datetime.combine(doc[7], dt.time(), dt.timezone.utc)
        own = versions.setdefault(doc[0][14:], {})
        own[at] = max(own.get(at, ((),)), ((0, doc[8]), (doc[1], doc[3], doc[5], doc[6])), key=lambda v: v[0])
    for change, key, op, at, *values in events:
        if op in ("upsert", "delete"):
            own = versions.setdefault(key[14:], {})
            own[at] = max(own.get(at, ((),)), ((1, change), tuple(values) if op == "upsert" else None), key=lambda v: v[0])
    want = set()
    for key, own in versions.items():
        state = since = None
        for at in [*sorted(own), None]:
            now = own[at][1] if at else None
            if state is not None and (at is None or now != state):
                want.add((key, since, at, *state))
            if now != state:
                state, since = now, at
    got = history.institution_intervals(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame(events, EVENTS))
    seconds = got.selectExpr("institution_key", "unix_seconds(valid_from)", "unix_seconds(valid_to)", *history.ATTRIBUTES)
    assert sorted(map(str, map(tuple, seconds.collect()))) == sorted(
        str((k, int(a.timestamp()), int(b.timestamp()) if b else None, *s)) for k, a, b, *s in want)


@pytest.mark.parametrize("busy", [1, 1000], ids=["all ordinary", "all busy"])
def test_rows_without_key_or_time_have_no_part_in_a_history(spark, monkeypatch, busy):
    monkeypatch.setattr(history, "BUSY", busy)
    at = [dt.datetime(2024, 1, 1, h, tzinfo=dt.timezone.utc) for h in range(4)]
    docs = [("a.org/I1", "old", None, None, None, 1, 1, at[0].date(), at[0]), (None, "no id", None, None, None, 1, 1, at[0].date(), at[0]),
            ("a.org/I1", "no date", None, None, None, 1, 1, None, at[0]), ("a.org/I2", None, None, None, None, None, None, at[0].date(), at[0])]
    events = [(1, "a.org/I1", "upsert", at[1], "new", None, 1, 1), (1, "a.org/I1", "upsert", at[1], "new", None, 1, 1),
              (2, None, "upsert", at[1], "no id", None, 1, 1), (3, "a.org/I1", "upsert", None, "no time", None, 1, 1),
              (4, "a.org/I1", None, at[2], "no op", None, 1, 1), (5, "a.org/I2", "upsert", at[2], None, None, None, None),
              (6, "a.org/I1", "delete", at[3], None, None, None, None)]
    tables = spark.createDataFrame(docs, DOCS), spark.createDataFrame(events, EVENTS)
    spans = history.institution_intervals(*tables).selectExpr("institution_key", "hour(valid_from)", "hour(valid_to)", "display_name")
    assert {tuple(r) for r in spans.collect()} == {("I1", 0, 1, "old"), ("I1", 1, 3, "new"), ("I2", 0, None, None)} and spans.count() == 3
    effects = history.events_with_state(*tables).select("change_id", "institution_key", "effect", "previous_display_name")
    assert sorted(map(tuple, effects.collect())) == [(1, "I1", "changed", "old"), (2, None, "created", None), (3, "I1", "created", None),
                                                     (5, "I2", "unchanged", None), (6, "I1", "deleted", "new")]


def _ordinary(spark):
    """A document and an event for each of many institutions."""
    ids = spark.range(3000).selectExpr("id as change_id", "concat('a.org/I', id) as id", "'A' as display_name", "'XX' as country_code", "id as cited_by_count",
                                       "id as works_count", "timestamp_seconds(id) as event_time")
    docs = ids.selectExpr("id", "display_name", "'education' as type", "country_code", "'XX' as country_id", "cited_by_count", "works_count",
                          "date'1969-12-31' as updated_date", "event_time as ingested_at")
    return docs, ids.selectExpr("change_id", "id as institution_id", "'delete' as op", "event_time", "display_name", "country_code", "cited_by_count", "works_count")


def test_versions_of_ordinary_institutions_are_shuffled_once(spark):
    found = history.institution_intervals(*_ordinary(spark))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert found.where("valid_to = timestamp_seconds(cited_by_count)").count() == 3000


def test_events_of_ordinary_institutions_are_shuffled_once(spark):
    found = history.events_with_state(*_ordinary(spark))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert found.where("effect = 'deleted' and previous_works_count = change_id").count() == found.count() == 3000


@pytest.mark.parametrize("busy", [1, 1000], ids=["all ordinary", "all busy"])
def test_events_at_one_time_see_the_same_state(spark, monkeypatch, busy):
    monkeypatch.setattr(history, "BUSY", busy)
    at = [dt.datetime(2024, 1, 1, h, 30, tzinfo=dt.timezone.utc) for h in (1, 1, 1, 5)]
    events = [(i, "a.org/I1", "upsert", t, name, None, 1, 1) for i, (t, name) in enumerate(zip(at, "ABCD"))]
    events += [(9, "a.org/I1", "upsert", at[0].replace(minute=10), "first", None, 1, 1), events[0], events[3]]
    got = history.events_with_state(spark.createDataFrame([], DOCS), spark.createDataFrame(events, EVENTS))
    assert sorted(map(tuple, got.select("change_id", "effect", "previous_display_name").collect())) == [
        (0, "changed", "first"), (1, "changed", "first"), (2, "changed", "first"), (3, "changed", "C"), (9, "created", None)]
