"""Round trips of the sinks and restart behaviour of the streaming and incremental jobs, on rows built here."""

import datetime as dt
import gzip
import json
import os
import shutil
import uuid

from snapflat.operators.changes import applied_state, winning_events
from snapflat.plans import  streams
from snapflat.streaming import changes as sc

# Made-up names for the test: padding, empty text, separators, quotes, escapes, line breaks, non-ASCII.
ODD_TEXT = [" padded ", "", None, "a,b", 'say "hi"', "back\\slash", "two\nlines", "ünïcödé 東京", "\\N?", "tab\tx"]


def _scratch(spark, name):
    return f"{spark.sparkContext.getCheckpointDir().rstrip('/')}/{name}-{uuid.uuid4().hex[:8]}"


def _odd_table(spark):
    rows = [(f"I{i}", t, i if i % 3 else None) for i, t in enumerate(ODD_TEXT)]
    return spark.createDataFrame(rows, "institution_key string, display_name string, works_count bigint")


CHANGE_COLUMNS = "change_id bigint, institution_id string, op string, event_time timestamp, arrival_time timestamp, " \
                 "display_name string, cited_by_count bigint, works_count bigint, country_code string"


def _t(minutes):
    return dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minutes)


# Made-up change events: a redelivery in a later file, a late older event after a delete,
# an unknown and a null op, and two events tied on event time.
CHANGES = [
    [(1, "https://example.org/I1", "upsert", _t(0), _t(1), "One", 1, 1, "FR"),
     (2, "https://example.org/I2", "upsert", _t(0), _t(2), "Two", 2, 2, "DE"),
     (3, "https://example.org/I3", "upsert", _t(5), _t(6), "Three", 3, 3, None)],
    [(4, "https://example.org/I2", "delete", _t(10), _t(11), None, None, None, None),
     (1, "https://example.org/I1", "upsert", _t(0), _t(1), "One", 1, 1, "FR"),
     (5, "https://example.org/I3", "upsert", _t(5), _t(12), "Three b", 30, 30, "IT"),
     (6, "https://example.org/I1", "rename", _t(50), _t(51), "Bad", 9, 9, "XX")],
    [(7, "https://example.org/I2", "upsert", _t(3), _t(90), "Two late", 22, 22, "DE"),
     (8, "https://example.org/I4", None, _t(1), _t(2), "Null op", 4, 4, "ES")],
]


def _land(spark, landing, step):
    spark.createDataFrame(CHANGES[step], CHANGE_COLUMNS).coalesce(1).write.parquet(f"{landing}/step={step}")


def test_apply_changes_survives_restarts(spark):
    work = _scratch(spark, "apply")
    landing = f"{work}/landing"
    for step in range(len(CHANGES)):
        _land(spark, landing, step)
        sc.apply_changes(spark, landing, f"{work}/state", f"{work}/quarantine", f"{work}/checkpoint")
    sc.apply_changes(spark, landing, f"{work}/state", f"{work}/quarantine", f"{work}/checkpoint")
    got = {r.institution_key: (r.display_name, r.last_change_id) for r in sc.current_state(spark, f"{work}/state").collect()}
    assert got == {"I1": ("One", 1), "I3": ("Three b", 5)}
    every = spark.createDataFrame([r for step in CHANGES for r in step], CHANGE_COLUMNS)
    batch = {r.institution_key: (r.display_name, r.last_change_id) for r in applied_state(winning_events(every)).collect()}
    assert got == batch
    quarantined = spark.read.parquet(f"{work}/quarantine").select("change_id").collect()
    assert sorted(r.change_id for r in quarantined) == [6, 8]


def test_dedupe_and_hourly_counts_across_batches(spark):
    work = _scratch(spark, "dedupe")
    landing = f"{work}/landing"
    for step in range(len(CHANGES)):
        _land(spark, landing, step)
        sc.dedupe_changes(spark, landing, f"{work}/events", f"{work}/ck1")
        sc.hourly_counts(spark, landing, f"{work}/hourly", f"{work}/ck2")
    events = {r.change_id: r.deliveries for r in sc.deduped_events(spark, f"{work}/events").collect()}
    assert events == {1: 2, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 7: 1, 8: 1}
    hours = {r.window_start: (r.events, r.upserts, r.deletes, r.institutions)
             for r in sc.hourly_report(spark, f"{work}/hourly").collect()}
    assert hours == {_t(0): (8, 5, 1, 4)}


def _write_part(root, entity, date, name, docs):
    folder = f"{root}/{entity}/updated_date={date}"
    os.makedirs(folder, exist_ok=True)
    with gzip.open(f"{folder}/{name}", "wt") as f:
        for d in docs:
            f.write((d if isinstance(d, str) else json.dumps(d)) + "\n")


def test_sessions_across_hour_edges_ties_and_exact_gaps(spark, tmp_path):
    from snapflat.plans import changes as ch

    start = dt.datetime(2024, 1, 1, 0, 50)
    offsets = [0, 30, 60, 60, 91, 300]
    rows = [(i + 1, "https://example.org/I1", "upsert", start + dt.timedelta(minutes=m)) for i, m in enumerate(offsets)]
    rows.append((9, "https://example.org/I2", "delete", start))
    rows.append((9, "https://example.org/I2", "delete", start))
    base = str(tmp_path)
    spark.createDataFrame(rows, "change_id bigint, institution_id string, op string, event_time timestamp").write.parquet(
        f"{base}/institution_changes.parquet")
    got = sorted((r.institution_key, r.session_start, r.session_end, r.events)
                 for r in ch.change_sessions(spark, base).collect())

    def m(x):
        return start + dt.timedelta(minutes=x)

    assert got == [("I1", m(0), m(60), 4), ("I1", m(91), m(91), 1), ("I1", m(300), m(300), 1), ("I2", m(0), m(0), 1)]


def test_watermark_drops_events_behind_it(spark):
    work = _scratch(spark, "watermark")
    landing = f"{work}/landing"

    def at(h, m):
        return dt.datetime(2024, 1, 1, h, m)

    # Made-up events: two in the 10:00 hour, then one at 12:00 that moves the watermark to 11:50,
    # then a late 10:15 event that is behind it and must not reopen the finished window.
    steps = [
        [(1, "https://example.org/I1", "upsert", at(10, 0), at(10, 1)), (2, "https://example.org/I2", "upsert", at(10, 30), at(10, 31))],
        [(3, "https://example.org/I1", "upsert", at(12, 0), at(12, 1))],
        [(4, "https://example.org/I3", "upsert", at(10, 15), at(12, 5))],
    ]
    cols = "change_id bigint, institution_id string, op string, event_time timestamp, arrival_time timestamp"
    for i, rows in enumerate(steps):
        spark.createDataFrame(rows, cols).coalesce(1).write.parquet(f"{landing}/step={i}")
        sc.watermarked_counts(spark, landing, f"{work}/counts", f"{work}/checkpoint")
    got = {(r.window_start, r.window_end): r.events for r in spark.read.parquet(f"{work}/counts").collect()}
    assert got == {(at(10, 0), at(11, 0)): 2}


def test_change_streams_read_a_table_of_several_files_like_one_file(spark, tmp_path):
    """The feed may be one Parquet file or a folder of them."""
    for step in range(len(CHANGES)):
        _land(spark, str(tmp_path / "landed"), step)
    events = spark.read.schema(sc.CHANGE_SCHEMA).option("recursiveFileLookup", "true").parquet(str(tmp_path / "landed"))
    events.repartition(3).write.parquet(str(tmp_path / "folder" / "institution_changes.parquet"))
    events.coalesce(1).write.parquet(str(tmp_path / "whole"))
    (tmp_path / "file").mkdir()
    part, = (tmp_path / "whole").glob("part-*.parquet")
    shutil.copyfile(part, tmp_path / "file" / "institution_changes.parquet")
    for query in (streams.changes_per_hour, streams.dedupe_change_stream, streams.apply_institution_changes):
        of_folder, of_file = (sorted(query(spark, str(tmp_path / kind)).collect()) for kind in ("folder", "file"))
        assert of_folder and of_folder == of_file
    # All events lie in the last hour seen, which the watermark has not passed.
    assert streams.watermark_window_counts(spark, str(tmp_path / "folder")).columns == ["window_start", "window_end", "events"]


def test_a_stream_lists_many_landed_files_in_few_tasks(spark, tmp_path, monkeypatch):
    from pyspark.sql.streaming import DataStreamWriter

    from snapflat.streaming.snapshot_files import read_institutions, stream_institutions

    # Made-up documents: 40 part files of one line each.
    folder = tmp_path / "landing/institutions/updated_date=2024-01-01"
    folder.mkdir(parents=True)
    for i in range(40):
        (folder / f"part_{i:03}").write_text(f'{{"id": "https://example.org/I{i}"}}\n')
    queries, start = [], DataStreamWriter.start
    monkeypatch.setattr(DataStreamWriter, "start", lambda self: queries.append(start(self)) or queries[-1])
    settings = ["spark.sql.sources.parallelPartitionDiscovery.parallelism", "spark.sql.files.openCostInBytes"]
    before = [spark.conf.get(k) for k in settings]
    stream_institutions(spark, str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    assert [spark.conf.get(k) for k in settings] == before
    assert sorted(r.institution_key for r in read_institutions(spark, str(tmp_path / "table")).collect()) == sorted(
        f"I{i}" for i in range(40))
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(str(queries[0].runId))
              for s in tracker.getJobInfo(j).stageIds]
    assert len(stages) > 1 and max(s.numTasks for s in stages) <= spark.sparkContext.defaultParallelism
