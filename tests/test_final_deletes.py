"""Final deletes against SQL on the given feed, and over made-up events that land in many files."""

import datetime as dt
import random
import uuid

import pytest

from snapflat.plans import streams
from snapflat.streaming import deletes
from tests.conftest import assert_same_bag, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_final_deletes_match_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same_bag(streams.final_institution_deletes(spark, base), duck(base), streams.FINAL_INSTITUTION_DELETES_SQL)


def test_restarts_neither_lose_nor_repeat_a_delete(spark, tmp_path):
    rng = random.Random(11)
    start = dt.datetime(2024, 1, 1)
    columns = "change_id bigint, institution_id string, op string, event_time timestamp, arrival_time timestamp"
    events, arrival = [], start
    for i in range(160):
        arrival += dt.timedelta(hours=rng.choice([0, 1, 3, 12]))
        events.append((i, f"https://a.org/I{rng.randint(1, 6)}", rng.choice(["upsert", "delete", "delete", "Delete", None]),
                       arrival - dt.timedelta(hours=rng.choice([0, 0, 5, 40])), arrival))
    work = f"{spark.sparkContext.getCheckpointDir().rstrip('/')}/deletes-{uuid.uuid4().hex[:8]}"
    for n in range(4):
        # Each file also delivers some events of the file before it again.
        rows = events[40 * n:40 * n + 40] + events[max(40 * n - 10, 0):40 * n]
        spark.createDataFrame(rows, columns).coalesce(1).write.parquet(f"{tmp_path}/landing/step={n}")
        deletes.report_final_deletes(spark, f"{tmp_path}/landing", work)
    deletes.report_final_deletes(spark, f"{tmp_path}/landing", work)
    spark.createDataFrame(events, columns).write.parquet(f"{tmp_path}/institution_changes.parquet")
    con = duck(str(tmp_path / "none"))
    con.execute(f"CREATE VIEW institution_changes AS SELECT * FROM read_parquet('{tmp_path}/institution_changes.parquet/*.parquet')")
    assert len(con.execute(streams.FINAL_INSTITUTION_DELETES_SQL).fetchall()) > 5
    assert_same_bag(deletes.final_deletes(spark, work), con, streams.FINAL_INSTITUTION_DELETES_SQL)
