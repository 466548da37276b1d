import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("snapflat-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="snapflat-test-"))
    yield session
    session.stop()


TABLES = [
    "institution_docs",
    "publisher_docs",
    "institution_changes",
    "snapshot_lines",
    "snapshot_manifest",
    "merged_ids",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{base}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    return v


def as_bag(rows) -> dict:
    from collections import Counter

    return Counter(tuple(_plain(x) for x in r) for r in rows)


def assert_same_bag(df, con, sql):
    got = as_bag(df.collect())
    want = as_bag(con.execute(sql).fetchall())
    extra = got - want
    missing = want - got
    assert not extra and not missing, f"extra={list(extra.items())[:3]} missing={list(missing.items())[:3]}"
