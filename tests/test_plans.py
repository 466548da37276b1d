"""Physical-plan properties the jobs rely on at scale."""

import gzip
import json
import os

import pytest

from snapflat.operators.inference import field_types, infer_document_schema
from snapflat.plans import changes, country_stats, entity_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


def test_top_k_limits_each_task_before_the_shuffle(spark, base):
    plan = _plan(country_stats.top_institutions_per_country(spark, base))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_latest_version_is_reduced_map_side(spark, base):
    plan = _plan(entity_tables.current_institutions(spark, base))
    assert "partial_max" in plan


def test_sessions_never_window_a_whole_institution(spark, base):
    import re

    plan = _plan(changes.change_sessions(spark, base))
    specs = re.findall(r"windowspecdefinition\(([^,]+), ([^,]+),", plan)
    assert specs and "MergingSessions" not in plan
    # Event windows are partitioned by (institution, hour bucket); the only windows partitioned by
    # institution alone run over one summary row per bucket, ordered by the bucket.
    assert all(first.startswith("institution_key#") and second.startswith("b#") for first, second in specs)


def test_flat_tables_scan_only_needed_columns(spark, base):
    df = entity_tables.institution_publisher_roles(spark, base)
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line][0]
    assert "roles" in scan and "display_name" not in scan and "counts_by_year" not in scan


def test_command_line_publish(tmp_path, spark):
    from snapflat.__main__ import main

    folder = tmp_path / "snap" / "institutions" / "updated_date=2023-08-01"
    os.makedirs(folder)
    with gzip.open(folder / "part_0.gz", "wt") as f:
        f.write(json.dumps({"id": "https://example.org/I1", "roles": [{"id": "https://example.org/P1", "role": "publisher"}]}) + "\n")
    os.makedirs(tmp_path / "snap" / "publishers")
    main(["publish", "--source", str(tmp_path / "snap"), "--target", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out" / "roles")).count() == 1


def test_field_paths_reach_any_depth(spark):
    line = '{"a":' * 40 + "1" + "}" * 40
    schema = infer_document_schema(spark.createDataFrame([(line,)], "line string"))
    assert {path for path, _ in field_types(schema)} == {".".join("a" * n) for n in range(1, 41)}
