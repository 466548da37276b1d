"""Reading snapshot files: one document per non-blank line, declared types, partitions from folders."""

import datetime as dt
import gzip
import os

from snapflat.operators.entities import institutions

LINES = [
    '{"id": "https://example.org/I1", "cited_by_count": 5, "works_count": 2, "updated_date": "2024-05-01T00:00:00"}',
    '{"id": "https://example.org/I2", "cited_by_count": "12", "works_count": 3.5}',
    "",
    "   ",
    '{"id": "https://example.org/I3", "cited_by_c',
    '[{"id": "https://example.org/I4"}, {"id": "https://example.org/I5"}]',
    '"just text"',
    '{"id": "https://example.org/I6", "roles": [null, {"id": "https://example.org/P1", "role": "publisher", "works_count": 1.5}]}',
    '{"id": "https://example.org/I7", "display_name": 7, "country_code": "FR", "roles": [{"id": 5, "role": true}]}',
]


def _snapshot(tmp_path):
    root = str(tmp_path / "snap")
    folder = f"{root}/institutions/updated_date=2023-08-30"
    os.makedirs(folder)
    with gzip.open(f"{folder}/part_000.gz", "wt") as f:
        f.write("\n".join(LINES) + "\n")
    with open(f"{root}/institutions/manifest_000", "w") as f:
        f.write('{"id": "https://example.org/manifest"}\n')
    with open(f"{folder}/_notes.txt", "w") as f:
        f.write("not data\n")
    return root


def test_table_joins_on_built_tables(spark):
    from snapflat.operators import joins

    tables = {
        "institutions": spark.createDataFrame([("I1", "Inst"), ("I1", "Inst v2"), (None, "x")],
                                              "institution_key string, display_name string"),
        "roles": spark.createDataFrame([("I1", "P1", "publisher"), ("I1", "P9", "publisher"), (None, "P1", "publisher")],
                                       "institution_key string, role_id string, role string"),
        "publishers": spark.createDataFrame([("P1", 3, "Pub")], "publisher_key string, cited_by_count bigint, display_name string"),
        "publisher_roles": spark.createDataFrame([("P1", "I1", "institution", 4), ("P1", "I7", "institution", 1)],
                                                 "publisher_key string, institution_id string, role string, works_count bigint"),
    }
    assert sorted(tuple(r) for r in joins.institution_publishers(tables).collect()) == [
        ("I1", "Inst", "P1", "Pub"), ("I1", "Inst v2", "P1", "Pub")]
    assert {r.role_id: r.roles for r in joins.dangling_publisher_roles(tables).collect()} == {"P9": 1}
    assert {r.institution_id for r in joins.dangling_institution_roles(tables).collect()} == {"I7"}
    links = {(r.institution_key, r.publisher_key): (r.claimed_by_institution, r.claimed_by_publisher)
             for r in joins.mutual_links(tables).collect()}
    assert links == {("I1", "P1"): (True, True), ("I1", "P9"): (True, False), ("I7", "P1"): (False, True)}
