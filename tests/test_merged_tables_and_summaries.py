"""Tables after merges, and partition summaries against exact answers."""

from datetime import date, timedelta

from snapflat.plans import merges, summaries
from snapflat.plans.common import institution_docs


def test_references_point_to_the_entity_that_lives_on(spark, tmp_path):
    roles = "roles array<struct<id: string, role: string>>"
    institutions = spark.createDataFrame(
        [("a.org/I1", [("a.org/P1", "publisher"), ("a.org/P1", "publisher"), ("a.org/P9", "publisher"), (None, "publisher")]),
         ("a.org/I2", [("a.org/P2", "publisher")])], f"id string, {roles}")
    for name in merges.INSTITUTION_COLUMNS:
        institutions = institutions.selectExpr("*", f"cast(null as string) as {name}") if name not in institutions.columns else institutions
    institutions = institutions.selectExpr(
        "*", "array(named_struct('country_code', 'FR', 'display_name', 'x', 'relationship', 'child', 'type', 'other')) as associated_institutions")
    publishers = spark.createDataFrame(
        [("a.org/P1", 1, "old", [("a.org/I1", "institution", 1)]),
         ("a.org/P2", 2, "new", [("a.org/I2", "institution", 1), ("a.org/P1", "publisher", 1), ("a.org/I2", "funder", 1), None])],
        "id string, cited_by_count long, display_name string, roles array<struct<id: string, role: string, works_count: long>>")
    # I2 lives on as I1 and P1 as P2.
    retired = spark.createDataFrame([("institutions", "I2", "I1"), ("publishers", "P1", "P2")], "entity string, id string, final_id string")
    tables = merges.merged_tables(institutions, publishers, retired)
    assert sorted(r.role_id or "" for r in tables["roles"].collect()) == ["", "P2", "P2", "P9"]
    want = {"institutions": (1, 0, 0), "associated_institutions": (1, 0, 0), "roles": (4, 2, 1), "publishers": (1, 0, 0), "publisher_roles": (4, 2, 0)}
    for _ in range(2):
        got = merges.publish_merged(spark, tables, str(tmp_path / "out"))
        assert {r.table_name: tuple(r)[1:] for r in got.collect()} == want


def test_summaries_answer_ranges_within_their_bounds(spark, data_root, tmp_path):
    docs = institution_docs(spark, f"{data_root}/sf0.01", ["id", "cited_by_count", "updated_date"]).cache()
    days = sorted(r[0] for r in docs.select("updated_date").distinct().collect())
    store = str(tmp_path / "summaries")
    summaries.add_summaries(spark, docs.where(docs.updated_date < days[5]), store)
    first = {r.updated_date: bytes(r["keys"]) for r in summaries.stored_summaries(spark, store).collect()}
    # Days that are stored already keep their summary, even when given again without rows' values.
    summaries.add_summaries(spark, docs, store)
    stored = {r.updated_date: bytes(r["keys"]) for r in summaries.stored_summaries(spark, store).collect()}
    assert sorted(stored) == days and all(stored[d] == keys for d, keys in first.items())

    rows = docs.collect()
    months = sorted({d.replace(day=1) for d in days})
    got = {(r.from_date, r.to_date): r for r in summaries.month_ranges(summaries.stored_summaries(spark, store)).collect()}
    ends = {m: (m + timedelta(days=32)).replace(day=1) - timedelta(days=1) for m in months}
    assert set(got) == {(a, ends[b]) for a in months for b in months if a <= b}
    for (start, end), r in got.items():
        inside = [row for row in rows if start <= row.updated_date <= end]
        assert r.documents == len(inside)
        keys = len({row.id.split(".org/")[-1] for row in inside if row.id})
        assert abs(r.institutions - keys) <= 0.05 * keys
        cited = sorted(row.cited_by_count for row in inside if row.cited_by_count is not None)
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, c in enumerate(cited) if c == value]
            assert min(abs(rank / len(cited) - q) for rank in ranks) <= 0.02 + 1 / len(cited)


def test_a_range_without_known_counts_has_no_quantiles(spark, tmp_path):
    docs = spark.createDataFrame([(None, None, date(2024, 1, 5))], "id string, cited_by_count long, updated_date date")
    summaries.add_summaries(spark, docs, str(tmp_path / "s"))
    got = summaries.month_ranges(summaries.stored_summaries(spark, str(tmp_path / "s"))).collect()
    assert list(map(tuple, got)) == [(date(2024, 1, 1), date(2024, 1, 31), 1, 0, None, None)]
