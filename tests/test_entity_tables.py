import pytest

from snapflat.plans import entity_tables as et
from tests.conftest import assert_same_bag, duck

CASES = [
    (et.institutions_table, et.INSTITUTIONS_TABLE_SQL),
    (et.associated_institutions_table, et.ASSOCIATED_INSTITUTIONS_TABLE_SQL),
    (et.institution_publisher_roles, et.INSTITUTION_PUBLISHER_ROLES_SQL),
    (et.publishers_table, et.PUBLISHERS_TABLE_SQL),
    (et.publisher_roles_table, et.PUBLISHER_ROLES_TABLE_SQL),
    (et.institution_counts_by_year_table, et.INSTITUTION_COUNTS_BY_YEAR_TABLE_SQL),
    (et.institution_name_variants, et.INSTITUTION_NAME_VARIANTS_SQL),
    (et.institution_geo_table, et.INSTITUTION_GEO_TABLE_SQL),
    (et.short_entity_keys, et.SHORT_ENTITY_KEYS_SQL),
]

# Rows tied on the version order may differ elsewhere; either may win, so compare the order columns only.
VERSION_CASES = [
    (et.current_institutions, et.CURRENT_INSTITUTIONS_SQL, "institution_key, id, updated_date, ingested_at"),
    (et.current_publishers, et.CURRENT_PUBLISHERS_SQL, "publisher_key, id, updated_date"),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same_bag(job(spark, base), duck(base), sql)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql,cols", VERSION_CASES, ids=[c[0].__name__ for c in VERSION_CASES])
def test_current_versions_match_sql(spark, data_root, folder, job, sql, cols):
    base = f"{data_root}/{folder}"
    df = job(spark, base).selectExpr(*[c.strip() for c in cols.split(",")])
    assert_same_bag(df, duck(base), f"SELECT {cols} FROM ({sql})")
