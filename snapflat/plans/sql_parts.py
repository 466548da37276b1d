"""SQL fragments shared by the DuckDB statements that state what the jobs return."""

# Current version of each institution (newest updated_date, then ingested_at, then id). Rows still tied
# after id may return either one; the remaining fields (then the yearly counts and the place) break such ties
# the same way the Spark job does.
CURRENT_INSTITUTION_ROWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, string_split(id, '.org/')[-1] AS institution_key,
         row_number() OVER (PARTITION BY string_split(id, '.org/')[-1]
                            ORDER BY updated_date DESC, ingested_at DESC, id DESC,
                                     display_name DESC NULLS LAST, type DESC NULLS LAST,
                                     country_code DESC NULLS LAST, country_id DESC NULLS LAST,
                                     cited_by_count DESC NULLS LAST, works_count DESC NULLS LAST,
                                     counts_by_year DESC NULLS LAST, geo DESC NULLS LAST) AS rn
  FROM institution_docs WHERE id IS NOT NULL) WHERE rn = 1
"""

# Current version of each publisher, with the short key of its parent (ties broken as for institutions).
CURRENT_PUBLISHER_ROWS_SQL = """
SELECT * EXCLUDE (rn), string_split(parent_publisher, '.org/')[-1] AS parent_key FROM (
  SELECT *, string_split(id, '.org/')[-1] AS publisher_key,
         row_number() OVER (PARTITION BY string_split(id, '.org/')[-1]
                            ORDER BY updated_date DESC, ingested_at DESC, id DESC,
                                     display_name DESC NULLS LAST, parent_publisher DESC NULLS LAST,
                                     hierarchy_level DESC NULLS LAST, cited_by_count DESC NULLS LAST,
                                     works_count DESC NULLS LAST) AS rn
  FROM publisher_docs WHERE id IS NOT NULL) WHERE rn = 1
"""

T1_SQL = """
SELECT string_split(id, '.org/')[-1] AS institution_key, display_name, cited_by_count, country_code,
       country_id, created_date, relationship, works_count FROM institution_docs
"""
T2_SQL = """
SELECT string_split(id, '.org/')[-1] AS institution_key, e.country_code, e.display_name, e.relationship, e.type
FROM (SELECT id, unnest(associated_institutions) AS e FROM institution_docs)
"""
T3_SQL = """
SELECT string_split(id, '.org/')[-1] AS institution_key, string_split(e.id, '.org/')[-1] AS role_id, e.role
FROM (SELECT id, unnest(roles) AS e FROM institution_docs) WHERE e.role = 'publisher'
"""
T4_SQL = """
SELECT string_split(id, '.org/')[-1] AS publisher_key, cited_by_count, display_name FROM publisher_docs
"""
T5_SQL = """
SELECT string_split(id, '.org/')[-1] AS publisher_key, string_split(e.id, '.org/')[-1] AS institution_id,
       e.role, e.works_count
FROM (SELECT id, unnest(roles) AS e FROM publisher_docs)
"""
