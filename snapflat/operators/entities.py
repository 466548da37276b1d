"""The five flat entity tables and the other child tables of institution documents.

Each builder takes entity documents (the Parquet landing table or documents
parsed from snapshot files; both have the same field names) and returns a flat
DataFrame.  Output names and order are part of each table's definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapflat.functions.keys import short_key
from snapflat.operators.flatten import child_table, parent_table

# Role value that marks an institution's publisher role; matched exactly.
PUBLISHER_ROLE = "publisher"

INSTITUTION_COLUMNS = [
    "display_name",
    "cited_by_count",
    "country_code",
    "country_id",
    "created_date",
    "relationship",
    "works_count",
]


def institutions(docs: DataFrame) -> DataFrame:
    """One row per institution document: short key and seven top-level attributes."""
    return parent_table(docs, short_key("id").alias("institution_key"), INSTITUTION_COLUMNS)


def associated_institutions(docs: DataFrame) -> DataFrame:
    """One row per associated-institution element, with the parent's short key."""
    return child_table(
        docs,
        short_key("id").alias("institution_key"),
        "associated_institutions",
        {
            "country_code": "country_code",
            "display_name": "display_name",
            "relationship": "relationship",
            "type": "type",
        },
    )


def institution_publisher_roles(docs: DataFrame) -> DataFrame:
    """Institutions that are also publishers: roles equal to exactly ``publisher``.

    The filter runs inside the array, before the unnest, so other roles never
    become rows; ``role = 'publisher'`` is false for null roles and null elements.
    """
    return child_table(
        docs,
        short_key("id").alias("institution_key"),
        "roles",
        {"role_id": short_key(F.col("_e").getField("id")), "role": "role"},
        element_filter=lambda e: e.getField("role") == F.lit(PUBLISHER_ROLE),
    )


def publishers(docs: DataFrame) -> DataFrame:
    """One row per publisher document: short key, citation count and name."""
    return parent_table(docs, short_key("id").alias("publisher_key"), ["cited_by_count", "display_name"])


def publisher_roles(docs: DataFrame) -> DataFrame:
    """Every role of every publisher, any kind, with the role's own work count."""
    return child_table(
        docs,
        short_key("id").alias("publisher_key"),
        "roles",
        {
            "institution_id": short_key(F.col("_e").getField("id")),
            "role": "role",
            "works_count": "works_count",
        },
    )


def institution_counts_by_year(docs: DataFrame) -> DataFrame:
    """One row per yearly-counts element of each institution document."""
    return child_table(
        docs,
        short_key("id").alias("institution_key"),
        "counts_by_year",
        {"year": "year", "works_count": "works_count", "cited_by_count": "cited_by_count"},
    )


def institution_name_variants(docs: DataFrame) -> DataFrame:
    """Acronyms and alternative names of each institution as one child table."""
    key = short_key("id").alias("institution_key")
    acronyms = docs.select(key, F.lit("acronym").alias("name_kind"), F.explode("display_name_acronyms").alias("name"))
    alternatives = docs.select(
        key, F.lit("alternative").alias("name_kind"), F.explode("display_name_alternatives").alias("name")
    )
    return acronyms.unionByName(alternatives)


def institution_geo(docs: DataFrame) -> DataFrame:
    """Location struct of each institution as plain columns."""
    g = F.col("geo")
    return docs.select(
        short_key("id").alias("institution_key"),
        g.getField("city").alias("city"),
        g.getField("region").alias("region"),
        g.getField("country_code").alias("geo_country_code"),
        g.getField("latitude").alias("latitude"),
        g.getField("longitude").alias("longitude"),
    )


# Names under which the five published tables are written, in publishing order.
TABLE_BUILDERS = {
    "institutions": ("institutions", institutions),
    "associated_institutions": ("institutions", associated_institutions),
    "roles": ("institutions", institution_publisher_roles),
    "publishers": ("publishers", publishers),
    "publisher_roles": ("publishers", publisher_roles),
}


def entity_tables(institution_docs: DataFrame, publisher_docs: DataFrame) -> dict[str, DataFrame]:
    """The five flat tables, keyed by their published names, in publishing order."""
    docs = {"institutions": institution_docs, "publishers": publisher_docs}
    return {name: build(docs[entity]) for name, (entity, build) in TABLE_BUILDERS.items()}
