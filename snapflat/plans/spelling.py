"""Names that differ by one typing error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflat.functions.norm import clean_code, normalized_name
from snapflat.operators.graph import _cut
from snapflat.plans.common import current_institutions_with


def _is_one_error(one: str, other: str) -> Column:
    """Whether inserting, dropping or replacing one character or swapping two neighbours turns one column into the other."""
    def swapped(i):
        return F.concat(F.substr(one, F.lit(1), i - 1), F.substr(one, i + 1, F.lit(1)), F.substr(one, i, F.lit(1)), F.substr(one, i + 2))

    errors = F.levenshtein(one, other, 2)
    return (errors == 1) | (errors == 2) & F.exists(F.sequence(F.lit(1), F.char_length(one)), lambda i: swapped(i) == F.col(other))


def one_error_apart(names: DataFrame) -> DataFrame:
    """Pairs of names of one ``country_code`` that differ by one typing error.

    ``names`` has ``country_code`` (null is a group of its own), ``name`` and ``institutions``, one row
    per country and name.  An error inserts, drops or replaces one character or swaps two neighbours.

    Names meet on what is left of them without one character: a replaced character leaves the same rest around the
    same place, swapped ones around neighbouring places, and a dropped one leaves the shorter name.  So the join
    forms few pairs that are no results, however many names a country has.  Only hashes of the rests and numbers
    of the names are joined; the names of each pair are compared afterwards.
    """
    names = _cut(names.withColumn("id", F.monotonically_increasing_id()))

    def rest(i):
        """The name without its i-th character; the whole name for 0."""
        text = F.concat(F.substr("name", F.lit(1), i - 1), F.substr("name", i + 1))
        return F.struct(i.alias("place"), F.xxhash64("country_code", text).alias("rest"))

    def rests(side):
        return names.select(F.col("id").alias(side), F.inline(F.transform(F.sequence(F.lit(0), F.char_length("name")), rest))).alias(side)

    def named(side):
        return names.select(F.col("id").alias(side), F.col("country_code").alias(f"country_{side}"), F.col("name").alias(f"name_{side}"),
                            F.col("institutions").alias(f"institutions_{side}"))

    close = F.expr("a.place = 0 or b.place = 0 or abs(a.place - b.place) <= 1")
    # A name has many rests, which Spark's estimate leaves out: it would send them all to every executor.
    met = rests("a").hint("merge").join(rests("b"), F.expr("a.rest = b.rest and a.a < b.b") & close).select("a.a", "b.b").distinct()
    pairs = met.join(named("a"), "a").join(named("b"), "b").where(
        F.col("country_a").eqNullSafe(F.col("country_b")) & _is_one_error("name_a", "name_b"))
    one, other = (F.struct(F.col(f"name_{side}").alias("name"), F.col(f"institutions_{side}").alias("institutions")) for side in "ab")
    pairs = pairs.select(F.col("country_a").alias("country_code"), F.least(one, other).alias("a"), F.greatest(one, other).alias("b"))
    return pairs.select("country_code", F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"),
                        F.col("a.institutions").alias("institutions_a"), F.col("b.institutions").alias("institutions_b"))


def misspelt_institution_names(spark: SparkSession, base: str) -> DataFrame:
    """Names of current institutions of a country that are one typing error apart: candidates for correction or merging."""
    named = current_institutions_with(spark, base, []).where("display_name is not null").select(
        clean_code("country_code").alias("country_code"), normalized_name("display_name").alias("name"))
    return one_error_apart(named.groupBy("country_code", "name").agg(F.count(F.lit(1)).alias("institutions")))
