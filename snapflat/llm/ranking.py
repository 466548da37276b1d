"""Places of rows in a global order, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapflat.llm.links import saved


def numbered(rows: DataFrame, within: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``position``: the number of rows before it, in ``order``, among those equal in ``within``.

    Rows are dealt by ranges of both column lists, so a group that holds most rows spreads over many
    tasks.  Null is a value like any other and comes first.  The result is saved, so positions stay
    the same however often they are read.
    """
    dealt = rows.repartitionByRange(*within, *order).sortWithinPartitions(*within, *order)
    dealt = saved(dealt.withColumn("place", F.monotonically_increasing_id()))
    # The upper bits of a place are the number of its partition.
    part = F.shiftright("place", 33).alias("part")
    stretches = dealt.groupBy(*within, part).agg(F.min("place").alias("first"), F.count("*").alias("size"))
    before = Window.partitionBy(*within).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select(
        F.col("part").alias("stretch_part"), *[F.col(c).alias(f"stretch_{c}") for c in within],
        (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    same = F.shiftright("place", 33) == F.col("stretch_part")
    for c in within:
        same &= F.col(c).eqNullSafe(F.col(f"stretch_{c}"))
    return dealt.join(stretches, same).select(*rows.columns, (F.col("place") + F.col("shift")).alias("position"))
