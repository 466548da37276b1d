"""snapflat: flatten nested scholarly-entity snapshots into joinable tables with Spark.

The package turns institution and publisher documents (nested JSON, landed as
date-partitioned, compressed line files) into flat Parquet tables keyed by short
entity keys, and runs the audits, joins, change-feed jobs and hierarchy walks that
a data team needs around those tables.  Everything is expressed with the
DataFrame API so Catalyst plans it and the work scales with the cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
