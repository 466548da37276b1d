"""Command line: ``python -m snapflat publish --source ROOT --target ROOT`` (or ``--dry-run``).

Suitable as the entry point of a submitted batch job; both roots are passed to
Spark unchanged, so local paths and object-store URIs work alike.
"""

from __future__ import annotations

import argparse

from snapflat.plans import snapshot_jobs
from snapflat.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="snapflat")
    sub = parser.add_subparsers(dest="command", required=True)
    pub = sub.add_parser("publish", help="flatten a snapshot into five Parquet tables")
    pub.add_argument("--source", required=True, help="snapshot root holding institutions/ and publishers/")
    pub.add_argument("--target", help="root under which the five tables are replaced")
    pub.add_argument("--glob", default=snapshot_jobs.PART_GLOB, help="file-name filter of data parts")
    pub.add_argument("--dry-run", action="store_true", help="build and preview the tables, write nothing")
    pub.add_argument("--incremental", action="store_true", help="publish partition by partition, resumable")
    args = parser.parse_args(argv)
    spark = build_session("snapflat-publish")
    if args.dry_run:
        snapshot_jobs.dry_run(spark, args.source, args.glob).show()
    elif not args.target:
        parser.error("--target is required unless --dry-run is given")
    elif args.incremental:
        snapshot_jobs.publish_incrementally(spark, args.source, args.target, args.glob).show()
    else:
        snapshot_jobs.publish(spark, args.source, args.target, args.glob).show()


if __name__ == "__main__":
    main()
