"""Run one query or job over a folder of tables.

    python -m certreg level_summary --tables /data/register
    python -m certreg full_sync --tables /data/register --conf spark.checkpoint.dir=/shared/work

Jobs that publish tables need ``spark.checkpoint.dir`` set to a folder shared by the
cluster (``--conf spark.checkpoint.dir=...``).
"""

from __future__ import annotations

import argparse

from certreg.plans import csv_sync, jobs, lookup, records, reports, sync, tables
from certreg.session import build_session
from certreg.streaming import jobs as streaming

MODULES = [records, reports, sync, csv_sync, tables, lookup, jobs, streaming]
# Jobs that publish run through their wrappers, which pick a fresh output folder.
JOB_NAMES = {"full_sync", "enrichment_job", "daily_detail_update", "csv_sync_job", "bootstrap_tables",
             "schema_evolve", "truncate_tables", "upsert", "sync_records"}
# Names whose function is registered under another name.
ALIASES = {"csv_scan": csv_sync.csv_scan_partners}


def find(name: str):
    if name in ALIASES:
        return ALIASES[name]
    if name in JOB_NAMES:
        return getattr(jobs, name)
    for m in MODULES:
        f = getattr(m, name, None)
        if callable(f) and not name.startswith("_"):
            return f
    raise SystemExit(f"unknown query {name!r}")


def main() -> None:
    ap = argparse.ArgumentParser(description="Run one register query over a folder of tables.")
    ap.add_argument("query")
    ap.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    ap.add_argument("--out", help="write the result here as Parquet instead of showing it")
    ap.add_argument("--master", help="Spark master, when not set by spark-submit")
    ap.add_argument("--explain", action="store_true", help="print the formatted physical plan instead of running")
    ap.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                    help="Spark setting, for example spark.checkpoint.dir=/shared/work")
    args = ap.parse_args()
    spark = build_session(args.master, extra=dict(c.split("=", 1) for c in args.conf))
    df = find(args.query)(spark, args.tables)
    if args.explain:
        df.explain("formatted")
    elif args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(50, truncate=80)


if __name__ == "__main__":
    main()
