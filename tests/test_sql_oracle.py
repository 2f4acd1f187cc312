"""Queries compared with SQL that states their result, run by DuckDB over the same tables."""

import glob
import math
import os

import duckdb
import pytest

from certreg.plans import csv_sync, lookup, tables

CASES = {
    "catalog_scan": (lookup.catalog_scan, lookup.CATALOG_SCAN_SQL),
    "latest_by_title": (lookup.latest_by_title, lookup.LATEST_BY_TITLE_SQL),
    "latest_by_created": (lookup.latest_by_created, lookup.LATEST_BY_CREATED_SQL),
    "export_for_date": (lookup.export_for_date, lookup.EXPORT_FOR_DATE_SQL),
    "csv_scan": (csv_sync.csv_scan_partners, csv_sync.CSV_SCAN_SQL),
    "sync_records": (csv_sync.sync_records, csv_sync.SYNC_RECORDS_SQL),
    "sync_certifiers": (csv_sync.sync_certifiers, csv_sync.SYNC_CERTIFIERS_SQL),
    "sync_partners": (csv_sync.sync_partners, csv_sync.SYNC_PARTNERS_SQL),
    "sync_blocks": (csv_sync.sync_blocks, csv_sync.SYNC_BLOCKS_SQL),
    "table_counts": (tables.table_counts, tables.TABLE_COUNTS_SQL),
    "table_status": (tables.table_status, tables.TABLE_STATUS_SQL),
    "orphan_children": (tables.orphan_children, tables.ORPHAN_CHILDREN_SQL),
    "row_bytes": (tables.row_bytes, tables.ROW_BYTES_SQL),
    "siret_prefix_search": (tables.siret_prefix_search, tables.SIRET_PREFIX_SEARCH_SQL),
    "sync_history": (tables.sync_history, tables.SYNC_HISTORY_SQL),
    "missed_runs": (tables.missed_runs, tables.MISSED_RUNS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, duck, name):
    folder, con = duck
    query, sql = CASES[name]
    assert _rows(query(spark, folder).collect()) == _rows(con.execute(sql).fetchall())
