"""Physical plans: no nested-loop or cartesian joins, no Python evaluation, filters at the scan."""

import os
import re
import zipfile

import pytest
from pyspark.sql import functions as F

from certreg.plans import csv_sync, lookup, records, reports, sync, tables
from certreg.sinks.snapshot import SnapshotStore
from certreg.sources.archive import read_zip_records
from certreg.sources.xml import parse_records

QUERIES = [
    records.xml_scan, records.flatten_record, records.json_encode, records.keyless_records,
    reports.level_summary, reports.partner_reach, reports.top_partners, reports.rome_code_index,
    reports.route_mix, reports.broken_equivalences, reports.csv_xml_mismatches,
    reports.approx_partners_per_level, reports.detail_length_quantiles, reports.near_duplicate_titles,
    sync.explode_partners, sync.explode_blocks, sync.coalesce_merge, sync.upsert, sync.snapshot_diff,
    sync.export_delta, sync.export_changes, sync.duplicate_keys_report, sync.export_profile, sync.key_exists,
    sync.enrich_details, csv_sync.sync_records, csv_sync.sync_certifiers, csv_sync.sync_partners,
    csv_sync.sync_blocks, tables.orphan_children, tables.missed_runs, lookup.record_lookup, lookup.export_for_date,
]
FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
             "MapInPandas", "FlatMapGroupsInPandas"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_plan_has_no_slow_operators(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert not [op for op in FORBIDDEN if op in plan]


def test_run_filter_reaches_the_scan(spark, sf001):
    plan = _plan(reports.level_summary(spark, sf001))
    assert "PushedFilters: [In(export_id" in plan
    assert plan.count("from_xml(") == 1


def test_record_table_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(tables.siret_prefix_search(spark, sf001))
    assert "ReadSchema: struct<id:bigint,numero_fiche:string,nom_partenaire:string,siret_partenaire:string>" in plan
    assert os.path.basename(sf001) == "sf0.01"


@pytest.mark.parametrize("query", QUERIES + [reports.certifier_portfolio, reports.equivalence_components],
                         ids=lambda q: q.__name__)
def test_records_are_parsed_at_most_once(spark, sf001, query):
    df = query(spark, sf001)
    assert _plan(df).count("from_xml(") <= 1


def test_records_are_parsed_where_they_lie(spark, sf001):
    plan = _plan(records.xml_scan(spark, sf001))
    assert "from_xml(" in plan and "Exchange" not in plan[plan.index("from_xml("):]


def test_archives_are_dealt_out_before_parsing(spark, scratch):
    with zipfile.ZipFile(f"{scratch}/a.zip", "w") as z:
        z.writestr("export.xml", "<FICHES><FICHE/></FICHES>")
    plan = _plan(parse_records(read_zip_records(spark, scratch), ["NUMERO_FICHE"]))
    assert "Exchange" in plan[plan.index("from_xml("):plan.index("MapInPandas")]


def test_child_lists_do_not_pass_through_windows(spark, sf001):
    plan = _plan(sync.explode_blocks(spark, sf001))
    windows = [line for line in plan.splitlines() if "Window" in line and "windowspecdefinition" in line]
    assert windows and not [line for line in windows if "children" in line]


def test_a_sync_parses_its_records_once_and_counts_them_on_the_way(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(sync, "parse_totals", None)
    store = SnapshotStore(spark, scratch)
    row = sync.full_sync(spark, sf001, store).first()
    assert (row.partenaires, row.blocs) == tuple(store.read(f"stored_{t}").count() for t in ("partenaires", "blocs"))


def test_widened_and_unchanged_tables_are_not_copied(spark, sf001, scratch):
    narrow = spark.read.parquet(f"{sf001}/stored_fiches.parquet").drop("voies_acces")
    narrow.write.parquet(f"{scratch}/in/stored_fiches.parquet")
    store = SnapshotStore(spark, f"{scratch}/out")
    widened = tables.schema_evolve_job(spark, f"{scratch}/in", store)
    assert "voies_acces" in widened.columns and widened.count() == narrow.count()
    store.append("stored_fiches", widened.limit(1).withColumn("voies_acces", F.lit("{}")))
    again = SnapshotStore(spark, f"{scratch}/out")
    assert again.read("stored_fiches").where("voies_acces = '{}'").count() == 1
    assert again.locations("stored_fiches")[0] == f"{scratch}/in/stored_fiches.parquet" and len(again.locations("stored_fiches")) == 2
