"""Cut files, missing tables and unreadable versions must never pass for complete input.

All XML and table rows in this file are made up for the tests.
"""

import io
import os
import shutil
import zipfile

import pytest

from certreg.functions.text import MISSING_TOKENS
from certreg.plans import csv_sync, jobs, tables
from certreg.sinks.snapshot import SnapshotStore
from certreg.sources import xml
from certreg.sources.archive import split_records


def _fiche(key):
    return f"<FICHE><NUMERO_FICHE>{key}</NUMERO_FICHE></FICHE>"


EXPORT = f"<?xml version='1.0'?>\n<LISTE>{_fiche('RNCP1')}<FICHE/>{_fiche('RNCP2')}<FICHE a='b' />{_fiche('RNCP3')}</LISTE>\n"


def test_empty_records_do_not_swallow_their_neighbours(spark, scratch):
    path = f"{scratch}/export.xml"
    with open(path, "w") as f:
        f.write(EXPORT)
    assert xml.check_complete(spark, [path]) == []
    rows = xml.read_export_files(spark, [path]).orderBy("record_id").collect()
    want = [_fiche("RNCP1"), _fiche("RNCP2"), _fiche("RNCP3")]
    assert [r.record_xml for r in rows] == want
    assert list(split_records(io.BytesIO(EXPORT.encode()), chunk=7)) == want


def test_records_are_dealt_out_before_parsing_if_asked(spark):
    one = spark.createDataFrame([(_fiche(f"RNCP{i}"),) for i in range(400)], "record_xml string").coalesce(1)
    spark.conf.set(xml.PARSE_PARTITIONS, "8")
    try:
        filled = [n for n in xml.parse_records(one, ["NUMERO_FICHE"]).rdd.glom().map(len).collect() if n]
    finally:
        spark.conf.unset(xml.PARSE_PARTITIONS)
    assert len(filled) == 8


def test_large_files_are_dealt_out_over_more_tasks(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([(_fiche(f"RNCP{i}"),) for i in range(400)], "record_xml string")
    rows.coalesce(1).write.parquet(f"{scratch}/some records.parquet")
    stored = spark.read.parquet(f"{scratch}/some records.parquet")
    monkeypatch.setattr(xml, "PARSE_BYTES", 200)
    spark.conf.set(xml.PARSE_PARTITIONS, "2")
    try:
        filled = [n for n in xml.parse_records(stored, ["NUMERO_FICHE"]).rdd.glom().map(len).collect() if n]
    finally:
        spark.conf.unset(xml.PARSE_PARTITIONS)
    assert len(filled) > 4 and sum(filled) == 400


def test_tables_that_are_missing_are_reported_and_made(spark, sf001, scratch):
    folder = f"{scratch}/tables"
    os.mkdir(folder)
    for name in ("stored_fiches", "stored_certificateurs", "stored_partenaires", "sync_status", "export_catalog"):
        shutil.copy(f"{sf001}/{name}.parquet", folder)
    status = {r.table_name: (r.exists, r.has_data) for r in
              tables.table_status(spark, folder, ["stored_blocs", "EXPORT_CATALOG", "stored_fiches"]).collect()}
    assert status == {"stored_blocs": (False, False), "EXPORT_CATALOG": (True, True), "stored_fiches": (True, True)}
    made = {r.table_name: (r.created, r.row_count > 0) for r in jobs.bootstrap_tables(spark, folder).collect()}
    assert made.pop("stored_blocs") == (True, False)
    assert set(made.values()) == {(False, True)}


def test_a_day_without_an_export_changes_nothing(spark, sf001):
    assert jobs.daily_detail_update(spark, sf001, "").collect() == []


def test_an_unreadable_commit_list_is_an_error(spark, scratch):
    store = SnapshotStore(spark, scratch)
    store.publish({"t": spark.range(3)})
    for name in os.listdir(f"{scratch}/_commits"):
        if name.endswith(".parquet"):
            with open(f"{scratch}/_commits/{name}", "wb") as f:
                f.write(b"damaged for this test")
            os.path.exists(f"{scratch}/_commits/.{name}.crc") and os.remove(f"{scratch}/_commits/.{name}.crc")
    with pytest.raises(Exception):
        SnapshotStore(spark, scratch).exists("t")


def test_deleted_records_take_their_children_along(spark, sf001, scratch):
    missing = {"", *MISSING_TOKENS}
    listed = {None if r.Id_Fiche in missing else r.Id_Fiche for r in spark.read.parquet(f"{sf001}/csv_fiches.parquet").collect()}
    stored = spark.read.parquet(f"{sf001}/stored_fiches.parquet").collect()
    gone = {r.numero_fiche for r in stored if r.id_fiche not in listed}
    store = SnapshotStore(spark, scratch)
    csv_sync.publish_records(spark, sf001, store)
    for child in ("stored_certificateurs", "stored_partenaires"):
        before = {r.numero_fiche for r in spark.read.parquet(f"{sf001}/{child}.parquet").collect()}
        assert gone & before
        assert {r.numero_fiche for r in store.read(child).collect()} == before - gone
