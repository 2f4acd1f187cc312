"""File sources: split and native XML readers, truncation check, CSV files, ZIP, catalog pages."""

import collections
import io
import json
import os
import random
import struct
import zipfile

import pytest
from pyspark.sql import functions as F
from certreg.sources import archive, csv, xml
from tests_support import GOLDEN_EXPORT


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_split_and_native_readers_agree(spark, scratch):
    path = _write(os.path.join(scratch, "export.xml"), GOLDEN_EXPORT)
    split = xml.read_export_files(spark, [path])
    parsed = xml.parse_records(split, ["NUMERO_FICHE", "INTITULE"])
    got = [(r.fiche.NUMERO_FICHE, r.fiche.INTITULE) for r in parsed.orderBy("record_id").collect()]
    native = [(r.fiche.NUMERO_FICHE, r.fiche.INTITULE)
              for r in xml.read_xml_native(spark, path, ["NUMERO_FICHE", "INTITULE"]).collect()]
    assert got == native
    assert [g[0] for g in got] == [[" RNCP1 "], ["RS2"], [" "]]
    assert xml.check_complete(spark, [path]) == []


def test_split_reader_keeps_document_order_across_splits(spark, scratch):
    body = "".join(f"<FICHE><NUMERO_FICHE>RNCP{i}</NUMERO_FICHE></FICHE>\n" for i in range(3000))
    path = _write(os.path.join(scratch, "big.xml"), f"<FICHES>\n{body}</FICHES>\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        recs = xml.read_export_files(spark, [path])
        assert recs.rdd.getNumPartitions() > 1
        parsed = xml.parse_records(recs, ["NUMERO_FICHE"]).orderBy("record_id")
        assert [r.fiche.NUMERO_FICHE[0] for r in parsed.collect()] == [f"RNCP{i}" for i in range(3000)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_truncated_export_is_detected(spark, scratch):
    cut = GOLDEN_EXPORT[: GOLDEN_EXPORT.rindex("</FICHE>") + len("</FICHE>")]
    path = _write(os.path.join(scratch, "cut.xml"), cut)
    assert xml.check_complete(spark, [path]) == [path]


def test_csv_export_file(spark, scratch):
    # Made-up CSV rows for the test: a quoted ';', a doubled quote, a quoted line break,
    # leading zeros, a token replacing a value and a padded token that stays.
    text = ('Numero_Fiche;Nom_Partenaire;Siret_Partenaire;Habilitation_Partenaire\n'
            'RNCP1;"A; B";00012;NA\n'
            'RNCP2;"Say ""hi""";" NA";\n'
            'RNCP3;"two\nlines";N/A;X\n')
    path = _write(os.path.join(scratch, "Partenaires.csv"), text)
    rows = sorted(csv.read_csv_export(spark, path).drop("row_id").collect(), key=lambda r: r.Numero_Fiche)
    assert [tuple(r) for r in rows] == [("RNCP1", "A; B", "00012", None), ("RNCP2", 'Say "hi"', " NA", None),
                                        ("RNCP3", "two\nlines", None, "X")]


def test_csv_route(spark):
    files = spark.createDataFrame([("a/Certificateurs_Standard.csv",), ("b/export_Standard.csv",),
                                   ("c/partenaires.csv",), ("d/Blocs.csv",), ("e/other.csv",)], "path string")
    got = {r.path: r.target_table for r in csv.csv_route(files).collect()}
    assert got == {"a/Certificateurs_Standard.csv": "stored_certificateurs", "b/export_Standard.csv": "stored_fiches",
                   "c/partenaires.csv": None, "d/Blocs.csv": "stored_blocs", "e/other.csv": None}


def test_a_large_archive_member_is_read_by_many_tasks(spark, scratch, monkeypatch):
    some = random.Random(5)  # made-up words, so that the text stays long when packed
    words = ["".join(some.choices("abcdefghijké", k=some.randint(2, 9))) for _ in range(5000)]
    texts = [f"<FICHE><N>{i}</N>{' '.join(some.choices(words, k=300))}</FICHE>" for i in range(2500)]
    with zipfile.ZipFile(f"{scratch}/large.zip", "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("export.xml", f"<FICHES>{'\n'.join(texts)}</FICHES>")
        z.writestr("extra.xml", f"<FICHES>{texts[7]}</FICHES>")
        crc = struct.pack("<I", z.getinfo("export.xml").CRC)
    monkeypatch.setattr(archive, "PIECE", 300_000)
    found = archive.read_zip_records(spark, scratch, "all").withColumn("task", F.spark_partition_id()).collect()
    assert [r.record_xml for r in sorted(found, key=lambda r: (r.member_pos, r.record_pos))] == [*texts, texts[7]]
    assert sorted(r.record_pos for r in found if r.member == "export.xml") == list(range(2500))
    shares = collections.Counter(r.task for r in found)
    assert len(shares) > 3 and max(shares.values()) < 1500
    with open(f"{scratch}/large.zip", "rb") as f:
        data = f.read()
    with open(f"{scratch}/large.zip", "wb") as f:  # deliberately damaged: the sum of another text
        f.write(data.replace(crc, b"\1\2\3\4"))
    with pytest.raises(zipfile.BadZipFile, match="Bad CRC-32"):
        archive.read_zip_records(spark, scratch, "all")


def test_zip_members(spark, scratch):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("readme.txt", "x")
        z.writestr("b.xml", "<FICHES><FICHE><NUMERO_FICHE>B1</NUMERO_FICHE></FICHE></FICHES>")
        z.writestr("a.xml", "<FICHES><FICHE><NUMERO_FICHE>A1</NUMERO_FICHE></FICHE><FICHE/></FICHES>")
        z.writestr("c.XML", "<FICHES><FICHE><NUMERO_FICHE>C1</NUMERO_FICHE></FICHE></FICHES>")
    with open(os.path.join(scratch, "one.zip"), "wb") as f:
        f.write(buf.getvalue())
    first = [(r.member, r.record_pos) for r in archive.read_zip_records(spark, scratch, "first").collect()]
    assert first == [("b.xml", 0)]
    every = sorted((r.member, r.record_pos) for r in archive.read_zip_records(spark, scratch, "all").collect())
    assert every == [("a.xml", 0), ("b.xml", 0)]
    with pytest.raises(ValueError):
        archive.read_zip_records(spark, scratch, "some")


def test_catalog_pages(spark, scratch):
    page = {"data": [{"title": "export-fiches-rncp-v4-1-2025-01-02.zip", "url": "u0", "created_at": "2025-01-02T03:00"},
                     {"url": "u1"}]}
    _write(os.path.join(scratch, "page1.json"), json.dumps(page))
    _write(os.path.join(scratch, "page2.json"), json.dumps({"other": 1}))
    rows = sorted((r.resource_pos, r.title, r.url, r.created_at)
                  for r in archive.read_catalog_pages(spark, scratch).collect())
    assert rows == [(0, "export-fiches-rncp-v4-1-2025-01-02.zip", "u0", "2025-01-02T03:00"), (1, "", "u1", "")]
