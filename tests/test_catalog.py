"""Export selection on small made-up catalogs: ties, missing fields, several dates in a title."""

import pytest

from certreg.operators import catalog as cat

# Catalog rows in these tests are made up for the test; titles only imitate export names.
SCHEMA = "resource_pos long, title string, url string, created_at string"


def test_latest_by_title_ties_and_missing_register(spark):
    rows = [(0, "export-fiches-rncp-v4-1-2025-01-02.zip", "u0", "2025-01-02"),
            (1, "export-fiches-rncp-v4-1-2025-01-03.zip", "u1", "2025-01-03"),
            (2, "export-fiches-rncp-v4-1-2025-01-01.zip", "u2", "2025-01-04"),
            (3, "export-fiches-rs-v4-1-2025-01-03.zip", "u3", "2025-01-03"),
            (4, None, None, None),
            (5, "export-fiches-rncp-v4-1-2025-01-03.zip", None, "2025-01-05")]
    catalog = spark.createDataFrame(rows, SCHEMA)
    got = {r.prefix: (r.resource_pos, r.url) for r in cat.latest_by_title(catalog).collect()}
    assert got == {cat.RNCP_PREFIX: (5, None), cat.RS_PREFIX: (3, "u3")}
    prev = {r.prefix: r.resource_pos for r in cat.previous_by_title(catalog).collect()}
    assert prev == {cat.RNCP_PREFIX: 0}
    only_rncp = spark.createDataFrame(rows[:3], SCHEMA)
    with pytest.raises(cat.MissingExportError):
        cat.resolve_exports(only_rncp)


def test_latest_by_created_and_scan(spark):
    rows = [(0, "export-fiches-rncp-v4-1-a", "u0", "2025-01-04"), (1, "export-fiches-rncp-v4-1-b", "u1", None),
            (2, "export-fiches-rncp-v4-1-c", "u2", "2025-01-04"), (3, None, "u3", "2030-01-01")]
    catalog = spark.createDataFrame(rows, SCHEMA)
    assert [r.resource_pos for r in cat.latest_by_created(catalog).collect()] == [0]
    assert cat.latest_by_created(catalog, "no-such-prefix").count() == 0
    scanned = {r.resource_pos: (r.title, r.created_at) for r in cat.catalog_scan(catalog).collect()}
    assert scanned[1] == ("export-fiches-rncp-v4-1-b", "") and scanned[3] == ("", "2030-01-01")


def test_export_for_date_reads_every_date_in_a_title(spark):
    rows = [(0, "export-fiches-rncp-v4-1-2025-01-02.zip", "u0", None),
            (1, "export-fiches-rncp-v4-1-2025-01-03-2025-01-02.zip", "u1", None),
            (2, "export-fiches-rncp-v4-1-2025-02-30.zip", "u2", None),
            (3, "export-fiches-rs-v4-1-2025-01-04.zip", "u3", None),
            (4, "export-fiches-rncp-v4-1-2024-12-31.zip", "u4", None)]
    catalog = spark.createDataFrame(rows, SCHEMA)
    got = {r.run_date: r.resource_pos for r in cat.export_for_date(catalog).collect()}
    assert got == {"2025-01-02": 0, "2025-01-03": 1}
