"""CSV merges: mirror the semicolon exports onto the published tables.

Fiches mirror the standard export on ``id_fiche`` (deleting missing ids and, with them,
their certifier and partner rows), certifiers mirror on (record, SIRET), partners and
blocks are merged with stale rows kept by default and new rows numbered after the
largest existing id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from certreg.functions.text import MISSING_TOKENS, WHITESPACE, partner_siret_default
from certreg.operators import merge
from certreg.plans.run import read_table
from certreg.schemas import (CSV_BLOCKS_COLUMNS, CSV_CERTIFIERS_COLUMNS, CSV_FICHES_COLUMNS,
                             CSV_PARTNERS_COLUMNS, FICHES_COLUMNS)
from certreg.sinks.snapshot import SnapshotStore
from certreg.sources.csv import csv_route as route_files
from certreg.sources.csv import csv_scan


def _source(csv: DataFrame, columns: list[str]) -> DataFrame:
    """Tokens as null, conformed to the expected columns, renamed to lower case."""
    conformed = merge.conform_columns(csv_scan(csv), columns, keep=["row_id"])
    return conformed.select("row_id", *[F.col(c).alias(c.lower()) for c in columns])


def fiches_source(csv_fiches: DataFrame) -> DataFrame:
    return _source(csv_fiches, CSV_FICHES_COLUMNS)


def sync_fiches(stored: DataFrame, csv_fiches: DataFrame, change: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Mirror on id_fiche: (result, deleted rows).  The last row per id counts."""
    cols = [c.lower() for c in CSV_FICHES_COLUMNS]
    src = fiches_source(csv_fiches)
    latest = merge.latest_per_key(src, ["id_fiche"], "row_id", [c for c in cols if c != "id_fiche"])
    target = merge.add_missing_columns(stored, FICHES_COLUMNS)
    return merge.mirror(target, latest, ["id_fiche"], [c for c in cols if c != "id_fiche"], change)


def sync_certifier_table(stored: DataFrame, csv_certifiers: DataFrame, change: str | None = None) -> DataFrame:
    """Mirror on (numero_fiche, siret_certificateur), updating the name."""
    src = _source(csv_certifiers, CSV_CERTIFIERS_COLUMNS)
    keys = ["numero_fiche", "siret_certificateur"]
    latest = merge.latest_per_key(src, keys, "row_id", ["nom_certificateur"])
    result, _ = merge.mirror(stored, latest, keys, ["nom_certificateur"], change)
    return result


def partners_source(csv_partners: DataFrame) -> DataFrame:
    src = _source(csv_partners, CSV_PARTNERS_COLUMNS)
    return src.withColumn("siret_partenaire", partner_siret_default(F.col("siret_partenaire")))


def sync_partner_table(stored: DataFrame, csv_partners: DataFrame, delete_missing: bool = False,
                       last_id: int | None = None, change: str | None = None) -> DataFrame:
    keys = ["numero_fiche", "siret_partenaire", "nom_partenaire"]
    return merge.merge_children(stored, partners_source(csv_partners), keys, "habilitation_partenaire",
                                delete_missing=delete_missing, last_id=last_id, change=change)


def sync_block_table(stored: DataFrame, csv_blocks: DataFrame, delete_missing: bool = False,
                     change: str | None = None) -> DataFrame:
    keys = ["numero_fiche", "bloc_competences_code"]
    src = _source(csv_blocks, CSV_BLOCKS_COLUMNS)
    return merge.merge_children(stored, src, keys, "bloc_competences_libelle", delete_missing=delete_missing, change=change)


# Registered views over a folder of tables -------------------------------------------------

def csv_scan_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The partner CSV export with missing-value tokens as null."""
    return csv_scan(read_table(spark, tables_dir, "csv_partenaires"))


def sync_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published fiches after mirroring the CSV standard export on id_fiche."""
    result, _ = sync_fiches(read_table(spark, tables_dir, "stored_fiches"),
                            read_table(spark, tables_dir, "csv_fiches"))
    return result


def publish_records(spark: SparkSession, tables_dir: str, store: SnapshotStore) -> DataFrame:
    """Mirror the standard export, delete children of deleted fiches, publish the three tables."""
    fiches, deleted = sync_fiches(*(read_table(spark, tables_dir, t) for t in ("stored_fiches", "csv_fiches")))
    store.publish({"stored_fiches": fiches, **{
        t: merge.cascade_delete(read_table(spark, tables_dir, t), deleted) for t in ("stored_certificateurs", "stored_partenaires")}})
    return store.read("stored_fiches")


def sync_certifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sync_certifier_table(read_table(spark, tables_dir, "stored_certificateurs"),
                                read_table(spark, tables_dir, "csv_certificateurs"))


def sync_partners(spark: SparkSession, tables_dir: str, delete_missing: bool = False) -> DataFrame:
    return sync_partner_table(read_table(spark, tables_dir, "stored_partenaires"),
                              read_table(spark, tables_dir, "csv_partenaires"), delete_missing)


def sync_blocks(spark: SparkSession, tables_dir: str, delete_missing: bool = False) -> DataFrame:
    return sync_block_table(read_table(spark, tables_dir, "stored_blocs"),
                            read_table(spark, tables_dir, "csv_blocs"), delete_missing)


def csv_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route the files the catalog lists (by url, else title) to their target table."""
    files = read_table(spark, tables_dir, "export_catalog").select(
        "resource_pos", F.coalesce("url", "title").alias("path"))
    return route_files(files)


def publish_exports(stored: dict[str, DataFrame], exports: dict[str, DataFrame], store: SnapshotStore) -> DataFrame:
    """Mirror CSV exports, keyed by their target table, and publish the changed tables together.

    Records go first: children of deleted records are deleted before their own export is
    mirrored.  Returns what happened to each published table: source_rows of its export,
    rows deleted, updated (their key is in the export) and inserted, and row_count.  All
    but the rows of the files themselves are counted while the tables are written.
    """
    tables, change = dict(stored), "_change"
    last_partner_id = None
    if "stored_partenaires" in exports:
        # Serial ids never go back: new partners continue after the last id given before the cascade.
        last_partner_id = stored["stored_partenaires"].agg(F.max("id")).first()[0] or 0
    changed = set(exports)
    if "stored_fiches" in exports:
        tables["stored_fiches"], deleted = sync_fiches(stored["stored_fiches"], exports["stored_fiches"], change)
        for child in ("stored_certificateurs", "stored_partenaires"):
            tables[child] = merge.cascade_delete(stored[child], deleted)
            changed.add(child)
    if "stored_certificateurs" in exports:
        tables["stored_certificateurs"] = sync_certifier_table(tables["stored_certificateurs"], exports["stored_certificateurs"], change)
    if "stored_partenaires" in exports:
        tables["stored_partenaires"] = sync_partner_table(tables["stored_partenaires"], exports["stored_partenaires"],
                                                          last_id=last_partner_id, change=change)
    if "stored_blocs" in exports:
        tables["stored_blocs"] = sync_block_table(tables["stored_blocs"], exports["stored_blocs"], change=change)
    names = [n for n in stored if n in changed]
    seen = {n: Observation(n) for n in names}

    def observed(name: str) -> DataFrame:
        rows = tables[name] if change in tables[name].columns else tables[name].withColumn(change, F.lit("kept"))
        kinds = [F.count(F.when(F.col(change) == k, 1)).alias(k) for k in ("kept", "updated", "inserted")]
        return rows.observe(seen[name], *kinds).drop(change)

    store.publish({n: observed(n) for n in names})
    account = []
    for n in names:
        kept, updated, inserted = (seen[n].get[k] for k in ("kept", "updated", "inserted"))
        account.append((n, exports[n].count() if n in exports else 0, stored[n].count() - kept - updated, updated, inserted, kept + updated + inserted))
    return store.spark.createDataFrame(account, "table_name string, source_rows long, deleted long, updated long, inserted long, row_count long")


def csv_sync_job(spark: SparkSession, tables_dir: str, store: SnapshotStore) -> DataFrame:
    """Mirror the four CSV exports of a folder of tables and publish the four tables together."""
    names = ("fiches", "certificateurs", "partenaires", "blocs")
    return publish_exports({f"stored_{n}": read_table(spark, tables_dir, f"stored_{n}") for n in names},
                           {f"stored_{n}": read_table(spark, tables_dir, f"csv_{n}") for n in names}, store).select("table_name", "row_count")


# DuckDB SQL stating what the CSV merges return, for tests.
def _sql_tokens(col: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    return f"CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {col} END"


def _sql_source(table: str, columns: list[str]) -> str:
    cols = ", ".join(f"{_sql_tokens(c)} AS {c.lower()}" for c in columns)
    return f"SELECT row_id, {cols} FROM {table}"


def _sql_same(a: str, b: str, keys: list[str]) -> str:
    return " AND ".join(f"{a}.{k} IS NOT DISTINCT FROM {b}.{k}" for k in keys)


CSV_SCAN_SQL = _sql_source("csv_partenaires", CSV_PARTNERS_COLUMNS).replace(
    "numero_fiche", "Numero_Fiche").replace("nom_partenaire", "Nom_Partenaire").replace(
    "siret_partenaire", "Siret_Partenaire").replace("habilitation_partenaire", "Habilitation_Partenaire")

_FICHE_CSV = [c.lower() for c in CSV_FICHES_COLUMNS]
SYNC_RECORDS_SQL = f"""
WITH src AS ({_sql_source('csv_fiches', CSV_FICHES_COLUMNS)}),
latest AS (SELECT * FROM src QUALIFY row_number() OVER (PARTITION BY id_fiche ORDER BY row_id DESC) = 1)
SELECT {', '.join(f'l.{c}' if c in _FICHE_CSV else f't.{c}' for c in FICHES_COLUMNS)}
FROM latest l LEFT JOIN stored_fiches t ON t.id_fiche IS NOT DISTINCT FROM l.id_fiche
"""

SYNC_CERTIFIERS_SQL = f"""
WITH src AS ({_sql_source('csv_certificateurs', CSV_CERTIFIERS_COLUMNS)}),
latest AS (SELECT * FROM src QUALIFY row_number()
           OVER (PARTITION BY numero_fiche, siret_certificateur ORDER BY row_id DESC) = 1)
SELECT l.numero_fiche, l.siret_certificateur, l.nom_certificateur, t.site_internet
FROM latest l LEFT JOIN stored_certificateurs t
  ON {_sql_same('t', 'l', ['numero_fiche', 'siret_certificateur'])}
"""

_PARTNER_KEYS = ["numero_fiche", "siret_partenaire", "nom_partenaire"]
SYNC_PARTNERS_SQL = f"""
WITH raw AS ({_sql_source('csv_partenaires', CSV_PARTNERS_COLUMNS)}),
src AS (SELECT row_id, numero_fiche, nom_partenaire,
               trim(coalesce(siret_partenaire, 'UNKNOWN'), '{WHITESPACE}') AS siret_partenaire,
               habilitation_partenaire FROM raw),
latest AS (SELECT * FROM src QUALIFY row_number()
           OVER (PARTITION BY {', '.join(_PARTNER_KEYS)} ORDER BY row_id DESC) = 1),
upd AS (SELECT t.id, t.numero_fiche, t.nom_partenaire, t.siret_partenaire,
               CASE WHEN l.row_id IS NOT NULL THEN l.habilitation_partenaire
                    ELSE t.habilitation_partenaire END AS habilitation_partenaire
        FROM stored_partenaires t LEFT JOIN latest l ON {_sql_same('t', 'l', _PARTNER_KEYS)}),
ins AS (SELECT (SELECT coalesce(max(id), 0) FROM stored_partenaires)
               + row_number() OVER (ORDER BY s.row_id) AS id,
               s.numero_fiche, s.nom_partenaire, s.siret_partenaire, s.habilitation_partenaire
        FROM src s WHERE NOT EXISTS (SELECT 1 FROM stored_partenaires t WHERE {_sql_same('t', 's', _PARTNER_KEYS)}))
SELECT * FROM upd UNION ALL SELECT * FROM ins
"""

_BLOCK_KEYS = ["numero_fiche", "bloc_competences_code"]
SYNC_BLOCKS_SQL = f"""
WITH src AS ({_sql_source('csv_blocs', CSV_BLOCKS_COLUMNS)}),
latest AS (SELECT * FROM src QUALIFY row_number()
           OVER (PARTITION BY {', '.join(_BLOCK_KEYS)} ORDER BY row_id DESC) = 1),
upd AS (SELECT t.id, t.numero_fiche, t.bloc_competences_code,
               CASE WHEN l.row_id IS NOT NULL THEN l.bloc_competences_libelle
                    ELSE t.bloc_competences_libelle END AS bloc_competences_libelle,
               t.liste_competences, t.modalites_evaluation
        FROM stored_blocs t LEFT JOIN latest l ON {_sql_same('t', 'l', _BLOCK_KEYS)}),
ins AS (SELECT (SELECT coalesce(max(id), 0) FROM stored_blocs) + row_number() OVER (ORDER BY s.row_id) AS id,
               s.numero_fiche, s.bloc_competences_code, s.bloc_competences_libelle,
               CAST(NULL AS VARCHAR) AS liste_competences, CAST(NULL AS VARCHAR) AS modalites_evaluation
        FROM src s WHERE NOT EXISTS (SELECT 1 FROM stored_blocs t WHERE {_sql_same('t', 's', _BLOCK_KEYS)}))
SELECT * FROM upd UNION ALL SELECT * FROM ins
"""
