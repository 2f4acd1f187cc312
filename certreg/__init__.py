"""certreg: Spark jobs that turn certification-register exports into published tables.

The register is delivered as XML records (one ``FICHE`` element each), semicolon CSV
exports and a resource catalog.  The package parses, cleans and normalises those
records into one parent table (``fiches``) and three child tables (certifiers,
partners, skill blocks), merges them into previously published tables, publishes
each run as a consistent snapshot and keeps a run log.  Everything is expressed as
DataFrame operations so that Catalyst plans the work and it scales with the input.
"""
