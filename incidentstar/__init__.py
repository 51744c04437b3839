"""Spark-native ETL and reporting for use-of-force incident records.

The package turns a landed feed of incident rows into a star schema (five
label dimensions, one fact keyed by ``uniqueid`` and an audit log), keeps it
current run by run, and serves the dashboard reports and read-only SQL over it.

Sub-packages:

* ``functions``  column expressions shared by the operators (whitespace
  stripping, title case, wall-clock time parsing).
* ``sources``    readers and writers: the feed table, JSON landings, JSON page
  bodies, replay of paged fetch logs, CSV checkpoints.
* ``operators``  DataFrame-to-DataFrame steps: cleaning, quality checks,
  dimension maintenance, fact upsert, constraint checks.
* ``plans``      jobs built from the operators: star store, refresh, backfill,
  reporting view, filters, reports, filter selections, read-only SQL.
* ``streaming``  the refresh as a Structured Streaming query.
"""

__version__ = "0.1.0"
