"""Milestone billing analytics on Spark.

From ERP exports of project milestones, sale lines and invoices this package
builds a billing ledger, works out how much of each milestone is left to
invoice and how many days remain until it is due, and writes a backlog report
plus an outbox with one ready-to-send reminder per project.

Layout:

* ``sources``   -- readers for the raw exports and the routing sheet.
* ``functions`` -- column expressions (decoding, measures, reminder text).
* ``operators`` -- DataFrame-to-DataFrame steps (version cut, joins, filters,
  aggregates, graph and sketch operators).
* ``plans``     -- the pipelines composed from the operators: ledger, backlog,
  reminders, reports, audits, history and the daily run.
* ``sinks``     -- partitioned, rerunnable writers for report and outbox.
* ``streaming`` -- Structured Streaming versions of the ingest and upsert jobs.
* ``jobs``      -- one function per named query, taking ``(spark, export_dir)``.
"""

__version__ = "0.1.0"
