"""One function per named query.

Each takes ``(spark, export_dir)`` -- the folder holding the raw exports as
``<table>.parquet`` -- plus keyword parameters with documented defaults, and
returns a DataFrame.  Jobs that write tables put them below the session's
shared work folder (``spark.checkpoint.dir``) unless given a ``root``.
"""

DEFAULT_CUTOFF = "2024-01-01"
# Analysis date used when a caller gives none.  Scheduled runs pass the run
# date explicitly; a fixed default keeps every result a function of its
# inputs and parameters, never of the clock.
DEFAULT_AS_OF = "2025-06-30"
DEFAULT_ROLES = {"project": "project", "dev": "dev"}
