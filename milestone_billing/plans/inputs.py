"""Typed access to one export folder: raw, decoded and current tables."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milestone_billing.operators.ingest import FAILED, decode_rows
from milestone_billing.operators.versions import latest_versions
from milestone_billing.schemas import VERSIONED_TABLES
from milestone_billing.sources.exports import export_path, read_export, read_routes


@dataclass(frozen=True)
class Exports:
    """The ERP exports in ``export_dir``, optionally as known at a past moment.

    ``known_at`` restricts every versioned table to the rows written at or
    before that moment, so the current version of each record is the one a
    run at that moment would have seen.
    """

    spark: SparkSession
    export_dir: str
    known_at: str | dt.datetime | None = None

    def raw(self, table: str) -> DataFrame:
        return read_export(self.spark, self.export_dir, table, self.known_at)

    def decoded(self, table: str) -> DataFrame:
        """All versions, decoded leniently: malformed values become NULL."""
        return (decode_rows(self.raw(table), table).drop(FAILED)
                .where(F.col("id").isNotNull() & F.col("write_date").isNotNull()))

    def current(self, table: str) -> DataFrame:
        """The latest version of each record, decoded leniently.

        The version cut runs on the raw rows and only the surviving rows are
        decoded: the choice depends on ``id`` and ``write_date`` alone, which
        decoding does not change, and superseded versions are never parsed.
        """
        raw = self.raw(table).where(F.col("id").isNotNull() & F.col("write_date").isNotNull())
        return decode_rows(latest_versions(raw), table).drop(FAILED)

    def routes(self) -> DataFrame:
        return read_routes(self.spark, export_path(self.export_dir, "webhook_routes"))

    def input_paths(self) -> list[str]:
        """Where the exported files lie."""
        return [export_path(self.export_dir, t) for t in (*VERSIONED_TABLES, "webhook_routes")]

    def has_routes(self) -> bool:
        """Whether the export folder holds a routing sheet."""
        from milestone_billing.sinks.partitions import path_exists
        return path_exists(self.spark, export_path(self.export_dir, "webhook_routes"))


class PersistedTables:
    """Current tables of another source, each computed once and kept for reuse.

    Used by multi-output runs so that the ledger, report and outbox of one
    analysis date share a single version cut per table.  Blocks lost with an
    executor are recomputed from the source; ``release`` frees them.
    """

    def __init__(self, source):
        self.source = source
        self.spark = source.spark
        self.export_dir = getattr(source, "export_dir", None)
        self.known_at = getattr(source, "known_at", None)
        self._current: dict[str, DataFrame] = {}

    def current(self, table: str) -> DataFrame:
        if table not in self._current:
            from pyspark import StorageLevel
            self._current[table] = self.source.current(table).persist(
                StorageLevel.MEMORY_AND_DISK)
        return self._current[table]

    def decoded(self, table: str) -> DataFrame:
        return self.source.decoded(table)

    def routes(self) -> DataFrame:
        return self.source.routes()

    def has_routes(self) -> bool:
        return self.source.has_routes()

    def input_paths(self) -> list[str]:
        return self.source.input_paths()

    def release(self) -> None:
        for df in self._current.values():
            df.unpersist()
        self._current.clear()
