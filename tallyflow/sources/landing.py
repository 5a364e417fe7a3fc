"""The landing zone: archived topics, historical rollups and uploads, each stored as `<name>.parquet`.

If the `turnover_store` subdirectory contains a rollup store, all reports read it instead of the
historical rollups, so they reflect the latest data ingested by the streams.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyflow.schemas import (
    CUSTOMER,
    ITEM,
    MASTER_TABLES,
    STORE_SCHEMA,
    VENDOR,
    SourceTable,
)
from tallyflow.sources.topics import ParquetTopic
from tallyflow.sources.versioned import VersionedTable

CHANGE_ARCHIVES = (
    "value_entry_changes",
    "item_changes",
    "customer_changes",
    "vendor_changes",
    "setup_changes",
)
FEED_ARCHIVE = "turnover_feed"


@dataclass(frozen=True)
class LandingZone:
    """The input datasets in a landing directory."""

    spark: SparkSession
    folder: str

    def archive(self, name: str, topic: str | None = None) -> ParquetTopic:
        return ParquetTopic(self._path(name), topic)

    @property
    def ledger(self) -> ParquetTopic:
        """The ledger's CDC topic."""
        return self.archive("value_entry_changes")

    @property
    def feed(self) -> ParquetTopic:
        """The topic of turnover events that have been published but not yet ingested."""
        return self.archive(FEED_ARCHIVE)

    def masters(self, *tables: SourceTable) -> dict[SourceTable, ParquetTopic]:
        """Return the CDC topics for the given master tables (all by default). Small tables share an archive."""
        return {
            table: (
                self.archive(f"{table.name}_changes")
                if table.name in (ITEM.name, CUSTOMER.name, VENDOR.name)
                else self.archive("setup_changes", table.topic)
            )
            for table in tables or MASTER_TABLES
        }

    def history(self) -> DataFrame:
        """Read the historical rollup file used to bootstrap a new store."""
        return self._table("turnover_store", STORE_SCHEMA)

    def store(self, *transaction_types: str) -> DataFrame:
        """Read rollups for reports, optionally filtered by type. Rows may be partial aggregates and may repeat."""
        live_table = VersionedTable.find(self.spark, f"{self.folder}/turnover_store")
        df = live_table.read(self.spark) if live_table else self.history()
        return (
            df.filter(df["transaction_type"].isin(*transaction_types))
            if transaction_types
            else df
        )

    def source_table(self, name: str) -> DataFrame:
        """Read a user-supplied table, inferring its schema."""
        return self.spark.read.parquet(self._path(name))

    def budget_lines(self) -> DataFrame:
        return self._table(
            "budget_upload", "file_name string, line_no bigint, line_text string"
        )

    def lookups(self) -> DataFrame:
        return self._table(
            "lookup_entries",
            "lookup_name string, lookup_key string, lookup_label string",
        )

    def access_rules(self) -> DataFrame:
        return self._table(
            "access_rules",
            "role_name string, dimension_name string, allowed_value string",
        )

    def _path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))
