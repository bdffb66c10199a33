"""Configuration for the predefined queries."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from snapdiff.sources.metastore import Catalog, Metastore


@dataclass(frozen=True)
class Settings:
    """The catalogs, storage locations, user and cutoff times used by a query."""

    source: str = "depot"
    replica: str = "depot_new"
    acting_user: str = "restore_runner"
    source_managed_root: str = "s3://managed.example/"
    replica_managed_location: str = "s3://standby.example"
    storage_formats: tuple[str, ...] = ("parquet", "orc", "json")
    # Captures before this time form the initial DDL backup; later captures are upserted.
    incremental_from: datetime = datetime(2025, 6, 16)
    # Target timestamp for point-in-time recovery of DDL.
    recovery_point: datetime = datetime(2025, 6, 20)
    # Forecast models train on tables created before this time and score the rest.
    train_before: datetime = datetime(2024, 1, 1)

    def open_source(self, spark: SparkSession, data_dir: str) -> Catalog:
        """Return the source catalog of the backup."""
        return Metastore(spark, data_dir).catalog(self.source)

    def open_both(self, spark: SparkSession, data_dir: str) -> tuple[Catalog, Catalog]:
        """Return the source catalog and its replica."""
        metastore = Metastore(spark, data_dir)
        return metastore.catalog(self.source), metastore.catalog(self.replica)


DEFAULTS = Settings()
