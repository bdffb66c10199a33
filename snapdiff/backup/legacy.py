"""Back up views from a legacy metastore that has no catalogs."""

from pyspark.sql import DataFrame

from snapdiff.sources import stored


def backup_legacy_views(
    legacy_views: DataFrame, save: bool = False, location: str | None = None
) -> DataFrame:
    """Return the DDL of every permanent view. With `save`, also overwrite the saved views under `location`."""
    if save and not location:
        raise ValueError("saving the legacy views needs a location")
    views = legacy_views.filter("NOT is_temporary").select(
        "view_schema", "view_name", "ddl"
    )
    return stored.save(views, f"{location}/legacy_views") if save else views
