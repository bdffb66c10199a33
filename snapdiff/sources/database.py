"""List the tables and views of a database in the Spark session catalog."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from snapdiff.operators.combine import run_concurrently


def quote_qualified_name(*parts: str) -> str:
    """Build a qualified SQL identifier, quoting each part with backticks."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


@dataclass(frozen=True)
class CatalogObject:
    """Catalog metadata for a table or view. `columns` maps names to types, in column order."""

    name: str
    sql_name: str
    table_type: str
    comment: str | None
    columns: dict[str, str]
    partition_columns: list[str]


def list_objects(spark: SparkSession, database: str) -> list[CatalogObject]:
    """List a database's permanent objects. Each needs its own catalog call, so the calls run concurrently."""
    tables_by_name = {
        table.name: table
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    }

    def describe(name: str) -> CatalogObject:
        table = tables_by_name[name]
        sql_name = f"{database}.{quote_qualified_name(name)}"
        columns = spark.catalog.listColumns(sql_name)
        types = {column.name: column.dataType for column in columns}
        partition_columns = [column.name for column in columns if column.isPartition]
        return CatalogObject(
            name, sql_name, table.tableType, table.description, types, partition_columns
        )

    return list(run_concurrently(spark, describe, tables_by_name).values())
