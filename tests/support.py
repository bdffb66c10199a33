"""Test helpers for building small inputs and comparing results as multisets."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error, spark_partition_id, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapdiff.sources.metastore import Metastore
from snapdiff.sources.schemas import SCHEMAS

JUNE = datetime(2025, 6, 1)


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_metastore(folder: Path, **relations) -> str:
    """Write a metastore folder and return its path. Omitted relations are written as empty tables."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, relations.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def metastore(spark, folder: Path, **relations) -> Metastore:
    return Metastore(spark, write_metastore(folder, **relations))


def table_row(full_name: str, /, **columns) -> dict:
    """Build a metadata row from a `catalog.schema.table` name and additional columns."""
    return (
        dict(
            zip(
                ("table_catalog", "table_schema", "table_name"),
                full_name.split(".", 2),
                strict=True,
            )
        )
        | columns
    )


def external_tables(ddls: dict[str, str]) -> dict[str, list]:
    """Build listing, DESCRIBE and DDL capture rows for restorable external tables, given their DDL by name."""
    metadata = {
        "table_type": "EXTERNAL",
        "data_source_format": "PARQUET",
        "table_owner": "ann",
        "created": JUNE,
    }
    return {
        "meta_tables": [table_row(name, **metadata) for name in ddls],
        "describe_rows": [
            table_row(name, line_no=1, col_name="Location", data_type=f"s3://b/{name}")
            for name in ddls
        ],
        "ddl_captures": [
            table_row(name, capture_id=n, captured_at=JUNE, ddl=ddls[name])
            for n, name in enumerate(ddls)
        ],
    }


def foreign_key_rows(*references: tuple[str, str]) -> list[tuple]:
    """Build primary and foreign key constraint rows for (referencing table, referenced table) pairs."""

    def make_constraint(table: str, name: str) -> tuple:
        catalog, schema, table_name = table.split(".")
        return catalog, schema, name, table_name

    primary_keys = {
        target: make_constraint(target, f"pk_{target}") for _, target in references
    }
    foreign_keys = [
        (*make_constraint(table, f"fk_{n}"), "FOREIGN KEY", *primary_keys[target][:3])
        for n, (table, target) in enumerate(references)
    ]
    return [
        (*key, "PRIMARY KEY", None, None, None) for key in primary_keys.values()
    ] + foreign_keys


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def _hashable(value):
    if isinstance(value, float):
        return repr(value)
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_hashable, value)) if isinstance(value, list | tuple) else value


def bag(rows) -> Counter:
    """Return the rows as a multiset in which NaN equals NaN and -0.0 differs from 0.0."""
    return Counter(
        map(_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def read_raw_parquet(spark, folder, *columns: str) -> Counter:
    """Read a Parquet folder with plain Spark, bypassing snapdiff, and return its rows as a multiset."""
    return bag(spark.read.parquet(str(folder)).select(*columns or ["*"]))


def with_task_failure(rows: DataFrame, column_name: str) -> DataFrame:
    """Return a DataFrame that raises an error inside a Spark task when the given column is evaluated."""
    failing_column = when(
        spark_partition_id() >= 0, raise_error("failure made up for the test")
    ).otherwise(col(column_name))
    return rows.withColumn(column_name, failing_column)


def data_files(folder) -> dict[Path, int]:
    """Map each Parquet file under the folder to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


@contextmanager
def spark_settings(spark, settings: dict):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
