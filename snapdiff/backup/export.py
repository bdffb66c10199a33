"""Export a live metastore to the directory that all other jobs read.

Descriptions and DDL must be queried one object at a time. The SQL statements are built as DataFrame rows, which
the executors submit to a SQL endpoint in parallel.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    isnull,
    posexplode,
    raise_error,
    when,
)

from snapdiff.functions.predicates import in_user_schema
from snapdiff.functions.statements import join_name_parts, identifier, text
from snapdiff.model import OBJECT_KEY
from snapdiff.operators.combine import union_all
from snapdiff.sources.endpoint import Endpoint
from snapdiff.sources.metastore import Metastore, Relations
from snapdiff.sources.schemas import SCHEMAS, empty_dataframe


def _execute_per_object(
    endpoint: Endpoint, objects: DataFrame, command: str, *name_parts: Column | str
) -> DataFrame:
    return endpoint.send(
        objects.withColumn(
            "statement",
            text(command, " ", join_name_parts(*map(identifier, name_parts))),
        )
    )


def describe_tables(tables: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Run DESCRIBE EXTENDED on each table and return `describe_rows`. Failed statements produce no rows."""
    responses = _execute_per_object(
        endpoint, tables.select(OBJECT_KEY), "DESCRIBE EXTENDED", *map(col, OBJECT_KEY)
    )
    return responses.select(
        *OBJECT_KEY, posexplode("answer").alias("position", "line")
    ).selectExpr(
        *OBJECT_KEY,
        "position + 1 AS line_no",
        "coalesce(line[0], '') AS col_name",
        "coalesce(line[1], '') AS data_type",
        "get(line, 2) AS comment",
    )


def capture_definitions(objects: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return one `ddl_captures` row per object with its CREATE statement, or the error if the query failed."""
    responses = _execute_per_object(
        endpoint, objects.select(OBJECT_KEY), "SHOW CREATE TABLE", *map(col, OBJECT_KEY)
    )
    return responses.selectExpr(
        "xxhash64(statement, started_at) AS capture_id",
        *OBJECT_KEY,
        "started_at AS captured_at",
        "get(answer, 0)[0] AS ddl",
        "error",
    )


def _parse_listings(responses: DataFrame) -> DataFrame:
    """Explode SHOW results into one `line` per row. Any error fails the job to avoid silently missing objects."""
    lines = when(isnull("error"), col("answer")).otherwise(
        raise_error(concat_ws(": ", "statement", "error"))
    )
    return responses.withColumn("line", explode(lines))


def list_legacy_views(
    spark: SparkSession, endpoint: Endpoint, catalog_name: str
) -> DataFrame:
    """Return `legacy_views` for the legacy metastore that the endpoint exposes as `catalog_name`."""
    databases = _parse_listings(
        _execute_per_object(endpoint, spark.range(1), "SHOW DATABASES IN", catalog_name)
    )
    databases = databases.selectExpr("line[0] AS view_schema")
    views = _parse_listings(
        _execute_per_object(
            endpoint, databases, "SHOW VIEWS IN", catalog_name, col("view_schema")
        )
    ).selectExpr(
        "view_schema", "line[1] AS view_name", "boolean(line[2]) AS is_temporary"
    )
    name_parts = (catalog_name, col("view_schema"), col("view_name"))
    ddl_responses = _execute_per_object(
        endpoint, views.filter("NOT is_temporary"), "SHOW CREATE TABLE", *name_parts
    )
    return union_all(
        [
            ddl_responses.selectExpr(*views.columns, "get(answer, 0)[0] AS ddl"),
            views.filter("is_temporary"),
        ]
    )


def export_metastore(
    source: Relations,
    endpoint: Endpoint,
    output_dir: str,
    legacy_catalog: str | None = None,
) -> Metastore:
    """Export metadata relations, table descriptions, DDL and an empty statement log to a new directory."""
    spark = source.spark
    exported = Metastore(spark, output_dir)
    exported.add(source.metadata())
    objects = exported.read_whole("meta_tables").filter(in_user_schema())
    extra_relations = {
        "describe_rows": describe_tables(
            objects.filter("table_type <> 'VIEW'"), endpoint
        ),
        "ddl_captures": capture_definitions(objects, endpoint),
        "statement_log": empty_dataframe(spark, SCHEMAS["statement_log"]),
    }
    if legacy_catalog:
        extra_relations["legacy_views"] = list_legacy_views(
            spark, endpoint, legacy_catalog
        )
    exported.add(extra_relations)
    return exported
