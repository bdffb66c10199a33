"""Detect changes to table attributes and properties, including those the standard comparison ignores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    posexplode,
    regexp_replace,
    split,
    substring_index,
)

from snapdiff.backup.descriptions import locations, extract_table_properties
from snapdiff.functions.predicates import in_user_schema
from snapdiff.model import OBJECT_KEY, TABLE
from snapdiff.operators.changes import find_value_changes
from snapdiff.operators.joins import join_old_and_new
from snapdiff.sources.metastore import Catalog

_ATTRIBUTES = ("table_type", "data_source_format", "table_owner", "comment", "location")


def attribute_changes(source: Catalog, replica: Catalog) -> DataFrame:
    """Return one row per changed `attribute` of each object present in both catalogs."""

    def select_attributes(catalog: Catalog) -> DataFrame:
        tables = catalog.tables.filter(in_user_schema()).join(
            locations(catalog.descriptions), OBJECT_KEY, "left"
        )
        return tables.select(*TABLE, *_ATTRIBUTES)

    joined = join_old_and_new(
        select_attributes(source), select_attributes(replica), TABLE, "inner"
    )
    return find_value_changes(joined, {name: name for name in _ATTRIBUTES}, "attribute")


def property_changes(source: Catalog, replica: Catalog) -> DataFrame:
    """Return the 'LOST', 'ADDED' or 'CHANGED' properties of tables with complete descriptions in both catalogs."""
    sides = (
        extract_table_properties(side.descriptions).select(*TABLE, "properties")
        for side in (source, replica)
    )
    entries = split(regexp_replace("properties", r"\A\[|\]\z", ""), ",")
    return (
        join_old_and_new(*sides, TABLE, "inner")
        .filter("NOT old <=> new")
        .selectExpr(
            *TABLE,
            "stack(2, true, old.properties, false, new.properties) AS (is_old, properties)",
        )
        .select(*TABLE, "is_old", posexplode(entries).alias("position", "entry"))
        .filter("contains(entry, '=')")
        .withColumn("value", expr("substring(entry, instr(entry, '=') + 1)"))
        .groupBy(*TABLE, substring_index("entry", "=", 1).alias("property"))
        .agg(
            expr("max_by(value, position) FILTER (WHERE is_old) AS old_value"),
            expr("max_by(value, position) FILTER (WHERE NOT is_old) AS new_value"),
        )
        .filter("NOT old_value <=> new_value")
        .selectExpr(
            *TABLE,
            "property",
            "CASE WHEN new_value IS NULL THEN 'LOST' WHEN old_value IS NULL THEN 'ADDED' ELSE 'CHANGED' END AS change",
            "old_value",
            "new_value",
        )
    )
