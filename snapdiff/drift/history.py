"""Diff two backups of a catalog and determine which changes can be applied to a replica.

Each metadata row becomes an *entry*, keyed by relation, schema, table and item, with its other columns in an
attribute map. This lets all relations in all states be compared in a single shuffle, regardless of their schemas.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    map_from_arrays,
    map_keys,
    replace,
    when,
)

from snapdiff.backup.captures import CAPTURED_COLUMNS
from snapdiff.backup.catalog import open_backup
from snapdiff.drift.catalog import compare_relation_lists
from snapdiff.functions.values import column
from snapdiff.model import INFORMATION_SCHEMA, NOT_INHERITED
from snapdiff.operators.combine import union_all, union_with_label
from snapdiff.operators.joins import flag_present
from snapdiff.scratch import materialize
from snapdiff.sources.metastore import Catalog
from snapdiff.sources.schemas import METADATA_PREFIX, METADATA_RELATIONS, catalog_column
from snapdiff.sources.stored import save

ENTRY_KEY = ["relation", "schema_name", "table_name", "item"]
_SCHEMA_COLUMNS = ("schema_name", "constraint_schema", "table_schema")
# Columns that identify a relation's rows within a table. Unlisted relations use all remaining columns as the key.
_ITEM_KEY_COLUMNS = {
    "meta_catalogs": [],
    "meta_schemata": [],
    "meta_tables": [],
    "meta_views": [],
    "meta_columns": ["column_name"],
    "meta_constraints": ["constraint_name"],
    "meta_privileges": ["object_type", "grantee", "privilege_type", "inherited_from"],
    "meta_table_tags": ["tag_name"],
}
# Differences in audit columns alone do not count as changes.
_AUDIT_COLUMNS = ("created", "created_by", "last_altered", "last_altered_by", "grantor")
# Columns that have replica-specific values or are absent from a replica.
_SITE_SPECIFIC_COLUMNS = (
    "unique_constraint_catalog",
    "storage_sub_directory",
    "ordinal_position",
    *CAPTURED_COLUMNS,
)


def _to_entries(
    relation: str, df: DataFrame, ignored_cols: Collection[str]
) -> DataFrame:
    """Convert each row to its `ENTRY_KEY` and an `attributes` map of the remaining columns, cast to strings."""
    df = df.drop(*ignored_cols, *filter(None, [catalog_column(df.columns)]))
    schema_key = [name for name in _SCHEMA_COLUMNS if name in df.columns][:1]
    table_key = [name for name in df.columns if name == "table_name"]
    other_cols = [name for name in df.columns if name not in schema_key + table_key]
    item_key = [
        name
        for name in _ITEM_KEY_COLUMNS.get(relation, sorted(other_cols))
        if name in other_cols
    ]

    def to_string_array(names: list[str]) -> Column:
        return array(*(column(name).cast("string") for name in names)).cast(
            "array<string>"
        )

    def concat_key(names: list[str]) -> Column:
        return (
            array_join(to_string_array(names), "|", "")
            if len(names) > 1
            else get(to_string_array(names), 0)
        )

    attribute_cols = [name for name in other_cols if name not in item_key]
    attributes = map_from_arrays(
        lit(attribute_cols).cast("array<string>"), to_string_array(attribute_cols)
    )
    name = lit(relation.removeprefix(METADATA_PREFIX))
    return df.select(
        name,
        concat_key(schema_key),
        concat_key(table_key),
        concat_key(item_key),
        attributes,
    ).toDF(*ENTRY_KEY, "attributes")


def _pivot_by_state(
    states: Mapping[str, Mapping[str, DataFrame]], ignored_cols: Collection[str]
) -> DataFrame:
    """Deduplicate entries and pivot to one attribute map column per state, null where the entry is absent."""
    entries = {
        state: union_all(
            _to_entries(relation, df, ignored_cols)
            for relation, df in relations.items()
        )
        for state, relations in states.items()
    }
    agg_exprs = (
        expr(f"any_value(attributes) FILTER (WHERE state = '{state}') AS {state}")
        for state in states
    )
    return union_with_label(entries, "state").groupBy(ENTRY_KEY).agg(*agg_exprs)


def _differing_attributes() -> Column:
    """Return the names of the attributes whose values differ between `old` and `new`."""
    names = array_union(
        *(coalesce(map_keys(state), array()) for state in ("old", "new"))
    )
    return F.filter(names, lambda name: ~col("old")[name].eqNullSafe(col("new")[name]))


def _state_value_columns(*states: str) -> list[Column]:
    return [col(state)[col("attribute")].alias(f"{state}_value") for state in states]


def compare_backups(
    spark: SparkSession, old_location: str, new_location: str, output: str
) -> DataFrame:
    """Diff two complete backups and return the change report, read back from storage.

    An entry in only one backup produces an 'ADDED' or 'REMOVED' row; an entry in both produces a 'CHANGED' row per
    differing `attribute`. The report is written to `output/changes`. A relation missing from one backup is treated
    as empty, and `output/relations` records the `side` each relation is found on.
    """
    old, new = (
        open_backup(spark, location).metadata()
        for location in (old_location, new_location)
    )
    save(compare_relation_lists(spark, old=old, new=new), f"{output}/relations")
    change = expr(
        "CASE WHEN old IS NULL THEN 'ADDED' WHEN new IS NULL THEN 'REMOVED' ELSE 'CHANGED' END"
    )
    attributes = when(change == "CHANGED", _differing_attributes()).otherwise(
        array(lit(None))
    )
    entries = _pivot_by_state({"old": old, "new": new}, _AUDIT_COLUMNS).withColumn(
        "attribute", explode(attributes)
    )
    report = entries.select(
        *ENTRY_KEY,
        change.alias("change"),
        "attribute",
        *_state_value_columns("old", "new"),
    )
    return save(report, f"{output}/changes")


def _normalize_relations(
    catalog: Catalog, source_name: str, replica_name: str
) -> dict[str, DataFrame]:
    """Read the standard relations, keeping only direct grants and rewriting views' replica references to the source."""
    relations = {name: catalog.read_whole(name) for name in METADATA_RELATIONS}
    direct_grants = (
        relations["meta_privileges"]
        .filter(col("inherited_from") == NOT_INHERITED)
        .drop("inherited_from")
    )
    query = replace("view_definition", lit(f"{replica_name}."), lit(f"{source_name}."))
    relations |= {
        "meta_privileges": direct_grants,
        "meta_views": relations["meta_views"].withColumn("view_definition", query),
    }
    return {name: df.withColumn("exists", lit("YES")) for name, df in relations.items()}


def plan_catch_up(
    old_location: str, new_location: str, replica: Catalog, output: str
) -> DataFrame:
    """Classify each attribute change between two backups by whether it can be applied to a replica of the earlier one.

    `status` is 'DONE' if the replica has the new value, 'NO_TARGET' if it is missing the schema or table, 'APPLY' if
    it still has the old value, and otherwise 'CONFLICT'. An entry's presence is tracked as the `exists` attribute.
    Rows are written to `output/done`, `output/apply` or, for the other two statuses, `output/quarantine`. The plan
    is not executed.
    """
    old, new = (
        open_backup(replica.spark, location)
        for location in (old_location, new_location)
    )
    catalogs = {"old": old, "new": new, "replica": replica}
    states = {
        state: _normalize_relations(catalog, old.name, replica.name)
        for state, catalog in catalogs.items()
    }
    entries = (
        _pivot_by_state(states, (*_AUDIT_COLUMNS, *_SITE_SPECIFIC_COLUMNS))
        .filter(~col("schema_name").eqNullSafe(INFORMATION_SCHEMA))
        .withColumn("changed", _differing_attributes())
        .withColumn(
            "is_lost",
            expr(
                "relation IN ('schemata', 'tables') AND old IS NOT NULL AND replica IS NULL"
            ),
        )
    )
    entries = materialize(
        entries.filter("is_lost OR size(changed) > 0"), "changed-entries"
    )
    changes = entries.withColumn("attribute", explode("changed")).select(
        *ENTRY_KEY, "attribute", *_state_value_columns(*states)
    )
    for relation, join_keys in (
        ("schemata", ["schema_name"]),
        ("tables", ["schema_name", "table_name"]),
    ):
        missing_objects = entries.filter(col("is_lost") & (col("relation") == relation))
        changes = flag_present(
            changes, missing_objects, join_keys, f"in_lost_{relation}"
        )
    status = expr(
        """CASE WHEN replica_value <=> new_value THEN 'DONE' WHEN in_lost_schemata OR in_lost_tables THEN 'NO_TARGET'
                WHEN replica_value <=> old_value THEN 'APPLY' ELSE 'CONFLICT' END"""
    )
    plan = materialize(
        changes.withColumn("status", status).drop("in_lost_schemata", "in_lost_tables"),
        "catch-up",
    )
    folders = {
        "apply": ["APPLY"],
        "done": ["DONE"],
        "quarantine": ["CONFLICT", "NO_TARGET"],
    }
    return union_all(
        save(plan.filter(col("status").isin(statuses)), f"{output}/{name}")
        for name, statuses in folders.items()
    )
