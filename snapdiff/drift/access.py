"""Detect drift in effective read access to tables, including grants inherited from schemas and the catalog.

Reading requires SELECT on the table or an ancestor, and USE_SCHEMA on its schema or catalog. At each level, a
grantee's `rights` is a four-bit mask: those two privileges in the source and in the replica. Masks are propagated
to child objects only where read access differs, so a catalog-wide grant present on both sides stays a single row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, when

from snapdiff.functions.predicates import in_user_schema, is_direct_grant
from snapdiff.model import TABLE
from snapdiff.operators.joins import join_many_to_many, lookup
from snapdiff.scratch import materialize
from snapdiff.sources.metastore import Catalog

_SELECT, _USE_SCHEMA = 1, 2
_READ_MASK = _SELECT | _USE_SCHEMA
_SOURCE_SHIFT, _REPLICA_SHIFT = 0, 2


def _can_read(shift: int) -> Column:
    return expr(f"(shiftright(rights, {shift}) & {_READ_MASK}) = {_READ_MASK}")


def _get_privilege_masks(catalog: Catalog, shift: int) -> DataFrame:
    mask_sql = f"CASE privilege_type WHEN 'SELECT' THEN {_SELECT} WHEN 'USE_SCHEMA' THEN {_USE_SCHEMA} ELSE {_READ_MASK} END"
    is_read_grant = is_direct_grant() & col("privilege_type").isin(
        "SELECT", "USE_SCHEMA", "ALL_PRIVILEGES"
    )
    return catalog.privileges.filter(is_read_grant).selectExpr(
        "object_type",
        "schema_name AS table_schema",
        "table_name",
        "grantee",
        f"shiftleft({mask_sql} & if(object_type = 'TABLE', {_SELECT}, {_READ_MASK}), {shift}) AS rights",
    )


def _aggregate_privileges(privileges: DataFrame, group_keys: list[str]) -> DataFrame:
    return privileges.groupBy(*group_keys, "grantee").agg(
        bit_or("rights").alias("rights")
    )


def _filter_read_mismatches(privileges: DataFrame) -> DataFrame:
    return privileges.filter(_can_read(_SOURCE_SHIFT) != _can_read(_REPLICA_SHIFT))


def _inherit_privileges(
    privileges: DataFrame, parent_privileges: DataFrame, parent_keys: list[str]
) -> DataFrame:
    """Merge each grantee's privileges on the parent object into the child's mask."""
    joined = lookup(
        privileges,
        parent_privileges.withColumnRenamed("rights", "inherited"),
        [*parent_keys, "grantee"],
    )
    return joined.withColumn("rights", expr("rights | coalesce(inherited, 0)")).drop(
        "inherited"
    )


def _propagate_mismatches(
    privileges: DataFrame, children: DataFrame, parent_keys: list[str]
) -> DataFrame:
    """Propagate parent masks with mismatched read access to every child object."""
    return join_many_to_many(children, _filter_read_mismatches(privileges), parent_keys)


def read_access_drift(source: Catalog, replica: Catalog) -> DataFrame:
    """Return a 'LOST' or 'GAINED' row per shared table and grantee with read access in only one catalog."""
    tables = (
        source.tables.filter(in_user_schema())
        .join(replica.tables, TABLE, "semi")
        .select(TABLE)
    )
    tables = materialize(tables, "shared-tables")
    grants = _get_privilege_masks(source, _SOURCE_SHIFT).unionByName(
        _get_privilege_masks(replica, _REPLICA_SHIFT)
    )
    grants = materialize(
        _aggregate_privileges(grants, ["object_type", *TABLE]), "read-grants"
    )
    schema_key = ["table_schema"]
    catalog_grants = _aggregate_privileges(grants.filter("object_type = 'CATALOG'"), [])
    schema_grants = _aggregate_privileges(
        grants.filter("object_type = 'SCHEMA'"), schema_key
    )
    table_grants = lookup(
        grants.filter("object_type = 'TABLE'").drop("object_type"),
        tables,
        TABLE,
        "semi",
    )

    from_catalog = _propagate_mismatches(
        catalog_grants, tables.select(schema_key).distinct(), []
    )
    schema_masks = _aggregate_privileges(
        _inherit_privileges(schema_grants, catalog_grants, []).unionByName(
            from_catalog
        ),
        schema_key,
    )
    effective_grants = _inherit_privileges(
        _inherit_privileges(table_grants, schema_grants, schema_key), catalog_grants, []
    )
    table_masks = _aggregate_privileges(
        effective_grants.unionByName(
            _propagate_mismatches(schema_masks, tables, schema_key)
        ),
        TABLE,
    )
    change = when(_can_read(_SOURCE_SHIFT), "LOST").otherwise("GAINED")
    return _filter_read_mismatches(table_masks).select(
        *TABLE, "grantee", change.alias("change")
    )
