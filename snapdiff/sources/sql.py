"""DuckDB subqueries for the relations in the later metadata snapshot."""

_AUDIT = "created, created_by, last_altered, last_altered_by"
_OBJECT = "catalog_name AS table_catalog, schema_name AS table_schema, table_name"
_SHARED_COLUMNS = {
    "catalogs": f"catalog_name, catalog_owner, comment, {_AUDIT}",
    "schemata": f"catalog_name, schema_name, schema_owner, comment, {_AUDIT}",
    "views": f"{_OBJECT}, view_definition, is_updatable, is_insertable_into",
    "constraints": (
        "catalog_name AS constraint_catalog, schema_name AS constraint_schema, item AS constraint_name, table_name, "
        "constraint_type, unique_constraint_catalog, unique_constraint_schema, unique_constraint_name"
    ),
    "table_tags": f"{_OBJECT}, item AS tag_name, tag_value",
}

LATER = {
    name: f"(FROM later_{name})" for name in ("tables", "columns", "privileges")
} | {
    name: f"(SELECT {columns} FROM later_others WHERE relation = '{name}')"
    for name, columns in _SHARED_COLUMNS.items()
}
