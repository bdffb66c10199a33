"""DuckDB SQL reference queries giving the expected results of the drift queries under the default settings."""

from snapdiff.backup.sql import COMMON_CTES, ascii_lower
from snapdiff.sources.sql import LATER

WITH_EXCLUSIONS = f"""
WITH {COMMON_CTES},
source_views AS (SELECT table_schema, table_name FROM meta_views WHERE table_catalog = 'depot'),
failed_lookups AS (SELECT table_schema, table_name FROM looked_up WHERE NOT captured)"""


def _coalesce_nulls_sql(*names: str) -> str:
    return ", ".join(f"coalesce({name}, 'None') AS {name}" for name in names)


# Query prefixes selecting the rows to compare for each relation; callers append the catalog name.
COMPARISON_QUERIES = {
    "meta_catalogs": f"SELECT {_coalesce_nulls_sql('catalog_owner')} FROM meta_catalogs WHERE catalog_name =",
    "meta_schemata": f"SELECT {_coalesce_nulls_sql('schema_name', 'schema_owner')} FROM meta_schemata WHERE catalog_name =",
    "meta_tables": f"""
        SELECT table_schema, table_name, {_coalesce_nulls_sql("data_source_format", "table_owner")}
        FROM meta_tables ANTI JOIN source_views USING (table_schema, table_name)
        WHERE table_schema <> 'information_schema' AND table_catalog =""",
    "meta_views": f"""
        SELECT table_schema, table_name, {_coalesce_nulls_sql("view_definition", "is_updatable")}
        FROM meta_views WHERE table_schema <> 'information_schema' AND table_catalog =""",
    "meta_columns": f"""
        SELECT table_schema, table_name, column_name, {_coalesce_nulls_sql("column_default")},
               is_nullable, data_type, partition_index
        FROM meta_columns
        ANTI JOIN source_views USING (table_schema, table_name)
        ANTI JOIN failed_lookups USING (table_schema, table_name)
        WHERE table_schema <> 'information_schema' AND table_catalog =""",
    "meta_privileges": f"""
        SELECT object_type, {_coalesce_nulls_sql("schema_name", "table_name")}, grantee, privilege_type, inherited_from
        FROM meta_privileges WHERE catalog_name =""",
    "meta_constraints": f"""
        SELECT constraint_schema, constraint_name, table_name, constraint_type,
               {_coalesce_nulls_sql("unique_constraint_schema", "unique_constraint_name")}
        FROM meta_constraints WHERE constraint_catalog =""",
}


def symmetric_diff_sql(query_prefix: str) -> str:
    """Build SQL for the symmetric difference of source and replica. `query_prefix` ends before the catalog name."""
    source = f"({query_prefix} 'depot')"
    replica = f"({query_prefix} 'depot_new')"
    return f"""
    SELECT 'missing' AS side, * FROM ({source} EXCEPT ALL {replica})
    UNION ALL SELECT 'unexpected', * FROM ({replica} EXCEPT ALL {source})"""


DRIFT_SCHEMAS = symmetric_diff_sql(COMPARISON_QUERIES["meta_schemata"])
DRIFT_TABLES = WITH_EXCLUSIONS + symmetric_diff_sql(COMPARISON_QUERIES["meta_tables"])
DRIFT_COLUMNS = WITH_EXCLUSIONS + symmetric_diff_sql(COMPARISON_QUERIES["meta_columns"])
DRIFT_CONSTRAINTS = symmetric_diff_sql(COMPARISON_QUERIES["meta_constraints"])
DRIFT_GRANTS = f"SELECT *, count(*) AS n FROM ({symmetric_diff_sql(COMPARISON_QUERIES['meta_privileges'])}) GROUP BY ALL"

_RELATION_COUNTS = " UNION ALL ".join(
    f"""SELECT '{relation}' AS relation,
               (SELECT count(*) FROM ({query_prefix} 'depot')) AS n_backup,
               (SELECT count(*) FROM ({query_prefix} 'depot_new')) AS n_catalog,
               count(*) FILTER (side = 'missing') AS missing, count(*) FILTER (side = 'unexpected') AS unexpected
        FROM ({symmetric_diff_sql(query_prefix)})"""
    for relation, query_prefix in COMPARISON_QUERIES.items()
)
_RELATION_NAMES = "SELECT table_name FROM meta_tables WHERE table_schema = 'information_schema' AND table_catalog ="

COMPARE_CATALOG_WITH_BACKUP = f"""{WITH_EXCLUSIONS},
figures AS ({_RELATION_COUNTS}), differing_names AS ({symmetric_diff_sql(_RELATION_NAMES)})
SELECT *, if(missing + unexpected = 0, 'PASSED', 'ERROR') AS status FROM figures WHERE NOT EXISTS (FROM differing_names)
UNION ALL SELECT relation, NULL, NULL, NULL, NULL, 'NAMES_DIFFER' FROM figures WHERE EXISTS (FROM differing_names)
"""

RELATION_NAME_COMPARE = """
WITH sides AS (
    SELECT catalog_name, table_name AS relation,
           CASE WHEN count(*) = 2 THEN 'both' WHEN min(table_catalog) = 'depot' THEN 'backup' ELSE 'catalog' END AS side
    FROM meta_catalogs JOIN meta_tables ON table_catalog IN (catalog_name, 'depot')
    WHERE catalog_name <> 'depot' AND table_schema = 'information_schema' GROUP BY ALL
)
SELECT *, bool_and(side = 'both') OVER (PARTITION BY catalog_name) AS lists_match FROM sides
"""

DRIFT_VIEWS = rf"""
WITH v AS (
    SELECT *, trim(regexp_replace({ascii_lower("replace(view_definition, '`', '')")},
                                  '[ \t\r\n]+', ' ', 'g'), ' ') AS plain
    FROM meta_views WHERE table_schema <> 'information_schema'
)
SELECT table_schema, table_name,
       CASE WHEN n.table_catalog IS NULL THEN 'MISSING'
            WHEN o.table_catalog IS NULL THEN 'UNEXPECTED'
            WHEN o.view_definition IS NULL OR n.view_definition IS NULL THEN 'UNKNOWN'
            WHEN o.view_definition = n.view_definition THEN 'IDENTICAL'
            WHEN replace(o.plain, 'depot_new.', 'depot.') = replace(n.plain, 'depot_new.', 'depot.') THEN 'COSMETIC'
            ELSE 'CHANGED' END AS status,
       contains(n.plain, ' depot.') AS reads_source
FROM (FROM v WHERE table_catalog = 'depot') o
FULL JOIN (FROM v WHERE table_catalog = 'depot_new') n USING (table_schema, table_name)
"""

COLUMN_CHANGES = """
WITH old_columns AS (FROM meta_columns WHERE table_catalog = 'depot'),
new_columns AS (FROM meta_columns WHERE table_catalog = 'depot_new'),
paired AS (
    SELECT table_schema, table_name, column_name, o, n,
           row_number() OVER (one_table ORDER BY o.ordinal_position, column_name) - 1 AS was,
           row_number() OVER (one_table ORDER BY n.ordinal_position, column_name) - 1 AS now
    FROM old_columns o JOIN new_columns n USING (table_schema, table_name, column_name)
    WINDOW one_table AS (PARTITION BY table_schema, table_name)
), compared AS (
    SELECT table_schema, table_name, column_name,
           unnest(['TYPE', 'NULLABILITY', 'DEFAULT', 'PARTITION', 'POSITION']) AS change,
           unnest([o.full_data_type, o.is_nullable, o.column_default, o.partition_index::TEXT, was::TEXT]) AS old_value,
           unnest([n.full_data_type, n.is_nullable, n.column_default, n.partition_index::TEXT, now::TEXT]) AS new_value
    FROM paired
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
UNION ALL
SELECT table_schema, table_name, column_name, 'DROPPED', full_data_type, NULL
FROM old_columns
ANTI JOIN paired USING (table_schema, table_name, column_name) SEMI JOIN new_columns USING (table_schema, table_name)
UNION ALL
SELECT table_schema, table_name, column_name, 'ADDED', NULL, full_data_type
FROM new_columns
ANTI JOIN paired USING (table_schema, table_name, column_name) SEMI JOIN old_columns USING (table_schema, table_name)
"""

RENAMED_TABLE_MATCHES = f"""
WITH {COMMON_CTES}, one_sided AS (
    SELECT * FROM (FROM source_objects UNION ALL FROM replica_objects) WHERE table_type <> 'VIEW'
    QUALIFY count(*) OVER (PARTITION BY table_schema, table_name) = 1
), layouts AS (
    SELECT *, count(*) OVER (PARTITION BY table_catalog, table_schema, table_name) AS size
    FROM meta_columns SEMI JOIN one_sided USING (table_catalog, table_schema, table_name)
), shared AS (
    SELECT o.table_schema AS source_schema, o.table_name AS source_table,
           n.table_schema AS replica_schema, n.table_name AS replica_table, o.size + n.size AS sizes, count(*) AS common
    FROM layouts o JOIN layouts n USING (column_name, data_type)
    WHERE o.table_catalog = 'depot' AND n.table_catalog = 'depot_new' GROUP BY ALL
)
SELECT * EXCLUDE (sizes, common), common / (sizes - common) AS similarity
FROM shared WHERE 5 * common >= 4 * (sizes - common)
"""

TABLE_ATTRIBUTE_CHANGES = f"""
WITH {COMMON_CTES}, attributes AS (
    SELECT table_catalog, table_schema, table_name,
           unnest(['table_type', 'data_source_format', 'table_owner', 'comment', 'location']) AS attribute,
           unnest([table_type, data_source_format, table_owner, comment, location]) AS value
    FROM meta_tables LEFT JOIN located USING (table_catalog, table_schema, table_name)
    WHERE table_schema <> 'information_schema'
)
SELECT table_schema, table_name, attribute, o.value AS old_value, n.value AS new_value
FROM attributes o JOIN attributes n USING (table_schema, table_name, attribute)
WHERE o.table_catalog = 'depot' AND n.table_catalog = 'depot_new' AND o.value IS DISTINCT FROM n.value
"""

TABLE_PROPERTY_CHANGES = r"""
WITH lists AS (
    SELECT table_catalog, table_schema, table_name, string_split(regexp_replace(
               arg_max(data_type, line_no) FILTER (col_name = 'Table Properties'), '^\[|\]$', '', 'g'), ',') AS entries
    FROM describe_rows WHERE table_catalog IN ('depot', 'depot_new')
    GROUP BY table_catalog, table_schema, table_name HAVING bool_or(col_name = '# Detailed Table Information')
    QUALIFY count(*) OVER (PARTITION BY table_schema, table_name) = 2
), properties AS (
    SELECT table_catalog, table_schema, table_name, split_part(entry, '=', 1) AS property,
           arg_max(entry[instr(entry, '=') + 1:], place) AS value
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM lists)
    WHERE contains(entry, '=') GROUP BY ALL
)
SELECT table_schema, table_name, property,
       CASE WHEN n.value IS NULL THEN 'LOST' WHEN o.value IS NULL THEN 'ADDED' ELSE 'CHANGED' END AS change,
       o.value AS old_value, n.value AS new_value
FROM (FROM properties WHERE table_catalog = 'depot') o
FULL JOIN (FROM properties WHERE table_catalog = 'depot_new') n USING (table_schema, table_name, property)
WHERE o.value IS DISTINCT FROM n.value
"""

RESTORE_COVERAGE = f"""
WITH {COMMON_CTES}
SELECT table_schema, o.table_type, count(*) AS n_objects, count(n.table_catalog) AS n_restored,
       count(n.table_catalog) FILTER (o.table_owner IS NOT DISTINCT FROM n.table_owner) AS n_same_owner,
       n_restored / n_objects AS coverage
FROM source_objects o LEFT JOIN replica_objects n USING (table_schema, table_name)
GROUP BY ROLLUP (table_schema, o.table_type) HAVING count(*) > 0
"""

NON_EXTERNAL_LEFTOVERS = f"""
WITH {COMMON_CTES}
SELECT table_schema, table_name, o.table_type, o.table_owner, o.storage_sub_directory,
       n.table_catalog IS NOT NULL AS in_replica
FROM source_objects o LEFT JOIN replica_objects n USING (table_schema, table_name)
WHERE o.table_type <> 'EXTERNAL' AND o.storage_sub_directory <> 'ERROR'
"""

READ_ACCESS_DRIFT = f"""
WITH {COMMON_CTES}, shared AS (
    SELECT table_schema, table_name FROM source_objects JOIN replica_objects USING (table_schema, table_name)
), direct AS (
    FROM meta_privileges WHERE inherited_from = 'NONE' AND catalog_name IN ('depot', 'depot_new')
), applying AS (
    SELECT t.*, g FROM shared t, direct g WHERE object_type = 'CATALOG'
    UNION ALL SELECT t.*, g FROM shared t JOIN direct g ON schema_name = table_schema WHERE object_type = 'SCHEMA'
    UNION ALL SELECT t.*, g FROM shared t JOIN direct g ON schema_name = table_schema AND g.table_name = t.table_name
              WHERE object_type = 'TABLE'
), readers AS (
    SELECT table_schema, table_name, g.grantee AS grantee, g.catalog_name AS catalog_name FROM applying GROUP BY ALL
    HAVING bool_or(g.privilege_type IN ('SELECT', 'ALL_PRIVILEGES'))
       AND bool_or(g.privilege_type IN ('USE_SCHEMA', 'ALL_PRIVILEGES') AND g.object_type <> 'TABLE')
)
SELECT table_schema, table_name, grantee, if(min(catalog_name) = 'depot', 'LOST', 'GAINED') AS change
FROM readers GROUP BY ALL HAVING count(*) = 1
"""

_GRANT_KEY = "object_type || '|' || grantee || '|' || privilege_type"
# Per relation: the catalog column, the key expressions (schema, table, item) and the attributes to compare.
_ENTRY_SPECS = {
    "catalogs": ("catalog_name", "NULL, NULL, NULL", "catalog_owner comment"),
    "schemata": ("catalog_name", "schema_name, NULL, NULL", "schema_owner comment"),
    "tables": (
        "table_catalog",
        "table_schema, table_name, NULL",
        "table_type data_source_format storage_sub_directory table_owner is_insertable_into comment",
    ),
    "views": (
        "table_catalog",
        "table_schema, table_name, NULL",
        "view_definition is_updatable is_insertable_into",
    ),
    "columns": (
        "table_catalog",
        "table_schema, table_name, column_name",
        "ordinal_position column_default is_nullable full_data_type data_type partition_index comment",
    ),
    "privileges": (
        "catalog_name",
        f"schema_name, table_name, {_GRANT_KEY} || '|' || inherited_from",
        "",
    ),
    "constraints": (
        "constraint_catalog",
        "constraint_schema, table_name, constraint_name",
        "constraint_type unique_constraint_catalog unique_constraint_schema unique_constraint_name",
    ),
    "table_tags": ("table_catalog", "table_schema, table_name, tag_name", "tag_value"),
}
_ENTRY_KEY = "relation, schema_name, table_name, item"


def _attribute_rows_sql(state: str, catalog: str) -> list[str]:
    """Build queries that unpivot a state to one row per entry and attribute; `exists` records an entry's presence."""
    return [
        f"SELECT '{state}', '{relation}', {key_exprs}, '{name}', {repr('YES') if name == 'exists' else name}::TEXT "
        f"FROM {LATER[relation] if state == 'new' else 'meta_' + relation} WHERE {catalog_col} = '{catalog}'"
        for relation, (catalog_col, key_exprs, attributes) in _ENTRY_SPECS.items()
        for name in ["exists", *attributes.split()]
        if state == "new" or relation != "table_tags"
    ]


_STATES = {"old": "depot", "new": "depot", "replica": "depot_new"}
_ALL_STATES = [
    query for state in _STATES.items() for query in _attribute_rows_sql(*state)
]
_ATTRIBUTE_VALUES = f"""
    SELECT {_ENTRY_KEY}, attribute, max(value) FILTER (state = 'old') AS old_value,
           max(value) FILTER (state = 'new') AS new_value, max(value) FILTER (state = 'replica') AS replica_value
    FROM ({" UNION ALL ".join(_ALL_STATES)}) AS cells(state, {_ENTRY_KEY}, attribute, value) GROUP BY ALL"""

COMPARE_TWO_BACKUPS = f"""
WITH cells AS (
    SELECT *, bool_or(attribute = 'exists' AND old_value = new_value) OVER (PARTITION BY {_ENTRY_KEY}) AS in_both
    FROM ({_ATTRIBUTE_VALUES}) QUALIFY old_value IS DISTINCT FROM new_value)
SELECT {_ENTRY_KEY}, 'CHANGED' AS change, attribute, old_value, new_value FROM cells WHERE in_both
UNION ALL
SELECT {_ENTRY_KEY}, if(old_value IS NULL, 'ADDED', 'REMOVED'), NULL, NULL, NULL FROM cells WHERE attribute = 'exists'
"""

_NORMALIZED_VALUES = ", ".join(
    f"if(attribute = 'view_definition', replace({name}, 'depot_new.', 'depot.'), {name}) AS {name}"
    for name in ("old_value", "new_value", "replica_value")
)

CATCH_UP_REPLICA = f"""
WITH cells AS (
    SELECT * REPLACE (if(relation = 'privileges', item[:-6], item) AS item, {_NORMALIZED_VALUES})
    FROM ({_ATTRIBUTE_VALUES})
    WHERE schema_name IS DISTINCT FROM 'information_schema' AND relation <> 'table_tags'
      AND (relation <> 'privileges' OR ends_with(item, '|NONE'))
      AND attribute NOT IN ('unique_constraint_catalog', 'storage_sub_directory', 'ordinal_position')
), lost AS (
    FROM cells WHERE attribute = 'exists' AND old_value IS NOT NULL AND replica_value IS NULL)
SELECT *, CASE WHEN replica_value IS NOT DISTINCT FROM new_value THEN 'DONE'
               WHEN EXISTS (FROM lost WHERE lost.schema_name = cells.schema_name AND (lost.relation = 'schemata'
                            OR lost.relation = 'tables' AND lost.table_name = cells.table_name)) THEN 'NO_TARGET'
               WHEN replica_value IS NOT DISTINCT FROM old_value THEN 'APPLY' ELSE 'CONFLICT' END AS status
FROM cells WHERE old_value IS DISTINCT FROM new_value
"""
