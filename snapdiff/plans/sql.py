"""Independent DuckDB SQL reference implementations of the script queries, assuming the default settings."""

from snapdiff.backup.sql import COMMON_CTES, ascii_lower, split_lines
from snapdiff.drift.sql import TABLE_PROPERTY_CHANGES


def _backtick_quote(name: str) -> str:
    return f"'`' || replace({name}, '`', '``') || '`'"


def _quote_identifier(name: str) -> str:
    return rf"if(regexp_full_match({name}, '[A-Za-z_]\w*'), {name}, {_backtick_quote(name)})"


def _quote_literal(text: str) -> str:
    return rf"chr(39) || replace(replace({text}, '\', '\\'), chr(39), '\' || chr(39)) || chr(39)"


LITERAL_REWRITE = """split_part(
    replace(replace(ddl, 'depot.', 'depot_new.'), 'CREATE TABLE', 'CREATE TABLE IF NOT EXISTS'), 'TBLPROPERTIES', 1)"""

_COMMENT = f"coalesce(' COMMENT ' || {_quote_literal('comment')}, '')"

_GRANTS = """
grants AS (
    SELECT DISTINCT catalog_name, object_type, grantee, privilege_type,
           CASE object_type WHEN 'CATALOG' THEN 'depot_new'
                            WHEN 'SCHEMA' THEN 'depot_new.' || schema_name
                            WHEN 'TABLE' THEN 'depot_new.' || schema_name || '.' || table_name END AS object_name
    FROM meta_privileges
    WHERE inherited_from = 'NONE' AND grantor IS DISTINCT FROM 'System user' AND object_name IS NOT NULL
      AND NOT (object_type = 'SCHEMA' AND privilege_type = 'CREATE_VIEW')
)"""

PREPARE_TEST_CATALOG = "SELECT id, name, age, year, month FROM table_rows"

RESTORE_NAMESPACES = f"""
SELECT 1 AS step, 'depot_new' AS object_name,
       'CREATE CATALOG IF NOT EXISTS depot_new MANAGED LOCATION ''s3://standby.example''' || {_COMMENT} AS statement
FROM meta_catalogs WHERE catalog_name = 'depot'
UNION ALL
SELECT 2, 'depot_new.' || schema_name, 'CREATE SCHEMA IF NOT EXISTS depot_new.' || schema_name || {_COMMENT}
FROM meta_schemata WHERE catalog_name = 'depot' AND schema_name NOT IN ('information_schema', 'default')
"""

RESTORE_GRANTS = f"""
WITH {_GRANTS}
SELECT object_type, object_name, grantee, privilege_type,
       concat_ws(' ', 'GRANT', privilege_type, 'ON', object_type, object_name, 'TO', {_backtick_quote("grantee")}) AS statement
FROM grants WHERE catalog_name = 'depot'
"""

RESTORE_OWNERS = f"""
WITH {COMMON_CTES}, owned AS (
    SELECT 'CATALOG' AS object_type, 'depot_new' AS object_name, catalog_owner AS owner
    FROM meta_catalogs WHERE catalog_name = 'depot'
    UNION ALL SELECT 'SCHEMA', 'depot_new.' || schema_name, schema_owner
    FROM meta_schemata WHERE catalog_name = 'depot' AND schema_name NOT IN ('information_schema', 'default')
    UNION ALL SELECT 'TABLE', 'depot_new.' || table_schema || '.' || table_name, table_owner FROM restorable
)
SELECT *, concat_ws(' ', 'ALTER', object_type, object_name, 'SET OWNER to', {_backtick_quote("owner")}) AS statement
FROM owned WHERE owner IS NOT NULL
"""

RESTORE_TABLE_DEFINITIONS = f"""
WITH {COMMON_CTES}
SELECT table_schema, table_name, {LITERAL_REWRITE} AS statement,
       coalesce(array_to_string(list_filter(
           {split_lines("statement")}, lambda line: NOT contains(line, 'LOCATION ''')), chr(10)), '') AS test_statement
FROM restorable
"""

TEARDOWN_CATALOG = f"""
WITH {COMMON_CTES}, doomed AS (
    SELECT *, 'depot_new.' || table_schema || '.' || table_name AS n FROM replica_objects WHERE table_type <> 'VIEW'
), refused AS (
    SELECT * FROM statement_log WHERE statement_type = 'DROP_TABLE' AND contains(error, 'PERMISSION_DENIED')
)
SELECT 1 AS step, n AS object_name, 'ALTER TABLE ' || n || ' SET OWNER TO `restore_runner`' AS statement
FROM doomed SEMI JOIN refused USING (table_catalog, table_schema, table_name)
UNION ALL SELECT 2, n, 'DROP TABLE IF EXISTS ' || n FROM doomed
UNION ALL SELECT 3, 'depot_new.' || schema_name, 'DROP SCHEMA IF EXISTS depot_new.' || schema_name || ' CASCADE'
FROM meta_schemata WHERE catalog_name = 'depot_new' AND schema_name <> 'information_schema'
UNION ALL SELECT 4, 'depot_new', 'DROP CATALOG depot_new'
"""

# Adjacent references never share a boundary character, so a single pass that consumes it still matches them all.
_CATALOG_REFERENCE_PATTERN = r"(?i)(^|[^\w./])(?:(`)depot(`)|depot)\."
_CATALOG_REPLACEMENT = r"\1\2depot_new\3."
_SEGMENT_PATTERN = r"(?s)''(?:[^''\\]|\\.?)*''?|[^'']+"

RETARGET_DEFINITIONS_SAFELY = f"""
WITH {COMMON_CTES}
SELECT table_schema, table_name,
       coalesce(array_to_string(list_transform(
           regexp_extract_all(ddl, '{_SEGMENT_PATTERN}'),
           lambda piece: if(piece[1] = '''', piece, regexp_replace(piece, '{_CATALOG_REFERENCE_PATTERN}', '{_CATALOG_REPLACEMENT}', 'g'))
       ), ''), '') AS statement,
       ((length(statement) - length(ddl)) // length('_new'))::INT AS n_replaced
FROM latest WHERE table_catalog = 'depot' AND ddl IS NOT NULL
"""

REWRITE_HAZARDS = rf"""
WITH {COMMON_CTES}, tested AS (
    SELECT table_schema, table_name, unnest([
        if(regexp_matches(ddl, '\wdepot\.'), 'LONGER_NAME', NULL),
        if(contains(ddl, '/depot.'), 'IN_PATH', NULL),
        if(contains(ddl, '`depot`.'), 'QUOTED_NAME', NULL),
        if(contains(ddl, 'CREATE TABLE IF NOT EXISTS'), 'DOUBLED_CLAUSE', NULL),
        if(contains(ddl, 'TBLPROPERTIES') AND ddl[instr(ddl, 'TBLPROPERTIES') - 1] <> chr(10), 'EARLY_CUT', NULL),
        if(regexp_matches(ddl, '[^\n]LOCATION '''), 'LOST_LINE', NULL)]) AS hazard
    FROM latest WHERE table_catalog = 'depot' AND starts_with(ddl, 'CREATE TABLE')
)
SELECT * FROM tested WHERE hazard IS NOT NULL
"""

RESTORE_VIEW_DEFINITIONS = f"""
WITH {COMMON_CTES}
SELECT table_schema, table_name, if(ddl IS NULL, 'NO_DEFINITION', 'READY') AS status,
       regexp_replace(regexp_replace(ddl, '{_CATALOG_REFERENCE_PATTERN}', '{_CATALOG_REPLACEMENT}', 'g'),
                      '^CREATE VIEW (IF NOT EXISTS )?', 'CREATE VIEW IF NOT EXISTS ') AS statement
FROM meta_views LEFT JOIN latest USING (table_catalog, table_schema, table_name)
WHERE table_catalog = 'depot' AND table_schema <> 'information_schema'
"""

CONVERT_LEGACY_VIEWS = rf"""
SELECT view_schema, view_name,
       regexp_replace(ddl, '(?i)(\b(?:view|from|join)[ \t\r\n]+)([\w`]*\.[\w`]*(?:[^\w`.]|$))', '\1depot_new.\2', 'g')
           AS statement,
       EXISTS (SELECT 1 FROM meta_tables WHERE table_catalog = 'depot_new'
               AND {ascii_lower("table_schema")} = {ascii_lower("view_schema")}
               AND {ascii_lower("table_name")} = {ascii_lower("view_name")}) AS name_taken
FROM legacy_views WHERE NOT is_temporary
"""

CLONE_MANAGED_SCRIPT = f"""
WITH {COMMON_CTES}, managed AS (
    SELECT *, 'depot_new.' || table_schema || '.' || table_name AS n,
           's3://managed.example/' || storage_sub_directory AS folder
    FROM source_objects WHERE table_type = 'MANAGED'
)
SELECT table_schema, table_name,
       'CREATE OR REPLACE TABLE ' || n || ' CLONE delta.' || {_backtick_quote("folder")} AS clone_statement,
       if(folder IS NULL, NULL, 'ALTER TABLE ' || n || ' SET OWNER to ' || {_backtick_quote("table_owner")}) AS owner_statement
FROM managed
"""

RENDER_COLUMN_LISTS = f"""
SELECT table_catalog, table_schema, table_name, count(column_name) AS n_columns,
       string_agg({_backtick_quote("column_name")} || ' ' || full_data_type || if(is_nullable = 'NO', ' NOT NULL', ''), ', '
                  ORDER BY ordinal_position, column_name) AS column_list,
       string_agg({_backtick_quote("column_name")}, ', ' ORDER BY partition_index, column_name)
           FILTER (partition_index IS NOT NULL) AS partition_list
FROM meta_tables LEFT JOIN meta_columns USING (table_catalog, table_schema, table_name)
WHERE table_schema <> 'information_schema' AND table_type <> 'VIEW'
GROUP BY ALL
"""

GRANT_REPAIR_SCRIPT = f"""
WITH {_GRANTS}, present AS (
    SELECT 'CATALOG' AS object_type, 'depot_new' AS object_name
    UNION SELECT 'SCHEMA', 'depot_new.' || schema_name FROM meta_schemata WHERE catalog_name = 'depot_new'
    UNION SELECT 'TABLE', 'depot_new.' || table_schema || '.' || table_name FROM meta_tables
          WHERE table_catalog = 'depot_new'
), one_sided AS (
    SELECT if(min(catalog_name) = 'depot', 'GRANT', 'REVOKE') AS action,
           object_type, object_name, grantee, privilege_type
    FROM grants JOIN present USING (object_type, object_name)
    WHERE catalog_name IN ('depot', 'depot_new') GROUP BY ALL HAVING count(*) = 1
)
SELECT *, concat_ws(' ', action, privilege_type, 'ON', object_type, object_name, if(action = 'GRANT', 'TO', 'FROM'),
                    {_backtick_quote("grantee")}) AS statement
FROM one_sided
"""

TABLE_REPAIR_SCRIPT = f"""
WITH {COMMON_CTES}, shared AS (
    SELECT table_schema, table_name, o AS was, n AS now,
           'depot_new.' || table_schema || '.' || table_name AS object_name,
           'depot_new.' || {_quote_identifier("table_schema")} || '.' || {_quote_identifier("table_name")} AS t
    FROM source_objects o JOIN replica_objects n USING (table_schema, table_name)
    WHERE o.table_type <> 'VIEW' AND n.table_type <> 'VIEW'
), columns AS (
    SELECT object_name, t, {_backtick_quote("column_name")} AS c, o, n
    FROM shared JOIN (FROM meta_columns WHERE table_catalog = 'depot') o USING (table_schema, table_name)
    LEFT JOIN (FROM meta_columns WHERE table_catalog = 'depot_new') n USING (table_schema, table_name, column_name)
), evidence AS (
    SELECT table_schema, table_name, regexp_extract(ddl, '(?s).*TBLPROPERTIES [(](.*)', 1) AS defined,
           arg_max(col_name, line_no) <> '# Detailed Table Information' AS is_whole
    FROM describe_rows JOIN latest USING (table_catalog, table_schema, table_name)
    WHERE table_catalog = 'depot' AND col_name IN ('# Detailed Table Information', 'Owner', 'Table Properties')
    GROUP BY ALL
)
SELECT 1 AS step, 'ADD_COLUMN' AS action, object_name,
       concat_ws(' ', 'ALTER TABLE', t, 'ADD COLUMN', c, o.full_data_type) AS statement
FROM columns WHERE n.table_catalog IS NULL
UNION ALL
SELECT 2, 'DEFAULT', object_name,
       concat_ws(' ', 'ALTER TABLE', t, 'ALTER COLUMN', c, coalesce('SET DEFAULT ' || o.column_default, 'DROP DEFAULT'))
FROM columns WHERE o.column_default IS DISTINCT FROM n.column_default
UNION ALL
SELECT 3, 'NULLABILITY', object_name,
       concat_ws(' ', 'ALTER TABLE', t, 'ALTER COLUMN', c, if(o.is_nullable = 'NO', 'SET', 'DROP'), 'NOT NULL')
FROM columns WHERE o.is_nullable <> n.is_nullable
UNION ALL
SELECT 4, 'PROPERTY', object_name, 'ALTER TABLE ' || t || if(
           change = 'ADDED',
           ' UNSET TBLPROPERTIES IF EXISTS (' || {_quote_literal("property")} || ')',
           ' SET TBLPROPERTIES (' || {_quote_literal("property")} || ' = ' || {_quote_literal("old_value")} || ')')
FROM shared JOIN ({TABLE_PROPERTY_CHANGES}) USING (table_schema, table_name)
JOIN evidence USING (table_schema, table_name)
WHERE if(change = 'ADDED', is_whole AND NOT contains(defined, {_quote_literal("property")} || ' = '),
         contains(defined, {_quote_literal("property")} || ' = ' || {_quote_literal("old_value")}))
UNION ALL
SELECT 5, 'COMMENT', object_name, 'COMMENT ON TABLE ' || t || ' IS ' || coalesce({_quote_literal("was.comment")}, 'NULL')
FROM shared WHERE was.comment IS DISTINCT FROM now.comment
UNION ALL
SELECT 6, 'OWNER', object_name, 'ALTER TABLE ' || t || ' SET OWNER to ' || {_backtick_quote("was.table_owner")}
FROM shared WHERE was.table_owner IS NOT NULL AND was.table_owner IS DISTINCT FROM now.table_owner
"""

RESTORE_READINESS = f"""
WITH {COMMON_CTES}
SELECT table_schema, table_name,
       CASE WHEN table_type <> 'EXTERNAL' THEN 'NOT_EXTERNAL'
            WHEN data_source_format = 'UNITY_CATALOG' THEN 'FOREIGN'
            WHEN data_source_format IS NULL THEN 'NO_FORMAT'
            WHEN location IS NULL THEN 'NO_LOCATION'
            WHEN ddl IS NULL THEN 'NO_DEFINITION'
            WHEN table_schema <> 'default'
                 AND table_schema NOT IN (SELECT schema_name FROM meta_schemata WHERE catalog_name = 'depot')
                THEN 'NO_SCHEMA'
            ELSE 'READY' END AS status
FROM source_objects
LEFT JOIN located USING (table_catalog, table_schema, table_name)
LEFT JOIN latest USING (table_catalog, table_schema, table_name)
"""

REQUIRED_STORAGE_ROOTS = f"""
WITH {COMMON_CTES}
SELECT nullif(regexp_extract(location, '(?s)^.*?://[^/]*'), '') AS root,
       count(*) AS n_tables, count(DISTINCT table_schema) AS n_schemas
FROM looked_up WHERE table_schema <> 'information_schema' GROUP BY ALL
"""

REQUIRED_PRINCIPALS = """
WITH roles AS (
    SELECT catalog_name, NULL AS schema_name, catalog_owner AS principal, true AS owns FROM meta_catalogs
    UNION ALL SELECT catalog_name, schema_name, schema_owner, true FROM meta_schemata
    UNION ALL SELECT table_catalog, table_schema, table_owner, true FROM meta_tables
    UNION ALL SELECT catalog_name, schema_name, grantee, false FROM (
        SELECT DISTINCT catalog_name, object_type, schema_name, table_name, privilege_type, grantee
        FROM meta_privileges WHERE inherited_from = 'NONE' AND grantor IS DISTINCT FROM 'System user')
)
SELECT principal, count(*) FILTER (catalog_name = 'depot' AND owns) AS n_owned,
       count(*) FILTER (catalog_name = 'depot' AND NOT owns) AS n_grants,
       bool_or(catalog_name = 'depot_new') AS in_replica
FROM roles WHERE principal IS NOT NULL AND schema_name IS DISTINCT FROM 'information_schema'
GROUP BY principal HAVING bool_or(catalog_name = 'depot')
"""

OVERLAPPING_LOCATIONS = f"""
WITH {COMMON_CTES}, folders AS (
    SELECT table_schema, table_name, rtrim(location, '/') AS folder
    FROM meta_tables JOIN located USING (table_catalog, table_schema, table_name)
    WHERE table_catalog = 'depot' AND table_type = 'EXTERNAL' AND contains(folder, '://')
)
SELECT a.table_schema, a.table_name, a.folder AS location,
       count(*) FILTER (a.folder = b.folder) - 1 AS n_same,
       count(*) FILTER (starts_with(a.folder, b.folder || '/')) AS n_enclosing,
       count(*) FILTER (starts_with(b.folder, a.folder || '/')) AS n_inside
FROM folders a JOIN folders b ON regexp_extract(a.folder, '://[^/]*') = regexp_extract(b.folder, '://[^/]*')
GROUP BY ALL HAVING n_same + n_enclosing + n_inside > 0
"""
