"""Independent DuckDB SQL reference queries for the expected backup results under the default settings."""

from snapdiff.sources.sql import LATER

# Maps each metadata relation to its catalog name column.
CATALOG_COLUMNS = {
    "meta_catalogs": "catalog_name",
    "meta_schemata": "catalog_name",
    "meta_tables": "table_catalog",
    "meta_views": "table_catalog",
    "meta_columns": "table_catalog",
    "meta_privileges": "catalog_name",
    "meta_constraints": "constraint_catalog",
}

# CTEs shared by the reference queries of all packages.
COMMON_CTES = """
latest AS (
    SELECT * FROM ddl_captures
    QUALIFY row_number() OVER (
        PARTITION BY table_catalog, table_schema, table_name ORDER BY captured_at DESC, capture_id DESC) = 1
), located AS (
    SELECT table_catalog, table_schema, table_name,
           arg_min(data_type, line_no) AS first_location, arg_max(data_type, line_no) AS location
    FROM describe_rows WHERE col_name = 'Location' GROUP BY ALL
), looked_up AS (
    SELECT t.*, first_location, location, ddl, error, first_location IS NOT NULL AND ddl IS NOT NULL AS captured
    FROM meta_tables t
    LEFT JOIN located USING (table_catalog, table_schema, table_name)
    LEFT JOIN latest USING (table_catalog, table_schema, table_name)
    WHERE table_catalog = 'depot' AND table_type = 'EXTERNAL' AND data_source_format <> 'UNITY_CATALOG'
), restorable AS (
    SELECT * FROM looked_up WHERE captured AND table_schema <> 'information_schema'
), source_objects AS (
    SELECT * FROM meta_tables WHERE table_catalog = 'depot' AND table_schema <> 'information_schema'
), replica_objects AS (
    SELECT * FROM meta_tables WHERE table_catalog = 'depot_new' AND table_schema <> 'information_schema'
)"""


def ascii_lower(expr: str) -> str:
    """Return a SQL expression that lowercases only the ASCII letters in `expr`."""
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def split_lines(expr: str) -> str:
    """Return a SQL expression that splits `expr` into an array of lines."""
    line_break_pattern = r"(\r\n|[\x0a-\x0d\x1c-\x1e\x{85}\x{2028}\x{2029}])"
    return f"regexp_split_to_array(regexp_replace({expr}, '{line_break_pattern}$', ''), '{line_break_pattern}')"


BACKUP_CATALOG = f"""
WITH {COMMON_CTES}
SELECT table_catalog, table_schema, table_name, t.table_type, t.data_source_format, t.table_owner,
       CASE WHEN captured THEN first_location WHEN NOT captured THEN 'ERROR' ELSE t.storage_sub_directory END
           AS storage_sub_directory,
       CASE WHEN captured THEN ddl WHEN captured IS NULL THEN 'None' END AS ddl
FROM meta_tables t LEFT JOIN looked_up USING (table_catalog, table_schema, table_name)
WHERE table_catalog = 'depot'
"""

BACKUP_VIEW_DEFINITIONS = f"""
WITH {COMMON_CTES}
SELECT table_catalog, table_schema, table_name, view_definition, if(capture_id IS NULL, 'None', ddl) AS ddl
FROM meta_views LEFT JOIN latest USING (table_catalog, table_schema, table_name)
WHERE table_catalog = 'depot'
"""

BACKUP_ALL_CATALOGS = " UNION ALL ".join(
    f"""SELECT catalog_name, '{relation}' AS relation,
               (SELECT count(*) FROM {relation} r WHERE r.{catalog_column} = c.catalog_name) AS n_rows
        FROM meta_catalogs c""" for relation, catalog_column in CATALOG_COLUMNS.items()
)

_SOURCE_COUNTS = " UNION ALL ".join(
    f"SELECT '{relation}' AS relation, count(*) AS n FROM {relation} WHERE {catalog_column} = 'depot'"
    for relation, catalog_column in CATALOG_COLUMNS.items()
)

AUDIT_BACKUP = f"""
WITH {COMMON_CTES}
SELECT relation, n AS n_recorded, n AS n_found, 'INTACT' AS status
FROM ({_SOURCE_COUNTS} UNION ALL SELECT 'capture_failures', count(*) FROM looked_up WHERE NOT captured)
"""

BACKUP_LEGACY_VIEWS = (
    "SELECT view_schema, view_name, ddl FROM legacy_views WHERE NOT is_temporary"
)

CAPTURE_FAILURES = f"""
WITH {COMMON_CTES}
SELECT table_schema, table_name, table_owner, location IS NULL AS no_location, ddl IS NULL AS no_definition, error
FROM looked_up WHERE NOT captured
"""

TABLE_DETAILS = """
WITH lines AS (
    SELECT *,
           line_no > min(line_no) FILTER (col_name = '# Detailed Table Information') OVER answer AS is_detail,
           coalesce(line_no < min(line_no) FILTER (col_name = '' OR col_name LIKE '#%') OVER answer, true) AS is_column
    FROM (SELECT DISTINCT * FROM describe_rows)
    WINDOW answer AS (PARTITION BY table_catalog, table_schema, table_name)
)
SELECT table_catalog, table_schema, table_name,
       arg_min(data_type, line_no) FILTER (is_detail AND col_name = 'Type') AS table_type,
       arg_min(data_type, line_no) FILTER (is_detail AND col_name = 'Location') AS location,
       arg_min(data_type, line_no) FILTER (is_detail AND col_name = 'Provider') AS provider,
       arg_min(data_type, line_no) FILTER (is_detail AND col_name = 'Owner') AS owner,
       count(*) FILTER (is_column) AS n_columns
FROM lines GROUP BY ALL
"""

MERGE_SOURCE_CONFLICTS = """
SELECT table_catalog, table_schema, table_name, count(*) AS n_rows, count(DISTINCT capture_id) AS n_captures,
       count(DISTINCT ddl) AS n_definitions, count(DISTINCT capture_id) FILTER (captured_at = last_at) > 1 AS tied
FROM (SELECT *, max(captured_at) OVER (PARTITION BY table_catalog, table_schema, table_name) AS last_at
      FROM ddl_captures)
GROUP BY ALL HAVING count(*) > 1
"""

ORPHAN_METADATA = """
WITH mentions AS (
    SELECT 'ORPHAN_COLUMNS' AS problem, table_catalog, table_schema, table_name FROM meta_columns
    UNION ALL SELECT 'ORPHAN_VIEW', table_catalog, table_schema, table_name FROM meta_views
    UNION ALL SELECT 'ORPHAN_GRANTS', catalog_name, schema_name, table_name FROM meta_privileges
              WHERE object_type = 'TABLE'
    UNION ALL SELECT 'ORPHAN_CONSTRAINTS', constraint_catalog, constraint_schema, table_name FROM meta_constraints
), marked AS (
    SELECT * FROM mentions ANTI JOIN meta_tables USING (table_catalog, table_schema, table_name)
    UNION ALL SELECT 'NO_COLUMNS', table_catalog, table_schema, table_name
              FROM meta_tables ANTI JOIN meta_columns USING (table_catalog, table_schema, table_name)
    UNION ALL SELECT 'NO_SCHEMA', table_catalog, table_schema, table_name
              FROM meta_tables ANTI JOIN meta_schemata ON catalog_name = table_catalog AND schema_name = table_schema
    UNION ALL SELECT 'NO_VIEW_ROW', table_catalog, table_schema, table_name
              FROM meta_tables ANTI JOIN meta_views USING (table_catalog, table_schema, table_name)
              WHERE table_type = 'VIEW'
)
SELECT *, count(*) AS n_rows FROM marked GROUP BY ALL
"""


def _latest_successful_captures_sql(condition: str) -> str:
    return f"""(
    SELECT * FROM ddl_captures WHERE ddl IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (
        PARTITION BY table_catalog, table_schema, table_name ORDER BY captured_at DESC, capture_id DESC) = 1)"""


INCREMENTAL_DEFINITION_BACKUP = f"""
SELECT table_catalog, table_schema, table_name,
       if(o.ddl IS NULL OR o.ddl <> n.ddl, n.capture_id, o.capture_id) AS capture_id,
       coalesce(n.ddl, o.ddl) AS ddl,
       CASE WHEN o.ddl IS NULL THEN 'INSERTED' WHEN o.ddl <> n.ddl THEN 'UPDATED' ELSE 'UNCHANGED' END AS change
FROM {_latest_successful_captures_sql("captured_at < TIMESTAMP '2025-06-16'")} o
FULL JOIN {_latest_successful_captures_sql("captured_at >= TIMESTAMP '2025-06-16'")} n USING (table_catalog, table_schema, table_name)
"""

DEFINITION_HISTORY = """
WITH marked AS (
    SELECT *, ddl IS DISTINCT FROM lag(ddl) OVER (
                  PARTITION BY table_catalog, table_schema, table_name ORDER BY captured_at, capture_id) AS starts
    FROM (SELECT DISTINCT * FROM ddl_captures WHERE ddl IS NOT NULL)
), numbered AS (
    SELECT *, (sum(starts::INT) OVER (
        PARTITION BY table_catalog, table_schema, table_name ORDER BY captured_at, capture_id))::INT AS version
    FROM marked
), versions AS (
    SELECT table_catalog, table_schema, table_name, version, ddl, min(captured_at) AS valid_from, count(*) AS n_captures
    FROM numbered GROUP BY ALL
)
SELECT table_catalog, table_schema, table_name, version, valid_from,
       lead(valid_from) OVER (PARTITION BY table_catalog, table_schema, table_name ORDER BY version) AS valid_to,
       n_captures, ddl
FROM versions
"""

DEFINITION_LINE_CHANGES = f"""
WITH steps AS (
    SELECT table_catalog, table_schema, table_name, version, valid_from AS changed_at, ddl,
           lag(ddl) OVER (PARTITION BY table_catalog, table_schema, table_name ORDER BY version) AS earlier
    FROM ({DEFINITION_HISTORY}) QUALIFY earlier IS NOT NULL
), old_lines AS (
    SELECT * EXCLUDE (ddl, earlier), unnest({split_lines("earlier")}) AS line FROM steps
), new_lines AS (
    SELECT * EXCLUDE (ddl, earlier), unnest({split_lines("ddl")}) AS line FROM steps
)
SELECT *, count(*) AS n FROM (
    SELECT *, 'ADDED' AS change FROM (FROM new_lines EXCEPT ALL FROM old_lines)
    UNION ALL SELECT *, 'REMOVED' FROM (FROM old_lines EXCEPT ALL FROM new_lines)
) GROUP BY ALL
"""

DEFINITIONS_AS_OF = f"""
SELECT table_schema, table_name, o.captured_at, o.ddl, o.ddl <> n.ddl AS changed_since
FROM {_latest_successful_captures_sql("captured_at <= TIMESTAMP '2025-06-20'")} o
JOIN {_latest_successful_captures_sql("table_catalog = 'depot'")} n USING (table_catalog, table_schema, table_name)
"""

OUTDATED_DEFINITIONS = f"""
WITH {COMMON_CTES}
SELECT table_schema, table_name, table_type, captured_at, greatest(created, last_altered) AS changed_at,
       date_sub('hour', captured_at, changed_at) AS hours_behind
FROM source_objects LEFT JOIN {_latest_successful_captures_sql("true")} USING (table_catalog, table_schema, table_name)
WHERE (captured_at >= changed_at) IS NOT TRUE
"""


def _profile_sql(relation: str, source_sql: str) -> str:
    def aggregate_per_column(agg_expr: str) -> str:
        return f"unnest((SELECT list_value(*COLUMNS(*)) FROM (SELECT {agg_expr} FROM saved)))"

    return f"""(
    WITH saved AS (FROM {source_sql} WHERE #1 = 'depot'), names AS (SELECT list(column_name) AS l FROM (DESCRIBE FROM {source_sql}))
    SELECT '{relation}' AS relation, unnest(l) AS column_name, generate_subscripts(l, 1) - 1 AS ordinal_position,
           (SELECT count(*) FROM saved) AS n_rows, {aggregate_per_column("count(COLUMNS(*))")} AS n_filled,
           {aggregate_per_column("count(DISTINCT COLUMNS(*))")} AS n_distinct
    FROM names)"""


_PROFILES = [
    _profile_sql("table_rows", "table_rows"),
    *(_profile_sql(f"later_{name}", source_sql) for name, source_sql in LATER.items()),
]

BACKUP_IN_FORMAT = f"""
SELECT unnest(['parquet', 'orc', 'json']) AS storage_format, * FROM ({" UNION ALL ".join(_PROFILES)})
"""
