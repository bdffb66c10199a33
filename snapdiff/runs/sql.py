"""Independent DuckDB SQL reference implementations of the log queries, using the default settings."""

from snapdiff.backup.sql import COMMON_CTES
from snapdiff.dependencies.sql import DEPENDENCY_CTES, shortest_paths_sql
from snapdiff.plans.sql import LITERAL_REWRITE

RESTORE_RUN_SUMMARY = """
WITH ranked AS (
    SELECT *, count(duration_ms) OVER (pass ORDER BY duration_ms) * 100 >= count(duration_ms) OVER pass * 95 AS enough
    FROM (SELECT DISTINCT * FROM statement_log) WINDOW pass AS (PARTITION BY run_id, statement_type, attempt)
)
SELECT run_id, statement_type, attempt, count(*) AS n_statements, count(error) AS n_failed,
       count(DISTINCT (table_catalog, table_schema, table_name)) AS n_tables, sum(duration_ms)::BIGINT AS total_ms,
       min(duration_ms) FILTER (enough) AS p95_ms, min(started_at) AS first_at, max(started_at) AS last_at
FROM ranked GROUP BY ALL
"""

ERROR_PATTERNS = r"""
SELECT statement_type,
       regexp_replace(regexp_replace(regexp_extract(error, '^[^\r\n]*'), '`[^`]*`|''[^'']*''', '?', 'g'),
                      '[0-9]+', '#', 'g') AS pattern,
       count(DISTINCT statement_id) AS n_statements,
       count(DISTINCT (table_catalog, table_schema, table_name)) AS n_tables,
       count(DISTINCT statement_id) FILTER (contains(error, 'PERMISSION_DENIED')) AS n_denied
FROM statement_log WHERE error IS NOT NULL GROUP BY ALL
"""

RESTORE_ERROR_TABLE = f"""
WITH {COMMON_CTES}, first_failures AS (
    FROM statement_log WHERE statement_type = 'CREATE_TABLE' AND attempt = 0 AND error IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, table_catalog, table_schema, table_name ORDER BY started_at, statement_id) = 1
), recoveries AS (
    SELECT run_id, table_catalog, table_schema, table_name, min(attempt) AS recovered_attempt FROM statement_log
    WHERE statement_type = 'CREATE_TABLE' AND attempt BETWEEN 1 AND 4 AND error IS NULL GROUP BY ALL
), rewritten AS (
    SELECT table_schema, table_name, {LITERAL_REWRITE} AS ddl FROM latest
    WHERE table_catalog = 'depot' AND ddl IS NOT NULL
)
SELECT run_id, table_catalog, table_schema, table_name, error,
       contains(error, 'PERMISSION_DENIED') AS permission_denied, ddl, recovered_attempt
FROM first_failures
LEFT JOIN recoveries USING (run_id, table_catalog, table_schema, table_name)
LEFT JOIN rewritten USING (table_schema, table_name)
"""

RESUME_RESTORE = f"""
WITH {COMMON_CTES}, sent AS (
    SELECT DISTINCT table_schema, table_name, started_at, statement_id, statement_type, error IS NULL AS worked
    FROM statement_log WHERE table_catalog = 'depot_new' AND statement_type IN ('CREATE_TABLE', 'DROP_TABLE')
)
SELECT table_schema, table_name,
       coalesce(last(if(worked, 'DROPPED', 'FAILED') ORDER BY started_at, statement_id)
                    FILTER (statement_type = 'CREATE_TABLE'), 'NOT_TRIED') AS state,
       count(*) FILTER (statement_type = 'CREATE_TABLE' AND NOT worked) AS n_failed
FROM restorable LEFT JOIN sent USING (table_schema, table_name) GROUP BY ALL
HAVING last(statement_type ORDER BY started_at, statement_id) FILTER (worked) IS DISTINCT FROM 'CREATE_TABLE'
"""

RESTORE_ROOT_CAUSES = f"""
WITH RECURSIVE {DEPENDENCY_CTES}, outcomes AS (
    SELECT ['depot', table_schema, table_name] AS node, last(error ORDER BY started_at, statement_id) AS error
    FROM statement_log WHERE table_catalog = 'depot_new' AND statement_type = 'CREATE_TABLE' GROUP BY ALL
), failed AS (
    SELECT node FROM outcomes WHERE error IS NOT NULL
), waits AS (
    FROM key_links WHERE a <> b AND b[1] = 'depot' AND a IN (FROM failed)
                     AND b NOT IN (SELECT node FROM outcomes WHERE error IS NULL)
), {shortest_paths_sql("waits", "waits")}, causes AS (
    FROM (FROM distances UNION ALL SELECT node, node, 0 FROM failed) WHERE b NOT IN (SELECT a FROM waits)
    QUALIFY row_number() OVER (PARTITION BY a ORDER BY hops, b) = 1
)
SELECT f.node[2] AS table_schema, f.node[3] AS table_name, b[2] AS cause_schema, b[3] AS cause_table,
       hops AS distance, error AS cause_error
FROM failed f LEFT JOIN causes ON a = f.node LEFT JOIN outcomes o ON o.node = b
"""
