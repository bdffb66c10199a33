"""DuckDB batch queries that reproduce the final results of the streaming queries under the default settings."""

from snapdiff.data.sql import ROW_COUNT_CHECK, SURPLUS_ROWS

STREAM_DEFINITION_BACKUP = """
SELECT table_catalog, table_schema, table_name,
       last(c.capture_id ORDER BY c.captured_at, c.capture_id) FILTER (c.ddl IS NOT NULL) AS capture_id,
       max(c.captured_at) FILTER (c.ddl IS NOT NULL) AS captured_at,
       last(c.ddl ORDER BY c.captured_at, c.capture_id) FILTER (c.ddl IS NOT NULL) AS ddl,
       last(c.ddl IS NULL ORDER BY c.captured_at, c.capture_id) AS stale
FROM ddl_captures c GROUP BY ALL
"""

STREAM_RESTORE_PROGRESS = """
SELECT run_id, statement_type, date_trunc('hour', started_at) AS hour_start, count(*) AS n_statements,
       count(error) AS n_failed, count(*) FILTER (contains(error, 'PERMISSION_DENIED')) AS n_denied,
       coalesce(sum(duration_ms), 0)::BIGINT AS total_ms
FROM (SELECT DISTINCT * FROM statement_log) GROUP BY ALL
"""

STREAM_OPEN_FAILURES = """
WITH still_open AS (
    FROM (SELECT DISTINCT * FROM statement_log WHERE statement_type = 'CREATE_TABLE')
    QUALIFY bool_and(error IS NOT NULL) OVER (
        PARTITION BY table_catalog, table_schema, table_name ORDER BY started_at DESC, statement_id DESC)
)
SELECT table_catalog, table_schema, table_name, count(*) AS n_failures, min(started_at) AS failing_since,
       last(error ORDER BY started_at, statement_id) AS last_error
FROM still_open GROUP BY ALL
"""

STREAM_TABLE_COPY = """
SELECT table_schema, table_name, year, month, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       max(updated_at) AS last_updated
FROM table_rows WHERE table_catalog = 'depot' GROUP BY ALL
"""

STREAM_ROW_DRIFT = f"""
SELECT table_schema, table_name, n_source, n_replica,
       count(*) FILTER (side = 'missing') AS missing, count(*) FILTER (side = 'unexpected') AS unexpected,
       if(count(side) = 0, 'PASSED', 'ERROR') AS status
FROM ({ROW_COUNT_CHECK}) LEFT JOIN ({SURPLUS_ROWS}) USING (table_schema, table_name) GROUP BY ALL
"""
