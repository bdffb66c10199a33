"""Independent DuckDB SQL reference implementations of the exact data queries, using the default settings."""

from snapdiff.data.queries import DATA_TABLES
from snapdiff.drift.sql import symmetric_diff_sql

_VALUE_COLUMNS = (
    "name",
    "age",
    "year",
    "month",
    "score",
    "tags",
    "attrs",
    "updated_at",
)
_COLUMN_TYPES = {
    "id": "bigint",
    "name": "string",
    "age": "int",
    "year": "int",
    "month": "int",
    "score": "double",
    "tags": "array<string>",
    "attrs": "array<struct<attr_name:string,attr_value:string>>",
    "updated_at": "timestamp_ntz",
}
_SOURCE_AND_REPLICA_ROWS = (
    "(FROM table_rows WHERE table_catalog IN ('depot', 'depot_new'))"
)
_N_SOURCE = "count(*) FILTER (table_catalog = 'depot')"
_N_REPLICA = "count(*) FILTER (table_catalog = 'depot_new')"
SURPLUS_ROWS = symmetric_diff_sql(
    "SELECT * EXCLUDE (table_catalog) REPLACE (score + 0.0 AS score) FROM table_rows WHERE table_catalog ="
)
_NORMALIZED_ROWS = """
    SELECT table_schema, table_name, id, coalesce(name, 'None') AS name, age, year, month, score + 0.0 AS score, tags,
           list_transform(
               list_sort(list_transform(attrs, lambda a: {
                   k1: a.attr_name IS NOT NULL, k2: a.attr_name, k3: a.attr_value IS NOT NULL, entry: a})),
               lambda sorted: sorted.entry) AS attrs
    FROM table_rows WHERE table_catalog ="""

ROW_COUNT_CHECK = f"""
SELECT table_schema, table_name, {_N_SOURCE} AS n_source, {_N_REPLICA} AS n_replica,
       if(n_source = n_replica, 'PASSED', 'ERROR') AS status
FROM {_SOURCE_AND_REPLICA_ROWS} GROUP BY table_schema, table_name
"""

DIFF_ROWS_TWO_SIDED = f"SELECT *, count(*) AS n FROM ({SURPLUS_ROWS}) GROUP BY ALL"
DIFF_ROWS_IN_CHANGED_BUCKETS = DIFF_ROWS_TWO_SIDED
DIFF_ROWS_NORMALIZED = f"SELECT *, count(*) AS n FROM ({symmetric_diff_sql(_NORMALIZED_ROWS)}) GROUP BY ALL"

_CHANGED_COLUMN_NAMES = ", ".join(
    f"if(o[1].{name} IS DISTINCT FROM n[1].{name}, '{name}', NULL)"
    for name in _VALUE_COLUMNS
)

KEYED_ROW_CHANGES = f"""
WITH distinct_rows AS (
    SELECT * EXCLUDE (table_catalog), {_N_SOURCE} > 0 AS in_source, {_N_REPLICA} > 0 AS in_replica
    FROM {_SOURCE_AND_REPLICA_ROWS} WHERE id IS NOT NULL GROUP BY ALL
), sets AS (
    SELECT table_schema, table_name, id, list(r) FILTER (in_source) AS o, list(r) FILTER (in_replica) AS n
    FROM distinct_rows r GROUP BY ALL HAVING bool_or(in_source <> in_replica)
)
SELECT table_schema, table_name, id,
       CASE WHEN n IS NULL THEN 'DELETED' WHEN o IS NULL THEN 'INSERTED'
            WHEN len(o) = 1 AND len(n) = 1 THEN 'UPDATED' ELSE 'AMBIGUOUS' END AS change,
       if(change = 'UPDATED', concat_ws(',', {_CHANGED_COLUMN_NAMES}), NULL) AS changed_columns
FROM sets
"""

_SCORE_WITHIN_TOLERANCE = """isfinite(o.score) AND isfinite(n.score)
            AND abs(o.score - n.score) <= 1e-9 * greatest(abs(o.score), abs(n.score))"""

COLUMN_MISMATCH_COUNTS = """
WITH single AS (FROM table_rows QUALIFY count(*) OVER (PARTITION BY table_catalog, table_schema, table_name, id) = 1)
""" + " UNION ALL ".join(
    f"""SELECT table_schema, table_name, '{name}' AS column_name, count(*) AS n_pairs,
               count(*) FILTER (o.{name} IS DISTINCT FROM n.{name}
                                AND ({_SCORE_WITHIN_TOLERANCE if name == "score" else "false"}) IS NOT TRUE) AS n_different,
               count(o.{name}) FILTER (n.{name} IS NULL) AS n_nulled
        FROM single o JOIN single n USING (table_schema, table_name, id)
        WHERE o.table_catalog = 'depot' AND n.table_catalog = 'depot_new' GROUP BY ALL"""
    for name in _VALUE_COLUMNS
)

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT table_catalog, table_schema, table_name, '{name}' AS column_name, {position} AS ordinal_position,
               '{data_type}' AS data_type, count(*) AS n_rows, count({name}) AS n_filled,
               count(DISTINCT {name}) AS n_distinct
        FROM table_rows GROUP BY table_catalog, table_schema, table_name"""
    for position, (name, data_type) in enumerate(_COLUMN_TYPES.items())
)

COPY_MANAGED_TABLES = """
SELECT r.* REPLACE ('depot_new' AS table_catalog)
FROM table_rows r JOIN meta_tables t USING (table_catalog, table_schema, table_name)
WHERE t.table_catalog = 'depot' AND t.table_type = 'MANAGED' AND t.table_schema <> 'information_schema'
"""

BACKUP_DATA_TABLES = " UNION ALL ".join(
    f"""SELECT '{name}' AS relation, count(*) AS n_rows,
               (SELECT string_agg(column_name, ',') FROM (DESCRIBE {name})) AS column_names, 0::BIGINT AS n_different
        FROM {name}""" for name in DATA_TABLES
)

RESYNC_CHANGED_PARTITIONS = f"""
WITH counted AS (
    SELECT * EXCLUDE (table_catalog), {_N_SOURCE} AS wanted, {_N_REPLICA} AS held FROM {_SOURCE_AND_REPLICA_ROWS} GROUP BY ALL
)
SELECT table_schema, table_name, year, month,
       CASE WHEN sum(held) = 0 THEN 'ADDED' WHEN sum(wanted) = 0 THEN 'REMOVED'
            WHEN bool_and(wanted = held) THEN 'KEPT' ELSE 'REPLACED' END AS action,
       sum(held)::BIGINT AS n_before, sum(wanted)::BIGINT AS n_after
FROM counted GROUP BY ALL
"""

MERGE_MATCHED_ROWS = """
WITH usable AS (
    SELECT *, true AS found
    FROM (SELECT DISTINCT table_schema, table_name, id, name, age, score FROM table_rows WHERE table_catalog = 'depot')
    QUALIFY count(*) OVER (PARTITION BY table_schema, table_name, id) = 1
)
SELECT table_schema, table_name, id, if(found, s.name, t.name) AS name, if(found, s.age, t.age) AS age, year, month,
       if(found, s.score, t.score) + 0.0 AS score, found IS NOT NULL AS matched
FROM table_rows t LEFT JOIN usable s USING (table_schema, table_name, id) WHERE table_catalog = 'depot_new'
"""
