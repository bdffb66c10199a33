"""Independent DuckDB SQL reference implementations of the dependency queries, using the default settings."""

from snapdiff.backup.sql import COMMON_CTES, ascii_lower

# Objects are identified by [catalog, schema, table] lists; `a` depends on `b`.
DEPENDENCY_CTES = rf"""{COMMON_CTES},
key_links AS (
    SELECT DISTINCT [f.constraint_catalog, f.constraint_schema, f.table_name] AS a,
           if(p.table_name IS NULL, NULL, [p.constraint_catalog, p.constraint_schema, p.table_name]) AS b
    FROM meta_constraints f LEFT JOIN meta_constraints p
      ON p.constraint_catalog = f.unique_constraint_catalog AND p.constraint_schema = f.unique_constraint_schema
     AND p.constraint_name = f.unique_constraint_name
    WHERE f.constraint_type = 'FOREIGN KEY'
), view_links AS (
    SELECT DISTINCT [table_catalog, table_schema, table_name] AS a, string_split(unnest(regexp_extract_all(
        {ascii_lower("replace(view_definition, '`', '')")}, '\b(?:from|join)\s+(\w+\.\w+\.\w+)', 1)), '.') AS b
    FROM meta_views
), links AS (
    FROM key_links WHERE b IS NOT NULL UNION FROM view_links
), nodes AS (
    SELECT [table_catalog, table_schema, table_name] AS node FROM source_objects
), listed AS (
    SELECT [table_catalog, table_schema, table_name] AS node FROM meta_tables
), internal AS (
    FROM links WHERE a <> b AND a IN (FROM nodes) AND b IN (FROM nodes)
)"""


def shortest_paths_sql(edges_cte: str, terminal_edges_cte: str) -> str:
    """Build a breadth-first search CTE for the minimum `hops` from `a` to `b` over paths ending in a terminal edge."""
    return f"""
    distances(a, b, hops) USING KEY (a, b) AS (
        SELECT a, b, 1 FROM {terminal_edges_cte}
        UNION ALL
        SELECT DISTINCT l.a, d.b, d.hops + 1 FROM distances d JOIN {edges_cte} l ON l.b = d.a
        WHERE NOT EXISTS (FROM recurring.distances known WHERE known.a = l.a AND known.b = d.b)
    )"""


OBJECT_REFERENCES = f"""
WITH {DEPENDENCY_CTES}
SELECT a[1] AS table_catalog, a[2] AS table_schema, a[3] AS table_name, kind,
       b[1] || '.' || b[2] || '.' || b[3] AS target,
       CASE WHEN node IS NULL THEN 'BROKEN' WHEN a[1] <> b[1] THEN 'OTHER_CATALOG' ELSE 'SAME_CATALOG' END AS status
FROM (SELECT *, 'FOREIGN_KEY' AS kind FROM key_links UNION ALL SELECT *, 'VIEW' FROM view_links)
LEFT JOIN listed ON node = b
"""

_RETRY_PASS_CTES = ",".join(f"""
    after_{n + 1} AS (
        FROM after_{n} UNION ALL
        SELECT node, {n} FROM candidates ANTI JOIN after_{n} USING (node)
        WHERE node NOT IN (SELECT a FROM needs ANTI JOIN after_{n} ON b = node)
    )""" for n in range(5))

RESTORE_RETRY_PASSES = f"""
WITH {DEPENDENCY_CTES},
candidates AS (SELECT [table_catalog, table_schema, table_name] AS node FROM restorable),
needs AS (FROM key_links WHERE b[1] = 'depot' AND a <> b),
after_0 AS (SELECT node, 0 AS created_in_pass FROM candidates LIMIT 0), {_RETRY_PASS_CTES}
SELECT node[2] AS table_schema, node[3] AS table_name, created_in_pass,
       (SELECT count(*) FROM needs WHERE a = c.node AND b NOT IN (SELECT node FROM after_5)) AS n_waiting
FROM candidates c LEFT JOIN after_5 USING (node)
"""

RESTORE_ORDER_LEVELS = f"""
WITH RECURSIVE {DEPENDENCY_CTES}, {shortest_paths_sql("internal", "internal")},
endless AS (SELECT a FROM distances WHERE b IN (SELECT a FROM distances WHERE a = b)),
chains(node, length) AS (
    SELECT node, 0 FROM nodes WHERE node NOT IN (FROM endless)
    UNION SELECT a, length + 1 FROM chains JOIN internal ON b = node WHERE a NOT IN (FROM endless)
)
SELECT node[2] AS table_schema, node[3] AS table_name,
       (SELECT count(*) FROM internal WHERE a = n.node) AS n_dependencies,
       (SELECT max(length) FROM chains c WHERE c.node = n.node) AS level
FROM nodes n
"""

INDEPENDENT_RESTORE_GROUPS = f"""
WITH RECURSIVE {DEPENDENCY_CTES}, neighbours AS (FROM internal UNION SELECT b, a FROM internal),
groups(node, group_name) USING KEY (node) AS (
    SELECT node, node[2] || '.' || node[3] FROM nodes
    UNION ALL
    SELECT b, min(g.group_name) FROM groups g JOIN neighbours ON a = g.node
    JOIN recurring.groups known ON known.node = b
    WHERE g.group_name < known.group_name GROUP BY b
)
SELECT node[2] AS table_schema, node[3] AS table_name, group_name, count(*) OVER (PARTITION BY group_name) AS group_size
FROM groups
"""

FOREIGN_KEY_CYCLES = f"""
WITH RECURSIVE {DEPENDENCY_CTES}, resolved AS (FROM key_links WHERE a <> b), {shortest_paths_sql("resolved", "resolved")}
SELECT there.a[1] AS table_catalog, there.a[2] AS table_schema, there.a[3] AS table_name,
       min(array_to_string(there.b, '.')) AS group_name, count(*) AS group_size
FROM distances there JOIN distances back ON back.a = there.b AND back.b = there.a GROUP BY there.a
"""

BLOCKED_BY_FAILED_CAPTURE = f"""
WITH RECURSIVE {DEPENDENCY_CTES},
undefined AS (FROM nodes EXCEPT SELECT [table_catalog, table_schema, table_name] FROM latest WHERE ddl IS NOT NULL),
direct AS (FROM internal WHERE b IN (FROM undefined)), {shortest_paths_sql("internal", "direct")}
SELECT node[2] AS table_schema, node[3] AS table_name, count(*) FILTER (hops = 1) AS n_direct, count(hops) AS n_blocked,
       coalesce(max(hops), 0) AS max_distance
FROM undefined LEFT JOIN distances ON b = node AND a <> b GROUP BY node
"""

VIEW_BASE_TABLES = f"""
WITH RECURSIVE {DEPENDENCY_CTES},
direct AS (FROM view_links WHERE b NOT IN (SELECT [table_catalog, table_schema, table_name] FROM meta_views)),
{shortest_paths_sql("view_links", "direct")}
SELECT a[2] AS table_schema, a[3] AS table_name, array_to_string(b, '.') AS base_name, hops AS depth,
       [if(b[1] = 'depot', 'depot_new', b[1]), b[2], b[3]] IN (FROM listed) AS available
FROM distances WHERE a[1] = 'depot' AND a[2] <> 'information_schema'
"""

TEARDOWN_IMPACT = f"""
WITH RECURSIVE {DEPENDENCY_CTES}, direct AS (FROM links WHERE b[1] = 'depot'), {shortest_paths_sql("links", "direct")}
SELECT a[1] AS table_catalog, a[2] AS table_schema, a[3] AS table_name, hops AS distance,
       array_to_string(b, '.') AS source_name
FROM distances WHERE a[1] <> 'depot'
QUALIFY row_number() OVER (PARTITION BY a ORDER BY hops, array_to_string(b, '.')) = 1
"""
