"""Build the full restore script for a backup: external tables, managed tables, foreign keys and views.

The standard restore creates only external tables, with inline foreign keys, and relies on retries to resolve their
order, which fails for long dependency chains and cycles. The full restore creates all tables first and then adds
foreign keys. Views follow in topologically ordered waves, each depending only on earlier ones. A statement that
depends on a target catalog object the script does not create is skipped, and the reason is recorded.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    concat,
    explode,
    expr,
    isnull,
    lit,
    lower,
    posexplode,
    transform,
    when,
)

from snapdiff.backup.captures import managed_tables_with_ddl, restorable_tables
from snapdiff.backup.catalog import open_backup
from snapdiff.dependencies.links import full_name, view_links
from snapdiff.functions.definitions import (
    foreign_key_clauses,
    extract_referenced_names,
    retarget_outside_quotes,
    without_foreign_keys,
)
from snapdiff.functions.predicates import in_user_schema
from snapdiff.functions.statements import set_owner, text
from snapdiff.model import DEFAULT_SCHEMA, INFORMATION_SCHEMA, TABLE
from snapdiff.operators.combine import union_all, union_with_label
from snapdiff.operators.joins import anti_join, flag_present
from snapdiff.operators.paths import levels, nearest
from snapdiff.plans.grants import grant_statements
from snapdiff.plans.managed import build_clone_statements
from snapdiff.plans.restore import (
    NAMESPACE_STEPS,
    get_namespace_owners,
    build_namespace_statements,
    find_unscriptable_tables,
)
from snapdiff.plans.script import (
    SUBJECT,
    Step,
    Target,
    about_schemas,
    about_tables,
    save_script,
    step_number,
)
from snapdiff.plans.views import build_view_statements
from snapdiff.scratch import materialize
from snapdiff.sources.metastore import Catalog
from snapdiff.sources.stored import save

STEPS = [
    *NAMESPACE_STEPS,
    Step("CREATE", "TABLE"),
    Step("CLONE", "TABLE"),
    Step("ADD_KEY", "TABLE"),
    Step("CREATE_VIEW", "TABLE"),
    Step("GRANT", "TABLE"),
    Step("SET_OWNER", "TABLE"),
]


def _build_foreign_key_statements(ddl: Column, target: Target) -> Column:
    return transform(
        foreign_key_clauses(ddl),
        lambda clause: text("ALTER TABLE ", target.sql_name(), " ADD ", clause),
    )


def build_table_and_key_statements(source: Catalog, target: Target) -> DataFrame:
    """Build a 'CREATE' statement without foreign keys for each restorable table, plus one 'ADD_KEY' per foreign key."""
    table_ddl = about_tables(restorable_tables(source)).withColumn(
        "ddl", target.create_table(col("ddl"), source.name)
    )
    statements = array_prepend(
        _build_foreign_key_statements(col("ddl"), target),
        without_foreign_keys(col("ddl")),
    )
    return table_ddl.select(
        *SUBJECT, posexplode(statements).alias("position", "statement")
    ).selectExpr(
        *SUBJECT, "if(position = 0, 'CREATE', 'ADD_KEY') AS action", "statement"
    )


def _build_object_statements(
    source: Catalog, target: Target, managed_root: str
) -> DataFrame:
    """Build statements for all tables, foreign keys and views with DDL or a storage path, ignoring dependencies."""
    clones = build_clone_statements(source, managed_root, target).withColumnRenamed(
        "clone_statement", "statement"
    )
    # CLONE copies the source's data and properties, but not its foreign keys.
    foreign_key_statements = _build_foreign_key_statements(
        retarget_outside_quotes(col("ddl"), source.name, target.catalog), target
    )
    by_action = {
        "CLONE": about_tables(clones),
        "ADD_KEY": about_tables(managed_tables_with_ddl(source)).withColumn(
            "statement", explode(foreign_key_statements)
        ),
        "CREATE_VIEW": about_tables(
            build_view_statements(source, target.catalog, spare_quoted=True)
        ),
    }
    other_statements = union_with_label(
        {action: df.select(*SUBJECT, "statement") for action, df in by_action.items()},
        "action",
    )
    table_statements = build_table_and_key_statements(
        source, replace(target, keep_properties=True)
    )
    return table_statements.unionByName(
        other_statements.filter("statement IS NOT NULL")
    )


def _get_view_dependencies(source: Catalog, target: Target) -> DataFrame:
    """Return view dependencies within the catalog, renamed to the target catalog.

    Uses catalog metadata because captured SQL can be hard to parse.
    """
    endpoints = {
        endpoint: col(endpoint).withField("table_catalog", lit(target.catalog))
        for endpoint in ("node", "target")
    }
    internal_edges = view_links(source.views).filter(
        col("target.table_catalog").isin(source.name, target.catalog)
    )
    return internal_edges.withColumns(endpoints).select(
        *(lower(full_name(endpoint)).alias(endpoint) for endpoint in endpoints)
    )


def _resolve_dependencies(
    statements: DataFrame, source: Catalog, target: Target
) -> DataFrame:
    """Assign each view a `wave`, and set `error` on views and foreign keys with missing or cyclic dependencies."""
    object_name = lower(target.object_name())
    # Objects are keyed by name so that other statements can depend on them. Nothing depends on a foreign key.
    node = when(col("action") == "ADD_KEY", col("statement")).otherwise(object_name)
    statements = materialize(statements.withColumn("node", node), "restored-objects")
    catalog_prefix = f"{target.catalog.lower()}."
    dependency = col("target")
    dependencies = (
        statements.filter("action IN ('ADD_KEY', 'CREATE_VIEW')")
        .withColumn(
            "own_table",
            when(col("action") == "ADD_KEY", array(object_name)).otherwise(array()),
        )
        .select(
            "node",
            explode(
                concat("own_table", extract_referenced_names(col("statement")))
            ).alias("target"),
        )
        .filter(
            dependency.startswith(catalog_prefix)
            & ~dependency.startswith(f"{catalog_prefix}{INFORMATION_SCHEMA}.")
        )
    )
    dependencies = materialize(
        flag_present(
            dependencies,
            statements.selectExpr("node AS target"),
            ["target"],
            "is_created",
        ),
        "needs",
    )
    missing_dependencies = nearest(
        dependencies, dependencies.filter("NOT is_created").withColumn("hops", lit(1))
    ).drop("hops")
    depths = levels(
        dependencies.drop("is_created").union(_get_view_dependencies(source, target))
    )
    depths = depths.withColumn("endless", isnull("level"))
    error = coalesce(
        text("it needs ", dependency, ", which is not restored"),
        when(col("endless"), "it reads a cycle of views"),
    )
    wave = expr("if(action = 'CREATE_VIEW', level, NULL)")
    resolved = statements.join(missing_dependencies, "node", "left").join(
        depths, "node", "left"
    )
    return resolved.select(
        *SUBJECT, "action", "statement", wave.alias("wave"), error.alias("error")
    )


def _build_required_namespace_statements(
    source: Catalog, target: Target, created_objects: DataFrame
) -> DataFrame:
    """Build statements that create the source's namespaces and any unlisted schemas containing restored objects."""
    required_schemas = (
        created_objects.select("schema_name")
        .filter(col("schema_name") != DEFAULT_SCHEMA)
        .distinct()
    )
    unlisted_schemas = about_schemas(
        anti_join(required_schemas, source.schemata, ["schema_name"])
    )
    statement = text("CREATE SCHEMA IF NOT EXISTS ", target.sql_name())
    return union_all(
        [
            build_namespace_statements(source, target),
            unlisted_schemas.withColumn("statement", statement),
        ]
    )


def _build_restored_owner_statements(
    source: Catalog, target: Target, created_objects: DataFrame
) -> DataFrame:
    """Build statements that assign namespaces and restored objects to their original owners."""
    objects = created_objects.selectExpr(*SUBJECT, "action = 'CREATE_VIEW' AS is_view")
    owners = about_tables(source.tables).selectExpr(*SUBJECT, "table_owner AS owner")
    owned_objects = union_all(
        [get_namespace_owners(source), objects.join(owners, SUBJECT)]
    ).filter("owner IS NOT NULL")
    statement = set_owner(
        expr("if(is_view, 'VIEW', object_type)"), target.sql_name(), col("owner")
    )
    return owned_objects.select(
        *SUBJECT, col("owner").alias("principal"), statement.alias("statement")
    )


def _build_grant_statements(
    source: Catalog, target: Target, created_objects: DataFrame
) -> DataFrame:
    """Build the source's GRANT statements, setting `error` where the object is neither restored nor built in."""
    grants = grant_statements(source, target).withColumnRenamed("grantee", "principal")
    flagged_grants = flag_present(
        grants,
        created_objects.select(target.object_name()).distinct(),
        ["object_name"],
        "is_created",
    )
    is_built_in = expr(
        f"object_type = 'CATALOG' OR schema_name = '{INFORMATION_SCHEMA}' "
        f"OR (object_type = 'SCHEMA' AND schema_name = '{DEFAULT_SCHEMA}')"
    )
    return flagged_grants.withColumn(
        "error", when(~(col("is_created") | is_built_in), "its object is not restored")
    )


def _build_all_statements(
    source: Catalog, target: Target, managed_root: str
) -> DataFrame:
    object_statements = _resolve_dependencies(
        _build_object_statements(source, target, managed_root), source, target
    )
    object_statements = materialize(object_statements, "checked-objects")
    created_objects = object_statements.filter("error IS NULL AND action <> 'ADD_KEY'")
    namespaces = _build_required_namespace_statements(source, target, created_objects)
    other_statements = {
        "CREATE": namespaces,
        "SET_OWNER": _build_restored_owner_statements(source, target, created_objects),
        "GRANT": _build_grant_statements(
            source, target, union_all([created_objects, namespaces])
        ),
    }
    return union_all(
        [object_statements, union_with_label(other_statements, "action")]
    ).select(
        step_number(STEPS),
        coalesce("wave", lit(0)).alias("wave"),
        "action",
        *SUBJECT,
        target.object_name(),
        "principal",
        "privilege_type",
        "statement",
        "error",
    )


def build_full_restore_script(
    source: Catalog, target: Target, managed_root: str
) -> DataFrame:
    """Return all runnable statements with their `step` and `wave`. Managed tables are cloned from `managed_root`."""
    return (
        _build_all_statements(source, target, managed_root)
        .filter("error IS NULL")
        .drop("error")
    )


def _find_unscriptable_objects(backup: Catalog, statements: DataFrame) -> DataFrame:
    """Return a saved backup's user objects for which no statement can be generated, with the reason as `error`."""
    table_type = col("table_type")
    reason = (
        when(table_type == "VIEW", "the view has no definition")
        .when(table_type == "MANAGED", "the folder is unknown")
        .otherwise("a table of this type cannot be recreated from a backup")
    )
    scripted = statements.filter("action IN ('CLONE', 'CREATE_VIEW')")
    unscripted = anti_join(
        backup.tables.filter(in_user_schema() & (table_type != "EXTERNAL")),
        scripted,
        TABLE,
    )
    return (
        find_unscriptable_tables(backup)
        .drop("table_catalog")
        .union(unscripted.select(*TABLE, reason))
    )


def plan_full_restore(
    spark: SparkSession,
    backup_location: str,
    target: Target,
    managed_root: str,
    output_path: str,
) -> DataFrame:
    """Write the full restore script for a complete backup to `output_path/script`, then read it back and return it.

    `output_path/errors` lists every object that the script does not create and every skipped `statement`.
    """
    backup = open_backup(spark, backup_location)
    statements = _build_all_statements(backup, target, managed_root)
    report = statements.withColumnRenamed("schema_name", "table_schema").select(
        *TABLE, "action", "statement", "error"
    )
    save(
        union_all(
            [
                report.filter("error IS NOT NULL"),
                _find_unscriptable_objects(backup, report),
            ]
        ),
        f"{output_path}/errors",
    )
    return save_script(
        statements.filter("error IS NULL").drop("error"), f"{output_path}/script"
    )
