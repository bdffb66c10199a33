"""Integrity checks for source metadata and saved backups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from snapdiff.model import OBJECT_KEY
from snapdiff.operators.combine import count_relations, union_all
from snapdiff.operators.fingerprints import fingerprint_relations
from snapdiff.operators.joins import anti_join, join_old_and_new
from snapdiff.sources.metastore import Relations
from snapdiff.sources.snapshot import Snapshot

# SQL expressions for the number of rows affected by each problem, based on an object's row counts by kind.
_PROBLEM_COUNT_EXPRS = {
    "ORPHAN_COLUMNS": "if(listings = 0, columns, 0)",
    "ORPHAN_VIEW": "if(listings = 0, view_rows, 0)",
    "ORPHAN_GRANTS": "if(listings = 0, grants, 0)",
    "ORPHAN_CONSTRAINTS": "if(listings = 0, constraints, 0)",
    "NO_COLUMNS": "if(columns = 0, listings, 0)",
    "NO_SCHEMA": "listings_without_schema",
    "NO_VIEW_ROW": "if(view_rows = 0, listings_as_view, 0)",
}


def orphan_metadata(metastore: Relations) -> DataFrame:
    """Find referential integrity violations across metadata relations, with one row per `problem` and object.

    The relations are read sequentially, so a catalog change between reads can leave orphaned rows.
    """
    schemas = metastore.schemata.selectExpr(
        "catalog_name AS table_catalog", "schema_name AS table_schema"
    )
    table_grants = metastore.privileges.filter("object_type = 'TABLE'")
    object_refs = {
        "listings": metastore.tables.select(OBJECT_KEY),
        "listings_as_view": metastore.tables.filter("table_type = 'VIEW'").select(
            OBJECT_KEY
        ),
        "listings_without_schema": anti_join(
            metastore.tables.select(OBJECT_KEY), schemas, schemas.columns
        ),
        "columns": metastore.columns.select(OBJECT_KEY),
        "view_rows": metastore.views.select(OBJECT_KEY),
        "grants": table_grants.select("catalog_name", "schema_name", "table_name"),
        "constraints": metastore.constraints.select(
            "constraint_catalog", "constraint_schema", "table_name"
        ),
    }
    # Count all references per object in a single aggregation instead of running six anti joins.
    ref_counts = (
        union_all(
            df.toDF(*OBJECT_KEY).withColumn(kind, lit(True))
            for kind, df in object_refs.items()
        )
        .groupBy(OBJECT_KEY)
        .agg(*(count(kind).alias(kind) for kind in object_refs))
    )
    problem_counts = ref_counts.selectExpr(
        *OBJECT_KEY,
        *(
            f"{count_expr} AS {problem}"
            for problem, count_expr in _PROBLEM_COUNT_EXPRS.items()
        ),
    )
    problems = problem_counts.unpivot(
        OBJECT_KEY, list(_PROBLEM_COUNT_EXPRS), "problem", "n_rows"
    )
    return problems.filter("n_rows > 0").select("problem", *OBJECT_KEY, "n_rows")


def audit(snapshot: Snapshot) -> DataFrame:
    """Validate a saved snapshot against its manifest and report each relation as 'INTACT' or 'DAMAGED'.

    Row counts detect missing and duplicated files. Fingerprints, if recorded, also detect modified values.
    """
    manifest = snapshot.manifest()
    relations = snapshot.relations()
    if "fingerprint" in manifest.columns:
        actual = fingerprint_relations(relations)
    else:
        actual = count_relations(snapshot.spark, relations)
    return join_old_and_new(
        manifest.select(actual.columns), actual, ["relation"]
    ).selectExpr(
        "relation",
        "old.n_rows AS n_recorded",
        "new.n_rows AS n_found",
        "if(old <=> new, 'INTACT', 'DAMAGED') AS status",
    )
