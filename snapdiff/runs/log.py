"""Reports on the statement log of restore and teardown runs. Rows may arrive late or be duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from snapdiff.backup.captures import latest_captures, restorable_tables
from snapdiff.functions.messages import is_permission_denied, message_pattern
from snapdiff.model import OBJECT_KEY, RETRIES, TABLE
from snapdiff.operators.ordering import exact_percentile
from snapdiff.plans.restore import STEPS
from snapdiff.plans.script import SUBJECT, Target, about_tables, step_number
from snapdiff.scratch import materialize
from snapdiff.sources.metastore import Catalog
from snapdiff.sources.stored import save

# SQL sort key that orders statements by submission.
SEND_ORDER = "struct(started_at, statement_id)"


def filter_create_statements(log: DataFrame) -> DataFrame:
    """Filter the log to CREATE TABLE attempts."""
    return log.filter("statement_type = 'CREATE_TABLE'")


def summarize_runs(log: DataFrame) -> DataFrame:
    """Aggregate counts, failures and durations (including an exact p95) per run, statement type and attempt."""
    keys = ["run_id", "statement_type", "attempt"]
    deduplicated = log.withColumn("failed", isnotnull("error")).drop("error").distinct()
    statements = materialize(deduplicated.drop("statement_id"), "statements")
    metrics = statements.groupBy(keys).agg(
        count("*").alias("n_statements"),
        count_if("failed").alias("n_failed"),
        count_distinct(*OBJECT_KEY).alias("n_tables"),
        F.sum("duration_ms").alias("total_ms"),
        F.min("started_at").alias("first_at"),
        F.max("started_at").alias("last_at"),
    )
    return metrics.join(
        exact_percentile(statements, keys, "duration_ms", 95, "p95_ms"), keys, "left"
    ).select(
        *keys,
        "n_statements",
        "n_failed",
        "n_tables",
        "total_ms",
        "p95_ms",
        "first_at",
        "last_at",
    )


def count_error_patterns(log: DataFrame) -> DataFrame:
    """Normalize error messages to patterns and count them per statement type."""
    error = col("error")
    failures = log.filter(isnotnull(error)).select(
        "statement_id",
        "statement_type",
        *OBJECT_KEY,
        message_pattern(error).alias("pattern"),
        is_permission_denied(error).alias("denied"),
    )
    return (
        failures.distinct()
        .groupBy("statement_type", "pattern")
        .agg(
            count("*").alias("n_statements"),
            count_distinct(*OBJECT_KEY).alias("n_tables"),
            count_if("denied").alias("n_denied"),
        )
    )


def save_error_table(
    log: DataFrame, source: Catalog, target: Target, path: str
) -> DataFrame:
    """Save the error, DDL and first successful retry of each table whose first creation attempt failed, per run."""
    retry_succeeded = col("attempt").between(1, RETRIES) & isnull("error")
    failed_tables = (
        filter_create_statements(log)
        .groupBy("run_id", *OBJECT_KEY)
        .agg(
            expr(
                f"min_by(error, {SEND_ORDER}) FILTER (WHERE attempt = 0 AND error IS NOT NULL) AS error"
            ),
            F.min(when(retry_succeeded, col("attempt"))).alias("recovered_attempt"),
        )
        .filter("error IS NOT NULL")
    )
    errors = failed_tables.join(
        latest_captures(source.captures).select(*TABLE, "ddl"), TABLE, "left"
    ).select(
        "run_id",
        *OBJECT_KEY,
        "error",
        is_permission_denied(col("error")).alias("permission_denied"),
        target.create_table(col("ddl"), source.name).alias("ddl"),
        "recovered_attempt",
    )
    return save(errors, path)


def save_remaining_tables(
    log: DataFrame, source: Catalog, target: Target, path: str
) -> DataFrame:
    """Save a script that creates the restorable tables still missing from the target, according to the log.

    `state` is 'NOT_TRIED', 'FAILED' if the last attempt failed, or 'DROPPED' if the table was created, then dropped.
    """
    statement_type = col("statement_type")
    history = (
        log.filter(
            (col("table_catalog") == target.catalog)
            & statement_type.isin("CREATE_TABLE", "DROP_TABLE")
        )
        .withColumns(
            {"creates": statement_type == "CREATE_TABLE", "worked": isnull("error")}
        )
        .select(*TABLE, "started_at", "statement_id", "creates", "worked")
        .distinct()
        .groupBy(TABLE)
        .agg(
            expr(f"max_by(creates, {SEND_ORDER}) FILTER (WHERE worked) AS standing"),
            expr(f"max_by(worked, {SEND_ORDER}) FILTER (WHERE creates) AS last_worked"),
            expr("count_if(creates AND NOT worked) AS n_failed"),
        )
    )
    state = (
        when(col("last_worked"), "DROPPED")
        .when(~col("last_worked"), "FAILED")
        .otherwise("NOT_TRIED")
    )
    remaining = (
        restorable_tables(source)
        .join(history, TABLE, "left")
        .filter("standing IS NOT TRUE")
    )
    script = about_tables(remaining).withColumn("action", lit("CREATE"))
    columns = [
        step_number(STEPS),
        "action",
        *SUBJECT,
        target.object_name(),
        target.create_table(col("ddl"), source.name).alias("statement"),
        state.alias("state"),
        expr("coalesce(n_failed, 0) AS n_failed"),
    ]
    return save(script.select(columns), path)
