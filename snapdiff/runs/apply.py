"""Apply a script to a catalog step by step. Statements within a step run in parallel."""

import logging
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, max_by, substring_index, when, xxhash64

from snapdiff.functions.messages import is_permission_denied
from snapdiff.functions.statements import text
from snapdiff.model import RETRIES
from snapdiff.operators.combine import union_all
from snapdiff.plans.script import Step, order_columns
from snapdiff.sources.endpoint import Endpoint

_log = logging.getLogger(__name__)

# Takes a batch of statements from one step and returns them with an `error` column that is null on success.
Sender = Callable[[DataFrame, Step], DataFrame]


def live(endpoint: Endpoint) -> Sender:
    """Return a sender that executes statements against a catalog endpoint."""

    def send(statements: DataFrame, step: Step) -> DataFrame:
        _log.info("sending the statements that %s %s", *step)
        # Concurrent changes to a table would conflict, so run them serially. Grants and revokes do not conflict,
        # and a table may have many, so they can run in parallel.
        concurrency_key = (
            "statement" if step.action in ("GRANT", "REVOKE") else "object_name"
        )
        return endpoint.send(statements, concurrency_key).drop("answer")

    return send


def _split_into_steps(script: DataFrame) -> list[tuple[Step, DataFrame]]:
    """Split a script into batches of statements that can run concurrently, in execution order."""
    # Collects only one row per step and wave, regardless of the number of statements.
    batch_keys = sorted(
        script.select(*order_columns(script), *Step._fields).distinct().collect()
    )

    def get_batch(key: Row) -> DataFrame:
        return script.filter(
            reduce(and_, (col(name) == value for name, value in key.asDict().items()))
        )

    return [
        (Step(key["action"], key["object_type"]), get_batch(key)) for key in batch_keys
    ]


def _combine_attempt_logs(
    script: DataFrame, attempt_logs: list[DataFrame]
) -> DataFrame:
    empty_log = script.limit(0).selectExpr("*", "string(NULL) AS error", "0 AS attempt")
    return union_all([empty_log, *attempt_logs])


def apply_script(
    script: DataFrame, send: Sender, max_retries: int = RETRIES
) -> DataFrame:
    """Apply a restore or repair script and return one row per statement and `attempt`, with its `error` or null.

    Execution continues after a failure. Failed CREATE TABLE statements are retried up to `max_retries` times,
    because a table referenced by a foreign key may have been created since. Raises ValueError if the script drops
    objects.
    """
    steps = _split_into_steps(script)
    if any(step.action == "DROP" for step, _ in steps):
        raise ValueError("this is a teardown script; it must be applied as one")
    attempt_logs = []
    for step, pending in steps:
        for attempt in range(1 + max_retries if step == Step("CREATE", "TABLE") else 1):
            if attempt and pending.isEmpty():
                break
            results = send(pending, step)
            attempt_logs.append(results.withColumn("attempt", lit(attempt)))
            pending = results.filter("error IS NOT NULL").select(script.columns)
    return _combine_attempt_logs(script, attempt_logs)


def apply_teardown(script: DataFrame, send: Sender) -> DataFrame:
    """Apply a teardown script and return one row per statement and `attempt`, with its `error` or null.

    A DROP TABLE that fails with a permission error is retried once after taking ownership of the table. Other
    failures are recorded without a retry.
    """
    if "take_over" not in script.columns:
        raise ValueError("this is not a teardown script")
    attempt_logs = []
    for step, statements in _split_into_steps(script):
        results = send(statements, step)
        attempt_logs.append(results.withColumn("attempt", lit(0)))
        if step == Step("DROP", "TABLE"):
            denied_drops = results.filter(is_permission_denied(col("error"))).select(
                script.columns
            )
            ownership_results = send(
                denied_drops.withColumn("statement", col("take_over")),
                Step("SET_OWNER", "TABLE"),
            )
            attempt_logs.append(
                ownership_results.unionByName(send(denied_drops, step)).withColumn(
                    "attempt", lit(1)
                )
            )
    return _combine_attempt_logs(script, attempt_logs)


def get_unresolved_failures(log: DataFrame) -> DataFrame:
    """Return the logged statements whose latest attempt failed, with that attempt's error."""
    latest_attempts = log.groupBy("step", "object_name", "statement").agg(
        max_by("error", "attempt").alias("error")
    )
    return latest_attempts.filter("error IS NOT NULL")


def to_statement_log(log: DataFrame, run_id: int) -> DataFrame:
    """Convert the table statements in a live run's log to the `statement_log` schema used by the reports."""
    action = col("action")
    return log.filter("object_type = 'TABLE'").select(
        xxhash64(lit(run_id), "step", "attempt", "statement").alias("statement_id"),
        lit(run_id).cast("bigint").alias("run_id"),
        "started_at",
        when(action.isin("CREATE", "DROP"), text(action, "_TABLE"))
        .otherwise(action)
        .alias("statement_type"),
        substring_index("object_name", ".", 1).alias("table_catalog"),
        col("schema_name").alias("table_schema"),
        "table_name",
        "attempt",
        "duration_ms",
        "error",
    )
