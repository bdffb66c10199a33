"""Version history, point-in-time queries and incremental backups for object definitions."""

import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, lit, sha2, struct, when

from snapdiff.backup.captures import CAPTURE_ORDER, latest, latest_captures
from snapdiff.functions.definitions import split_lines
from snapdiff.functions.predicates import in_user_schema
from snapdiff.functions.values import timestamp_ntz_literal
from snapdiff.model import OBJECT_KEY, TABLE
from snapdiff.operators.joins import join_old_and_new
from snapdiff.operators.ordering import runs
from snapdiff.sources.bucketed import BUCKETS, BucketedTable
from snapdiff.sources.metastore import Catalog
from snapdiff.sources.schemas import OBJECT_COLUMNS

_STORED_DEFINITION_SCHEMA = (
    f"{OBJECT_COLUMNS}, captured_at timestamp_ntz, capture_id bigint, ddl string, change string, upsert string, "
    "last_seen struct<captured_at: timestamp_ntz, capture_id: bigint>"
)


def _filter_successful_captures(captures: DataFrame) -> DataFrame:
    return captures.filter("ddl IS NOT NULL")


def definition_history(captures: DataFrame) -> DataFrame:
    """Build each object's SCD Type 2 history. Consecutive captures with identical DDL form one version."""
    captures = _filter_successful_captures(captures)
    # Sort only the digests, then join the DDL text back for the first capture of each version.
    digests = captures.select(
        *OBJECT_KEY, *CAPTURE_ORDER, sha2("ddl", 256).alias("digest")
    ).distinct()
    ddl_by_capture = captures.select("capture_id", "ddl").dropDuplicates(["capture_id"])
    return (
        runs(digests, OBJECT_KEY, CAPTURE_ORDER, "digest")
        .join(ddl_by_capture, "capture_id")
        .selectExpr(
            *OBJECT_KEY,
            "int(run_number) AS version",
            "captured_at AS valid_from",
            "next_start.captured_at AS valid_to",
            "run_length AS n_captures",
            "ddl",
        )
    )


def line_changes(history: DataFrame) -> DataFrame:
    """Diff consecutive `definition_history` versions, returning each 'ADDED' or 'REMOVED' line with its count `n`."""
    # Count each line as +1 for its own version and -1 for the next to avoid a self-join.
    line_deltas = history.withColumn(
        "line", explode(split_lines(col("ddl")))
    ).selectExpr(
        *OBJECT_KEY,
        "line",
        "stack(2, version, valid_from, 1, version + 1, valid_to, -1) AS (version, changed_at, vote)",
    )
    group_cols = [*OBJECT_KEY, "version", "changed_at", "line"]
    return (
        line_deltas.filter("version > 1 AND changed_at IS NOT NULL")
        .groupBy(group_cols)
        .agg(F.sum("vote").alias("balance"))
        .filter("balance <> 0")
        .selectExpr(
            *group_cols,
            "if(balance > 0, 'ADDED', 'REMOVED') AS change",
            "abs(balance) AS n",
        )
    )


def definitions_as_of(captures: DataFrame, as_of: datetime) -> DataFrame:
    """Return each object's latest definition captured at or before `as_of`, with a `changed_since` flag."""
    as_of_filter = col("captured_at") <= timestamp_ntz_literal(as_of)
    return (
        _filter_successful_captures(captures)
        .groupBy(OBJECT_KEY)
        .agg(
            latest("captured_at", as_of_filter).alias("captured_at"),
            latest("ddl", as_of_filter).alias("ddl"),
            (latest("ddl", as_of_filter) != latest("ddl")).alias("changed_since"),
        )
        .filter("ddl IS NOT NULL")
    )


def outdated_definitions(catalog: Catalog) -> DataFrame:
    """Find objects that were altered after their last successful capture or were never successfully captured.

    A recovery would restore them from stale DDL or skip them entirely. `hours_behind` is the lag between that
    capture and the latest change.
    """
    last_capture_times = (
        _filter_successful_captures(catalog.captures)
        .groupBy(OBJECT_KEY)
        .agg(F.max("captured_at").alias("captured_at"))
    )
    objects = catalog.tables.filter(in_user_schema()).withColumn(
        "changed_at", greatest("created", "last_altered")
    )
    return (
        objects.join(last_capture_times, OBJECT_KEY, "left")
        .filter("captured_at IS NULL OR captured_at < changed_at")
        .withColumn(
            "hours_behind", expr("(changed_at - captured_at) div INTERVAL 1 HOUR")
        )
        .select(*TABLE, "table_type", "captured_at", "changed_at", "hours_behind")
    )


def _merge_definitions(
    upsert: str, stored: DataFrame, arriving: DataFrame
) -> DataFrame:
    """Merge incoming definitions into the stored rows.

    The `last_seen` high-water mark advances even if the DDL is unchanged, so late-arriving captures are ignored.
    """
    joined = join_old_and_new(stored, arriving, OBJECT_KEY).withColumn(
        "seen", struct("new.captured_at", "new.capture_id")
    )
    should_upsert = expr("old IS NULL OR (new.ddl <> old.ddl AND seen > old.last_seen)")
    new_values = {name: col(f"new.{name}") for name in (*CAPTURE_ORDER, "ddl")}
    new_values |= {
        "change": expr("if(old IS NULL, 'INSERTED', 'UPDATED')"),
        "upsert": lit(upsert),
    }
    merged_cols = (
        when(should_upsert, value).otherwise(col(f"old.{name}")).alias(name)
        for name, value in new_values.items()
    )
    return joined.select(
        *OBJECT_KEY, *merged_cols, greatest("seen", "old.last_seen").alias("last_seen")
    )


class DefinitionBackup:
    """Incremental backup of each object's latest definition and the capture that introduced it."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.table = BucketedTable(
            spark, path, _STORED_DEFINITION_SCHEMA, OBJECT_KEY, buckets
        )

    def upsert(self, captures: DataFrame) -> DataFrame:
        """Upsert captures and return all stored definitions with their `change` type for this upsert.

        Captures that failed, match the stored DDL or predate a previously seen capture leave the definition unchanged.
        """
        upsert_id = uuid.uuid4().hex
        updates = latest_captures(_filter_successful_captures(captures)).select(
            *OBJECT_KEY, *CAPTURE_ORDER, "ddl"
        )
        self.table.update(updates, partial(_merge_definitions, upsert_id))
        change_type = when(col("upsert") == upsert_id, col("change")).otherwise(
            "UNCHANGED"
        )
        return (
            self.table.read()
            .withColumn("change", change_type)
            .drop("upsert", "last_seen")
        )
