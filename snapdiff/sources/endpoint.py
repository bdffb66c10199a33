"""Execute statements on a live catalog's SQL endpoint from the executors, using any DB-API (PEP 249) client."""

from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime
from time import monotonic
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from snapdiff.scratch import materialize

_RESPONSE_COLUMNS = "started_at timestamp_ntz, duration_ms bigint, error string, answer array<array<string>>"


@dataclass(frozen=True)
class Endpoint:
    """A catalog's SQL endpoint.

    `connect` is called on the executors and must return a connection in autocommit mode.
    `connections` is the maximum number of concurrent connections.
    """

    connect: Callable[[], Any]
    connections: int = 16

    def send(self, statements: DataFrame, partition_by: str = "statement") -> DataFrame:
        """Execute each row's `statement`, adding `started_at`, `duration_ms`, and its `error` or result (`answer`).

        Rows with the same `partition_by` value run sequentially on one connection. A failed statement does not stop
        the others. Results are materialized eagerly, so reading them never re-executes a statement. Spark task
        retries do, so statements should be idempotent.
        """
        connect = self.connect

        def execute_statement(connection: Any, statement: str) -> tuple:
            started_at = datetime.now(UTC).replace(tzinfo=None)
            start = monotonic()
            error = rows = None
            with closing(connection.cursor()) as cursor:
                try:
                    cursor.execute(statement)
                    if cursor.description:
                        rows = [
                            [cell if cell is None else str(cell) for cell in row]
                            for row in cursor.fetchall()
                        ]
                except Exception as exc:
                    error = str(exc) or type(exc).__name__
            return started_at, int((monotonic() - start) * 1000), error, rows

        def execute_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            result_types = {
                "started_at": pa.timestamp("us"),
                "duration_ms": pa.int64(),
                "error": pa.string(),
                "answer": pa.list_(pa.list_(pa.string())),
            }
            for batch in batches:
                with closing(connect()) as connection:
                    results = [
                        execute_statement(connection, statement)
                        for statement in batch["statement"].to_pylist()
                    ]
                result_cols = pa.array(results, pa.struct(result_types)).flatten()
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, *result_cols], [*batch.schema.names, *result_types]
                )

        schema = StructType(
            [*statements.schema.toNullable(), *StructType.fromDDL(_RESPONSE_COLUMNS)]
        )
        return materialize(
            statements.repartition(self.connections, partition_by).mapInArrow(
                execute_batches, schema
            ),
            "answers",
        )
