"""Streaming results must not depend on batch boundaries, restarts or replayed batches."""

import pyarrow.parquet as pq
import pytest

from snapdiff.sources.metastore import Metastore
from snapdiff.sources.schemas import SCHEMAS
from snapdiff.streaming import sql
from snapdiff.streaming.definitions import DefinitionStream
from snapdiff.streaming.restores import OpenFailureStream, ProgressStream
from snapdiff.streaming.rows import CopyStream, DriftStream
from tests.support import (
    JUNE,
    arrow_table,
    bag,
    data_files,
    connect_duckdb,
    frame,
    table_row,
    spark_settings,
)

JOBS = {
    "definitions": (
        "ddl_captures",
        DefinitionStream,
        (),
        "read",
        sql.STREAM_DEFINITION_BACKUP,
    ),
    "progress": (
        "statement_log",
        ProgressStream,
        (),
        "read",
        sql.STREAM_RESTORE_PROGRESS,
    ),
    "failures": (
        "statement_log",
        OpenFailureStream,
        (),
        "read",
        sql.STREAM_OPEN_FAILURES,
    ),
    "copy": ("table_rows", CopyStream, ("depot",), "describe", sql.STREAM_TABLE_COPY),
    "drift": (
        "table_rows",
        DriftStream,
        ("depot", "depot_new"),
        "read",
        sql.STREAM_ROW_DRIFT,
    ),
}


def remove_last_commit(location):
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = location / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_reference_sql_after_each_restart(
    spark, awkward_tables, tmp_path, name
):
    relation, job_class, job_args, result_method, reference_sql = JOBS[name]
    rows = pq.read_table(f"{awkward_tables}/{relation}.parquet")
    input_dir = tmp_path / "in" / f"{relation}.parquet"
    location = tmp_path / "job"
    input_dir.mkdir(parents=True)
    stream = Metastore(spark, str(input_dir.parent)).stream(relation, files_per_batch=1)
    initial_df = job_class(spark, str(location), *job_args).catch_up(stream)
    assert initial_df.isEmpty()
    for file_ids in ([0, 1], [2], [3, 4]):
        for file_id in file_ids:
            pq.write_table(
                rows.take(list(range(file_id, len(rows), 5))),
                input_dir / f"{file_id}.parquet",
            )
        job = job_class(spark, str(location), *job_args)
        assert job.catch_up(stream).dtypes == initial_df.dtypes
        with connect_duckdb(input_dir.parent) as connection:
            assert bag(getattr(job, result_method)()) == bag(
                connection.sql(reference_sql).fetchall()
            )
        remove_last_commit(location)


def write_input_batch(input_dir, file_id, rows):
    (input_dir / "table_rows.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(SCHEMAS["table_rows"], rows),
        input_dir / "table_rows.parquet" / f"{file_id}.parquet",
    )


def test_drift_report_is_idempotent_on_batch_replay(spark, tmp_path):
    stream = Metastore(spark, f"{tmp_path}/in").stream("table_rows")
    job = DriftStream(spark, f"{tmp_path}/job", "a", "b")
    # Disable no-data micro-batches; otherwise the last batch would only evict state and no rows would be replayed.
    with spark_settings(
        spark, {"spark.sql.streaming.noDataMicroBatches.enabled": False}
    ):
        for catalog, expected in (
            ("a", (2, 0, 2, 0, "ERROR")),
            ("b", (2, 2, 0, 0, "PASSED")),
        ):
            write_input_batch(
                tmp_path / "in", catalog, [table_row(f"{catalog}.s.t", id=1)] * 2
            )
            job.catch_up(stream)
            remove_last_commit(tmp_path / "job")
            assert bag(job.catch_up(stream)) == bag([("s", "t", *expected)])


def test_copy_stream_limits_output_files_per_partition(spark, tmp_path):
    for file_id in range(16):
        write_input_batch(
            tmp_path / "in",
            file_id,
            [
                table_row("a.s.t", id=file_id, year=2024, month=month)
                for month in (1, 2, 3)
            ],
        )
    job = CopyStream(spark, f"{tmp_path}/job", "a", files_per_partition=2)
    assert (
        job.catch_up(Metastore(spark, f"{tmp_path}/in").stream("table_rows")).count()
        == 48
    )
    assert len(data_files(tmp_path / "job" / "rows")) <= 6


def test_open_failure_stream_reads_only_affected_journal_buckets(spark, tmp_path):
    def make_statement_log(table_ids, statement_id, error):
        fields = {
            "statement_type": "CREATE_TABLE",
            "started_at": JUNE,
            "statement_id": statement_id,
            "error": error,
        }
        return frame(
            spark,
            SCHEMAS["statement_log"],
            [table_row(f"c.s.t{table_id}", **fields) for table_id in table_ids],
        )

    job = OpenFailureStream(spark, str(tmp_path), buckets=4)
    job.add_batch(make_statement_log(range(30), 1, "refused"))
    for file in data_files(tmp_path / "journal"):
        if "t0" not in pq.ParquetFile(file).read()["table_name"].to_pylist():
            file.write_text("corruption made up for the test")
    job.add_batch(make_statement_log([0], 2, None))
    assert bag(job.read().select("table_name")) == bag(
        (f"t{table_id}",) for table_id in range(1, 30)
    )
