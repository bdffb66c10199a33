"""Intermediate tables stored in the cluster's shared checkpoint folder, so they survive executor loss."""

import logging
import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, when

from snapdiff.files import exists, hadoop_path

_log = logging.getLogger(__name__)

# Folders allocated inside the innermost `cleaning_up` block, if any.
_created_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def new_folder(spark: SparkSession, label: str) -> str:
    """An unused path under `spark.checkpoint.dir`. Only a local session may leave that setting out."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master.partition("[")[0] not in ("local", "local-cluster"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="snapdiff-"))
        root = context.getCheckpointDir()
    folder = f"{root.rstrip('/')}/snapdiff-{context.applicationId}/{label}-{uuid.uuid4().hex}"
    if (tracked_folders := _created_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


def _remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder that this module allocated earlier in the run."""
    file_system, path = hadoop_path(spark, folder)
    file_system.delete(path, True)


@contextmanager
def cleaning_up(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. Save any results elsewhere before exiting."""
    tracked_folders: list[str] = []
    token = _created_folders.set(tracked_folders)
    try:
        yield
    finally:
        _created_folders.reset(token)
        for folder in tracked_folders:
            _remove_scratch_folder(spark, folder)


@contextmanager
def working_folder(spark: SparkSession, beside: str) -> Iterator[str]:
    """Yield a staging folder on the same file system as `beside`. Delete it and any remaining contents on exit."""
    folder = posixpath.join(posixpath.dirname(beside), f"staging-{uuid.uuid4().hex}")
    try:
        yield folder
    finally:
        _remove_scratch_folder(spark, folder)


def _write_and_read(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame and read it back, truncating its lineage and giving the join planner size statistics."""
    return _write_and_read(df, new_folder(df.sparkSession, label))


class LoopState:
    """Checkpointed state of an iterative job. Each save deletes this instance's previous checkpoint."""

    def __init__(self, label: str):
        self._label = label
        self._folder: str | None = None

    def save(self, df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Checkpoint the next state and return it with metrics observed during the write, avoiding an extra scan."""
        spark = df.sparkSession
        observation = Observation()
        folder = new_folder(spark, self._label)
        if metrics:
            df = df.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        saved_df = _write_and_read(df, folder)
        if self._folder:
            _remove_scratch_folder(spark, self._folder)
        self._folder = folder
        observed_metrics = observation.get if metrics else {}
        _log.info("saved the next state of %s: %s", self._label, observed_metrics)
        return saved_df, observed_metrics


class ShrinkingState:
    """Checkpointed state of an iterative job with a shrinking active set. Rows marked `done` are not rewritten."""

    def __init__(self, start: DataFrame, label: str):
        self._spark = start.sparkSession
        self._schema = start.schema
        self._folder = new_folder(self._spark, label)
        self._passes = 0

    def _read(self, pass_number: int) -> DataFrame:
        partition_path = f"{self._folder}/pass={pass_number}"
        return self._spark.read.schema(self._schema).parquet(
            *[partition_path] * exists(self._spark, partition_path)
        )

    def save(self, df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Write one iteration. Return the rows not yet `done` and metrics observed over all rows during the write."""
        observation = Observation()
        self._passes += 1
        df = df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        output_df = df.withColumn(
            "pass", when(col("done"), 0).otherwise(self._passes)
        ).drop("done")
        output_df.write.mode("append").partitionBy("pass").parquet(self._folder)
        if self._passes > 1:
            _remove_scratch_folder(
                self._spark, f"{self._folder}/pass={self._passes - 1}"
            )
        return self._read(self._passes), observation.get

    def done(self) -> DataFrame:
        """Return all rows marked `done` so far."""
        return self._read(0)
