"""Read and write snapshots: one folder per relation, plus a manifest that acts as the commit marker.

A run records its id first, tags each saved relation with that id, and writes the manifest last. This lets a restart
distinguish completed relations from partial writes, and prevents readers from mixing data from different runs.
"""

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from snapdiff.files import list_names, read_json, write_json
from snapdiff.operators.combine import count_relations, run_concurrently
from snapdiff.sources import stored

_log = logging.getLogger(__name__)

MANIFEST = "manifest"
_RUN_FILE = "_run.json"


class IncompleteSnapshotError(RuntimeError):
    """Raised when a snapshot does not exist or its last run stopped before writing the manifest."""


def _read_run_metadata(spark: SparkSession, path: str, run: dict | None) -> dict | None:
    """Return the `notes` metadata of the dataset at `path` if `run` wrote it, otherwise None."""
    metadata = stored.layout(spark, path)
    return (
        metadata["notes"]
        if run and metadata and metadata["notes"].get("run") == run["id"]
        else None
    )


class SnapshotWriter:
    """Overwrites the snapshot at a location in a new run, or continues an incomplete run if `resume` is set."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        subject: str,
        resume: bool = False,
        data_format: str = "parquet",
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.relations: dict[str, DataFrame] = {}
        self._reused: list[str] = []
        self._run = read_json(spark, f"{self.location}/{_RUN_FILE}")
        if not (resume and self._run) or _read_run_metadata(
            spark, f"{self.location}/{MANIFEST}", self._run
        ):
            self._run = {
                "id": uuid.uuid4().hex,
                "subject": subject,
                "format": data_format,
            }
            write_json(spark, f"{self.location}/{_RUN_FILE}", self._run)
        elif self._run["subject"] != subject:
            raise ValueError(
                f"the unfinished snapshot at {location} is of {self._run['subject']}, not of {subject}"
            )

    def save(self, relations: Mapping[str, DataFrame]) -> None:
        """Save relations concurrently, reusing any that this run completed before a restart."""
        if MANIFEST in relations:
            raise ValueError(f"the name {MANIFEST} is reserved")

        def save_or_reuse(name: str) -> DataFrame:
            path = f"{self.location}/{name}"
            if _read_run_metadata(self.spark, path, self._run):
                self._reused.append(name)
                _log.info("kept %s, which was finished before the restart", path)
                return stored.load(self.spark, path)
            _log.info("saving %s", path)
            return stored.save(
                relations[name],
                path,
                data_format=self._run["format"],
                notes={"run": self._run["id"]},
            )

        self.relations |= run_concurrently(self.spark, save_or_reuse, relations)

    def finish(self, metrics_df: DataFrame | None = None) -> DataFrame:
        """Archive relations left over from earlier runs, then write and return the manifest.

        The manifest lists each `relation` with its metrics from `metrics_df` (by default `n_rows`, counted from the
        saved data), a `reused` flag, its `storage_format` and its `columns` as a DDL schema string.
        """
        for name in set(list_names(self.spark, self.location, "[!_.]*")) - {
            MANIFEST,
            *self.relations,
        }:
            if "run" in (
                stored.layout(self.spark, f"{self.location}/{name}") or {}
            ).get("notes", {}):
                stored.archive_folder(self.spark, f"{self.location}/{name}")
        ddl_schemas = [df.schema.toDDL() for df in self.relations.values()]
        schema_by_relation = map_from_arrays(
            lit(list(self.relations)), lit(ddl_schemas)
        )
        manifest_df = (
            count_relations(self.spark, self.relations)
            if metrics_df is None
            else metrics_df
        ).withColumns(
            {
                "reused": col("relation").isin(self._reused),
                "storage_format": lit(self._run["format"]),
                "columns": schema_by_relation[col("relation")],
            }
        )
        notes = {"run": self._run["id"], "relations": list(self.relations)}
        return stored.save(manifest_df, f"{self.location}/{MANIFEST}", notes=notes)


class Snapshot:
    """Reads a committed snapshot. Raises `IncompleteSnapshotError` if its last run did not finish."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        run = read_json(spark, f"{self.location}/{_RUN_FILE}")
        if not (notes := _read_run_metadata(spark, f"{self.location}/{MANIFEST}", run)):
            raise IncompleteSnapshotError(
                f"there is no complete snapshot at {location}"
            )
        self.subject: str = run["subject"]
        self._names: list[str] = notes["relations"]

    def names(self) -> list[str]:
        """Return the names of the relations in the snapshot."""
        return list(self._names)

    def read(self, relation: str) -> DataFrame:
        """Load a relation by name."""
        return stored.load(self.spark, f"{self.location}/{relation}")

    def relations(self) -> dict[str, DataFrame]:
        """Load all relations, keyed by name."""
        return run_concurrently(self.spark, self.read, self._names)

    def manifest(self) -> DataFrame:
        """Load the per-relation metadata recorded when the snapshot was committed."""
        return self.read(MANIFEST)


def save_snapshot(
    spark: SparkSession,
    relations: Mapping[str, DataFrame],
    location: str,
    subject: str,
    resume: bool = False,
) -> DataFrame:
    """Save the relations unchanged as a snapshot and return its manifest."""
    writer = SnapshotWriter(spark, location, subject, resume)
    writer.save(relations)
    return writer.finish()
