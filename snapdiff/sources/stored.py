"""Store datasets as plain folders that contain only current rows and work with any reader of their file format.

Spark writes to a sibling staging folder, which is then renamed to replace the target. New data can therefore be
derived from the existing data and validated before the swap, and a failed write leaves the target intact. Replaced
data is archived under `_superseded` in the parent folder. Concurrent writes to the same folder are not supported.
"""

import posixpath
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, substr, when
from pyspark.sql.types import StringType, StructType

from snapdiff.files import exists, list_names, move, read_json, write_json
from snapdiff.functions.values import column
from snapdiff.operators.combine import Result, run_concurrently
from snapdiff.operators.sides import require_same_schema
from snapdiff.scratch import working_folder
from snapdiff.session import full_parallelism

# Metadata sidecar that readers skip. Stores what data files omit: column order, partition types, empty table schemas.
LAYOUT = "_layout.json"
_SUPERSEDED = "_superseded"
_FILE_THREADS = 12
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Spark reads these two partition values back as null, so they are escaped with a prefix that `load` strips.
_READ_AS_NULL = ("", "__HIVE_DEFAULT_PARTITION__")
_AS_TEXT = "__TEXT__"
# Without these options, text formats truncate timestamps to milliseconds.
EXACT_TIMES = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}
# JSON repeats the column names in every row and, unlike Parquet and ORC, is not compressed by default. Gzip is not
# splittable, so cap the records per file to allow parallel reads.
_WRITE_OPTIONS = {
    "json": {
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "maxRecordsPerFile": 250_000,
    }
}

# Validation callback: receives the data read back from staging and raises to abort the overwrite.
Check = Callable[[DataFrame], None]


def layout(spark: SparkSession, path: str) -> dict | None:
    """Return a dataset's `format`, `schema`, `partition_by` and `notes`, or None if nothing was saved at `path`."""
    return read_json(spark, f"{path}/{LAYOUT}")


def _map_partition_values(
    rows: DataFrame, partition_by: Sequence[str], func: Callable[[Column], Column]
) -> DataFrame:
    string_columns = [
        name
        for name in partition_by
        if isinstance(rows.schema[name].dataType, StringType)
    ]
    return rows.withColumns({name: func(column(name)) for name in string_columns})


def _encode_partition_value(text: Column) -> Column:
    needs_escaping = text.isin(*_READ_AS_NULL) | text.startswith(_AS_TEXT)
    return when(needs_escaping, concat(lit(_AS_TEXT), text)).otherwise(text)


def _decode_partition_value(text: Column) -> Column:
    return when(
        text.startswith(_AS_TEXT), substr(text, lit(len(_AS_TEXT) + 1))
    ).otherwise(text)


def load(spark: SparkSession, path: str) -> DataFrame:
    """Load a dataset with the schema it was saved with."""
    if not (metadata := layout(spark, path)):
        raise FileNotFoundError(f"nothing has been saved to {path}")
    schema = StructType.fromJson(metadata["schema"])
    if metadata["partition_by"] and spark.conf.get(_LISTING_TASKS, None) is None:
        # Partition discovery defaults to one task per folder, and each takes ten times longer to start than to run.
        spark.conf.set(_LISTING_TASKS, full_parallelism(spark))
    df = spark.read.load(path, metadata["format"], schema).select(
        *map(column, schema.names)
    )
    return _map_partition_values(df, metadata["partition_by"], _decode_partition_value)


def _history_path(path: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, _SUPERSEDED, name)


def superseded(spark: SparkSession, path: str) -> list[str]:
    """List the archive folders of data replaced or removed at `path` or in the datasets directly under it."""
    child_archive = f"{path.rstrip('/')}/{_SUPERSEDED}"
    archives = [
        _history_path(path),
        *(f"{child_archive}/{name}" for name in list_names(spark, child_archive)),
    ]
    return [
        f"{archive}/{timestamp}"
        for archive in archives
        for timestamp in list_names(spark, archive)
    ]


def _run_in_batches(
    spark: SparkSession, job: Callable[[str], Result], parts: Iterable[str]
) -> dict[str, Result]:
    """Run a file operation in concurrent batches; per-folder thread dispatch would cost more than the operation."""
    parts = list(parts)
    batches = {
        part: parts[offset::_FILE_THREADS]
        for offset, part in enumerate(parts[:_FILE_THREADS])
    }
    batch_results = run_concurrently(
        spark,
        lambda batch_key: {part: job(part) for part in batches[batch_key]},
        batches,
    )
    return {
        part: result
        for batch in batch_results.values()
        for part, result in batch.items()
    }


def _swap_folders(
    spark: SparkSession, path: str, new_parts: dict[str, str | None]
) -> None:
    """Archive each subpath in `new_parts` and move in its replacement, if any. Roll back all moves on failure."""
    archive = f"{_history_path(path)}/{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}.{time.time_ns() % 10**9:09d}"
    completed_moves = []

    def swap_folder(part: str) -> None:
        existing_path = path + part if exists(spark, path + part) else None
        for source, target in (
            (existing_path, archive + part),
            (new_parts[part], path + part),
        ):
            if source:
                move(spark, source, target)
                completed_moves.append((source, target))

    try:
        _run_in_batches(spark, swap_folder, new_parts)
    except Exception:
        for source, target in reversed(completed_moves):
            move(spark, target, source)
        raise


def archive_folder(spark: SparkSession, path: str) -> None:
    """Move a saved dataset to the archive, where `superseded` can list it."""
    if layout(spark, path):
        _swap_folders(spark, path, {"": None})


def _write(
    rows: DataFrame, folder: str, saved: dict, clustered: bool, check: Check | None
) -> None:
    rows = _map_partition_values(rows, saved["partition_by"], _encode_partition_value)
    if saved["partition_by"] and not clustered:
        # Rebalance to write one file per small partition and split skewed partitions across tasks.
        rows = rows.hint("rebalance", *saved["partition_by"])
    options = EXACT_TIMES | _WRITE_OPTIONS.get(saved["format"].lower(), {})
    rows.write.save(
        folder, saved["format"], partitionBy=saved["partition_by"], **options
    )
    write_json(rows.sparkSession, f"{folder}/{LAYOUT}", saved)
    if check:
        check(load(rows.sparkSession, folder))


def store(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    data_format: str = "parquet",
    check: Check | None = None,
    clustered: bool = False,
    notes: dict | None = None,
) -> None:
    """Overwrite the dataset at `path` with `rows`, even if `rows` is empty.

    Raises `FileExistsError` if `path` is non-empty and is not a saved dataset. Partitioned writes shuffle first,
    unless `clustered` indicates that the rows are already clustered by the partition columns.
    """
    spark, path = rows.sparkSession, path.rstrip("/")
    if not exists(spark, f"{path}/{LAYOUT}") and list_names(spark, path):
        raise FileExistsError(f"{path} holds files that are no earlier result")
    metadata = {
        "format": data_format,
        "schema": rows.schema.jsonValue(),
        "partition_by": list(partition_by),
    }
    with working_folder(spark, beside=path) as staging:
        _write(rows, staging, metadata | {"notes": notes or {}}, clustered, check)
        _swap_folders(spark, path, {"": staging})


def save(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options
) -> DataFrame:
    """Call `store` with the same options and return the reloaded dataset. Reloading lists all partition folders."""
    store(rows, path, partition_by, **options)
    return load(rows.sparkSession, path.rstrip("/"))


def _list_partition_folders(spark: SparkSession, folder: str, depth: int) -> list[str]:
    parts = [""]
    for _ in range(depth):
        children = _run_in_batches(
            spark, lambda part: list_names(spark, folder + part, "*=*"), parts
        )
        parts = [f"{part}/{name}" for part, names in children.items() for name in names]
    return parts


def _consolidate_swaps(
    spark: SparkSession, path: str, new_parts: dict[str, str | None]
) -> dict[str, str | None]:
    """Reduce the number of moves by swapping a parent folder when all its entries are replaced or removed."""
    swaps_by_dir = defaultdict(dict)
    for part, source in new_parts.items():
        swaps_by_dir[part.rpartition("/")[0]][part] = source
    if not any(swaps_by_dir):
        return new_parts
    child_swaps, parent_swaps = {}, {}
    for parent, names in _run_in_batches(
        spark, lambda parent: list_names(spark, path + parent), swaps_by_dir
    ).items():
        swaps = swaps_by_dir[parent]
        if all(f"{parent}/{name}" in swaps for name in names):
            parent_swaps[parent] = next(
                (posixpath.dirname(source) for source in swaps.values() if source), None
            )
        else:
            child_swaps |= swaps
    return child_swaps | _consolidate_swaps(spark, path, parent_swaps)


def save_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    *,
    remove: DataFrame | None = None,
    check: Check | None = None,
    clustered: bool = False,
) -> None:
    """Add or overwrite the partitions in `rows`, and drop those that appear in `remove` but not in `rows`.

    Files in all other partitions are left untouched. Null is treated as a regular partition value.
    """
    spark, path = rows.sparkSession, path.rstrip("/")
    if not (metadata := layout(spark, path)):
        store(rows, path, partition_by, check=check, clustered=clustered)
        return
    if metadata["partition_by"] != list(partition_by):
        raise ValueError(f"{path} is partitioned by {metadata['partition_by']}")
    schema = StructType.fromJson(metadata["schema"])
    require_same_schema(schema, rows.schema)
    with working_folder(spark, beside=path) as staging:
        _write(
            rows.select(*map(column, schema.names)),
            f"{staging}/rows",
            metadata,
            clustered,
            check,
        )
        if remove is not None:
            # Write placeholder rows so that Spark generates the exact folder names of the partitions to drop.
            keys_df = (
                remove.select(*partition_by)
                .repartition(full_parallelism(spark), *partition_by)
                .distinct()
            )
            keys_df = _map_partition_values(
                keys_df, partition_by, _encode_partition_value
            )
            keys_df.withColumn(uuid.uuid4().hex, lit("")).write.partitionBy(
                *partition_by
            ).text(f"{staging}/names")
        to_drop, to_write = (
            _list_partition_folders(spark, f"{staging}/{subdir}", len(partition_by))
            for subdir in ("names", "rows")
        )
        new_parts = dict.fromkeys(to_drop) | {
            part: f"{staging}/rows{part}" for part in to_write
        }
        _swap_folders(spark, path, _consolidate_swaps(spark, path, new_parts))
