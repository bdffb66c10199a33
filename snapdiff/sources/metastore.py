"""Expose a metastore, or one of its catalogs, as a set of named DataFrames."""

from collections.abc import Callable, Iterable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from snapdiff.files import list_names
from snapdiff.operators.combine import run_concurrently
from snapdiff.sources.schemas import (
    METADATA_PREFIX,
    METADATA_RELATIONS,
    SCHEMAS,
    catalog_column,
)

Reader = Callable[[str], DataFrame]
Lister = Callable[[], Iterable[str]]


def _relation(name: str) -> property:
    return property(lambda self: self.read(name), doc=f"The `{name}` relation.")


class Relations:
    """Relations that are opened lazily by name and memoized.

    `read` and the properties return the declared columns without triggering a Spark job. `read_whole` returns all
    stored columns, including undeclared ones, as required for a backup or copy.
    """

    catalogs = _relation("meta_catalogs")
    schemata = _relation("meta_schemata")
    tables = _relation("meta_tables")
    views = _relation("meta_views")
    columns = _relation("meta_columns")
    privileges = _relation("meta_privileges")
    constraints = _relation("meta_constraints")
    descriptions = _relation("describe_rows")
    captures = _relation("ddl_captures")
    log = _relation("statement_log")
    rows = _relation("table_rows")

    def __init__(
        self,
        spark: SparkSession,
        read: Reader,
        list_relations: Lister,
        read_whole: Reader | None = None,
    ):
        self.spark = spark
        self.read = cache(read)
        self.read_whole = cache(read_whole) if read_whole else self.read
        self._list_relations = list_relations

    def found_metadata(self) -> set[str]:
        """Return the names of the available metadata relations."""
        return {
            name for name in self._list_relations() if name.startswith(METADATA_PREFIX)
        }

    def metadata_names(self) -> list[str]:
        """List the seven standard metadata relations, followed by any additional ones, such as tags or routines."""
        return [
            *METADATA_RELATIONS,
            *sorted(self.found_metadata().difference(METADATA_RELATIONS)),
        ]

    def metadata(self) -> dict[str, DataFrame]:
        """Read every metadata relation with all its columns."""
        return run_concurrently(self.spark, self.read_whole, self.metadata_names())

    def catalog(self, name: str) -> "Catalog":
        """Filter every relation to one catalog; the predicate is pushed down to the scans.

        Relations without a catalog column apply to all catalogs and are not filtered.
        """

        def filter_by_catalog(df: DataFrame) -> DataFrame:
            catalog_col = catalog_column(df.columns)
            return df.filter(col(catalog_col) == name) if catalog_col else df

        return Catalog(
            self.spark,
            name,
            read=lambda relation: filter_by_catalog(self.read(relation)),
            list_relations=self._list_relations,
            read_whole=lambda relation: filter_by_catalog(self.read_whole(relation)),
        )


class Catalog(Relations):
    """The relations of a single catalog, read live or from a backup."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        read: Reader,
        list_relations: Lister,
        read_whole: Reader | None = None,
    ):
        super().__init__(spark, read, list_relations, read_whole)
        self.name = name

    def data(self) -> DataFrame:
        """Return the catalog's table rows with all columns except `table_catalog`, which differs in a replica."""
        return self.read_whole("table_rows").drop("table_catalog")


class Metastore(Relations):
    """All catalogs of a metastore, exported to a folder with one `<relation>.parquet` file or folder per relation."""

    legacy_views = _relation("legacy_views")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark,
            read=lambda name: spark.read.schema(SCHEMAS[name]).parquet(
                self._path(name)
            ),
            list_relations=lambda: [
                name.removesuffix(".parquet")
                for name in list_names(spark, folder, "*.parquet")
            ],
            read_whole=lambda name: spark.read.parquet(self._path(name)),
        )
        self.folder = folder

    def _path(self, relation: str) -> str:
        return f"{self.folder}/{relation}.parquet"

    def add(self, relations: Mapping[str, DataFrame]) -> None:
        """Write new relations to the folder. Writing an existing relation fails instead of overwriting it."""
        run_concurrently(
            self.spark,
            lambda name: relations[name].write.parquet(self._path(name)),
            relations,
        )

    def append(self, relation: str, df: DataFrame) -> None:
        """Append rows, such as captures or log entries, to a relation stored as a folder, using its declared schema."""
        df.to(StructType.fromDDL(SCHEMAS[relation])).write.mode("append").parquet(
            self._path(relation)
        )

    def stream(self, relation: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a relation as a file stream with its declared schema."""
        reader = self.spark.readStream.schema(SCHEMAS[relation]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # A literal path must be a folder, whereas a glob pattern also matches a single file.
        return reader.parquet(f"{self.folder}/{{{relation}.parquet}}")
