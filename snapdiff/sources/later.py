"""Read a later snapshot of a metastore's metadata, stored in the same folder as the initial snapshot.

Each large relation has its own `later_<name>` table. Small relations share `later_others`, where rows are tagged
with their `relation` and keyed by `catalog_name`, `schema_name`, `table_name` and `item`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from snapdiff.sources.metastore import Metastore, Relations
from snapdiff.sources.schemas import (
    METADATA_PREFIX,
    METADATA_RELATIONS,
    OBJECT_COLUMNS,
    SCHEMAS,
)

LATER_PREFIX = "later_"
_OBJECT_NAMES = {"table_catalog": "catalog_name", "table_schema": "schema_name"}
# Each shared relation's schema, and a mapping for columns stored under a different name in `later_others`.
SHARED_RELATIONS = {
    "catalogs": (SCHEMAS["meta_catalogs"], {}),
    "schemata": (SCHEMAS["meta_schemata"], {}),
    "views": (SCHEMAS["meta_views"], _OBJECT_NAMES),
    "constraints": (
        SCHEMAS["meta_constraints"],
        {
            "constraint_catalog": "catalog_name",
            "constraint_schema": "schema_name",
            "constraint_name": "item",
        },
    ),
    "table_tags": (
        f"{OBJECT_COLUMNS}, tag_name string, tag_value string",
        _OBJECT_NAMES | {"tag_name": "item"},
    ),
}


def shared_column_exprs(name: str) -> list[str]:
    """Return the SQL expressions that select a relation's columns from `later_others`."""
    schema, column_mapping = SHARED_RELATIONS[name]
    return [
        f"{column_mapping.get(column, column)} AS {column}"
        for column in StructType.fromDDL(schema).names
    ]


def later_state(metastore: Metastore) -> Relations:
    """Return the metastore with metadata from the later snapshot. Table rows, captures and logs are unchanged."""

    def read_relation(relation: str) -> DataFrame:
        name = relation.removeprefix(METADATA_PREFIX)
        if name in SHARED_RELATIONS:
            df = metastore.read_whole(f"{LATER_PREFIX}others").filter(
                col("relation") == name
            )
            return df.selectExpr(*shared_column_exprs(name))
        return metastore.read_whole(
            relation if name == relation else LATER_PREFIX + name
        )

    return Relations(
        metastore.spark,
        read_relation,
        lambda: {
            *METADATA_RELATIONS,
            *(METADATA_PREFIX + name for name in SHARED_RELATIONS),
        },
    )
