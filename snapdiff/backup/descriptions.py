"""Parse table attributes from DESCRIBE EXTENDED output for all tables at once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    min_by,
    when,
)

from snapdiff.model import OBJECT_KEY
from snapdiff.operators.combine import union_all
from snapdiff.operators.joins import lookup

# The heading that starts the table attributes section, and the mapping from attribute labels to output columns.
DETAIL_HEADING = "# Detailed Table Information"
_DETAIL_COLUMNS = {
    "Type": "table_type",
    "Location": "location",
    "Provider": "provider",
    "Owner": "owner",
}


def locations(descriptions: DataFrame) -> DataFrame:
    """Return each table's first and last Location values as `first_location` and `location`.

    They differ when the table has a column named Location: the first value is then that column's data type.
    """
    return (
        descriptions.filter("col_name = 'Location'")
        .groupBy(OBJECT_KEY)
        .agg(
            min_by("data_type", "line_no").alias("first_location"),
            max_by("data_type", "line_no").alias("location"),
        )
    )


def table_details(descriptions: DataFrame) -> DataFrame:
    """Return one row per described table with its type, location, provider, owner and column count."""
    # Pack line numbers into 64-bit masks before the shuffle, which also deduplicates repeated lines.
    line_bitmasks = descriptions.groupBy(
        *OBJECT_KEY, expr("bigint(line_no) - pmod(line_no, 64) AS block_start")
    ).agg(expr("bit_or(shiftleft(1L, pmod(line_no, 64))) AS lines"))
    attributes = descriptions.filter(col("col_name").isin(*_DETAIL_COLUMNS))
    section_bounds = (
        descriptions.filter("col_name = '' OR startswith(col_name, '#')")
        .groupBy(OBJECT_KEY)
        .agg(
            F.min("line_no").alias("columns_end"),
            F.min(when(col("col_name") == DETAIL_HEADING, col("line_no"))).alias(
                "details_start"
            ),
        )
    )
    # In each block, keep only the bits for lines before the end of the column section.
    column_line_mask = expr(
        """CASE WHEN columns_end IS NULL OR columns_end - block_start >= 64 THEN lines
                WHEN columns_end > block_start THEN lines & ~shiftleft(-1L, int(columns_end - block_start)) END"""
    )
    detail_exprs = (
        expr(
            f"min_by(data_type, line_no) FILTER (WHERE col_name = '{label}' AND line_no > details_start) AS {name}"
        )
        for label, name in _DETAIL_COLUMNS.items()
    )
    return (
        lookup(union_all([line_bitmasks, attributes]), section_bounds, OBJECT_KEY)
        .groupBy(OBJECT_KEY)
        .agg(
            *detail_exprs,
            coalesce(F.sum(bit_count(column_line_mask)), lit(0)).alias("n_columns"),
        )
    )


def extract_table_properties(descriptions: DataFrame) -> DataFrame:
    """Extract `properties` (a `[key=value,...]` string or null) for each table with a details section.

    `is_whole` is true if the description extends to the owner or table properties, which are its last lines.
    """
    return (
        descriptions.filter(
            col("col_name").isin(DETAIL_HEADING, "Owner", "Table Properties")
        )
        .groupBy(OBJECT_KEY)
        .agg(
            bool_or(col("col_name") == DETAIL_HEADING).alias("detailed"),
            (max_by("col_name", "line_no") != DETAIL_HEADING).alias("is_whole"),
            expr(
                "max_by(data_type, line_no) FILTER (WHERE col_name = 'Table Properties') AS properties"
            ),
        )
        .filter("detailed")
        .drop("detailed")
    )
