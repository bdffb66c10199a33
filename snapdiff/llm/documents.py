"""Document schema conventions and helpers shared by all operators.

A document table has an integer `doc_id` and a `text` column. Other columns pass through filters unchanged,
regardless of their names. Null text is treated as empty. A document is identified by its ID and text together: rows
that match on both are the same document and get the same result, while rows that share only an ID, or have none, are
evaluated separately. Where order matters, documents are sorted by ascending ID with nulls last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOC_KEY = ("doc_id", "text_hash")


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def place() -> Column:
    """Return a numeric sort key for corpus order, derived from `DOC_KEY`."""
    return coalesce(
        "doc_id", shiftrightunsigned("text_hash", 2).bitwiseOR(1 << 62)
    ).alias("place")


def _key() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select the `DOC_KEY` columns and `text`."""
    return docs_df.select(*_key(), text_or_empty().alias("text"))


def select_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Select the `DOC_KEY` columns and nest the original columns in a `row` struct to avoid name collisions."""
    return docs_df.select(*_key(), struct("*").alias("row"))


def join_on_doc_key(keyed_df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join keyed rows to a lookup table that has at most one row per document."""
    lookup_df = lookup_df.withColumnsRenamed(
        {"doc_id": "fact_id", "text_hash": "fact_hash"}
    )
    join_condition = col("doc_id").eqNullSafe(col("fact_id")) & (
        col("text_hash") == col("fact_hash")
    )
    return keyed_df.join(lookup_df, join_condition, how).drop("fact_id", "fact_hash")


def exclude_documents(docs_df: DataFrame, excluded_keys_df: DataFrame) -> DataFrame:
    """Return the rows whose `DOC_KEY` is not in `excluded_keys_df`."""
    return join_on_doc_key(select_keyed_rows(docs_df), excluded_keys_df, "anti").select(
        "row.*"
    )


def apply_text_edits(
    docs_df: DataFrame, edits_df: DataFrame, new_text: Column
) -> DataFrame:
    """Replace the text of documents in `edits_df` with `new_text`, leaving other rows unchanged.

    `new_text` may reference `row.text` and the columns of `edits_df`.
    """
    joined_df = join_on_doc_key(
        select_keyed_rows(docs_df), edits_df.withColumn("is_edited", lit(True)), "left"
    )
    text = when(col("is_edited"), new_text).otherwise(col("row.text"))
    return joined_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
