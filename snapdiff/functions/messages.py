"""Classify and normalize metastore error messages."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace

from snapdiff.model import PERMISSION_DENIED


def is_permission_denied(error: Column) -> Column:
    """Check whether a statement failed with a permission error. Returns null if it did not fail."""
    return error.contains(PERMISSION_DENIED)


def message_pattern(error: Column) -> Column:
    """Return the first line of a message, replacing each quoted span with `?` and each number with `#`."""
    first_line = regexp_extract(error, r"\A[^\r\n]*+", 0)
    return regexp_replace(
        regexp_replace(first_line, r"`[^`]*+`|'[^']*+'", "?"), "[0-9]+", "#"
    )
