"""Column expressions for storage locations such as `s3://bucket/folder/table`."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    length,
    lit,
    regexp_substr,
    replace,
    rtrim,
    sequence,
    transform,
)


def storage_root(location: Column) -> Column:
    """Return the scheme and bucket of a location, or null if it has no scheme."""
    return regexp_substr(location, lit(r"(?s)\A.*?://[^/]*+"))


def without_trailing_slashes(location: Column) -> Column:
    """Strip trailing slashes so equivalent directory paths compare equal."""
    return rtrim(location, lit("/"))


def enclosing_folders(location: Column) -> Column:
    """Return a location's ancestor paths (every prefix followed by a slash), starting at its storage root."""
    slash_count = length(location) - length(replace(location, lit("/")))
    prefixes = transform(
        sequence(lit(0), slash_count),
        lambda n: call_function("substring_index", location, lit("/"), n),
    )
    return F.filter(prefixes, lambda prefix: prefix.contains("://"))
