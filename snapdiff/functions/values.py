"""Compare and hash values of any data type."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_entries,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def all_not_null(column_names: Sequence[str]) -> Column:
    """Check that all of the named columns are non-null."""
    return reduce(and_, (isnotnull(column(name)) for name in column_names))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal that is unaffected by the system or session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def is_groupable(data_type: DataType) -> bool:
    """Check whether Spark can group and sort by this data type without conversion."""
    if isinstance(data_type, ArrayType):
        return is_groupable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(is_groupable(field.dataType) for field in data_type)
    return not isinstance(data_type, MapType | VariantType)


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Make a value groupable by recursively converting maps to sorted entry arrays and variants to JSON."""
    if is_groupable(data_type):
        return value
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return sort_array(to_comparable(map_entries(value), ArrayType(entry_type)))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: to_comparable(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = (
            to_comparable(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    return to_json(value)


def _contains_only_strings(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _contains_only_strings(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_contains_only_strings(field.dataType) for field in data_type)
    return isinstance(data_type, StringType)


def hash_inputs(value: Column, data_type: DataType) -> list[Column]:
    """Return the expressions to hash so that distinct comparable values always produce distinct hash inputs.

    Spark's hash functions skip nulls and ignore array boundaries, so ('a', null) would collide with (null, 'a').
    Including null flags and array lengths prevents these collisions.
    """
    if isinstance(data_type, ArrayType) and _contains_only_strings(data_type):
        # JSON is lossless for strings and, unlike a higher-order function, keeps the scan in whole-stage codegen.
        return [isnull(value), to_json(value, {"ignoreNullFields": "true"})]
    if isinstance(data_type, ArrayType):
        elements = transform(
            value, lambda element: struct(*hash_inputs(element, data_type.elementType))
        )
        return [isnull(value), array_size(value), elements]
    if isinstance(data_type, StructType):
        return [
            isnull(value),
            *(
                expr
                for field in data_type
                for expr in hash_inputs(value[field.name], field.dataType)
            ),
        ]
    return [isnull(value), value]


def nearly_equal(left: Column, right: Column, tolerance: float) -> Column:
    """Compare floats null-safely, allowing finite values to differ by `tolerance` times the larger magnitude."""
    max_abs = greatest(F.abs(left), F.abs(right))
    within_tolerance = (max_abs < float("inf")) & (
        F.abs(left - right) <= max_abs * tolerance
    )
    return left.eqNullSafe(right) | coalesce(within_tolerance, lit(False))


def labels_where(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the given order."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )
