"""Byte sizes of values in Spark's in-memory row format, which are unrelated to their compressed size on disk."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    lit,
    map_keys,
    map_values,
    octet_length,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

WORD_BYTES = 8
# Types whose fixed-width array slot is smaller than a word.
_NARROW_TYPE_BYTES = {
    "boolean": 1,
    "byte": 1,
    "short": 2,
    "integer": 4,
    "float": 4,
    "date": 4,
}
_MAX_COMPACT_DECIMAL_PRECISION = 18


def element_bytes(value: Column, data_type: DataType) -> Column:
    """Return the size of ``value`` as an array element: its null bit, fixed-width slot and variable-length data."""
    return (
        1 / 8
        + _NARROW_TYPE_BYTES.get(data_type.typeName(), WORD_BYTES)
        + _variable_length_bytes(value, data_type)
    )


def _variable_length_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType | BinaryType):
        size = _align_to_word(octet_length(value))
    elif isinstance(data_type, StructType):
        field_sizes = [
            WORD_BYTES + _variable_length_bytes(value[field.name], field.dataType)
            for field in data_type
        ]
        size = sum(field_sizes, _align_to_word(lit(len(data_type) / 8)))
    elif isinstance(data_type, ArrayType):
        slot_bytes = _align_to_word(
            F.size(value).cast("long")
            * _NARROW_TYPE_BYTES.get(data_type.elementType.typeName(), WORD_BYTES)
        )
        header_bytes = WORD_BYTES + _align_to_word(F.size(value) / 8)
        size = aggregate(
            value,
            header_bytes + slot_bytes,
            lambda acc, x: acc + _variable_length_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        size = WORD_BYTES + _variable_length_bytes(
            map_keys(value), ArrayType(data_type.keyType)
        )
        size += _variable_length_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    elif (
        isinstance(data_type, DecimalType)
        and data_type.precision > _MAX_COMPACT_DECIMAL_PRECISION
    ):
        size = lit(2 * WORD_BYTES)
    else:
        return lit(0)
    return when(value.isNotNull(), size).otherwise(0)


def _align_to_word(n_bytes: Column) -> Column:
    return ceil(n_bytes / WORD_BYTES) * WORD_BYTES
