"""Struct records with value equality and optional fields."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, struct

from keyfold.columns import ColumnOrName, as_column

# Default values for optional person fields.
PERSON_DEFAULTS = {"age": 0}


def struct_with_defaults(
    fields: Mapping[str, ColumnOrName], defaults: Mapping[str, object]
) -> Column:
    """Build a non-null struct from ``fields``, filling null fields with their defaults where defined."""
    unknown_fields = defaults.keys() - fields.keys()
    if unknown_fields:
        raise ValueError(f"Defaults given for unknown fields: {sorted(unknown_fields)}")
    values = {name: as_column(column) for name, column in fields.items()}
    values |= {
        name: coalesce(values[name], lit(default)) for name, default in defaults.items()
    }
    return struct(*[value.alias(name) for name, value in values.items()])


def person(name: ColumnOrName = "name", age: ColumnOrName = "age") -> Column:
    """Build a person struct. A null age defaults to 0; the name has no default."""
    return struct_with_defaults({"name": name, "age": age}, PERSON_DEFAULTS)


def person_fields(
    name: ColumnOrName = "name", age: ColumnOrName = "age"
) -> list[Column]:
    """Flatten the `person` struct into ``name`` and ``age`` columns."""
    person_struct = person(name, age)
    return [person_struct["name"].alias("name"), person_struct["age"].alias("age")]
