"""Helpers for formatting rows as text lines and splitting text into words."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract_all

from keyfold.columns import ColumnOrName, as_column

# Line templates for listings and reports.
PAIR_FORMAT = "({},{})"
PERSON_FORMAT = "Person({},{})"
PERSON_COUNT_FORMAT = "Person - {}, Count - {}"
INT_AND_CHAR_FORMAT = "Int Value - {}, Char Value - {}"
FILTERED_COUNT_FORMAT = "Total Filtered Items - {}"


def render(template: str, *values: ColumnOrName) -> Column:
    """Fill each ``{}`` in ``template`` with an unescaped value. Nulls render as ``null``, so no line is null."""
    prefix, *literals = template.split("{}")
    if len(literals) != len(values):
        raise ValueError(
            f"{template!r} takes {len(literals)} values, not {len(values)}"
        )
    parts = [lit(prefix)]
    for value, literal in zip(values, literals):
        parts += [coalesce(as_column(value).cast("string"), lit("null")), lit(literal)]
    return concat(*parts)


def split_words(text: ColumnOrName) -> Column:
    """Split text into words on spaces, tabs, line feeds and carriage returns, in order. Null input returns null."""
    return regexp_extract_all(as_column(text), lit(r"[^ \t\n\r]+"), 0)
