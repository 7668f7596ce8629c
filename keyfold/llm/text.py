"""Column expressions for text. A word is a run of characters other than ASCII whitespace."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    translate,
)

from keyfold.columns import ColumnOrName, as_column

# In Java regexes, \s matches the space and the characters from tab to carriage return.
_WORD_PATTERN = r"\S+"


def null_to_empty(text: ColumnOrName) -> Column:
    """Cast to string and replace null with an empty string."""
    return coalesce(as_column(text).cast("string"), lit(""))


def words(text: ColumnOrName) -> Column:
    """Split the text into an array of words. Null text gives an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(_WORD_PATTERN), 0)


def word_count(text: ColumnOrName) -> Column:
    """Return the number of words as a long."""
    return size(words(text)).cast("long")


def first_words(text: ColumnOrName, count: Column) -> Column:
    """Truncate the text after its first ``count`` words, preserving the whitespace between them."""
    return concat_ws(
        "", F.slice(split(null_to_empty(text), r"(?<=\S)(?=\s)"), 1, count.cast("int"))
    )


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Replace each run of whitespace with one space. The pattern skips single spaces, which need no change."""
    return regexp_replace(null_to_empty(text), r"\s(?:\s+|(?<! ))", " ")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only."""
    return translate(as_column(text), string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element evaluation inside array functions."""
    return transform(array(value), lambda bound: body(bound))[0]
