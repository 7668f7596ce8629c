"""Creating DataFrames from files, in-memory rows and integer ranges."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from keyfold.sources.footers import validate_stored_schema

Schema = StructType | str


def as_schema(schema: Schema) -> StructType:
    """Accepts a schema as an object or as DDL text such as ``"k string, v int"``."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def read_table(
    spark: SparkSession, path: str, schema: Schema, file_format: str = "parquet"
) -> DataFrame:
    """Reads the declared columns of a Parquet or ORC table.

    Raises `footers.SchemaMismatchError` before reading any rows if a file is missing a column or stores it with a
    different type. Without this check, Spark would fill a missing column with nulls.
    """
    schema = as_schema(schema)
    validate_stored_schema(spark, path, schema, file_format)
    return spark.read.schema(schema).format(file_format).load(path)


def from_rows(spark: SparkSession, rows: Iterable, schema: Schema) -> DataFrame:
    """Creates a DataFrame from local rows. With a one-column schema, each item (even a list) is the column value."""
    schema = as_schema(schema)
    return spark.createDataFrame(
        [(row,) if len(schema) == 1 else row for row in rows], schema
    )


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """An empty collection, which the optimizer knows to be empty."""
    return spark.createDataFrame([], as_schema(schema)).filter(lit(False))


def inclusive_range(
    spark: SparkSession, start: int, end: int, num_partitions: int | None = None
) -> DataFrame:
    """Returns the integers from ``start`` to ``end`` inclusive as column ``v``, generated on the executors."""
    return spark.range(start, max(start, end + 1), numPartitions=num_partitions).toDF(
        "v"
    )
