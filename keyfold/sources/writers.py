"""Table writers. They fail if the output directory exists and never overwrite or delete data."""

from pyspark.sql import DataFrame

from keyfold.columns import ColumnOrName


def write_table(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write ``df`` with its schema as Parquet or ORC, and return a DataFrame that reads the output.

    Each partition becomes one part file, so a sorted DataFrame keeps its order.
    """
    df.write.format(file_format).mode("errorifexists").save(path)
    return df.sparkSession.read.schema(df.schema).format(file_format).load(path)


def write_lines(df: DataFrame, line_col: ColumnOrName, path: str) -> None:
    """Write one line of human-readable text per row. Line breaks within a value are not escaped."""
    df.select(line_col).write.mode("errorifexists").text(path)
