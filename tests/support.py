"""Test helpers for order-insensitive row comparison and query plan inspection."""

import math
from collections import Counter
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

COALESCING = "spark.sql.adaptive.coalescePartitions.enabled"
# These settings make every input fail the size checks, so small test data exercises the large-input code paths.
LARGE_INPUT_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1", COALESCING: "false"}


def make_df(spark: SparkSession, rows: Iterable, schema: str) -> DataFrame:
    """Create a DataFrame with known size statistics. For a single-column schema, each item is the column value."""
    struct = StructType.fromDDL(schema)
    records = [
        dict(zip(struct.names, (row,) if len(struct) == 1 else row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def plain(value):
    """Convert structs and rows to tuples, and timezone-aware timestamps to naive UTC, for comparison across engines."""
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    if isinstance(value, tuple):
        return tuple(map(plain, value))
    if isinstance(value, list):
        return list(map(plain, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in partition order."""
    return [plain(row) for row in df.toArrow().to_pylist()]


def assert_rows_equal_unordered(
    actual: DataFrame | Iterable, expected: Iterable
) -> None:
    """Assert that rows match in any order, including duplicate counts. Floats may differ by accumulated rounding error."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else map(plain, actual),
        key=sort_key,
    )
    expected = sorted(map(plain, expected), key=sort_key)
    mismatches = [(a, e) for a, e in zip(actual, expected) if not _approx_equal(a, e)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first is {mismatches[0][0]}, not {mismatches[0][1]}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def sort_key(value):
    """Return a sort key matching Spark's ascending order, with nulls first."""
    if isinstance(value, tuple | list):
        return True, [sort_key(item) for item in value]
    return value is not None, value


def _approx_equal(a, b) -> bool:
    if isinstance(a, tuple | list) and isinstance(b, tuple | list):
        return len(a) == len(b) and all(map(_approx_equal, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9)
    return a == b


def sql_result(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def sql_rows(data_dir: Path | str, sql: str) -> list[tuple]:
    return [plain(row) for row in sql_result(data_dir, sql).to_pylist()]


def remove_last_commit(output_dir: Path):
    """Delete the latest checkpoint commit to simulate a crash after a batch was written but before it was committed."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df: DataFrame) -> int:
    return get_physical_plan(df).count("- Exchange ")


def shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of rows written by each shuffle, last shuffle first."""

    def walk(node) -> list[int]:
        node_counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if node.nodeName() == "Exchange"
            else []
        )
        return node_counts + [
            n
            for i in range(node.children().size())
            for n in walk(node.children().apply(i))
        ]

    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
        return walk(replanned_df._jdf.queryExecution().executedPlan())


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[0] for row in collect_rows(df.select(spark_partition_id(), "*"))
    )
    return max(partition_sizes.values()) / partition_sizes.total()
