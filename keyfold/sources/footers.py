"""Per-file schema validation, to catch missing columns that Spark would silently read as nulls.

Executors read only the file footers. They use PyArrow's file systems, which support local files, HDFS and the
common object stores.
"""

import json
import logging
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.fs
import pyarrow.orc
import pyarrow.parquet
from pyspark.errors import PySparkTypeError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from keyfold.sources.files import escape_glob_path

# Parquet footer metadata key under which Spark stores its schema.
_SPARK_SCHEMA = b"org.apache.spark.sql.parquet.row.metadata"


class SchemaMismatchError(ValueError):
    """Raised when stored data does not match the declared schema."""


def validate_stored_schema(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> None:
    """Raises `SchemaMismatchError` unless every file has the declared columns and types.

    Extra columns and nullability are ignored. Files that PyArrow cannot access fall back to Spark's slower reader.
    """
    declared = _column_types(schema)
    reader = spark.read.format(file_format)
    stored_df = reader.load(path)
    _raise_on_mismatch(_describe_mismatches(path, dict(stored_df.dtypes), declared))
    files = stored_df.inputFiles()
    if len(files) == 1:
        return
    check_footers = partial(
        _find_suspect_files, declared=declared, file_format=file_format
    )
    suspect_files = spark.createDataFrame(pa.table({"file": files})).mapInArrow(
        check_footers, "file string"
    )
    for (file,) in suspect_files.collect():
        _raise_on_mismatch(
            _describe_mismatches(
                file, dict(reader.load(escape_glob_path(file)).dtypes), declared
            )
        )


def with_schema_validation(stream: DataFrame, schema: StructType) -> DataFrame:
    """Adds schema validation to a Parquet stream, so a micro-batch with a mismatched file fails before it commits."""
    files_df = stream.where(col("_metadata.row_index") == 0).select(
        col("_metadata.file_path").alias("file")
    )
    return stream.union(
        files_df.mapInArrow(
            partial(_validate_file_schemas, declared=_column_types(schema)),
            stream.schema,
        )
    )


def _find_suspect_files(
    batches: Iterator[pa.RecordBatch], *, declared: dict, file_format: str
) -> Iterator[pa.RecordBatch]:
    """Yields the files that appear mismatched or are inaccessible, for a definitive check with Spark's reader."""
    for batch in batches:
        types_by_file = {
            file: _stored_types(file, file_format) for file in batch["file"].to_pylist()
        }
        yield batch.filter(
            [
                types is None or bool(_describe_mismatches(file, types, declared))
                for file, types in types_by_file.items()
            ]
        )


def _validate_file_schemas(
    batches: Iterator[pa.RecordBatch], *, declared: dict
) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch["file"].to_pylist()):
        if (types := _stored_types(file, "parquet")) is None:
            logging.getLogger(__name__).warning(
                "The columns of %s are unchecked: PyArrow cannot reach it", file
            )
        else:
            _raise_on_mismatch(_describe_mismatches(file, types, declared))
    return iter(())


def _stored_types(file: str, file_format: str) -> dict[str, str] | None:
    """Returns the Spark type of each column in a file, or None if PyArrow cannot access it."""
    try:
        file_system, path = pyarrow.fs.FileSystem.from_uri(file)
        source = file_system.open_input_file(path)
    except (OSError, pa.ArrowException):
        return None
    with source:
        if file_format == "orc":
            return {
                field.name: _spark_type(field.type, False)
                for field in pyarrow.orc.ORCFile(source).schema
            }
        footer = pyarrow.parquet.read_metadata(source)
    if _SPARK_SCHEMA in (footer.metadata or {}):
        return _column_types(
            StructType.fromJson(json.loads(footer.metadata[_SPARK_SCHEMA]))
        )
    # Legacy INT96 timestamps have no time zone but represent instants, so they must not map to TIMESTAMP_NTZ.
    prefer_timestamp_ntz = all(
        column.physical_type != "INT96" for column in footer.schema
    )
    return {
        field.name: _spark_type(field.type, prefer_timestamp_ntz)
        for field in footer.schema.to_arrow_schema()
    }


def _spark_type(kind: pa.DataType, prefer_timestamp_ntz: bool) -> str:
    try:
        return from_arrow_type(
            kind, prefer_timestamp_ntz=prefer_timestamp_ntz
        ).simpleString()
    except PySparkTypeError:
        return str(kind)


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _describe_mismatches(
    path: str, stored: dict[str, str], declared: dict[str, str]
) -> str:
    mismatches = []
    for name, declared_type in declared.items():
        if name not in stored and f"/{name}=" not in path:
            mismatches.append(f"column {name} is missing")
        elif stored.get(name, declared_type) != declared_type:
            mismatches.append(
                f"column {name} is stored as {stored[name]}, not {declared_type}"
            )
    return f"{path}: {'; '.join(mismatches)}" if mismatches else ""


def _raise_on_mismatch(message: str) -> None:
    if message:
        raise SchemaMismatchError(message)
