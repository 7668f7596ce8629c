"""File utilities that use the Hadoop FileSystem API to support any path Spark can read."""

import re
from itertools import islice
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Returns the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


def glob_paths(
    spark: SparkSession, pattern: str, limit: int | None = None
) -> list[str]:
    """Returns the files and directories matching a glob pattern, up to ``limit`` if given."""
    file_system, jvm_path = hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in islice(file_system.globStatus(jvm_path) or [], limit)
    ]


def escape_glob_path(uri: str) -> str:
    """Decodes a file URI and escapes glob metacharacters so that Spark reads it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Returns the total size in bytes of all files under ``path``."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.getContentSummary(jvm_path).getLength()
