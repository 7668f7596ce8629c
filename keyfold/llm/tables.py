"""Loader for the corpus tables used by the bundled queries."""

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following Parquet tables from ``data_dir``:

    - ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
    - ``labels``: ``doc_id``, plus ``quality`` and ``toxic`` as 0 or 1, for a subset of the documents
    - ``pages``: ``page_id``, ``url``, ``html``
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
