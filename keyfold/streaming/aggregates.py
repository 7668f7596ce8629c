"""Incrementally maintained streaming aggregates."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import window

from keyfold.columns import (
    ColumnOrName,
    ColumnNames,
    as_column_names,
    get_top_level_columns,
)
from keyfold.functions.aggregates import sum_and_count
from keyfold.functions.numbers import utc_day
from keyfold.sources.keyed_table import KeyedTable
from keyfold.sources.readers import empty_dataframe
from keyfold.streaming.runtime import StreamJob


def maintain_aggregates(
    stream: DataFrame, job_dir: str, keys: ColumnNames, *aggregates: Column
) -> StreamJob:
    """Build a job that maintains a table of running aggregates per key, or a single row if there are no keys.

    Spark partially aggregates each micro-batch before the shuffle and holds one state row per key. Only the keys
    updated by a micro-batch are written.
    """
    return _build_upsert_job(
        stream,
        job_dir,
        keys,
        lambda df: df.groupBy(*get_top_level_columns(keys)).agg(*aggregates),
    )


def maintain_daily_totals(
    stream: DataFrame,
    job_dir: str,
    keys: ColumnNames,
    time_col: str,
    value_col: ColumnOrName,
) -> StreamJob:
    """Build a job that maintains ``total`` and ``n`` per key and UTC ``event_day``, skipping null event times.

    There is no watermark: late rows always update their event day, so state grows with the number of days.
    """

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        daily_df = df.groupBy(
            window(time_col, "1 day"), *get_top_level_columns(keys)
        ).agg(*sum_and_count(value_col))
        return daily_df.select(
            utc_day("window.start").alias("event_day"),
            *get_top_level_columns(keys),
            "total",
            "n",
        )

    return _build_upsert_job(
        stream, job_dir, ["event_day", *as_column_names(keys)], aggregate_by_day
    )


def _build_upsert_job(
    stream: DataFrame,
    job_dir: str,
    keys: ColumnNames,
    aggregate: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    spark = stream.sparkSession
    aggregated_df = aggregate(stream)
    table = KeyedTable(spark, f"{job_dir}/result", keys, aggregated_df.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, batch_id):
            # This batch was written before a restart. It must still be fully evaluated for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()

    def read_result() -> DataFrame:
        return (
            aggregate(empty_dataframe(spark, stream.schema))
            if table.version() is None
            else table.read()
        )

    return StreamJob(
        spark,
        job_dir,
        aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        read_result,
    )
