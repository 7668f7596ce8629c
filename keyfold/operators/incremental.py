"""Incremental maintenance of a persisted table of per-key sums and counts, one batch at a time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    when,
)

from keyfold.columns import (
    ColumnOrName,
    ColumnNames,
    as_column,
    as_column_names,
    get_top_level_columns,
)
from keyfold.functions.aggregates import sum_and_count
from keyfold.operators.keyed import aggregate_by_key
from keyfold.plans.skew import same_key, with_keys_renamed
from keyfold.sources.keyed_table import KeyedTable


class StoredTotals:
    """A persisted running sum (``total``) and count (``n``) per key. Previously merged rows are never re-read.

    The range of ``day`` is also tracked per key, so a key's outcome for the latest day does not depend on merge order.
    ``template_df`` is any DataFrame with the same columns as the input batches; only its schema is used.
    """

    def __init__(
        self,
        path: str,
        template_df: DataFrame,
        keys: ColumnNames,
        value: ColumnOrName,
        day: ColumnOrName,
    ):
        self._keys = as_column_names(keys)
        self._aggregates = [
            *sum_and_count(value),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            bool_or(as_column(day).isNull()).alias("has_undated"),
        ]
        self._table = KeyedTable(
            template_df.sparkSession,
            path,
            keys,
            aggregate_by_key(template_df, keys, *self._aggregates).schema,
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> bool:
        """Upsert the totals from ``batch_df``. Batch IDs must increase; replaying one is a no-op that returns False."""
        stored, stored_keys = with_keys_renamed(self._table.read(), self._keys)
        stored = stored.select(*stored_keys, struct("*").alias("_old"))
        batch_totals = aggregate_by_key(batch_df, self._keys, *self._aggregates)
        existing = col("_old")
        merged = batch_totals.join(
            stored, same_key(self._keys, stored_keys), "left"
        ).select(
            *get_top_level_columns(self._keys),
            coalesce(
                col("total") + existing["total"], "total", existing["total"]
            ).alias("total"),
            (col("n") + coalesce(existing["n"], lit(0))).alias("n"),
            least("first_day", existing["first_day"]).alias("first_day"),
            greatest("last_day", existing["last_day"]).alias("last_day"),
            greatest("has_undated", existing["has_undated"]).alias("has_undated"),
        )
        return self._table.upsert(merged, batch_id)

    def read(self) -> DataFrame:
        """Return every key's totals and its ``outcome`` for the latest day: inserted, updated or unchanged."""
        table = self._table.read()
        latest_day = table.agg(F.max("last_day")).scalar()
        outcome = (
            when((col("first_day") == latest_day) & ~col("has_undated"), "inserted")
            .when(col("last_day") == latest_day, "updated")
            .otherwise("unchanged")
        )
        return table.select(
            *get_top_level_columns(self._keys), "total", "n", outcome.alias("outcome")
        )
