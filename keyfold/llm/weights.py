"""Source weighting strategies for corpus mixing and packing.

Each weight function takes a DataFrame with one row per ``source`` and its ``source_size``, and adds a ``weight``.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnull,
    lit,
    spark_partition_id,
    when,
)

from keyfold.llm.prefix_sums import RANGE_BUCKET, with_exclusive_prefix_sum
from keyfold.plans.staging import Staging

WeightFunction = Callable[[DataFrame], DataFrame]


def size_weights(sources: DataFrame) -> DataFrame:
    """Weight each source in proportion to its size."""
    return sources.withColumn("weight", col("source_size").cast("double"))


def listed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Weight sources by name, using ``default`` for unlisted ones. The key None matches the null source."""
    _check_weights([*weights.values(), default])
    cases = [
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` to the sources round-robin, in code-point order with nulls last."""
    _check_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        sort_keys = ["is_null", "source"]
        partitioned = sources.withColumns(
            {"is_null": isnull("source"), "one": lit(1)}
        ).repartitionByRange(*sort_keys)
        partitioned = Staging(sources.sparkSession, "sources").stage(
            partitioned.withColumn(RANGE_BUCKET, spark_partition_id())
        )
        ranked = with_exclusive_prefix_sum(partitioned, [], sort_keys, "one", "rank")
        weight = get(
            lit([float(weight) for weight in weights]),
            (col("rank") % len(weights)).cast("int"),
        )
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def _check_weights(weights: Sequence[float]) -> None:
    if not weights or min(weights) < 0:
        raise ValueError("Give at least one weight, and none below 0")
