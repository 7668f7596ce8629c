"""Random and deterministic sampling. Rows are sampled independently, so no shuffle is needed."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, count, lit, md5

from keyfold.columns import ColumnOrName, as_column
from keyfold.functions.aggregates import sum_with_initial


def sample(
    df: DataFrame,
    fraction: float,
    *,
    with_replacement: bool = False,
    seed: int | None = None,
) -> DataFrame:
    """Sample each row with probability ``fraction``, or ``fraction`` times on average with replacement.

    The sample size varies. Even with a seed, the result depends on the partitioning; see `sample_by_id`.
    """
    if not with_replacement:
        _check_probability(fraction)
    return df.sample(with_replacement, float(fraction), seed)


def sample_by_id(
    df: DataFrame, row_id: ColumnOrName, fraction: float, seed: int
) -> DataFrame:
    """Keep a row if the first 32 bits of the MD5 digest of ``<seed>:<id>`` are below ``fraction * 2**32``.

    The sample is deterministic across runs, partitionings and engines. Rows with the same id are kept or dropped
    together, and a larger fraction yields a superset of a smaller one. Rows with a null id are dropped.
    """
    _check_probability(fraction)
    threshold = math.ceil(fraction * 2**32)
    digest = md5(concat(lit(f"{seed}:"), as_column(row_id).cast("string")))
    # Hex digits sort the same lexicographically and numerically, so the digest does not need parsing.
    return df.filter(
        digest < f"{threshold:08x}" if threshold < 2**32 else digest.isNotNull()
    )


def estimate_total(
    df: DataFrame, value: ColumnOrName, one_in: int, seed: int | None = None
) -> DataFrame:
    """Estimate the row count and the sum of ``value`` from a single sample with fraction ``1 / one_in``."""
    if one_in < 1:
        raise ValueError(f"one_in must be at least 1, not {one_in}")
    return sample(df, 1 / one_in, seed=seed).agg(
        count("*").alias("n_sampled"),
        (count("*") * one_in).alias("est_rows"),
        (sum_with_initial(value) * one_in).alias("est_total"),
    )


def _check_probability(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be between 0 and 1, not {fraction}")
