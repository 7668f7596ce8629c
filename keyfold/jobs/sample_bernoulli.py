"""Draw a Bernoulli sample and write it out."""

from pyspark.sql import DataFrame, SparkSession

from keyfold.cli import run_query_cli
from keyfold.operators.sampling import sample
from keyfold.plans.staging import new_staging_path
from keyfold.sources.tables import INTS_A
from keyfold.sources.writers import write_table


def sample_bernoulli(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fraction: float = 0.5,
    seed: int | None = None,
) -> DataFrame:
    """Sample each row of ``ints_a`` with probability ``fraction`` and write the result.

    The result is read back from the output directory, so every action on it sees the same sample.
    """
    sampled_df = sample(INTS_A.read(spark, data_dir), fraction, seed=seed)
    return write_table(sampled_df, output or new_staging_path(spark, "sample"))


if __name__ == "__main__":
    run_query_cli(sample_bernoulli)
