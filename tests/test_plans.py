from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, create_map, lit, repeat, when

from keyfold.plans import skew
from keyfold.plans.staging import Staging, get_staging_root
from tests.support import collect_rows


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_staging_root_uses_session_checkpoint_dir():
    assert (
        get_staging_root(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_staging_root_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_staging_root(make_stub_session(master, {}))


def test_release_rejects_table_staged_by_another_instance(spark):
    staged_df = Staging(spark, "first").stage(spark.range(3))
    with pytest.raises(KeyError):
        Staging(spark, "second").release(staged_df)
    assert staged_df.count() == 3


def salt_buckets_by_key(df):
    return dict(
        collect_rows(
            skew.mark_hot_keys(df, skew.find_hot_keys(df, "k"), "k").dropna(
                subset=skew.LEFT_PIECES
            )
        )
    )


def test_salt_bucket_count_scales_with_hot_key_frequency(spark):
    key = (
        when(col("id") % 3 == 0, None).when(col("id") % 9 == 1, -1).otherwise(col("id"))
    )
    salt_buckets = salt_buckets_by_key(spark.range(200_000).select(key.alias("k")))
    assert (
        salt_buckets.keys() == {None, -1}
        and salt_buckets[None] > 2 * salt_buckets[-1] > 2
    )


def test_long_hot_key_is_stored_as_hash_and_marked_for_salting(spark):
    df = spark.range(1000).select(
        when(col("id") % 50 == 0, repeat(lit("long"), 2**20)).alias("k")
    )
    hot_keys_df = skew.find_hot_keys(df.filter("k IS NOT NULL"), "k")
    assert hot_keys_df.dtypes == [
        (skew.HOT_HASH, "bigint"),
        (skew.LEFT_PIECES, "bigint"),
    ]
    assert (
        skew.mark_hot_keys(df, hot_keys_df, "k")
        .filter(col(skew.LEFT_PIECES) > 1)
        .count()
        == 20
    )


def test_salt_is_deterministic_and_distributes_duplicate_rows(spark):
    duplicates_df = (
        spark.range(80, numPartitions=8)
        .select(lit("same"), create_map(lit(1), lit(2)))
        .toDF("k", "m")
    )
    first_run, second_run = (
        collect_rows(duplicates_df.select(skew.deterministic_salt(duplicates_df)))
        for _ in range(2)
    )
    assert first_run == second_run and len(set(first_run)) == 8
