"""Write pairs, keyed people and people as six sorted listings."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from keyfold.cli import run_query_cli
from keyfold.functions.records import person_fields
from keyfold.functions.text import PAIR_FORMAT, PERSON_FORMAT, render
from keyfold.operators.ordering import sequence_to_positions, sort_by_key, with_sequence
from keyfold.plans.staging import new_staging_path
from keyfold.sources.tables import INT_PAIRS, KEYED_PEOPLE, PEOPLE
from keyfold.sources.writers import write_table

LISTING_SCHEMA = (
    "key_text string, key_int int, line string, sequence bigint, listing string"
)


def sort_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write six sorted listings: pairs and keyed people by key, and people by name and by age in both directions.

    Each is written to a ``listing=<name>`` partition whose part files are in sort order, with an increasing
    ``sequence`` for readers that do not preserve that order. Returns all listings, read back with each line's position.
    """
    output = output or new_staging_path(spark, "listings")
    pairs = INT_PAIRS.read(spark, data_dir).select("k", "v")
    keyed_people = KEYED_PEOPLE.read(spark, data_dir).select(
        "k.s", "k.i", *person_fields("person.name", "person.age")
    )
    people = PEOPLE.read(spark, data_dir).select(*person_fields())
    person_text = render(PERSON_FORMAT, "name", "age")
    listings = {
        "pairs": _build_sorted_listing(pairs, render(PAIR_FORMAT, "k", "v"), text="k"),
        "keyed": _build_sorted_listing(
            keyed_people,
            render(PAIR_FORMAT, render(PAIR_FORMAT, "s", "i"), person_text),
            text="s",
            number="i",
        ),
        "name_up": _build_sorted_listing(people, person_text, text="name"),
        "name_down": _build_sorted_listing(
            people, person_text, text="name", ascending=False
        ),
        "age_up": _build_sorted_listing(people, person_text, number="age"),
        "age_down": _build_sorted_listing(
            people, person_text, number="age", ascending=False
        ),
    }
    # The sorts are independent, so run them concurrently to keep executors busy.
    with ThreadPoolExecutor(len(listings)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(write_table),
                df,
                f"{output}/listing={name}",
            )
            for name, df in listings.items()
        ]
    for future in futures:
        future.result()
    numbered_df = sequence_to_positions(
        spark.read.schema(LISTING_SCHEMA).parquet(output), "sequence", within="listing"
    )
    return numbered_df.select(
        "listing", col("sequence").alias("pos"), "key_text", "key_int", "line"
    )


def _build_sorted_listing(
    df: DataFrame,
    line: Column,
    *,
    text: str | None = None,
    number: str | None = None,
    ascending: bool = True,
) -> DataFrame:
    """Sort by the ``text`` and ``number`` columns. Lines are rendered after the sort to avoid shuffling them."""
    sorted_df = sort_by_key(df, [key for key in (text, number) if key], ascending)
    return with_sequence(sorted_df, "sequence").select(
        (col(text) if text else lit(None).cast("string")).alias("key_text"),
        (col(number) if number else lit(None).cast("int")).alias("key_int"),
        line.alias("line"),
        "sequence",
    )


if __name__ == "__main__":
    run_query_cli(sort_listings)
