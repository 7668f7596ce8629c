"""Count words across all texts and list them by descending frequency."""

from pyspark.sql import DataFrame, SparkSession

from keyfold.cli import run_query_cli
from keyfold.functions.text import split_words
from keyfold.operators.keyed import count_elements
from keyfold.operators.ordering import sort_by_key, with_position
from keyfold.plans.staging import new_staging_path
from keyfold.sources.tables import TEXT_PAIRS
from keyfold.sources.writers import write_table


def word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each word with its position, occurrence count and document frequency.

    Words are matched exactly, and ties in count are broken by code point. The part files are in sort order.
    """
    counts = count_elements(TEXT_PAIRS.read(spark, data_dir), split_words("s")).toDF(
        "word", "n", "n_texts"
    )
    ranked_df = with_position(
        sort_by_key(counts, "n", ascending=False, tie_break=["word"])
    )
    return write_table(ranked_df, output or new_staging_path(spark, "word-counts"))


WORD_COUNT_SQL = r"""
SELECT row_number() OVER (ORDER BY count(*) DESC, word) AS pos, word, count(*) AS n, count(DISTINCT text_id) AS n_texts
FROM (SELECT text_id, unnest(regexp_extract_all(s, '[^ \t\n\r]+')) AS word FROM text_pairs) GROUP BY word
"""

if __name__ == "__main__":
    run_query_cli(word_count)
