"""Test tokenization and output file ordering for the word count job."""

import pyarrow.parquet as pq

from keyfold.cli import run_query_cli
from keyfold.functions.text import split_words
from keyfold.jobs.word_count import WORD_COUNT_SQL, word_count
from keyfold.operators.keyed import count_elements
from tests.support import (
    assert_rows_equal_unordered,
    make_df,
    plain,
    count_shuffles,
    sql_rows,
)


def test_splits_words_only_on_spaces_tabs_and_line_breaks(spark):
    texts = [
        "a a\tA\r\na,",
        "a a\tA\r\na,",
        " a\u00a0b\fc ",
        "",
        None,
        "x" * 100_000,
        "y " * 100_000,
    ]
    counts_df = count_elements(make_df(spark, texts, "s string"), split_words("s"))
    assert count_shuffles(counts_df) == 1
    long_text_counts = [("x" * 100_000, 1, 1), ("y", 100_000, 1)]
    assert_rows_equal_unordered(
        counts_df,
        [
            ("a", 4, 2),
            ("A", 2, 2),
            ("a,", 2, 2),
            ("a\u00a0b\fc", 1, 1),
            *long_text_counts,
        ],
    )


def test_cli_writes_globally_sorted_part_files(
    spark, as_if_large, generated_dir, tmp_path
):
    run_query_cli(
        word_count, ["--input", str(generated_dir), "--output", str(tmp_path / "words")]
    )
    part_files = sorted((tmp_path / "words").glob("part-*"))
    assert len(part_files) > 1
    output_rows = [
        plain(row) for file in part_files for row in pq.read_table(file).to_pylist()
    ]
    assert output_rows == sorted(sql_rows(generated_dir, WORD_COUNT_SQL))
