import math
import os
import subprocess
import sys
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import keyfold
from keyfold.__main__ import main
from keyfold.cli import run_query_cli
from keyfold.jobs.count_by_value import COUNT_BY_VALUE_SQL, count_by_value
from keyfold.jobs.merge_keyed_totals import MERGE_KEYED_TOTALS_SQL, merge_keyed_totals
from keyfold.jobs.sample_bernoulli import sample_bernoulli
from keyfold.jobs.sort_listings import sort_listings
from keyfold.sources.tables import INT_PAIRS, INTS_A
from tests.odd_tables import write_rows
from tests.support import (
    assert_rows_equal_unordered,
    remove_last_commit,
    plain,
    collect_rows,
    sort_key,
    sql_rows,
)


def stored_rows(directory: Path) -> list[tuple]:
    """Read rows from the part files in filename order, using PyArrow to verify output independently of Spark."""
    return [
        plain(row)
        for file in sorted(directory.glob("part-*"))
        for row in pq.ParquetFile(file).read().to_pylist()
    ]


def expected_listings(data_dir):
    def format_nullable(value):
        return "null" if value is None else value

    def format_person(name, age):
        return f"Person({format_nullable(name)},{age or 0})"

    people = sql_rows(data_dir, "SELECT name, age FROM people")
    keyed_people = sql_rows(
        data_dir, "SELECT k.s, k.i, person.name, person.age FROM keyed_people"
    )
    by_name = [(name, None, format_person(name, age)) for name, age in people]
    by_age = [(None, age or 0, format_person(name, age)) for name, age in people]
    return {
        "pairs": [
            (k, None, f"({format_nullable(k)},{format_nullable(v)})")
            for k, v in sql_rows(data_dir, "SELECT k, v FROM int_pairs")
        ],
        "keyed": [
            (
                s,
                i,
                f"(({format_nullable(s)},{format_nullable(i)}),{format_person(name, age)})",
            )
            for s, i, name, age in keyed_people
        ],
        "name_up": by_name,
        "name_down": by_name,
        "age_up": by_age,
        "age_down": by_age,
    }


def test_each_listing_contains_sorted_input_rows(spark, any_dir, as_if_large, tmp_path):
    returned_rows = collect_rows(sort_listings(spark, any_dir, str(tmp_path)))
    listings = expected_listings(any_dir)
    assert len(returned_rows) == sum(map(len, listings.values()))
    for name, expected in listings.items():
        written_rows = [row[:3] for row in stored_rows(tmp_path / f"listing={name}")]
        assert_rows_equal_unordered(written_rows, expected)
        keys = [row[:2] for row in written_rows]
        assert keys == sorted(keys, key=sort_key, reverse=name.endswith("down"))
        numbered_rows = [
            (name, pos, *row) for pos, row in enumerate(written_rows, start=1)
        ]
        assert sorted(row for row in returned_rows if row[0] == name) == numbered_rows


def test_written_sample_matches_returned_sample(spark, any_dir, tmp_path):
    rows = sql_rows(any_dir, "SELECT row_id, v FROM ints_a ORDER BY row_id")
    sampled_rows = collect_rows(sample_bernoulli(spark, any_dir, str(tmp_path / "out")))
    assert_rows_equal_unordered(sampled_rows, stored_rows(tmp_path / "out"))
    assert len(set(sampled_rows)) == len(sampled_rows) and set(sampled_rows) <= set(
        rows
    )
    for subset in (rows, rows[: len(rows) // 2], [row for row in rows if not row[1]]):
        assert abs(
            len(set(subset) & set(sampled_rows)) - len(subset) / 2
        ) <= 3 * math.sqrt(len(subset))


def test_each_day_is_merged_exactly_once(spark, tmp_path):
    output_dir = tmp_path / "totals"

    def write_batch(*rows):
        write_rows(
            tmp_path,
            INT_PAIRS,
            [(i, k, v, None, day and date(2025, 3, day)) for i, k, v, day in rows],
        )

    def run_merge():
        return merge_keyed_totals(spark, str(tmp_path), str(output_dir))

    write_batch(
        (1, "old", 1, 1), (2, None, None, None), (3, None, 5, 2), (4, "new", None, 2)
    )
    expected_initial = [
        ("old", 1, 1, "unchanged"),
        (None, 5, 2, "updated"),
        ("new", None, 1, "inserted"),
    ]
    assert_rows_equal_unordered(run_merge(), expected_initial)
    assert_rows_equal_unordered(run_merge(), expected_initial)
    # Remove the commit marker to simulate a job failure partway through writing the output.
    next(output_dir.glob("result/changes_*/_COMMITTED")).unlink()
    remove_last_commit(output_dir)
    assert_rows_equal_unordered(run_merge(), expected_initial)

    write_batch((5, "old", 10, 3), (6, "newer", 7, 4))
    expected_existing = [
        ("old", 11, 2, "unchanged"),
        (None, 5, 2, "unchanged"),
        ("new", None, 1, "unchanged"),
    ]
    assert_rows_equal_unordered(
        run_merge(), [*expected_existing, ("newer", 7, 1, "inserted")]
    )

    for row in [
        (7, "new", 1, 4),
        (8, "newer", 2, None),
        (9, "late", 3, 1),
        (10, "late", 4, 4),
    ]:
        write_batch(row)
        assert_rows_equal_unordered(
            run_merge(), sql_rows(tmp_path, MERGE_KEYED_TOTALS_SQL)
        )
    remove_last_commit(output_dir)
    assert_rows_equal_unordered(run_merge(), sql_rows(tmp_path, MERGE_KEYED_TOTALS_SQL))


def test_merge_fails_if_input_file_was_replaced(spark, tmp_path):
    write_rows(tmp_path, INT_PAIRS, [(1, "a", 1, None, None)])
    merge_keyed_totals(spark, str(tmp_path), str(tmp_path / "totals"))
    (file,) = Path(INT_PAIRS.path(tmp_path)).iterdir()
    pq.write_table(pq.read_table(file).take([0, 0]), file)
    with pytest.raises(ValueError, match="replaced or removed"):
        merge_keyed_totals(spark, str(tmp_path), str(tmp_path / "totals"))


def test_job_writes_to_output_directory(spark, odd_dir, tmp_path):
    run_query_cli(
        count_by_value, ["--input", str(odd_dir), "--output", str(tmp_path / "out")]
    )
    assert_rows_equal_unordered(
        stored_rows(tmp_path / "out"), sql_rows(odd_dir, COUNT_BY_VALUE_SQL)
    )


def test_cli_runs_query_by_name_with_parameters(spark, odd_dir, tmp_path):
    path_args = ["--input", str(odd_dir), "--output", str(tmp_path / "out")]
    main(["sort_by_key", *path_args, "--ascending", "--num-ranges", "3"])
    keys = [row[1] for row in stored_rows(tmp_path / "out")]
    assert (
        keys == sorted(keys, key=sort_key)
        and len(list((tmp_path / "out").glob("part-*"))) == 3
    )


def test_cli_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "Sums the values of each key" in capsys.readouterr().out


def test_job_runs_as_standalone_module(spark, tmp_path):
    write_rows(tmp_path, INTS_A, [(v, v) for v in range(1, 101)])
    command = [
        sys.executable,
        "-m",
        "keyfold.jobs.threshold_count_report",
        "--input",
        ".",
        "--output",
        "out",
    ]
    environment = os.environ | {"PYTHONPATH": str(Path(keyfold.__file__).parents[1])}
    subprocess.run(
        [*command, "--threshold", "25"],
        cwd=tmp_path,
        env=environment,
        check=True,
        timeout=300,
    )
    assert stored_rows(tmp_path / "out") == [
        ("held", 9, "Total Filtered Items - 9"),
        ("passed", 24, "Total Filtered Items - 24"),
    ]
