from pathlib import Path

import pyarrow as pa
import pyarrow.orc
import pyarrow.parquet
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrameReader

from keyfold.operators.ordering import sort_by
from keyfold.sources import footers, keyed_table
from keyfold.sources.footers import SchemaMismatchError
from keyfold.sources.keyed_table import KeyedTable
from keyfold.sources.readers import from_rows, inclusive_range, read_table
from keyfold.sources.writers import write_lines, write_table
from tests.odd_tables import TEXTS, TIMES
from tests.support import assert_rows_equal_unordered, make_df, collect_rows


@pytest.mark.parametrize(
    "items, schema",
    [
        ([1, None], "v int"),
        ([[1, 2], [], None], "a array<int>"),
        ([("A", 1), None], "p struct<name:string,age:int>"),
    ],
)
def test_from_rows_wraps_single_column_values(spark, items, schema):
    assert collect_rows(from_rows(spark, items, schema)) == [(item,) for item in items]


def test_from_rows_validates_tuples_against_schema(spark):
    assert collect_rows(from_rows(spark, [("A", 1)], "k string, v int")) == [("A", 1)]
    with pytest.raises(PySparkException):
        from_rows(spark, [("A", "one")], "k string, v int")


@pytest.mark.parametrize("first, last", [(1, 100), (3, 3), (1, 0), (5, -5)])
def test_inclusive_range_includes_both_bounds(spark, first, last):
    assert collect_rows(inclusive_range(spark, first, last)) == [
        (v,) for v in range(first, last + 1)
    ]


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_write_read_round_trip_preserves_data(spark, tmp_path, file_format):
    schema = "s string, ts timestamp, p struct<name:string,age:int>"
    rows = [
        (text, ts, record)
        for text, ts in zip(TEXTS, TIMES * 2)
        for record in (None, (None, None), (text, 0))
    ]
    assert_rows_equal_unordered(
        write_table(make_df(spark, rows, schema), str(tmp_path / "out"), file_format),
        rows,
    )
    assert_rows_equal_unordered(
        read_table(spark, str(tmp_path / "out"), schema, file_format), rows
    )


@pytest.mark.parametrize(
    "schema, problem",
    [
        ("entry_id long, label string", "column label is missing"),
        ("entry_id int", "stored as bigint, not int"),
        ("k struct<s:string,i:long>", "column k is stored as"),
        ("k struct<s:string,i:int,extra:int>", "column k is stored as"),
    ],
)
def test_read_table_fails_fast_on_schema_mismatch(spark, odd_dir, schema, problem):
    with pytest.raises(SchemaMismatchError, match=problem):
        read_table(spark, str(odd_dir / "keyed_people.parquet"), schema)


PERSON_SCHEMA = "id long, person struct<age:long,name:string>"
WRITERS = {"parquet": pyarrow.parquet.write_table, "orc": pyarrow.orc.write_table}


def write_persons(output_dir, file_format, n_files):
    for file_index in range(n_files):
        rows = [{"id": file_index, "person": {"age": 1, "name": "A"}}]
        WRITERS[file_format](
            pa.Table.from_pylist(rows),
            output_dir / f"[{file_index}] 100%.{file_format}",
        )


@pytest.mark.parametrize(
    "file_format, reachable", [("parquet", True), ("orc", True), ("parquet", False)]
)
@pytest.mark.parametrize(
    "row, problem",
    [
        ({"id": 9}, "column person is missing"),
        (
            {"id": 9, "person": {"name": "A"}},
            "column person is stored as struct<name:string>",
        ),
        (
            {"id": "9", "person": {"age": 1, "name": "A"}},
            "column id is stored as string",
        ),
    ],
)
def test_read_table_validates_schema_of_every_file(
    spark, tmp_path, monkeypatch, file_format, reachable, row, problem
):
    if not reachable:
        monkeypatch.setattr(footers, "_stored_types", lambda *_: None)
    write_persons(tmp_path, file_format, 3)
    assert read_table(spark, str(tmp_path), PERSON_SCHEMA, file_format).count() == 3
    WRITERS[file_format](
        pa.Table.from_pylist([row]), tmp_path / f"[1]odd.{file_format}"
    )
    with pytest.raises(SchemaMismatchError, match=problem):
        read_table(spark, str(tmp_path), PERSON_SCHEMA, file_format)


def test_valid_file_footers_are_read_on_executors(spark, tmp_path, monkeypatch):
    for day in range(3):
        (tmp_path / f"day={day}").mkdir()
        write_persons(tmp_path / f"day={day}", "parquet", 10)
    loaded_paths = []
    original_load = DataFrameReader.load
    monkeypatch.setattr(
        DataFrameReader,
        "load",
        lambda self, path: loaded_paths.append(path) or original_load(self, path),
    )
    assert read_table(spark, str(tmp_path), f"{PERSON_SCHEMA}, day int").count() == 30
    assert set(loaded_paths) == {str(tmp_path)}


def test_write_table_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("kept")
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "keep.txt").read_text() == "kept"


def test_write_lines_preserves_sort_order(spark, tmp_path):
    write_lines(
        sort_by(make_df(spark, list("dbca"), "line string"), "line", num_ranges=2),
        "line",
        str(tmp_path / "out"),
    )
    assert (
        "".join(file.read_text() for file in sorted((tmp_path / "out").glob("part-*")))
        == "a\nb\nc\nd\n"
    )


def simulate_uncommitted_write(output_dir: Path):
    """Delete the commit markers to simulate a writer that wrote its data files but failed before committing."""
    for marker in output_dir.glob("_COMMITTED*"):
        marker.unlink()


def test_upserts_keep_latest_row_per_key_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_FOLDERS", 3)
    table = KeyedTable(spark, str(tmp_path), "k", "k string, v int")
    assert table.version() is None and table.read().isEmpty()
    expected = {}
    upserts = [
        {f"key{n}": n for n in range(3000)},
        {None: 1, "": 2},
        {None: None, "key1": 3},
        {"": 4},
        {"key1": 5},
    ]
    for version, rows in enumerate(upserts, start=-1):
        assert table.upsert(make_df(spark, rows.items(), "k string, v int"), version)
        expected |= rows
        assert_rows_equal_unordered(table.read(), expected.items())
    assert table.version() == 3 and len(table.superseded()) == 4
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert active_dirs.isdisjoint(
        Path(directory).name for directory in table.superseded()
    )


def test_upsert_applies_each_version_exactly_once(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k", "k string, v int")

    def upsert(value, version):
        return table.upsert(make_df(spark, [("a", value)], "k string, v int"), version)

    assert upsert(1, 1) and upsert(2, 5)
    simulate_uncommitted_write(next(tmp_path.glob("changes_5_*")))
    assert collect_rows(table.read()) == [("a", 1)]
    assert upsert(3, 5) and not upsert(4, 5) and not upsert(4, 1)
    with pytest.raises(ValueError, match="cannot apply version 3"):
        upsert(4, 3)
    assert collect_rows(table.read()) == [("a", 3)]


def test_upsert_rejects_missing_columns(spark, tmp_path):
    with pytest.raises(AnalysisException, match="UNRESOLVED_COLUMN"):
        KeyedTable(spark, str(tmp_path), "k", "k string, v int").upsert(
            make_df(spark, ["a"], "k string"), 1
        )
