"""Small test tables of edge-case rows. All keys, names and texts are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from keyfold.sources import tables
from keyfold.sources.readers import as_schema

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
# Strings differing only in case, whitespace or Unicode normalization, and two characters that sort in reverse in UTF-16.
TEXTS = [
    None,
    "",
    " ",
    "null",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "～",
    "\U0001f600",
    'x,"y"\n\t\\',
    "z" * 3000,
]
NUMBERS = [None, INT_MIN, INT_MAX, INT_MAX, -7, -1, 0, 0, 9, 10, 11]
MIDNIGHT = datetime(2025, 3, 10, tzinfo=timezone.utc)
TICK = timedelta(microseconds=1)
DAY = timedelta(days=1)
TIMES = [
    None,
    datetime(1969, 12, 31, 23, tzinfo=timezone.utc),
    datetime(1970, 1, 1, 1, tzinfo=timezone.utc),
]
TIMES += [
    MIDNIGHT + offset for offset in (-DAY, -TICK, 0 * DAY, DAY, DAY + TICK, 9 * DAY)
]
DAYS = [
    None,
    date(1969, 12, 31),
    date(2025, 3, 10),
    date(2025, 3, 11),
    date(2025, 3, 19),
]


def write_rows(data_dir: Path, table: tables.Table, rows: list[tuple]) -> None:
    """Append rows to a table as a new Parquet part file."""
    path = Path(table.path(data_dir))
    path.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(as_schema(table.schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    pq.write_table(arrow_table, path / f"part-{len(list(path.iterdir()))}.parquet")


def edge_case_rows() -> dict[tables.Table, list[tuple]]:
    """Return skewed rows by table. A hot key covers a third of most tables; duplicates of one row are another third of INT_PAIRS."""
    rng = random.Random(7)
    choice = rng.choice

    def random_key(prefix: str, hot_fraction: float = 1 / 3) -> str | None:
        if rng.random() < hot_fraction:
            return "hot"
        return choice(
            [
                choice(TEXTS),
                f"shared{rng.randrange(25)}",
                f"{prefix}{rng.randrange(25)}",
            ]
        )

    def random_ids(count: int) -> list[int]:
        return [
            -(2**63),
            *rng.sample(range(-500, 500), count // 2),
            *range(2**63 - count // 2, 2**63),
        ]

    def random_person() -> tuple:
        return choice(TEXTS), choice([None, 0, 0, -1, 30, 1987])

    def random_measurement() -> list | None:
        centre = choice([-300, 0, 500])
        vector = [centre + rng.randrange(-99, 99) for _ in range(16)]
        return choice(
            [vector] * 6
            + [None, vector[:12], vector * 3, [None, *vector[1:]], [INT_MAX] * 17]
        )

    def random_counters() -> list | None:
        return choice(
            [None]
            + [[choice(NUMBERS) for _ in range(length)] for length in (0, 2, 3, 20)]
        )

    pairs = [
        (
            i,
            random_key("int"),
            choice([*NUMBERS, rng.randrange(1000)]),
            choice(TIMES),
            choice(DAYS),
        )
        for i in random_ids(500)
    ]
    pairs += [
        (600, "only nulls", None, None, None),
        (601, "only negative", -3, MIDNIGHT, DAYS[-1]),
    ]
    pairs += rng.choices(pairs, k=40) + [(700, "hot", 4, MIDNIGHT, DAYS[2])] * 270
    edges = [(random_key("link"), random_key("link", 0)) for _ in range(60)] + [
        ("loop", "loop"),
        ("half", None),
        ("hot", "chain0"),
    ]
    edges += [(f"chain{n}", f"chain{n + 1}") for n in range(4)] * 2 + [
        ("island", "isle"),
        ("isle", "island"),
    ]
    rows_by_table = {
        tables.INT_PAIRS: pairs,
        tables.TEXT_PAIRS: [
            (i, random_key("text"), choice(TEXTS), choice(TIMES))
            for i in random_ids(200)
        ],
        tables.FLAG_PAIRS: [
            (i, random_key("flag", 0.2), choice([None, True, False]), choice(TIMES))
            for i in random_ids(120)
        ],
        tables.KEY_LINKS: [(i, *edge) for i, edge in enumerate(edges)],
        tables.PEOPLE: [(i, *random_person()) for i in random_ids(200)],
        tables.KEYED_PEOPLE: [
            (
                i,
                choice([None, *[(random_key("entry"), choice(NUMBERS))] * 5]),
                choice([None, ("a", 0), random_person(), ("nobody", 1)]),
            )
            for i in random_ids(150)
        ],
        tables.INT_VECTORS: [
            (
                i,
                random_key("vector"),
                random_measurement(),
                random_counters(),
                choice([None, "", "a", "A"]),
            )
            for i in random_ids(200)
        ],
        tables.GLYPHS: list(enumerate(["q", "q", " ", "%", "\U0001f600", None])),
    }
    for offset, table in enumerate(tables.INT_TABLES):
        rows_by_table[table] = [
            (i, choice([0, choice(NUMBERS), rng.randrange(60) + 20 * offset]))
            for i in random_ids(200)
        ]
    for table_rows in rows_by_table.values():
        rng.shuffle(table_rows)
    return rows_by_table


def write_edge_case_tables(data_dir: Path) -> Path:
    for table, rows in edge_case_rows().items():
        for start in range(3):
            write_rows(data_dir, table, rows[start::3])
    return data_dir


def write_empty_tables(data_dir: Path) -> Path:
    for table in edge_case_rows():
        write_rows(data_dir, table, [])
    return data_dir


def write_null_tables(data_dir: Path) -> Path:
    """Write tables in which every column except the ID is null."""
    for table, rows in edge_case_rows().items():
        write_rows(
            data_dir, table, [(i, *[None] * (len(rows[0]) - 1)) for i in range(20)]
        )
    return data_dir
