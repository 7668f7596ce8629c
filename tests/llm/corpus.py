"""Small test corpora and pure-Python text helpers. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_df

SCHEMA = "doc_id long, text string, source string"
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "row_key",
        "row_id",
        "salt",
        "key",
        "bucket",
        "block",
        "host",
        "line",
        "size",
        "taken",
        "kept",
        "count",
    ),
    *(
        "n_words",
        "removed",
        "start",
        "length",
        "ids",
        "score",
        "spans",
        "label",
        "hash",
        "copy",
        "stretch",
        "a.b",
    ),
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate a deterministic pseudo-random word sequence that differs for each seed."""
    rng = random.Random(seed)
    syllables = "an ber co dé el fi go ha in lu mo nß or pa re st tu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


LONG_TEXT = "\n".join(generate_text(seed, 100) for seed in range(1000, 1300))
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "a"),
    (4, "one", "b"),
    (5, "ONE", "b"),
    (6, "Éa\xa0b \x85 😀\x1c\x00 İ ſ", None),
    (7, LONG_TEXT, "a"),
    (8, "x" * 50_000, "😀"),
    (9, generate_text(1, 60), "a"),
    (9, generate_text(1, 60), "a"),
    (9, generate_text(2, 60), "a"),
    (None, generate_text(1, 60), "b"),
    (None, generate_text(3, 40), None),
    (None, None, None),
    (-(2**63), generate_text(4, 30), ""),
    (2**63 - 1, generate_text(4, 30).replace(" ", " \n"), ""),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame with extra columns that every operator must leave unchanged."""
    extra_cols = [lit(name).alias(name) for name in CONFLICTING_COLUMNS] + [
        create_map(lit(1), lit(2)).alias("tags")
    ]
    return make_df(spark, rows, SCHEMA).select("*", *extra_cols)


def make_document_rows(texts: list[str | None], source: str = "a") -> list[tuple]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
