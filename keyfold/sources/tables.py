"""Table definitions and declared schemas for the bundled queries and jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from keyfold.sources.readers import read_table


@dataclass(frozen=True)
class Table:
    """A table stored under a data directory as ``<name>.parquet``, either a single file or a directory of files."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_table(spark, self.path(data_dir), self.schema)


# The first column of each table defines the row order and is never null. It is unique, except in INT_PAIRS, where a
# row may be delivered more than once. All other columns are nullable.
INT_PAIRS = Table(
    "int_pairs", "pair_id bigint, k string, v int, ts timestamp, load_day date"
)
TEXT_PAIRS = Table("text_pairs", "text_id bigint, k string, s string, ts timestamp")
FLAG_PAIRS = Table("flag_pairs", "flag_id bigint, k string, w boolean, ts timestamp")
KEY_LINKS = Table("key_links", "link_id bigint, src string, dst string")
PEOPLE = Table("people", "person_id bigint, name string, age int")
KEYED_PEOPLE = Table(
    "keyed_people",
    "entry_id bigint, k struct<s:string,i:int>, person struct<name:string,age:int>",
)
INTS_A = Table("ints_a", "row_id bigint, v int")
INTS_B = Table("ints_b", "row_id bigint, v int")
INTS_C = Table("ints_c", "row_id bigint, v int")
INT_VECTORS = Table(
    "int_vectors", "vec_id bigint, k string, a array<int>, b array<int>, label string"
)
GLYPHS = Table("glyphs", "glyph_id bigint, c string")

INT_TABLES = (INTS_A, INTS_B, INTS_C)
