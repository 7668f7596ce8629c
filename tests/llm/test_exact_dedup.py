import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from keyfold.llm.exact_dedup import (
    ENTRY_BYTES,
    KEY_BITS,
    MAX_DEPTH,
    TextIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from keyfold.llm.queries import EXACT_COPIES_SQL, exact_copies
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
)
from tests.support import assert_rows_equal_unordered, collect_rows, sql_rows


def expected_duplicates(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, _ in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


def test_query_matches_reference_sql(spark, generated_dir):
    assert_rows_equal_unordered(
        exact_copies(spark, str(generated_dir)),
        sql_rows(generated_dir, EXACT_COPIES_SQL),
    )


def test_handles_edge_case_rows(spark, awkward_rows):
    assert_rows_equal_unordered(
        find_exact_duplicates(documents(spark, awkward_rows)).drop("row_key"),
        expected_duplicates(awkward_rows),
    )


def test_whitespace_is_collapsed_but_not_trimmed(spark):
    duplicates_df = find_exact_duplicates(
        documents(
            spark,
            make_document_rows(
                ["a b", "a\t\r\nb", " a b", "\n\na  b", "a\xa0b", "A b", "a \tb"]
            ),
        )
    )
    assert_rows_equal_unordered(
        duplicates_df.select("doc_id", "keep_id"), enumerate([0, 0, 2, 2, 4, 5, 0])
    )


@pytest.mark.parametrize("key_bits", [1, 5])
def test_hash_collisions_are_chained_and_resolved_by_byte_comparison(
    spark, tmp_path, key_bits
):
    rows = make_document_rows([f"text {n % 150}" for n in range(400)])
    index = TextIndex.build(documents(spark, rows), str(tmp_path), key_bits=key_bits)
    assert max(collect_rows(index.entries.select("link"))) > (2,)
    assert_rows_equal_unordered(
        index.members().drop("row_key"), expected_duplicates(rows)
    )


def test_directory_doubling_splits_only_overflowing_buckets(spark, tmp_path):
    rows = make_document_rows([f"{n:036}" for n in range(2000)])
    index = TextIndex.build(documents(spark, rows), str(tmp_path), bucket_bytes=3000)
    slots = collect_rows(
        index.directory.select("slot", "bucket", "local_depth", "global_depth")
    )
    global_depth = slots[0][3]
    assert sorted(slot for slot, *_ in slots) == list(range(2**global_depth))
    assert (
        min(local_depth for _, _, local_depth, _ in slots)
        < max(local_depth for _, _, local_depth, _ in slots)
        == global_depth
    )
    assert all(
        slot >> (global_depth - local_depth) == bucket >> (KEY_BITS - local_depth)
        for slot, bucket, local_depth, _ in slots
    )
    # Keys that share their first MAX_DEPTH bits cannot be split into separate buckets.
    prefix_counts = index.entries.groupBy(
        "bucket", shiftright("key", KEY_BITS - MAX_DEPTH)
    ).count()
    splittable_counts = prefix_counts.groupBy("bucket").agg(
        F.sum("count") - F.max("count")
    )
    assert (
        max(n for _, n in collect_rows(splittable_counts)) * (36 + ENTRY_BYTES) <= 3000
    )


def test_duplicate_skew_does_not_overload_any_bucket_lane(spark, tmp_path, as_if_large):
    rows = make_document_rows(
        [generate_text(0 if n % 3 == 0 else n, 10) for n in range(1500)]
    )
    index = TextIndex.build(documents(spark, rows), str(tmp_path))
    assert (
        max(
            n for *_, n in collect_rows(index.entries.groupBy("bucket", "lane").count())
        )
        < len(rows) / 12
    )
    assert_rows_equal_unordered(
        index.members().drop("row_key"), expected_duplicates(rows)
    )


def test_persisted_index_finds_duplicates_in_new_batch(spark, tmp_path):
    TextIndex.build(
        documents(spark, make_document_rows(["rare", None, *["hot text"] * 50])),
        str(tmp_path),
        key_bits=2,
    )
    new_docs = documents(spark, make_document_rows(["hot\n text", "new", "", "rare"]))
    matches_df = TextIndex.open(spark, str(tmp_path)).lookup(new_docs)
    assert_rows_equal_unordered(
        matches_df, [(0, True, 2), (1, False, None), (2, True, 1), (3, True, 0)]
    )


def test_drop_exact_duplicates_preserves_full_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and all(
        row in collect_rows(docs) for row in collect_rows(deduped_df)
    )
    assert_rows_equal_unordered(
        deduped_df.select("doc_id"),
        [row[:1] for row in expected_duplicates(EDGE_CASE_ROWS) if row[3]],
    )
