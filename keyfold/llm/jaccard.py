"""Exact Jaccard self-join on word shingles, using adaptive prefix filtering (Wang, Li and Feng, 2012).

When all sets are sorted in the same global order, the prefixes of two similar sets must share a shingle. Each shingle
added to both prefixes guarantees one more match, so a longer prefix prunes more pairs before verification. Each
document uses the prefix length that minimises its estimated cost.

A thousand near-duplicates would produce half a million candidate pairs per prefix shingle. To avoid this, sets with
identical similarity to all other sets are deduplicated, and similar sets are batched into slabs of bounded size. Spark
joins the slabs on their prefixes, and a task verifies each pair of slabs (a tile) by matrix multiplication, emitting
groups and link counts instead of pairs. Slab assignment affects only performance: every candidate pair belongs to
exactly one tile.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from keyfold.llm.blocks import BLOCK_BYTES
from keyfold.llm.jaccard_prefixes import build_shingle_profiles
from keyfold.llm.jaccard_tiles import LINK_SCHEMA, link_tiles
from keyfold.llm.rows import ROW, ROW_KEY, salted_lookup, join_source_rows
from keyfold.operators.links import find_connected_components
from keyfold.plans.staging import Staging

SLAB_SHINGLES = 1 << 17
SLAB_SETS = 512


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group the near-duplicate rows of ``docs`` (``doc_id``, ``text``) by Jaccard similarity. Runs eagerly.

    Each text is represented by its distinct shingles of ``shingle_words`` words, after ASCII lowercasing; a shorter
    text is a single shingle. Two sets are linked if their intersection is at least ``min_percent`` of their union.

    Shingles are counted in blocks of ``block_bytes`` of text, and a Python worker needs about 30 times that much
    memory. Increase it for terabyte-scale input: larger blocks shuffle their counts in fewer, larger records.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the row's connected
    component), ``n_links`` (the number of other rows directly linked), ``row_key`` and the component's ``keep_key``.

    Null or blank texts have no shingles and no links. Null ids sort last. Duplicate rows are counted separately and
    link to each other. Texts are never truncated, and empty input gives an empty result.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent above 0 and at most 100"
        )
    staging = Staging(docs.sparkSession, "jaccard")
    profiles = staging.stage(
        build_shingle_profiles(docs, shingle_words, min_percent, block_bytes)
    )
    candidates = profiles.filter(isnotnull("set_id"))
    sets = staging.stage(_deduplicate_sets(candidates, min_percent))
    slabs = staging.stage(_assign_slabs(candidates, sets))
    tiles = _build_candidate_tiles(slabs, min_percent)
    links = staging.stage(
        tiles.mapInArrow(partial(link_tiles, min_percent=min_percent), LINK_SCHEMA)
    )
    staging.release(slabs)
    groups = _find_duplicate_groups(sets, links, staging)

    rows = profiles.select(ROW_KEY, "n_shingles", "set_id")
    keep_key = coalesce(f"first.{ROW_KEY}", ROW_KEY)
    result = salted_lookup(rows, groups, ["set_id"], xxhash64(ROW_KEY), "left").select(
        f"{ROW_KEY}.doc_id",
        "n_shingles",
        keep_key["doc_id"].alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        ROW_KEY,
        keep_key.alias("keep_key"),
    )
    return staging.finish(result)


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per `find_near_duplicates` group: the one with the smallest id, with all columns unchanged."""
    keep_keys = (
        find_near_duplicates(docs, **options)
        .select(col("keep_key").alias(ROW_KEY))
        .distinct()
    )
    return join_source_rows(keep_keys, docs, "text").select(f"{ROW}.*")


def _deduplicate_sets(candidates: DataFrame, min_percent: int) -> DataFrame:
    """Return one row per set with its number of ``copies``, whether they link, its ``first`` row and slab ``load``."""
    copies_link = 100 * col("n_shared") >= min_percent * (
        2 * col("n_shingles") - col("n_shared")
    )
    return candidates.groupBy("set_id", "anchor", copies_link.alias("copies_link")).agg(
        count("*").alias("copies"),
        F.min(struct(isnull(f"{ROW_KEY}.doc_id").alias("has_no_id"), ROW_KEY)).alias(
            "first"
        ),
        greatest(F.max("n_shingles"), lit(SLAB_SHINGLES // SLAB_SETS)).alias("load"),
    )


def _assign_slabs(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """Hash-partition each anchor's sets into slabs by load. A slab's ``prefix`` is the union of its sets' prefixes."""
    slab_counts = sets.groupBy("anchor").agg(
        ceil(F.sum("load") / SLAB_SHINGLES).alias("parts")
    )
    slab = xxhash64("anchor", pmod(xxhash64("set_id"), "parts")).alias("slab")
    assignments = salted_lookup(
        sets, slab_counts, ["anchor"], xxhash64("set_id")
    ).select("set_id", "copies", slab)
    profile_cols = ["n_shingles", "matches", "prefix_length", "shared"]
    members = (
        candidates.select("set_id", *profile_cols)
        .dropDuplicates(["set_id"])
        .join(assignments, "set_id")
    )
    slabs = members.groupBy("slab").agg(
        collect_list(struct("set_id", "copies", *profile_cols)).alias("members")
    )
    prefixes = transform(
        "members", lambda member: F.slice(member["shared"], 1, member["prefix_length"])
    )
    return slabs.select(
        "*",
        size("members").alias("n_sets"),
        array_distinct(flatten(prefixes)).alias("prefix"),
        array_min("members.matches").alias("matches"),
        array_min("members.n_shingles").alias("smallest"),
        array_max("members.n_shingles").alias("largest"),
    )


def _build_candidate_tiles(slabs: DataFrame, min_percent: int) -> DataFrame:
    """Build a tile for each slab pair that passes the size and prefix filters, and for each slab with multiple sets."""
    postings = slabs.select(
        "slab", "matches", "smallest", "largest", explode("prefix").alias("shingle")
    )
    size_filter = 100 * least("a.largest", "b.largest") >= min_percent * greatest(
        "a.smallest", "b.smallest"
    )
    joined = (
        postings.alias("a")
        .join(postings.alias("b"), "shingle")
        .filter("a.slab < b.slab")
        .filter(size_filter)
    )
    min_matches = least("a.matches", "b.matches").alias("needed")
    pairs = (
        joined.groupBy("a.slab", col("b.slab").alias("other"), min_matches)
        .count()
        .filter("count >= needed")
    )
    members = slabs.select("slab", "members")
    cross_tiles = pairs.join(members.toDF("slab", "left"), "slab").join(
        members.toDF("other", "right"), "other"
    )
    self_tiles = slabs.filter(col("n_sets") > 1).select(col("members").alias("left"))
    return cross_tiles.select("left", "right").unionByName(
        self_tiles, allowMissingColumns=True
    )


def _find_duplicate_groups(
    sets: DataFrame, links: DataFrame, staging: Staging
) -> DataFrame:
    """Return each linked set with the ``first`` row of its connected component and its per-row ``n_links``."""
    edges = links.filter("set_id != leader").select(
        col("set_id").alias("src"), col("leader").alias("dst")
    )
    roots = find_connected_components(edges).select(col("k").alias("set_id"), "root")
    external_link_counts = links.groupBy("set_id").agg(
        F.sum("n_links").alias("outward")
    )
    members = sets.join(roots, "set_id", "left").join(
        external_link_counts, "set_id", "left"
    )
    n_links = when(col("copies_link"), col("copies") - 1).otherwise(0) + coalesce(
        "outward", lit(0)
    )
    members = members.select(
        "set_id",
        "first",
        coalesce("root", "set_id").alias("root"),
        n_links.alias("n_links"),
    )
    members = staging.stage(members.filter(col("n_links") > 0))
    first_rows = members.groupBy("root").agg(F.min("first").alias("first"))
    return salted_lookup(
        members.drop("first"), first_rows, ["root"], xxhash64("set_id")
    ).drop("root")
