"""Quality filtering: per-document checks and removal of boilerplate lines repeated across a host's documents.

Menus, footers and notices recur in many documents from the same host. These lines are detected by counting documents
per host and line hash, and then removed. Documents that are mostly boilerplate are rejected. Only hashes are shuffled
to compute the counts.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from keyfold.llm.rows import (
    ROW,
    ROW_KEY,
    with_bloom_match,
    bloom_prefilter,
    repartition_small_input,
    row_key,
    salted_lookup,
)
from keyfold.llm.text import let, null_to_empty, collapse_whitespace, words
from keyfold.plans.sizing import estimated_bytes
from keyfold.plans.staging import Staging

SYMBOL = r"[#*$%&|<>]"
# A text is a near-duplicate if this percentage of its shingles (n-grams of SHINGLE_WORDS words) occurs in other texts.
NEAR_COPY_PERCENT = 80
SHINGLE_WORDS = 5
# Number of hash buckets. Each holds well over the fraction of shingles that can be unique to a near-duplicate.
_HASH_PARTS = 3
# Oversampling factor relative to the line ceiling, and minimum sampling fraction, for the texts that contain a line.
_WITNESS_MARGIN = 2
_MIN_WITNESS_SHARE = 1 / 8
# Ranking shuffles each shingle several times, so batches hold one shingle per this many input bytes, with a minimum.
_INPUT_BYTES_PER_RANKED_SHINGLE = 128
_MIN_BATCH_SHINGLES = 2_000_000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `evaluate_quality`.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    of its words fall in n-grams of ``repeat_window`` words that repeat within it.

    A line is boilerplate if it appears in more than ``max_line_documents`` and more than ``max_line_percent`` of its
    host's documents. Identical texts count as one document: duplicates are left to deduplication, which keeps one of
    them. A document is flagged as ``depleted`` if boilerplate removal leaves fewer than ``min_words`` words, or less
    than ``min_left_percent`` of its words.

    Regardless of host size, a document count above ``line_ceiling`` overrides ``max_line_percent``. A cluster of
    near-duplicates counts once towards this ceiling, so that their shared content is not removed as boilerplate.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_documents: int = 5
    max_line_percent: float = 1.0
    min_left_percent: int = 30
    line_ceiling: int = 100


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Compute quality metrics and flags for ``docs`` (``doc_id``, ``text`` and the ``host`` column). Runs eagerly.

    Returns one row per input row: ``doc_id``; ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` of the original text; ``base_failed``; ``kept``, which is true unless the document failed or is
    ``depleted``; ``n_removed_lines``, ``n_removed_words``, the resulting ``clean_text``, and the input ``row``.

    Line comparison ignores case, spacing and numeric values; blank lines are always kept. A null or empty text has no
    words and fails. Null hosts and IDs are treated as ordinary values. Duplicate rows each get the same result. Texts
    are never truncated, and an empty input produces an empty output.
    """
    named = docs.select(
        "doc_id", "text", col(host).alias("host"), struct("*").alias(ROW)
    )
    named = repartition_small_input(named).withColumn(ROW_KEY, row_key("text", "host"))
    # Use a generator so the optimizer does not inline the metrics into every expression and filter that uses them.
    metrics = named.select(
        "*",
        inline(
            array(
                let(
                    words("text"),
                    lambda tokens: _compute_quality_metrics(tokens, rules),
                )
            )
        ),
    )
    joined = metrics.join(_find_boilerplate_by_row(named, rules), ROW_KEY, "left")

    n_words = col("n_words")
    removed = coalesce("removed", array().cast("array<struct<at:int,n_words:int>>"))
    n_removed_words = aggregate(
        removed["n_words"], lit(0).cast("long"), lambda acc, x: acc + x
    )
    n_remaining = n_words - n_removed_words
    failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    depleted = (n_removed_words > 0) & (
        (n_remaining < rules.min_words)
        | (100 * n_remaining < rules.min_left_percent * n_words)
    )
    return joined.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        failed.alias("base_failed"),
        (~failed & ~depleted).alias("kept"),
        depleted.alias("depleted"),
        size(removed).cast("long").alias("n_removed_lines"),
        n_removed_words.alias("n_removed_words"),
        _remove_lines(col(ROW)["text"], removed["at"]).alias("clean_text"),
        ROW,
    )


def clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return rows that pass `evaluate_quality`, with boilerplate removed from ``text`` and other columns unchanged."""
    passing_docs = evaluate_quality(docs, rules, host).filter("kept")
    return passing_docs.select(
        col(ROW).withField("text", col("clean_text")).alias(ROW)
    ).select(f"{ROW}.*")


def _compute_quality_metrics(tokens: Column, rules: QualityRules) -> Column:
    text = null_to_empty("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    metrics = {
        "n_words": size(tokens),
        "word_chars": length(concat_ws("", tokens)),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_dup_lines": let(lines, _count_duplicates),
        "n_repeat_words": _count_repeated_ngram_words(tokens, rules.repeat_window),
    }
    return struct(*[value.cast("long").alias(name) for name, value in metrics.items()])


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_repeated_ngram_words(tokens: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once.

    N-grams are hashed first. Only those with a duplicate hash are built as strings, sorted and compared with their
    neighbours. Texts without duplicate hashes skip sorting entirely.
    """

    def hash_ngrams(word_hashes: Column) -> Column:
        starts = sequence(lit(0), size(word_hashes) - ngram_size)
        return transform(
            starts,
            lambda start: F.hash(
                *[get(word_hashes, start + i) for i in range(ngram_size)]
            ),
        )

    def find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
        def filter_sorted(sorted_items: Column) -> Column:
            def is_duplicate(item: Column, index: Column) -> Column:
                return key(item).isin(
                    key(get(sorted_items, index - 1)), key(get(sorted_items, index + 1))
                )

            return F.filter(sorted_items, is_duplicate)

        return let(sort_array(items), filter_sorted)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", F.slice(tokens, start + 1, ngram_size)).alias("window"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        deltas = transform(
            starts,
            lambda start, index: least(start - get(starts, index - 1), lit(ngram_size)),
        )
        return aggregate(deltas, lit(0), lambda acc, x: acc + x)

    def count_repeated_words(ngram_hashes: Column) -> Column:
        # Pack the hash and start offset into one long, which sorts much faster than a struct.
        packed = transform(
            ngram_hashes, lambda value, start: shiftleft(value.cast("long"), 32) + start
        )
        candidates = transform(
            find_duplicates(packed, lambda item: shiftright(item, 32)), unpack_ngram
        )
        repeat_starts = sort_array(
            find_duplicates(candidates, lambda item: item["window"])["start"]
        )
        return when(
            _count_duplicates(ngram_hashes) > 0, let(repeat_starts, count_covered_words)
        ).otherwise(0)

    ngrams = let(transform(tokens, lambda word: F.hash(word)), hash_ngrams)
    return when(size(tokens) > ngram_size, let(ngrams, count_repeated_words)).otherwise(
        0
    )


def _find_boilerplate_by_row(named: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the index and word count of each ``removed`` line, for the rows that contain boilerplate."""
    staging = Staging(named.sparkSession, "lines")
    lines = staging.stage(_hash_lines(named))
    limit = greatest(
        lit(rules.max_line_documents),
        count_distinct("text") * rules.max_line_percent / 100,
    )
    host_limits = lines.groupBy("host").agg(limit.alias("limit"))

    doc_counts = lines.groupBy("host", "line").agg(
        count_distinct("text").alias("n_documents")
    )
    frequent = staging.stage(
        doc_counts.filter(col("n_documents") > rules.max_line_documents)
    )
    frequent = salted_lookup(frequent, host_limits, ["host"], col("line"))
    candidates = staging.stage(
        frequent.filter(col("n_documents") > least("limit", lit(rules.line_ceiling)))
    )
    boilerplate = candidates.filter(col("n_documents") > col("limit")).select(
        "host", "line"
    )
    unresolved = candidates.filter(col("n_documents") <= col("limit")).select(
        "host", "line", "n_documents"
    )
    if not unresolved.isEmpty():
        line_docs = (
            _join_selected_lines(lines, unresolved)
            .select("host", "line", "n_documents", "text")
            .distinct()
        )
        above_ceiling = _find_frequent_lines(named, line_docs, rules.line_ceiling)
        boilerplate = staging.stage(boilerplate.union(above_ceiling))
    removed = _join_selected_lines(lines, boilerplate)
    return removed.groupBy(ROW_KEY).agg(
        collect_set(struct("at", "n_words")).alias("removed")
    )


def _join_selected_lines(lines: DataFrame, selected: DataFrame) -> DataFrame:
    """Join ``lines`` to ``selected``. Most lines have no match, so a Bloom filter drops them before the shuffle."""
    key_hash = xxhash64("host", "line")
    candidates = bloom_prefilter(
        lines, key_hash, selected.select(key_hash.alias("identity"))
    )
    return salted_lookup(candidates, selected, ["line", "host"], xxhash64(ROW_KEY))


def _find_frequent_lines(
    named: DataFrame, line_docs: DataFrame, ceiling: int
) -> DataFrame:
    """Find each ``host`` and ``line`` in more than ``ceiling`` texts, counting each near-duplicate cluster once.

    A text that is not a near-duplicate is a singleton cluster, and enough singletons confirm a line regardless of its
    other texts. A first pass looks for them in a sample of the texts, the ``witnesses``. Lines that remain unresolved
    have all of their texts clustered, so the choice of sample does not affect the result.
    """
    staging = Staging(named.sparkSession, "families")
    line_docs = staging.stage(line_docs)
    text_hashes = line_docs.select("text")
    sample_fraction = greatest(
        _WITNESS_MARGIN * ceiling / col("n_documents"), lit(_MIN_WITNESS_SHARE)
    )
    witnesses = line_docs.filter(
        col("text") / 2.0**64 + 0.5 <= sample_fraction
    ).select("text")
    singletons = staging.stage(_evident_originals(named, witnesses, text_hashes))
    flagged = line_docs.drop("n_documents").join(
        singletons.withColumn("original", lit(True)), "text", "left"
    )
    lines = staging.stage(
        flagged.groupBy("host", "line").agg(
            (count("original") > ceiling).alias("widespread")
        )
    )
    resolved = lines.filter("widespread")
    unresolved = lines.filter(~col("widespread")).drop("widespread")
    if not unresolved.isEmpty():
        candidates = staging.stage(
            salted_lookup(flagged, unresolved, ["line", "host"], col("text"))
        )
        clusters = _cluster_near_duplicates(
            named,
            candidates.filter(isnull("original")).select("text"),
            text_hashes,
            staging,
        )
        is_frequent = (count_distinct(coalesce("family", "text")) > ceiling).alias(
            "widespread"
        )
        resolved = resolved.union(
            candidates.join(clusters, "text", "left")
            .groupBy("host", "line")
            .agg(is_frequent)
        )
    return staging.finish(resolved.filter("widespread").select("host", "line"))


def _build_shingle_sets(named: DataFrame, text_hashes: DataFrame) -> DataFrame:
    """Return the distinct ``shingles`` of each ``text`` and the overlap ``needed`` for it to be a near-duplicate.

    To avoid a shuffle, the output is not deduplicated and may include Bloom false positives not in ``text_hashes``.
    """

    def hash_shingles(tokens: Column) -> Column:
        starts = sequence(lit(1), greatest(size(tokens) - SHINGLE_WORDS + 1, lit(1)))
        hashes = transform(
            starts,
            lambda start: xxhash64("host", F.slice(tokens, start, SHINGLE_WORDS)),
        )
        return array_distinct(hashes)

    content_hash = col(f"{ROW_KEY}.content")
    # Use a generator so the optimizer does not rehash a text for every reference to its shingles.
    shingles = explode(array(let(words(_normalise_text("text")), hash_shingles))).alias(
        "shingles"
    )
    shingle_sets = bloom_prefilter(named, content_hash, text_hashes).select(
        content_hash.alias("text"), shingles
    )
    return shingle_sets.withColumn(
        "needed",
        ceil(size("shingles").cast("long") * NEAR_COPY_PERCENT / 100).cast("int"),
    )


def _evident_originals(
    named: DataFrame, witnesses: DataFrame, held: DataFrame
) -> DataFrame:
    """Find sampled texts (``witnesses``) with too many unique shingles in one hash bucket to be near-duplicates.

    The other texts in the comparison set ``held`` only mark a shingle as shared, so they all use 0 as a sentinel
    ``text``. Hashes are truncated to a bit width that grows with the input. Both greatly reduce shuffle row size.

    More buckets could only add unique shingles, and extra texts or hash collisions can only hide them, so the result
    never contains a near-duplicate.
    """
    shingle_sets = with_bloom_match(
        _build_shingle_sets(named, held), col("text"), witnesses, "is_witness"
    )
    bucket_sets = shingle_sets.select(
        when(col("is_witness"), col("text")).otherwise(0).alias("text"),
        when(col("is_witness"), size("shingles") - col("needed"))
        .otherwise(0)
        .alias("spare"),
        F.filter("shingles", lambda shingle: shingle % _HASH_PARTS == 0).alias("part"),
    )
    shingles = bucket_sets.select("text", "spare", explode("part").alias("shingle"))
    hash_bits = min(max(estimated_bytes(named).bit_length() + 1, 32), 64)
    shingle_stats = shingles.groupBy(
        col("shingle").bitwiseAND(-1 << (64 - hash_bits))
    ).agg(
        F.min("text").alias("text"),
        F.max("text").alias("last"),
        F.max("spare").alias("spare"),
    )
    unique_counts = (
        shingle_stats.filter((col("text") == col("last")) & (col("text") != 0))
        .groupBy("text", "spare")
        .count()
    )
    return unique_counts.filter(col("count") > col("spare")).select("text")


def _cluster_near_duplicates(
    named: DataFrame, text_hashes: DataFrame, held: DataFrame, staging: Staging
) -> DataFrame:
    """Assign a cluster ID (``family``) to the ``text_hashes`` that are near-duplicates of their host's ``held`` texts.

    The cluster ID is the minimum hash of the text's most frequent shingles. An edit rarely affects that shingle, so
    even a large group of near-duplicates maps to a few clusters without pairwise comparisons.
    """
    shingle_sets = (
        _build_shingle_sets(named, text_hashes)
        .dropDuplicates(["text"])
        .join(text_hashes, "text", "semi")
    )
    shingle_sets, n_shingles = staging.stage_and_measure(
        shingle_sets, F.sum(size("shingles"))
    )
    exploded = explode("shingles").alias("shingle")
    occurrences = bloom_prefilter(
        _build_shingle_sets(named, held).select("text", exploded),
        col("shingle"),
        shingle_sets.select(exploded),
    )
    # Group by text so exact duplicates count once and shingles are shuffled as array elements instead of rows.
    by_text = (
        occurrences.groupBy("text")
        .agg(collect_set("shingle").alias("shingles"))
        .join(held, "text", "semi")
    )
    shared = staging.stage(
        by_text.select(exploded).groupBy("shingle").count().filter(col("count") > 1)
    )

    def cluster_batch(batch: DataFrame) -> DataFrame:
        ranked = sort_array(collect_list(struct("count", "shingle")), asc=False)[
            "shingle"
        ].alias("ranked")
        with_counts = salted_lookup(
            batch.select("text", "needed", exploded), shared, ["shingle"], col("text")
        )
        near_duplicates = (
            with_counts.groupBy("text", "needed")
            .agg(ranked)
            .filter(size("ranked") >= col("needed"))
        )
        # Rehash so the choice of shingle is independent of the tie-breaking order.
        cluster_id = array_min(
            transform(
                F.slice("ranked", 1, col("needed")), lambda shingle: xxhash64(shingle)
            )
        )
        return staging.stage(near_duplicates.select("text", cluster_id.alias("family")))

    batch_size = max(
        _MIN_BATCH_SHINGLES, estimated_bytes(named) // _INPUT_BYTES_PER_RANKED_SHINGLE
    )
    n_batches = math.ceil(n_shingles / batch_size)
    return staging.union(
        *[
            cluster_batch(shingle_sets.filter(pmod("text", lit(n_batches)) == i))
            for i in range(n_batches)
        ]
    )


def _normalise_text(text: str) -> Column:
    return regexp_replace(lower(null_to_empty(text)), r"\d+", "0")


def _hash_lines(named: DataFrame) -> DataFrame:
    lines = named.select(
        ROW_KEY,
        xxhash64("host").alias("host"),
        posexplode(split(_normalise_text("text"), "\n")).alias("at", "raw"),
    )
    line = col("line")
    normalised = lines.filter(col("raw").rlike(r"\S")).withColumn(
        "line", trim(collapse_whitespace("raw"))
    )
    return normalised.select(
        *(ROW_KEY, "host", "at"),
        col(f"{ROW_KEY}.content").alias("text"),
        xxhash64(line).alias("line"),
        (octet_length(line) - octet_length(replace(line, lit(" "))) + 1).alias(
            "n_words"
        ),
    )


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), line_indices)
        return concat_ws("\n", transform(remaining, lambda index: get(lines, index)))

    return when(
        size(line_indices) > 0, let(split(text, "\n"), join_remaining)
    ).otherwise(text)
