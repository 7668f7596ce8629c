"""License text detection using k-gram matching and diagonal voting.

Document k-grams are joined to template k-grams on their hash. Each hit votes for a diagonal: its position in the
document minus its position in the template. A verbatim copy puts all its votes on one diagonal, and each inserted or
deleted word shifts the remaining votes to an adjacent one. Nearby diagonals are therefore merged into a band, which is
a match if its hits, verified word by word, cover enough of the template in order.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    flatten,
    floor,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    map_from_entries,
    map_keys,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from keyfold.llm.license_templates import (
    LICENSE_NAMES,
    LICENSE_NOTICES,
    LicenseTemplate,
    license_paragraphs,
)
from keyfold.llm.rows import ROW_KEY, repartition_small_input, row_key
from keyfold.llm.text import ascii_lower, let, null_to_empty
from keyfold.plans.staging import Staging

# After ASCII lowercasing, every non-alphanumeric ASCII character is a word separator. Java matches this character
# class many times faster than a negated class of separators.
WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"
# Template k-grams are broadcast, so their number is capped.
MAX_TEMPLATE_WORDS = 1_000_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    k: int = 3,
    max_shift: int = 8,
) -> DataFrame:
    """Find all license template matches in ``docs`` (``doc_id``, ``text``). Runs eagerly.

    ``templates`` defaults to the bundled names, notices and paragraphs, in that order.

    Templates shorter than ``k`` words are matched as a single n-gram. Diagonals are merged if their distance is at
    most ``max_shift`` words and at most a quarter of the template's length.

    Returns one row per input row: ``doc_id``, ``n_words`` and ``matches`` sorted by position. Each match has its
    ``start`` and exclusive ``end`` as zero-based word offsets, the index of its ``template``, the ``label``, the
    ``votes`` of its band, and its ``coverage`` of the template.

    Null or empty texts have no words and no matches. Duplicate rows each get the same result, and null ids are
    preserved. Texts are not truncated or shuffled, and empty input gives an empty result.
    """
    if templates is None:
        templates = LICENSE_NAMES + LICENSE_NOTICES + license_paragraphs()
    lengths = [
        len(re.findall(WORD_PATTERN, template.text.lower())) for template in templates
    ]
    if k < 1 or not lengths or min(lengths) == 0 or sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"k must be positive, and templates must have words: at most {MAX_TEMPLATE_WORDS} in all"
        )
    widths = sorted({min(k, length) for length in lengths})
    spark = docs.sparkSession
    staging = Staging(spark, "licenses")
    index = staging.stage(_index_templates(spark, templates, widths, max_shift))

    texts = repartition_small_input(docs.select("doc_id", "text")).select(
        row_key("text"), "text"
    )
    ngrams = _explode_ngrams(texts, widths).join(broadcast(index), "hash", "left")
    # Keep each row's first n-gram even if unmatched, so the same pass also yields the full list of input rows.
    is_first = (col("at") == 0) & (col("width") == widths[0])
    retained_ngrams = staging.stage(
        ngrams.filter(is_first | isnotnull("template")).drop("hash")
    )

    matches = _verify_bands(
        _merge_diagonal_bands(retained_ngrams.filter(isnotnull("template")))
    )
    matches_by_row = matches.groupBy(ROW_KEY).agg(
        sort_array(collect_list("match")).alias("matches")
    )
    rows = (
        retained_ngrams.filter(is_first)
        .select(ROW_KEY, "n_words")
        .join(matches_by_row, ROW_KEY, "left")
    )
    return rows.select(
        f"{ROW_KEY}.doc_id", "n_words", coalesce("matches", array()).alias("matches")
    )


def best_labels(matches: Column) -> Column:
    """Return the labels of the ``matches`` that are not outranked by an overlapping match with a different label.

    Matches can overlap because licenses share wording. They are ranked by coverage, then by how much of the document
    their label spans, then by votes. Ties keep both labels.
    """

    def build_extent_entry(label: Column) -> Column:
        label_matches = F.filter(matches, lambda match: match["label"] == label)
        positions = flatten(
            transform(
                label_matches, lambda match: sequence(match["start"], match["end"] - 1)
            )
        )
        return struct(label, size(array_distinct(positions)))

    def select_labels(extents: Column) -> Column:
        def rank(match: Column) -> Column:
            return array(match["coverage"], extents[match["label"]], match["votes"])

        def outranks(other: Column, match: Column) -> Column:
            overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
            return (
                overlaps
                & (other["label"] != match["label"])
                & (rank(other) > rank(match))
            )

        def is_top_match(label: Column, match: Column) -> Column:
            return (match["label"] == label) & ~exists(
                matches, lambda other: outranks(other, match)
            )

        return F.filter(
            map_keys(extents),
            lambda label: exists(matches, lambda match: is_top_match(label, match)),
        )

    return let(
        map_from_entries(
            transform(array_distinct(matches["label"]), build_extent_entry)
        ),
        select_labels,
    )


def _explode_ngrams(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Explode ``text`` into one row per word position ``at`` and n-gram ``width``, with the n-gram's ``hash``.

    ``gram`` holds the words starting at that position, up to the maximum width, padded with nulls past the end of the
    text. A text without words yields a single null n-gram.
    """
    other_cols = [name for name in texts.columns if name != "text"]
    tokenized = texts.select(
        *other_cols,
        regexp_extract_all(
            ascii_lower(null_to_empty("text")), lit(WORD_PATTERN), 0
        ).alias("words"),
    )
    n_words = size("words")
    field_names = [f"word_{offset}" for offset in range(widths[-1])]
    shifted = [
        F.slice("words", offset + 1, n_words).alias(name)
        for offset, name in enumerate(field_names)
    ]
    ngrams = tokenized.select(
        *other_cols,
        n_words.cast("long").alias("n_words"),
        arrays_zip(*shifted).alias("rolled"),
    )
    ngrams = ngrams.select(
        *other_cols, "n_words", posexplode_outer("rolled").alias("at", "gram")
    )
    words = [col("gram")[name] for name in field_names]
    hashes = [
        expr
        for width in widths
        for expr in (lit(width), xxhash64(lit(width), *words[:width]))
    ]
    return ngrams.select(
        *(*other_cols, "n_words", "gram"),
        coalesce("at", lit(0)).alias("at"),
        stack(lit(len(widths)), *hashes).alias("width", "hash"),
    )


def _index_templates(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    widths: list[int],
    max_shift: int,
) -> DataFrame:
    """Build an index with one row per template n-gram and the ``template`` metadata needed to verify a band."""
    template_structs = [
        struct(
            lit(index).alias("number"),
            lit(template.label).alias("label"),
            lit(float(template.min_coverage)).alias("min_coverage"),
            lit(template.text).alias("text"),
        )
        for index, template in enumerate(templates)
    ]
    ngrams = _explode_ngrams(
        spark.range(1, numPartitions=1).select(inline(array(*template_structs))), widths
    )
    length, width = col("n_words"), col("width")
    shift = when(
        col("min_coverage") < 1, least(lit(max_shift), floor(length / 4))
    ).otherwise(0)
    metadata = struct(
        "number",
        "label",
        "min_coverage",
        "width",
        length.alias("length"),
        shift.alias("max_shift"),
    )
    is_full_ngram = (width == least(length, lit(widths[-1]))) & (
        col("at") + width <= length
    )
    return ngrams.filter(is_full_ngram).select(
        "hash",
        metadata.alias("template"),
        col("at").alias("template_at"),
        col("gram").alias("template_gram"),
    )


def _merge_diagonal_bands(hits: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands, summing their ``votes`` and collecting their ``hits``."""

    def get_words(ngram_col: str) -> Column:
        return F.slice(array(f"{ngram_col}.*"), 1, col("width"))

    hit = struct(
        "at",
        "template_at",
        (get_words("gram") == get_words("template_gram")).alias("same_words"),
    )
    diagonals = hits.groupBy(
        ROW_KEY, "template", (col("at") - col("template_at")).alias("diagonal")
    )
    diagonals = diagonals.agg(collect_set(hit).alias("hits"))
    window = Window.partitionBy(ROW_KEY, "template").orderBy("diagonal")
    is_same_band = col("diagonal") - lag("diagonal").over(window) <= col(
        "template.max_shift"
    )
    banded = diagonals.withColumn("opens_band", when(is_same_band, 0).otherwise(1))
    banded = banded.withColumn("band", F.sum("opens_band").over(window))
    return banded.groupBy(ROW_KEY, "template", "band").agg(
        F.sum(size("hits")).alias("votes"),
        sort_array(flatten(collect_list("hits"))).alias("hits"),
    )


def _verify_bands(bands: DataFrame) -> DataFrame:
    """Chain each band's hits that advance in both document and template, and keep spans meeting ``min_coverage``."""
    template = col("template")
    width = template["width"]
    min_covered = template["min_coverage"] * template["length"]

    def make_span(
        start: Column, end: Column, template_end: Column, covered: Column
    ) -> Column:
        fields = {
            "start": start,
            "end": end,
            "template_end": template_end,
            "covered": covered,
        }
        return struct(
            *[value.cast("int").alias(name) for name, value in fields.items()]
        )

    def extend_span(acc: Column, hit: Column) -> Column:
        end = hit["at"] + width
        template_end = hit["template_at"] + width
        added = least(width, end - acc["end"], template_end - acc["template_end"])
        extended = make_span(
            coalesce(acc["start"], hit["at"]), end, template_end, acc["covered"] + added
        )
        # Restart after an isolated hit from later in the template, which would otherwise mask the start of the match.
        restart = (acc["covered"] == width) & (template_end <= acc["template_end"])
        return (
            when(added > 0, extended)
            .when(restart, make_span(hit["at"], end, template_end, width))
            .otherwise(acc)
        )

    verified_hits = F.filter("hits", lambda hit: hit["same_words"])
    chained_span = aggregate(
        verified_hits, make_span(lit(None), lit(0), lit(0), lit(0)), extend_span
    )
    spans = bands.filter(col("votes") * width >= min_covered).select(
        "*", inline(array(chained_span))
    )
    match = struct(
        col("start").cast("long").alias("start"),
        col("end").cast("long").alias("end"),
        template["number"].alias("template"),
        template["label"].alias("label"),
        "votes",
        (col("covered") / template["length"]).alias("coverage"),
    )
    return spans.filter(col("covered") >= min_covered).select(
        ROW_KEY, match.alias("match")
    )
