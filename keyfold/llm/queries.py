"""Queries that apply the corpus operators to whole tables and return one flat row per document, page or chunk."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    greatest,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from keyfold.llm.exact_dedup import find_exact_duplicates
from keyfold.llm.jaccard import find_near_duplicates
from keyfold.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from keyfold.llm.licenses import best_labels, scan_licenses
from keyfold.llm.mixing import plan_mixture
from keyfold.llm.packing import pack_documents
from keyfold.llm.pii import find_pii, fit_pii, generate_surrogate_examples
from keyfold.llm.pii_patterns import PATTERN_KINDS
from keyfold.llm.quality import evaluate_quality
from keyfold.llm.rows import ROW, ROW_KEY
from keyfold.llm.tables import load
from keyfold.llm.text import let
from keyfold.llm.token_counts import count_tokens
from keyfold.llm.toxicity import fit_toxicity, score_toxicity
from keyfold.llm.urls import ALLOW, BLOCK, HostRule, classify_urls, mine_rules
from keyfold.llm.weights import round_robin_weights

HOST_RULES = (
    HostRule(BLOCK, "net", "/"),
    HostRule(ALLOW, "example.net", "/en/"),
    HostRule(BLOCK, "example.com", "/de/"),
    HostRule(ALLOW, "org", "/fr/"),
)
SOURCE_WEIGHT_CYCLE = (1, 2, 3)
CONTEXT_TOKENS = 2048
FOLDS = 5


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by a Jaccard similarity of at least 0.85 on 4-word shingles."""
    clusters = find_near_duplicates(
        load(spark, data_dir, "documents"), shingle_words=4, min_percent=85
    )
    return clusters.drop(ROW_KEY, "keep_key")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether enough text remains after per-source boilerplate removal."""
    return evaluate_quality(load(spark, data_dir, "documents")).drop("clean_text", ROW)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by the host rules, falling back to rules mined from the labels.

    Pages are joined to labels by ID. A page is ``unwanted`` if it is labelled toxic or low quality.
    """
    pages = load(spark, data_dir, "pages")
    labels = load(spark, data_dir, "labels")
    is_unwanted = greatest(1 - col("quality"), "toxic") == 1
    labelled = pages.join(labels, pages.page_id == labels.doc_id).select(
        "url", is_unwanted.alias("unwanted")
    )
    return classify_urls(pages, mine_rules(labelled), HOST_RULES)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences matching the corpus mix, and return each chunk's position and token ID checksum."""
    return pack_documents(
        load(spark, data_dir, "documents"), sequence_length=CONTEXT_TOKENS
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mixture that weights sources 1, 2, 3, 1, ... in name order."""
    return plan_mixture(
        load(spark, data_dir, "documents"), round_robin_weights(SOURCE_WEIGHT_CYCLE)
    ).drop(ROW_KEY)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic sentences, holding a fifth of the labels out of training."""
    docs = load(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % FOLDS == 0
    model = fit_toxicity(docs, load(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        _format_spans("sentences", "start", "end").alias("sentences"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, whether it exceeds a 2048-token context, and the longest prefix that fits."""
    return count_tokens(load(spark, data_dir, "documents"), CONTEXT_TOKENS)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, with counts and a digest of the pattern-based matches."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("pattern_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = load(spark, data_dir, "documents")
    return find_pii(docs, fit_pii(generate_surrogate_examples(docs))).select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        sha2(_format_spans("pattern_spans", "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans("spans", "kind", "start", "end").alias("spans"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes.

    The ``base`` columns, ``first_word`` and ``last_word`` cover license name matches only. ``score`` is the highest
    fraction of a template's words covered by a single match, or 0 if there are no matches.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    matches = col("matches")
    n_phrases = len(LICENSE_NAMES + LICENSE_NOTICES)
    names = F.filter(matches, lambda match: match["template"] < len(LICENSE_NAMES))
    phrases = F.filter(matches, lambda match: match["template"] < n_phrases)
    paragraphs = F.filter(matches, lambda match: match["template"] >= n_phrases)
    return scan_licenses(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(names).cast("long").alias("n_base"),
        array_min(names["start"]).alias("first_word"),
        array_max(names["start"]).alias("last_word"),
        format_labels(names["label"]).alias("base_labels"),
        format_labels(concat(phrases["label"], let(paragraphs, best_labels))).alias(
            "labels"
        ),
        coalesce(array_max(matches["coverage"]), lit(0.0)).alias("score"),
    )


EXACT_COPIES_SQL = r"""
WITH spaced AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM spaced WINDOW copies AS (PARTITION BY text)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, after collapsing whitespace."""
    return find_exact_duplicates(load(spark, data_dir, "documents")).drop(ROW_KEY)


def _format_spans(spans: str, *fields: str) -> Column:
    """Format an array of structs as a string, separating fields with colons and elements with commas."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", *[span[name] for name in fields])),
        ",",
    )
