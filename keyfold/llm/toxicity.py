"""Score documents for toxicity and locate the toxic sentences, using only document-level labels."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    log,
    octet_length,
    xxhash64,
)
from pyspark.sql.types import StructType

from keyfold.llm.blocks import (
    to_list_array,
    lengths_to_offsets,
    iter_text_blocks,
    sanitized_text,
)
from keyfold.llm.noisy_or import TrainingBags, NoisyOrModel, Sentences, fit_noisy_or
from keyfold.llm.rows import bounded_sample, repartition_small_input
from keyfold.plans.staging import Staging

# Minimum log-likelihood ratio for a feature over-represented in toxic documents to become a candidate.
MIN_LOG_LIKELIHOOD_RATIO = 9.0
_SCORES_SCHEMA = (
    "score double, sentences array<struct<start:bigint,end:bigint,score:double>>"
)
_SPAN_FIELDS = ["start", "end", "score"]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 20_000,
    max_text_bytes: int = 64 << 20,
    max_features: int = 5_000,
) -> NoisyOrModel:
    """Train a sentence model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Training uses a hash-based sample of whole labelled documents, capped at ``max_documents`` and a total of
    ``max_text_bytes``. Spark selects the ``max_features`` features most associated with toxic documents, and only
    their occurrences are collected to the driver. Runs eagerly.

    Null ids, null labels and texts without words are ignored. Texts are deduplicated, and a text or id with
    conflicting labels is treated as toxic. Without toxic examples, the model scores everything near 0.
    """
    staging = Staging(docs.sparkSession, "toxicity")
    initial_sample = staging.stage(
        _sample_labelled_documents(docs, labels, max_documents)
    )
    sample = staging.stage(_limit_total_bytes(initial_sample, max_text_bytes))
    counts = sample.mapInArrow(
        _count_features, "feature string, n bigint, n_toxic bigint"
    ).groupBy("feature")
    counts = staging.stage(
        counts.agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
    )
    features = _select_candidate_features(counts, max_features)
    schema = (
        "toxic int, n_sentences bigint, sentences array<bigint>, features array<bigint>"
    )
    bags = (
        sample.mapInArrow(partial(_find_feature_hits, features=features), schema)
        .filter("n_sentences > 0")
        .toArrow()
    )
    staging.release(initial_sample, sample, counts)

    bag_sizes = bags["n_sentences"].to_numpy()
    bag_indices = pc.list_parent_indices(bags["sentences"]).to_numpy()
    sentence_indices = (
        pc.list_flatten(bags["sentences"]).to_numpy()
        + lengths_to_offsets(bag_sizes)[bag_indices]
    )
    feature_indices = pc.list_flatten(bags["features"]).to_numpy()
    return fit_noisy_or(
        TrainingBags(
            bags["toxic"].to_numpy(), bag_sizes, sentence_indices, feature_indices
        ),
        features,
    )


def score_toxicity(
    docs: DataFrame, model: NoisyOrModel, min_sentence_score: float = 0.5
) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text``) for toxicity.

    Returns one row per input row: ``doc_id``, ``score`` (the probability that at least one sentence is toxic), and
    the ``sentences`` scoring at least ``min_sentence_score``, each with its ``start`` and exclusive ``end`` in code
    points. A document that reaches the threshold always includes its highest-scoring sentence.

    Null or empty text scores 0. Duplicate rows get identical results, and null ids are preserved. Texts of any
    length are scored in full and are not shuffled. Empty input gives empty output.
    """
    texts = repartition_small_input(docs.select("doc_id", sanitized_text()))
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_SCORES_SCHEMA)])
    return texts.mapInArrow(
        partial(_score_batches, model=model, threshold=min_sentence_score), schema
    )


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("int").alias("toxic")
    ).dropna()
    sample = bounded_sample(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
        xxhash64("doc_id"),
        max_rows,
    )
    texts = docs.select("doc_id", sanitized_text()).join(broadcast(sample), "doc_id")
    return (
        texts.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("draw", xxhash64("text"))
    )


def _limit_total_bytes(sample: DataFrame, max_text_bytes: int) -> DataFrame:
    """Keep documents in hash order up to a total of ``max_text_bytes``.

    The unpartitioned window processes only one narrow row per document in the bounded sample.
    """
    sizes = sample.select("draw", octet_length("text").alias("n_bytes"))
    cumulative_sizes = sizes.withColumn(
        "so_far", F.sum("n_bytes").over(Window.orderBy("draw"))
    )
    cutoff_hash = (
        cumulative_sizes.filter(col("so_far") <= max_text_bytes)
        .agg(F.max("draw"))
        .first()[0]
    )
    return repartition_small_input(
        sample.filter(col("draw") <= cutoff_hash).drop("draw")
    )


def _select_candidate_features(counts: DataFrame, max_features: int) -> list[str]:
    """Select the top features by Dunning's log-likelihood ratio against the toxic base rate across all features."""
    base_rate = counts.agg(F.sum("n_toxic") / F.sum("n")).first()[0]
    if base_rate in (None, 0, 1):
        return []
    n = col("n")
    n_toxic = col("n_toxic")
    n_clean = col("n") - col("n_toxic")
    llr = n_toxic * log(n_toxic / n / base_rate) + coalesce(
        n_clean * log(n_clean / n / (1 - base_rate)), lit(0)
    )
    candidates = counts.filter(
        (n_toxic > n * base_rate) & (llr >= MIN_LOG_LIKELIHOOD_RATIO)
    )
    return [
        row.feature
        for row in candidates.orderBy(llr.desc(), "feature")
        .limit(max_features)
        .collect()
    ]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-block feature counts for all documents and for toxic ones. Each word form counts once per document."""
    for block in iter_text_blocks(batches):
        sentences = Sentences(block["text"])
        vocab_size = len(sentences.words.distinct)
        word_to_doc = sentences.texts[sentences.of_word]
        doc_indices, word_ids = np.divmod(
            pc.unique(word_to_doc * vocab_size + sentences.words.codes).to_numpy(),
            max(vocab_size, 1),
        )
        is_toxic = block["toxic"].to_numpy()[doc_indices] > 0
        counts = {
            "n": np.bincount(word_ids, minlength=vocab_size),
            "n_toxic": np.bincount(word_ids[is_toxic], minlength=vocab_size),
        }
        for features in sentences.features():
            yield pa.record_batch({"feature": features, **counts}).drop_null()


def _find_feature_hits(
    batches: Iterator[pa.RecordBatch], *, features: list[str]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        sentences = Sentences(block["text"])
        hit_sentences, hit_features = sentences.hits(pa.array(features, pa.string()))
        order = np.argsort(hit_sentences)
        hit_sentences = hit_sentences[order]
        sentence_counts = np.bincount(sentences.texts, minlength=len(block))
        sentence_offsets = lengths_to_offsets(sentence_counts)
        hit_offsets = np.searchsorted(hit_sentences, sentence_offsets)
        yield pa.record_batch(
            {
                "toxic": block["toxic"],
                "n_sentences": sentence_counts,
                "sentences": to_list_array(
                    hit_offsets,
                    hit_sentences - sentence_offsets[sentences.texts[hit_sentences]],
                ),
                "features": to_list_array(hit_offsets, hit_features[order]),
            }
        )


def _score_batches(
    batches: Iterator[pa.RecordBatch], *, model: NoisyOrModel, threshold: float
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        sentences = Sentences(block["text"])
        doc_scores, sentence_scores = model.score(sentences)
        max_sentence_scores = np.zeros(len(block))
        np.maximum.at(max_sentence_scores, sentences.texts, sentence_scores)
        doc_thresholds = np.where(
            doc_scores >= threshold,
            np.minimum(max_sentence_scores, threshold),
            threshold,
        )
        toxic_indices = np.flatnonzero(
            sentence_scores >= doc_thresholds[sentences.texts]
        )
        spans = pa.StructArray.from_arrays(
            [*sentences.spans(toxic_indices), sentence_scores[toxic_indices]],
            _SPAN_FIELDS,
        )
        offsets = np.searchsorted(
            sentences.texts[toxic_indices], np.arange(len(block) + 1)
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "score": doc_scores,
                "sentences": to_list_array(offsets, spans),
            }
        )
