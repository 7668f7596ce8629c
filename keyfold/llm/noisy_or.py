"""A sentence classifier trained on document labels only (multiple-instance learning with noisy-or).

The probability that a sentence is positive is a logistic function of its features, and a document is positive if any
of its sentences is. The features are words and their stems, which let the model generalise across word forms.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keyfold.llm.blocks import WHITESPACE, TokenizedBlock

STEM_LENGTHS = (4, 5, 6, 7)
SENTENCE_ENDS = b".!?\n"
_SEPARATORS = WHITESPACE + string.punctuation.encode()
_OTHER_PUNCTUATION = "¡¿«»‘’“”„…–—"

ITERATIONS = 1200
# The weights of a word and its stems are updated together, so the step is divided among them.
STEP_SIZE = 1 / (1 + len(STEM_LENGTHS))
# The strength of the Gaussian prior on the weights.
SHRINKAGE = 0.005
# The prior on the bias: one pseudo-sentence that is positive with this probability.
PRIOR_RATE = 0.001
_EPSILON = 1e-100


class Sentences:
    """A block of texts split into sentences at full stops, exclamation marks, question marks and line breaks.

    ``of_word`` maps words to sentence indices, and ``texts`` maps sentences to text indices. Sentences without words
    are skipped.
    """

    def __init__(self, texts: pa.Array):
        self.words = words = TokenizedBlock(texts, _SEPARATORS)
        is_boundary = np.zeros(len(words.codes) + 1, bool)
        is_boundary[words.bounds] = True
        is_boundary[
            np.searchsorted(
                words.starts, np.flatnonzero(np.isin(words.data, list(SENTENCE_ENDS)))
            )
        ] = True
        self.word_bounds = np.flatnonzero(is_boundary)
        self.of_word = np.cumsum(is_boundary[:-1]) - 1
        self.texts = words.text_of(self.word_bounds[:-1])
        self.n_texts = len(texts)

    def features(self) -> list[pa.Array]:
        """Return one array per feature type, holding each distinct word's feature or null if it has none."""
        normalised = pc.utf8_lower(
            pc.utf8_trim(self.words.distinct, _OTHER_PUNCTUATION)
        )
        lengths, stems = pc.utf8_length(normalised), []
        for length in STEM_LENGTHS:
            stem = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(normalised, 0, length), "-", ""
            )
            stems.append(pc.if_else(pc.greater_equal(lengths, length), stem, None))
        return [normalised, *stems]

    def hits(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence, feature) index pairs for all occurrences of ``vocabulary`` features."""
        vocab_size, pairs = max(len(vocabulary), 1), []
        for features in self.features():
            feature_ids = (
                pc.index_in(features, vocabulary)
                .fill_null(-1)
                .to_numpy()[self.words.codes]
            )
            pairs.append(
                self.of_word[feature_ids >= 0] * vocab_size
                + feature_ids[feature_ids >= 0]
            )
        return np.divmod(pc.unique(np.concatenate(pairs)).to_numpy(), vocab_size)

    def spans(self, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each sentence's span, from its first word to its last, as code point offsets into its text."""
        words = self.words
        text_ids = self.texts[sentence_ids]
        starts = words.starts[self.word_bounds[sentence_ids]]
        ends = words.ends[self.word_bounds[sentence_ids + 1] - 1]
        return words.code_points(starts, text_ids), words.code_points(ends, text_ids)


@dataclass(frozen=True)
class TrainingBags:
    """Training documents: their ``labels``, sentence counts and (sentence, feature) index pairs.

    Sentence indices are global across all documents.
    """

    labels: np.ndarray
    sizes: np.ndarray
    hit_sentences: np.ndarray
    hit_features: np.ndarray


@dataclass(frozen=True)
class NoisyOrModel:
    """A fitted model in which a sentence's log-odds are ``bias`` plus the ``weights`` of its ``features``."""

    features: list[str]
    weights: list[float]
    bias: float

    def score(self, sentences: Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Return the positive-class probabilities per text and per sentence."""
        hit_sentences, hit_features = sentences.hits(
            pa.array(self.features, pa.string())
        )
        logits = self.bias + np.bincount(
            hit_sentences, np.array(self.weights)[hit_features], len(sentences.texts)
        )
        hazards = np.logaddexp(0, logits)
        return _hazard_to_probability(
            np.bincount(sentences.texts, hazards, sentences.n_texts)
        ), _hazard_to_probability(hazards)


def fit_noisy_or(bags: TrainingBags, features: list[str]) -> NoisyOrModel:
    """Fit by expectation maximisation: compute each sentence's posterior, then update the weights towards it.

    Weights are constrained to be non-negative, so adding benign words cannot lower a sentence's score.
    """
    feature_ids = bags.hit_features
    n_documents = len(bags.labels)
    matched_sentences, sentence_ids = np.unique(bags.hit_sentences, return_inverse=True)
    doc_ids = np.searchsorted(np.cumsum(bags.sizes), matched_sentences, side="right")
    # Sentences without features all score the same, so collapse them into one weighted entry per document.
    counts = np.concatenate(
        [
            np.ones(len(matched_sentences)),
            bags.sizes - np.bincount(doc_ids, minlength=n_documents),
        ]
    )
    doc_ids = np.concatenate([doc_ids, np.arange(n_documents)])
    weights = np.zeros(len(features))
    bias = np.log((bags.labels.sum() + PRIOR_RATE) / (counts.sum() + 1))
    for _ in range(ITERATIONS):
        hazards = np.logaddexp(
            0, bias + np.bincount(sentence_ids, weights[feature_ids], len(doc_ids))
        )
        sentence_probs, doc_probs = _hazard_to_probability(
            hazards
        ), _hazard_to_probability(np.bincount(doc_ids, counts * hazards))
        posteriors = sentence_probs * (bags.labels / (doc_probs + _EPSILON))[doc_ids]
        target, expected = (
            np.bincount(feature_ids, probs[sentence_ids], len(features))
            for probs in (posteriors, sentence_probs)
        )
        weights = np.maximum(
            weights
            + STEP_SIZE
            * np.log((target + _EPSILON) / (expected + SHRINKAGE * weights + _EPSILON)),
            0,
        )
        bias += STEP_SIZE * np.log(
            (counts @ posteriors + PRIOR_RATE) / (counts @ sentence_probs + 1)
        )
    nonzero_indices = np.flatnonzero(weights)
    return NoisyOrModel(
        [features[index] for index in nonzero_indices],
        weights[nonzero_indices].tolist(),
        float(bias),
    )


def _hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    """Convert hazards, ``-log(1 - p)``, to probabilities. Summing sentence hazards is equivalent to their noisy-or."""
    return 0.0 - np.expm1(-hazards)
