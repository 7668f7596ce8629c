"""Build a skip-chain CRF graph from a block of texts and decode its labels into PII spans."""

import string
from collections import defaultdict
from copy import copy
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keyfold.llm.blocks import WHITESPACE, TokenizedBlock, lengths_to_offsets
from keyfold.llm.pii_patterns import PATTERN_KINDS, Span, pattern_spans
from keyfold.llm.skip_chain import SkipChainCRF, Graph, fit_crf

# Token attributes and the relative positions at which they are used as features, alongside any overlapping regex match.
FEATURE_TEMPLATES = {
    "form": (-3, -2, -1, 0, 1),
    "shape": (-1, 0, 1),
    "ending": (-1, 0),
    "size": (0,),
}
# Values below this document frequency are out of vocabulary, so the model does not memorise rare names.
MIN_TEXTS_PER_VALUE = 10
# Limit the word vocabulary to forms that are overrepresented near entities. The rest would only add noise.
MIN_LIFT = {"form": 1.7}
# Entities are far more frequent in training examples than in a real corpus, so the threshold is well above 0.5.
MIN_CONFIDENCE = 0.8
_SEPARATORS = WHITESPACE + b'"=:;<>[]{}|/'
_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—"
_SHAPE_CLASSES = (
    (r"[\p{Ll}\p{Lo}\p{M}]+", "x"),
    (r"\p{Lu}+", "X"),
    (r"\p{N}+", "9"),
    (r"^[Xx9]*9[Xx]+9[Xx9]*$", "mixed"),
)
_MAX_SHAPE_LENGTH = 7
_MAX_RUN_POSITION = 4
_SIZE_BIN_EDGES = (2, 3, 4, 5, 7, 9, 12, 14, 20)
# Tokens are linked if they share an alphanumeric key that starts with three letters or has at least six characters.
_LINKABLE_PATTERN = r"^(?:\p{L}{3}|.{6})"


class Cue(NamedTuple):
    """A context cue: the word ``forms`` just before a value, and whether a colon or equals sign ``assigns`` it."""

    forms: tuple[str, ...]
    assigns: bool


class Tokens:
    """The tokens of a text block, stripped of surrounding punctuation and possessives.

    ``nodes`` holds the indices of the tokens that the CRF labels, and ``texts`` holds each node's text index.
    """

    def __init__(self, texts: pa.Array):
        self.words = words = TokenizedBlock(texts, _SEPARATORS)
        left_trimmed = pc.utf8_ltrim(words.distinct, _PUNCTUATION)
        stripped = _strip_possessives(pc.utf8_rtrim(left_trimmed, _PUNCTUATION))
        self._lengths = pc.utf8_length(stripped).to_numpy()
        self._leads = (
            pc.utf8_length(words.distinct).to_numpy()
            - pc.utf8_length(left_trimmed).to_numpy()
        )
        self._is_plain = _to_numpy_mask(
            pc.and_(pc.utf8_is_lower(stripped), pc.utf8_is_alpha(stripped))
        )
        self.nodes = np.flatnonzero((self._lengths > 0).take(words.codes))
        self.texts = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(self.nodes, words.bounds))
        )
        self.introduced = np.zeros(len(self.nodes), np.int64)
        self._is_assigned = np.zeros(len(words.codes) + 1, bool)
        assignment_offsets = np.flatnonzero(
            (words.data == ord(":")) | (words.data == ord("="))
        )
        self._is_assigned[np.searchsorted(words.starts, assignment_offsets)] = True

        self.attributes = {
            "form": pc.utf8_lower(stripped),
            "shape": _get_word_shapes(stripped),
            "ending": pc.if_else(
                pc.equal(stripped, left_trimmed),
                "",
                pc.utf8_slice_codeunits(left_trimmed, -1),
            ),
            "size": pa.array(
                np.searchsorted(_SIZE_BIN_EDGES, self._lengths, side="right")
            ),
        }
        self._likeness = (
            _get_link_keys(self.attributes["form"])
            .dictionary_encode()
            .indices.fill_null(-1)
            .to_numpy()
        )
        self._runs_on = _to_numpy_mask(
            pc.is_in(self.attributes["ending"], pa.array(["", ")"]))
        )
        self.patterns = [pattern_spans(text) for text in texts.to_pylist()]

    def with_evidence(self, cues: tuple[Cue, ...]) -> "Tokens":
        """Return a copy pruned to candidate nodes, with each node's preceding cue encoded in ``introduced``.

        A plain lowercase word has no informative shape. It remains a node only if it follows one of the ``cues`` or
        shares a link key with another candidate in the same text. Otherwise it is used only as context.
        """
        words = self.words
        codes = self.words.codes[self.nodes]
        cue_codes = np.zeros(len(codes), np.int64)
        for cue_index, cue in enumerate(cues):
            run_starts = self._plain_after(cue)
            lookahead = np.add.outer(run_starts, np.arange(1, _MAX_RUN_POSITION))
            is_adjacent = (lookahead < len(codes)) & self._follows(
                np.minimum(lookahead, len(codes) - 1)
            )
            in_run = np.logical_and.accumulate(is_adjacent, axis=1)
            # Without capitalisation as a signal, extend the cue to the following words only if the run is short.
            cue_codes[lookahead[in_run & ~in_run[:, -1:]]] = 2 * cue_index + 2
            cue_codes[run_starts] = 2 * cue_index + 1
        is_candidate = ~self._is_plain.take(codes) | (cue_codes > 0)
        link_keys = self._likeness.take(codes)
        group_keys = np.where(
            link_keys < 0, -1, self.texts * len(words.distinct) + link_keys
        )
        is_candidate |= _to_numpy_mask(
            pc.is_in(group_keys, pa.array(group_keys[is_candidate & (group_keys >= 0)]))
        )
        pruned = copy(self)
        node_indices = np.flatnonzero(is_candidate)
        pruned.nodes, pruned.texts, pruned.introduced = (
            self.nodes[node_indices],
            self.texts[node_indices],
            cue_codes[node_indices],
        )
        return pruned

    def frequent_cues(self, labels: np.ndarray) -> tuple[Cue, ...]:
        """Return the frequent unigram and bigram cues after which most plain lowercase words are entities."""
        words = self.words
        forms = self.attributes["form"].to_pylist()
        texts_by_cue = defaultdict(set)
        is_entity = (labels > 0) & self._is_plain[words.codes[self.nodes]]
        for node, text_index in zip(self.nodes[is_entity], self.texts[is_entity]):
            for cue_start in range(max(node - 2, words.bounds[text_index]), node):
                ngram = tuple(forms[code] for code in words.codes[cue_start:node])
                texts_by_cue[Cue(ngram, bool(self._is_assigned[node]))].add(text_index)
        candidate_cues = sorted(
            cue
            for cue, text_indices in texts_by_cue.items()
            if len(text_indices) >= MIN_TEXTS_PER_VALUE
        )
        return tuple(
            cue
            for cue in candidate_cues
            if is_entity[self._plain_after(cue)].mean() > 0.5
        )

    def covering(self, spans: list[list[Span]], kinds: tuple[str, ...]) -> np.ndarray:
        """Label each node with the 1-based index in ``kinds`` of an overlapping span's kind, or 0 if there is none."""
        labels = np.zeros(len(self.nodes), np.int64)
        node_indices = np.flatnonzero(
            np.array([bool(text_spans) for text_spans in spans], bool)[self.texts]
        )
        starts, ends = self._extents(node_indices)
        text_offsets = np.searchsorted(
            self.texts[node_indices], np.arange(len(spans) + 1)
        )
        for text_start, text_end, text_spans in zip(
            text_offsets, text_offsets[1:], spans
        ):
            for span in text_spans:
                overlap_start = text_start + np.searchsorted(
                    ends[text_start:text_end], span.start, side="right"
                )
                labels[
                    node_indices[
                        overlap_start : text_start
                        + np.searchsorted(starts[text_start:text_end], span.end)
                    ]
                ] = (kinds.index(span.kind) + 1)
        return labels

    def frequent_values(
        self, attribute: str, labels: np.ndarray, min_lift: float
    ) -> pa.Array:
        """Return the attribute values that meet the minimum document frequency and reach ``min_lift`` near entities."""
        token_indices = np.arange(len(self.words.codes))
        is_near_entity = np.isin(
            token_indices,
            np.add.outer(self.nodes[labels > 0], FEATURE_TEMPLATES[attribute]),
        )
        values = self.attributes[attribute].take(self.words.codes)
        occurrences = pa.table(
            {
                "value": values,
                "text": self.words.text_of(token_indices),
                "near": is_near_entity,
            }
        )
        value_stats = occurrences.group_by("value").aggregate(
            [("text", "count_distinct"), ("near", "mean")]
        )
        meets_min_lift = pc.field("near_mean") >= min_lift * is_near_entity.sum() / max(
            len(is_near_entity), 1
        )
        selected = value_stats.filter(
            meets_min_lift & (pc.field("text_count_distinct") >= MIN_TEXTS_PER_VALUE)
        )
        return selected["value"].combine_chunks().sort()

    def graph(
        self, vocabularies: dict[str, pa.Array], n_cues: int
    ) -> tuple[Graph, int]:
        """Return the block's CRF graph and the size of its feature space. Edges never cross text boundaries."""
        words = self.words
        nodes = self.nodes
        is_adjacent = self._follows(np.arange(len(self.nodes)))
        vocab_ids = {
            name: pc.index_in(self.attributes[name], vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
            for name, vocabulary in vocabularies.items()
        }
        # A run of unknown words, such as a full name, takes its left context from its start so all share the same cue.
        is_unknown = vocab_ids["form"][words.codes[nodes]] == len(vocabularies["form"])
        run_starts = np.maximum.accumulate(
            np.where(is_adjacent & np.roll(is_unknown, 1), 0, nodes)
        )
        features = [
            (self.covering(self.patterns, PATTERN_KINDS), len(PATTERN_KINDS)),
            (np.minimum(nodes - run_starts, _MAX_RUN_POSITION), _MAX_RUN_POSITION),
        ]
        text_starts = words.bounds[self.texts]
        text_ends = words.bounds[self.texts + 1]
        neighbours = {}
        for distance in set().union(*FEATURE_TEMPLATES.values()):
            token_indices = (run_starts if distance < 0 else nodes) + distance
            neighbours[distance] = np.where(
                (token_indices >= text_starts) & (token_indices < text_ends),
                words.codes.take(token_indices, mode="clip"),
                -1,
            )
        for name, distances in FEATURE_TEMPLATES.items():
            pad_id = len(vocabularies[name]) + 1
            padded_ids = np.append(vocab_ids[name], np.int32(pad_id))
            features += [
                (padded_ids.take(neighbours[distance]), pad_id)
                for distance in distances
            ]
        *offsets, n_features = lengths_to_offsets(
            [max_value + 1 for _, max_value in features]
        )
        # Score plain lowercase words by cue and skip edges only: "signed by" is evidence for "Hand" but not for "hand".
        is_plain = self._is_plain[words.codes[nodes]]
        cue_offsets = n_features + self.introduced * len(features)
        columns = [
            np.where(is_plain, cue_offsets + feature_index, values + offset)
            for feature_index, ((values, _), offset) in enumerate(
                zip(features, offsets)
            )
        ]
        n_features += (2 * n_cues + 1) * len(features)
        edge_starts = np.flatnonzero((is_adjacent & ~is_plain)[1:])
        group_ids, skip_edges = self._skip_edges()
        return (
            Graph(
                np.stack(columns).T,
                group_ids,
                np.stack([edge_starts, edge_starts + 1], 1),
                skip_edges,
            ),
            n_features,
        )

    def spans(self, labels: np.ndarray, kinds: tuple[str, ...]) -> list[list[Span]]:
        """Merge adjacent nodes with the same label into spans, grouped by text."""
        node_indices = np.flatnonzero(labels)
        starts, ends = self._extents(node_indices)
        continues_span = np.append(
            self._follows(node_indices)
            & (labels[node_indices - 1] == labels[node_indices]),
            False,
        )
        spans = [[] for _ in self.patterns]
        is_span_start = ~continues_span[:-1]
        is_span_end = ~continues_span[1:]
        for node_index, start, end in zip(
            node_indices[is_span_start],
            starts[is_span_start].tolist(),
            ends[is_span_end].tolist(),
        ):
            spans[self.texts[node_index]].append(
                Span(kinds[labels[node_index] - 1], start, end)
            )
        return spans

    def _extents(self, node_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the given nodes within their texts, in code points."""
        words = self.words
        nodes = self.nodes[node_indices]
        codes = words.codes[nodes]
        # Include the parentheses around an area code as part of the number.
        is_area_code = _to_numpy_mask(
            pc.match_substring_regex(words.distinct.take(codes), r"^\(\d+\)$")
        )
        starts = (
            words.code_points(words.starts[nodes], self.texts[node_indices])
            + self._leads[codes]
        )
        return starts - is_area_code, starts + self._lengths[codes] + is_area_code

    def _plain_after(self, cue: Cue) -> np.ndarray:
        """Return the node indices of plain lowercase words that immediately follow ``cue``."""
        words, forms = self.words, self.attributes["form"]
        nodes = (
            np.flatnonzero(
                _to_numpy_mask(pc.equal(forms, cue.forms[-1])).take(words.codes[:-1])
            )
            + 1
        )
        nodes = nodes[
            self._is_plain[words.codes[nodes]]
            & (self._is_assigned[nodes] == cue.assigns)
        ]
        nodes = nodes[nodes - len(cue.forms) >= words.bounds[words.text_of(nodes)]]
        for distance, form in enumerate(cue.forms[:-1], -len(cue.forms)):
            nodes = nodes[
                _to_numpy_mask(
                    pc.equal(forms.take(words.codes[nodes + distance]), form)
                )
            ]
        return np.searchsorted(self.nodes, nodes)

    def _follows(self, node_indices: np.ndarray) -> np.ndarray:
        """Return whether each node comes one space after a node that ends in no punctuation or a closing parenthesis.

        Plain lowercase words are adjacent only to each other, so a name does not extend into the rest of its sentence.
        """
        words = self.words
        nodes = self.nodes[node_indices]
        prev_tokens = nodes - 1
        can_merge = self._runs_on[words.codes[prev_tokens]]
        can_merge &= (
            self._is_plain[words.codes[prev_tokens]]
            == self._is_plain[words.codes[nodes]]
        )
        separator_offsets = words.starts[nodes] - 1
        has_single_space = (words.ends[prev_tokens] == separator_offsets) & (
            words.data[separator_offsets] == ord(" ")
        )
        return (
            can_merge
            & has_single_space
            & (self.nodes[node_indices - 1] == prev_tokens)
            & (self.texts[node_indices - 1] == self.texts[node_indices])
        )

    def _skip_edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Group nodes by text and link key, returning their group IDs and edges that join each group as a binary tree.

        A tree keeps the edge count linear rather than quadratic and passes messages between any pair in a few sweeps.
        """
        link_keys = self._likeness[self.words.codes[self.nodes]]
        sort_order = np.argsort(link_keys, kind="stable")
        link_keys = link_keys[sort_order]
        text_indices = self.texts[sort_order]
        is_group_start = (
            (link_keys < 0)
            | (np.diff(link_keys, prepend=-1) != 0)
            | (np.diff(text_indices, prepend=-1) != 0)
        )
        sorted_group_ids = np.cumsum(is_group_start) - 1
        children = np.flatnonzero(~is_group_start)
        roots = np.flatnonzero(is_group_start)[sorted_group_ids[children]]
        group_ids = np.empty_like(sorted_group_ids)
        group_ids[sort_order] = sorted_group_ids
        return group_ids, np.stack(
            [sort_order[roots + (children - roots - 1) // 2], sort_order[children]], 1
        )


@dataclass(frozen=True)
class Tagger:
    """A PII tagger: a trained CRF (``field``), its vocabularies and cues, and the ``kinds`` for labels 1 and up."""

    kinds: tuple[str, ...]
    vocabularies: dict[str, pa.Array]
    cues: tuple[Cue, ...]
    field: SkipChainCRF

    @classmethod
    def fit(cls, texts: list[str], spans: list[list[Span]]) -> "Tagger":
        """Train a tagger on texts and their annotated spans. Regex matches also count as annotations."""
        tokens = Tokens(pa.array(texts, pa.string()))
        extra_kinds = {
            span.kind for text_spans in spans for span in text_spans
        }.difference(PATTERN_KINDS)
        kinds = (*PATTERN_KINDS, *sorted(extra_kinds))
        spans = [
            regex_spans + annotated_spans
            for regex_spans, annotated_spans in zip(tokens.patterns, spans)
        ]
        labels = tokens.covering(spans, kinds)
        vocabularies = {
            name: tokens.frequent_values(name, labels, MIN_LIFT.get(name, 0))
            for name in FEATURE_TEMPLATES
        }
        cues = tokens.frequent_cues(labels)
        tokens = tokens.with_evidence(cues)
        graph, n_features = tokens.graph(vocabularies, len(cues))
        crf = fit_crf(graph, tokens.covering(spans, kinds), n_features, len(kinds) + 1)
        return cls(kinds, vocabularies, cues, crf)

    def tag(
        self, tokens: Tokens, min_belief: float = MIN_CONFIDENCE
    ) -> list[list[Span]]:
        """Return the spans predicted by the CRF for each text, excluding tokens covered by regex matches."""
        tokens = tokens.with_evidence(self.cues)
        graph, _ = tokens.graph(self.vocabularies, len(self.cues))
        needs_inference = self.field.in_doubt(graph)
        beliefs = self.field.beliefs(graph.among(needs_inference))
        labels = np.zeros(len(needs_inference), np.int64)
        labels[needs_inference] = np.where(
            beliefs.max(axis=1) >= min_belief, beliefs.argmax(axis=1), 0
        )
        return tokens.spans(
            np.where(tokens.covering(tokens.patterns, PATTERN_KINDS) > 0, 0, labels),
            self.kinds,
        )


def _strip_possessives(words: pa.Array) -> pa.Array:
    return pc.coalesce(
        pc.replace_substring_regex(
            _nullify_ordinary_words(words, pc.ascii_is_alpha(words)), "['’]s$", ""
        ),
        words,
    )


def _get_word_shapes(words: pa.Array) -> pa.Array:
    """Compute word shapes by collapsing each character-class run to a symbol. Empty words count as lowercase."""
    is_alpha = pc.ascii_is_alpha(words)
    lengths = pc.binary_length(words)
    is_lower = pc.or_(pc.and_(is_alpha, pc.ascii_is_lower(words)), pc.equal(lengths, 0))
    is_title = pc.and_(
        pc.and_(is_alpha, pc.ascii_is_title(words)), pc.greater(lengths, 1)
    )
    shapes = _nullify_ordinary_words(words, pc.or_(is_lower, is_title))
    for pattern, symbol in _SHAPE_CLASSES:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    return pc.coalesce(
        pc.utf8_slice_codeunits(shapes, 0, _MAX_SHAPE_LENGTH),
        pc.if_else(is_title, "Xx", "x"),
    )


def _get_link_keys(forms: pa.Array) -> pa.Array:
    """Return each token's alphanumeric characters as its link key, or null if the key is too short to link on."""
    stripped = pc.replace_substring_regex(
        _nullify_ordinary_words(forms, pc.ascii_is_alpha(forms)), r"[^\p{L}\p{N}]+", ""
    )
    link_keys = pc.coalesce(stripped, forms)
    return pc.if_else(
        pc.match_substring_regex(link_keys, _LINKABLE_PATTERN), link_keys, None
    )


def _nullify_ordinary_words(words: pa.Array, is_ordinary: pa.Array) -> pa.Array:
    """Replace ordinary words with null. Regex kernels skip nulls, so this avoids processing most words."""
    return pc.if_else(is_ordinary, None, words)


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)
