"""A skip-chain conditional random field (Sutton and McCallum, 2004), with loopy belief propagation.

Chain edges connect adjacent tokens, and skip edges connect similar tokens that are far apart. All edges of a type share
one table of potentials, which penalise differing labels. The graph contains cycles, so marginals are approximated by
passing messages until convergence. Label 0 is the non-entity label.
"""

from dataclasses import dataclass

import numpy as np

TOLERANCE = 0.01
# Messages that have not converged after this many iterations are used as is.
MAX_ITERATIONS = 60
# Evidence initially propagates one edge per iteration; later iterations are damped to prevent oscillation in cycles.
UNDAMPED_ITERATIONS = 10

TRAINING_STEPS = 80
LEARNING_RATE = 0.6
MOMENTUM = 0.8
L2_PENALTY = 0.03


@dataclass(frozen=True)
class Graph:
    """A token graph whose edges are (earlier, later) pairs of token indices.

    ``features`` holds each token's row indices into the weight matrix. Similar tokens share an ID in ``groups``.
    """

    features: np.ndarray
    groups: np.ndarray
    chain_edges: np.ndarray
    skip_edges: np.ndarray

    def among(self, mask: np.ndarray) -> "Graph":
        """Return the subgraph induced by the tokens selected in the boolean ``mask``."""
        new_indices = np.cumsum(mask) - 1
        groups = np.unique(self.groups[mask], return_inverse=True)[1]
        edges = [
            new_indices[pairs[mask[pairs].all(axis=1)]]
            for pairs in (self.chain_edges, self.skip_edges)
        ]
        return Graph(self.features[mask], groups, *edges)


@dataclass(frozen=True)
class SkipChainCRF:
    """CRF log-potentials: ``unary`` is indexed by feature and label, ``chain`` and ``skip`` by earlier and later label."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def beliefs(self, graph: Graph) -> np.ndarray:
        """Return the approximate marginal probability of each label for each token."""
        evidence, mask = self._evidence(graph)
        return _softmax(self._propagate(graph, evidence * mask)[0])

    def in_doubt(self, graph: Graph) -> np.ndarray:
        """Return a mask of the tokens connected to a candidate entity. For all other tokens, label 0 is most likely.

        If no potential exceeds that of the label pair (0, 0), a message multiplies the odds of an entity by at most
        1 + its sender's odds. So in a component with maximum degree d where all initial odds are below 1 / (e * d),
        none ever reaches 1 / d. No messages pass between such a component and the rest of the graph.
        """
        edges = np.concatenate([graph.chain_edges, graph.skip_edges])
        all_tokens = np.ones(len(graph.groups), bool)
        if any(table.max() > table[0, 0] for table in (self.chain, self.skip)):
            return all_tokens
        evidence = self._unary_sums(graph)
        max_degree = np.bincount(edges.ravel()).max(initial=1)
        visited = (
            evidence[:, 1:]
            > evidence[:, :1] - np.log(np.e * max_degree * evidence.shape[1])
        ).any(axis=1)
        for _ in range(MAX_ITERATIONS):
            frontier_edges = edges[visited[edges[:, 0]] != visited[edges[:, 1]]]
            if len(frontier_edges) == 0:
                return visited
            visited[frontier_edges] = True
        return all_tokens

    def gradient(self, graph: Graph, labels: np.ndarray) -> list[np.ndarray]:
        """Return the log-likelihood gradient for each table: observed counts minus expected counts."""
        evidence, mask = self._evidence(graph)
        scores, cavities = self._propagate(graph, evidence * mask)
        one_hot = np.eye(self.unary.shape[1])[labels]
        errors = np.repeat(
            ((one_hot - _softmax(scores)) * mask).T, graph.features.shape[1], axis=1
        )
        gradients = [
            np.stack(
                [
                    np.bincount(graph.features.ravel(), error, len(self.unary))
                    for error in errors
                ],
                1,
            )
        ]
        by_edge_type = np.split(_softmax(cavities), [2 * len(graph.chain_edges)])
        for edges, table, probs in zip(
            [graph.chain_edges, graph.skip_edges], [self.chain, self.skip], by_edge_type
        ):
            earlier = probs[0::2]
            later = probs[1::2]
            potentials = np.exp(table)
            totals = ((earlier @ potentials) * later).sum(axis=1, keepdims=True)
            gradients.append(
                one_hot[edges[:, 0]].T @ one_hot[edges[:, 1]]
                - (earlier / totals).T @ later * potentials
            )
        return gradients

    def _unary_sums(self, graph: Graph) -> np.ndarray:
        return sum(self.unary.take(column, axis=0) for column in graph.features.T)

    def _evidence(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Return the unary scores per token and label, and a mask of the scores to apply.

        Once a mention scores positively for a label, negative scores for that label are masked across its group. Most
        mentions of a name look like ordinary words, and together they must not outweigh the one that introduces it.
        """
        evidence = self._unary_sums(graph)
        tokens, labels = np.nonzero(evidence > 0)
        has_positive_score = np.zeros(evidence.shape, bool)
        has_positive_score[graph.groups[tokens], labels] = True
        return evidence, (evidence >= 0) | ~has_positive_score[graph.groups]

    def _propagate(
        self, graph: Graph, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's log-belief and each edge endpoint's cavity log-belief (excluding that edge's message).

        Message ``2e`` goes forward along edge ``e``, and ``2e + 1`` goes backward. After the first iteration, only the
        endpoints of messages that changed by more than ``TOLERANCE`` send again.
        """
        edges = np.concatenate([graph.chain_edges, graph.skip_edges])
        senders = edges.ravel()
        receivers = edges[:, ::-1].ravel()
        tables = np.exp([self.chain, self.chain.T, self.skip, self.skip.T])
        active = np.arange(len(senders))
        table_ids = active % 2 + 2 * (active >= 2 * len(graph.chain_edges))
        messages = np.zeros((len(senders), scores.shape[1]))
        for iteration in range(MAX_ITERATIONS):
            outgoing = _softmax(scores[senders[active]] - messages[active ^ 1])
            for table_id, table in enumerate(tables):
                outgoing[table_ids[active] == table_id] @= table
            delta = np.log(outgoing / outgoing[:, :1]) - messages[active]
            delta *= 1 if iteration < UNDAMPED_ITERATIONS else 0.5
            messages[active] += delta
            np.add.at(scores, receivers[active], delta)
            unconverged = active[np.abs(delta).max(axis=1) > TOLERANCE]
            if len(unconverged) == 0:
                break
            needs_update = np.zeros(len(scores), bool)
            needs_update[receivers[unconverged]] = needs_update[
                senders[unconverged]
            ] = True
            active = np.flatnonzero(needs_update[senders])
        return scores, scores[senders] - messages[np.arange(len(senders)) ^ 1]


def fit_crf(
    graph: Graph, labels: np.ndarray, n_features: int, n_labels: int
) -> SkipChainCRF:
    """Maximise the likelihood of ``labels`` under a Gaussian prior, using projected Adam with learning rate decay."""
    tables = [
        np.zeros((n_features, n_labels)),
        np.zeros((n_labels, n_labels)),
        np.zeros((n_labels, n_labels)),
    ]
    crf = SkipChainCRF(*tables)
    moments = [np.zeros((2, *table.shape)) for table in tables]
    for learning_rate in np.linspace(LEARNING_RATE, 0, TRAINING_STEPS, endpoint=False):
        for table, (first_moment, second_moment), gradient in zip(
            tables, moments, crf.gradient(graph, labels)
        ):
            gradient = gradient - L2_PENALTY * table
            first_moment += (1 - MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - MOMENTUM) * (gradient**2 - second_moment)
            table += learning_rate * first_moment / np.sqrt(second_moment + L2_PENALTY)
        crf.unary[:, 0] = 0
        for table in (crf.chain, crf.skip):
            np.fill_diagonal(np.minimum(table, 0, out=table), 0)
    return crf


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)
