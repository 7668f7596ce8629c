"""Count the tokens in every prefix of a text with dynamic programming over byte-pair encoding (BPE) merges.

Removing the last token from a BPE encoding leaves the encoding of the shorter text. So of the tokens that end at a
position, exactly one is compatible with the last token of the preceding prefix (the pair would not merge differently),
and ``count[i] = count[i - len(token)] + 1``. A prefix that ends mid-word creates a word boundary, so each position is
solved twice: with word-internal tokens to continue the recurrence, and with end-of-word tokens for its own count.

The lookback is bounded by the longest token that could still be completed. That suffix of the DP table, with counts
relative to the current one, forms an automaton state, and transitions between states are memoized.
"""

import json
import math
from itertools import accumulate
from operator import attrgetter, getitem
from typing import NamedTuple

import numpy as np
import regex

from keyfold.llm.tokenizer import CONTRACTIONS, load_tokenizer

# Clear the caches after this many transitions to bound memory usage per task.
MAX_STEPS = 1_000_000
# Characters that Unicode normalisation may compose or reorder with preceding ones: combining marks and Hangul jamo.
_COMBINING = regex.compile(
    r"[\p{M}\p{Hangul_Syllable_Type=V}\p{Hangul_Syllable_Type=T}]+"
)
_NOTHING = "(?!)"


class _PrefixTableTail(NamedTuple):
    """DP table suffix: the ``last_tokens`` and ``counts`` of the prefixes that end in or just before ``tail``.

    ``run`` is the character class that would continue the word, and ``opening`` is a partially matched contraction.
    """

    run: str | None = None
    opening: str = ""
    tail: str = ""
    last_tokens: tuple[int | None, ...] = (None,)
    counts: tuple[int, ...] = (0,)


_NO_WORD = _PrefixTableTail()


class _State(dict):
    """Lazy mapping from character to next state. ``gain`` is the change in token count on entering this state."""

    __slots__ = ("counter", "table", "gain")

    def __init__(self, counter: "PrefixCounter", table: _PrefixTableTail, gain: int):
        self.counter = counter
        self.table = table
        self.gain = gain

    def __missing__(self, character: str) -> "_State":
        next_state = self[character] = self.counter.step(self.table, character)
        return next_state


class PrefixCounter:
    """Prefix token counter built from the definition of a BPE tokenizer that uses an end-of-word suffix."""

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)
        config = json.loads(self._tokenizer.to_str())
        self._ids = config["model"]["vocab"]
        self._word_end = config["model"]["end_of_word_suffix"]
        self._token_starts = {
            token[:end]
            for token in self._ids
            for end in range(len(self._spelling(token)) + 1)
        }
        self._ranks, self._parts = {}, {}
        for rank, (left, right) in enumerate(config["model"]["merges"]):
            self._ranks[self._ids[left], self._ids[right]] = rank
            self._parts[self._ids[left + right]] = (
                rank,
                self._ids[left],
                self._ids[right],
            )
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or _NOTHING
        )
        self._states: dict[tuple[_PrefixTableTail, int], _State] = {}
        self._characters: dict[str, tuple[str | None, str]] = {}
        self._n_steps = 0

    def counts(self, text: str) -> np.ndarray:
        """Return an array whose element ``i`` is the token count of the first ``i`` code points of ``text``."""
        counts = np.zeros(len(text) + 1, np.int64)
        offset = 0
        for match in self._special.finditer(text):
            # A special token is encoded as ordinary text until its last character is reached.
            self._fill(counts[offset : match.end()], text[offset : match.end() - 1])
            offset = match.end()
            counts[offset] = counts[match.start()] + 1
        self._fill(counts[offset:], text[offset:])
        return counts

    def step(self, table: _PrefixTableTail, character: str) -> _State:
        """Compute the next state after consuming ``character``."""
        self._n_steps += 1
        if self._n_steps % MAX_STEPS == 0:
            for cache in [*self._states.values(), self._states, self._characters]:
                cache.clear()
        normalised = self._tokenizer.normalizer.normalize_str(character)
        total_gain = 0
        if (
            table.tail
            and not table.opening
            and self._describe(normalised[0])[0] != table.run
        ):
            return self._state(_NO_WORD, 0)[character]
        for normalised_char in normalised:
            table, gain = self._add_character(table, normalised_char)
            total_gain += gain
        return self._state(table, total_gain)

    def _state(self, table: _PrefixTableTail, gain: int) -> _State:
        return self._states.setdefault((table, gain), _State(self, table, gain))

    def _fill(self, counts: np.ndarray, text: str) -> None:
        """Fill ``counts`` in place, starting from ``counts[0]``, for a text without special tokens.

        A combining mark can change its base character, so each mark backtracks to the state before that character.
        """
        state, offset = self._state(_NO_WORD, 0), 0
        for match in () if text.isascii() else _COMBINING.finditer(text):
            base = max(match.start() - 1, 0)
            checkpoint = _advance_state(
                state, text[offset:base], counts[offset : base + 1]
            )
            for offset in range(base + 1, match.end() + 1):
                composed = self._tokenizer.normalizer.normalize_str(text[base:offset])
                composed_counts = np.full(len(composed) + 1, counts[base])
                state = _advance_state(checkpoint, composed, composed_counts)
                counts[offset] = composed_counts[-1]
        _advance_state(state, text[offset:], counts[offset:])

    def _add_character(
        self, table: _PrefixTableTail, character: str
    ) -> tuple[_PrefixTableTail, int]:
        pending = table.opening + character
        if pending in CONTRACTIONS:
            complete, partial = self._tokenizer.encode_batch(
                [pending, table.opening], add_special_tokens=False
            )
            return _NO_WORD, len(complete) - len(partial)
        char_class, symbols = self._describe(character)
        starts_word = char_class is None or char_class != table.run
        if not table.opening or not any(
            contraction.startswith(pending) for contraction in CONTRACTIONS
        ):
            pending = character if starts_word and character == "'" else ""
        _, _, tail, last_tokens, counts = _NO_WORD if starts_word else table
        gain = 0
        for symbol in symbols:
            tail += symbol
            while tail not in self._token_starts:
                tail, last_tokens, counts = tail[1:], last_tokens[1:], counts[1:]
            _, gain = self._solve(tail + self._word_end, last_tokens, counts)
            token, count = self._solve(tail, last_tokens, counts)
            last_tokens, counts = (*last_tokens, token), (*counts, count)
        return (
            _PrefixTableTail(
                char_class,
                pending,
                tail,
                last_tokens,
                tuple([count - gain for count in counts]),
            ),
            gain,
        )

    def _solve(self, tail: str, last_tokens: tuple, counts: tuple) -> tuple[int, int]:
        """Return the last token and the token count of the prefix that ends with ``tail``."""
        for start, prev_token in enumerate(last_tokens):
            token = self._ids.get(tail[start:])
            if token is not None and (
                prev_token is None or self._stay_apart(prev_token, token)
            ):
                return token, counts[start] + 1
        raise ValueError(f"The tokenizer has no token for the end of {tail!r}")

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, undoing both tokens' merges latest first."""
        next_merge_rank = math.inf
        while self._ranks.get((left, right), math.inf) >= next_merge_rank:
            left_rank, _, left_end = self._parts.get(left, (-1, None, None))
            right_rank, right_start, _ = self._parts.get(right, (-1, None, None))
            if left_rank > right_rank:
                left, next_merge_rank = left_end, left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the boundary merge wins a tie against the right token.
                right = right_start
                next_merge_rank = right_rank + 1
            else:
                return True
        return False

    def _describe(self, character: str) -> tuple[str | None, str]:
        """Return a character's pre-tokenizer class ("a" for letters, "!" for symbols, or None) and its byte symbols."""
        if character not in self._characters:
            pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
            symbols = "".join(piece for piece, _ in pre_tokenize(character))
            char_classes = [
                probe
                for probe in "a!"
                if symbols and len(pre_tokenize(probe + character)) == 1
            ]
            self._characters[character] = (
                char_classes[0] if char_classes else None
            ), symbols
        return self._characters[character]

    def _spelling(self, token: str) -> str:
        return token.removesuffix(self._word_end)


def _advance_state(state: _State, text: str, counts: np.ndarray) -> _State:
    """Consume ``text``, fill ``counts`` in place starting from ``counts[0]``, and return the final state."""
    states = list(accumulate(text, getitem, initial=state))
    gains = np.fromiter(map(attrgetter("gain"), states), np.int64, len(states))
    gains[0] = counts[0]
    np.cumsum(gains, out=counts)
    return states[-1]
