"""A smoothed n-gram model represented as a weighted automaton with failure arcs.

Each observed history is a state, and each observed n-gram is an arc from its history's state. If a state has no arc
for the next word, traversal applies its back-off weight and follows the failure arc to the next shorter history
(Allauzen, Mohri and Roark, "Generalized algorithms for constructing statistical language models", 2003).
Each task builds only the part of the corpus automaton that is reachable from its own block of documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from flightops.llm.arrays import extend_hashes

END = 0
ROOT = 0

_LANE_TOKENS = 64


@dataclass(frozen=True)
class Smoothing:
    """Interpolated smoothing: P(w | h) = (c(hw) + s P(w | shorter h)) / (c(h) + s).

    This is Witten-Bell smoothing, except that s, the number of distinct words following h, is estimated by Heaps' law
    as ``strength * c(h) ** growth``. Only counts are required, which avoids collecting all arcs of a frequent history.
    Unigrams use additive smoothing with ``pseudo_count``.
    """

    pseudo_count: float = 0.1
    strength: float = 20.0
    growth: float = 0.7

    def word_probability(
        self, counts: np.ndarray, num_tokens: int, vocab_size: int
    ) -> np.ndarray:
        """Return smoothed unigram probabilities. All out-of-vocabulary words share one extra vocabulary entry."""
        return (counts + self.pseudo_count) / (
            num_tokens + self.pseudo_count * (vocab_size + 1)
        )

    def back_off(self, history_counts: np.ndarray) -> np.ndarray:
        """Return the back-off weight s / (c(h) + s), the probability mass reserved for the next shorter history."""
        return self.strength / (self.strength + history_counts ** (1 - self.growth))


@dataclass(frozen=True)
class TokenStream:
    """A block's documents as one sequence of local token ids, with ``END`` at the start and after each document."""

    tokens: np.ndarray
    word_hashes: np.ndarray

    def grams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and corpus-wide hashes of the n-grams of each length up to ``order``.

        The ``END`` token preceding a document is its initial history; n-grams never extend back past it.
        """
        positions = np.arange(len(self.tokens), dtype=np.int32)
        hashes = self.word_hashes[self.tokens]
        yield positions, hashes
        for length in range(2, order + 1):
            can_extend = (
                positions < len(self.tokens) - 1
                if length == 2
                else self.tokens[positions] != END
            )
            positions = positions[can_extend] + 1
            hashes = extend_hashes(
                hashes[can_extend], self.word_hashes[self.tokens[positions]]
            )
            yield positions, hashes


@dataclass(frozen=True)
class Automaton:
    """A weighted automaton with one failure arc per state.

    Arcs are keyed by ``state * labels + word``, and each has a target state and a log10 weight.
    """

    order: int
    labels: int
    arcs: pd.Index
    targets: np.ndarray
    weights: np.ndarray
    failures: np.ndarray
    failure_weights: np.ndarray

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word, returning the next states and log10 probabilities.

        The root has an arc for every word, so back-off always terminates.
        """
        states, log_probs, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            arc = self.arcs.get_indexer(states[pending] * self.labels + words[pending])
            has_arc = arc >= 0
            log_probs[pending] += np.where(
                has_arc, self.weights[arc], self.failure_weights[states[pending]]
            )
            states[pending] = np.where(
                has_arc, self.targets[arc], self.failures[states[pending]]
            )
            pending = pending[~has_arc]
        return states, log_probs

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens.

        The stream is split into lanes that advance in lockstep. A state depends only on the last ``order - 1`` tokens,
        so warming up a lane on those tokens reproduces the final state of the previous lane.
        """
        warmup = self.order - 1
        padded = np.pad(
            tokens, (warmup, -len(tokens) % _LANE_TOKENS), constant_values=END
        )
        starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(starts), ROOT)
        log_probs = np.empty((warmup + _LANE_TOKENS, len(starts)))
        for position in range(len(log_probs)):
            states, log_probs[position] = self.step(states, padded[starts + position])
        return log_probs[warmup:].T.ravel()[: len(tokens)]


def build_automaton(
    stream: TokenStream,
    word_counts: np.ndarray,
    unigram_probs: np.ndarray,
    higher_order_counts: list[np.ndarray],
    smoothing: Smoothing,
) -> Automaton:
    """Build an automaton of the states and arcs reachable from ``stream``.

    ``word_counts`` and ``unigram_probs`` are indexed by local token id. For each length starting at 2,
    ``higher_order_counts`` holds the corpus counts of the stream's distinct n-grams, sorted by hash.
    """
    order = len(higher_order_counts) + 1
    num_labels = len(word_counts)
    # For the current length, track the n-gram ending at each position and its count, probability, state and target.
    ngram_at = stream.tokens
    counts = word_counts.astype(float)
    probs = unigram_probs
    states = 1 + np.arange(num_labels, dtype=np.int32)
    back_off_states = np.full(num_labels, ROOT, np.int32)
    targets = np.where((counts > 0) & (order > 1), states, ROOT)
    arcs = [(np.arange(num_labels), targets, np.log10(probs))]
    failures = [(np.array([ROOT], np.int32), np.zeros(1))]

    ngrams = stream.grams(order)
    next(ngrams)
    for length, (positions, hashes), counts_by_hash in zip(
        range(2, order + 1), ngrams, higher_order_counts
    ):
        back_off = smoothing.back_off(counts)
        failures.append((back_off_states, np.log10(back_off)))
        # Assign ids by first occurrence so the memory layout roughly matches the access order.
        ngram_ids, unique_hashes = pd.factorize(hashes)
        ngram_counts = np.empty_like(counts_by_hash)
        sample_positions = np.empty(len(counts_by_hash), np.int32)
        ngram_counts[np.argsort(unique_hashes)], sample_positions[ngram_ids] = (
            counts_by_hash,
            positions,
        )
        history = ngram_at[sample_positions - 1]
        suffix = ngram_at[sample_positions]
        word = stream.tokens[sample_positions]

        count_weights = (1 - back_off) / np.maximum(counts, 1)
        probs = (
            count_weights[history] * ngram_counts + back_off[history] * probs[suffix]
        )
        new_states = sum(len(level) for level, _ in failures) + np.arange(
            len(ngram_counts), dtype=np.int32
        )
        targets = np.where(
            (length < order) & (word != END), new_states, targets[suffix]
        )
        keys = states[history].astype(np.int64) * num_labels + word
        is_observed = ngram_counts > 0
        arcs.append(
            (keys[is_observed], targets[is_observed], np.log10(probs[is_observed]))
        )

        states, back_off_states, counts = (
            new_states,
            states[suffix],
            ngram_counts.astype(float),
        )
        ngram_at = np.zeros(len(stream.tokens), np.int32)
        ngram_at[positions] = ngram_ids
    keys, targets, weights = _concat_columns(arcs)
    return Automaton(
        order, num_labels, pd.Index(keys), targets, weights, *_concat_columns(failures)
    )


def _concat_columns(parts: Iterable[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    return [np.concatenate(column) for column in zip(*parts)]
