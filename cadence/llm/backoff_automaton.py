"""An n-gram language model as an automaton with failure arcs."""

from __future__ import annotations

import math

import numpy as np


class BackoffAutomaton:
    """States are word sequences seen in training; the state 0 is the empty one.

    An arc reads a word, adds its log10 probability and leads to the longest
    sequence known after it.  A state without an arc for the word adds its
    backoff weight and hands over to the sequence without the oldest word.
    The root has an arc for every word of the texts to score.
    """

    def __init__(self):
        self.arcs: dict[int, int] = {}
        self.weights: list[float] = []
        self.targets: list[int] = []
        self.failures: list[int] = [0]
        self.backoffs: list[float] = [0.0]

    def add_states(self, failures: np.ndarray, backoffs: np.ndarray) -> None:
        self.failures.extend(failures.tolist())
        self.backoffs.extend(backoffs.tolist())

    def add_arcs(self, sources: np.ndarray, words: np.ndarray, weights: np.ndarray, targets: np.ndarray) -> None:
        first = len(self.weights)
        self.arcs.update(zip(((sources << 32) | words).tolist(), range(first, first + len(words))))
        self.weights.extend(weights.tolist())
        self.targets.extend(targets.tolist())

    def score(self, words: list[int], state: int) -> float:
        """The log10 probability of the words, read once from left to right."""
        arcs, weights, targets, failures, backoffs = self.arcs, self.weights, self.targets, self.failures, self.backoffs
        total = 0.0
        for word in words:
            arc = arcs.get(state << 32 | word)
            while arc is None:
                total += backoffs[state]
                state = failures[state]
                arc = arcs.get(state << 32 | word)
            total += weights[arc]
            state = targets[arc]
        return total


def log10(values: np.ndarray) -> np.ndarray:
    return np.log(values) / math.log(10)
