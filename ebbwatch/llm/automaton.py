"""A weighted automaton with failure arcs, and its left-to-right traversal."""

from __future__ import annotations

import numpy as np

ROOT = 0
_TOKENS_PER_LANE = 128


class BackoffAutomaton:
    """A deterministic automaton that follows a failure arc when a state has no arc for a token.

    Args:
        arcs: The source state, label, target state and weight of each arc. The root must have an
            arc for every label.
        failure_arcs: The target state and weight of each state's failure arc.
        n_labels: Exclusive upper bound on label values.
        memory: Context length, i.e. the number of most recent tokens that determine the state.
    """

    def __init__(
        self,
        arcs: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray],
        failure_arcs: tuple[np.ndarray, np.ndarray],
        n_labels: int,
        memory: int,
    ) -> None:
        sources, labels, targets, weights = arcs
        keys = sources * n_labels + labels
        order = np.argsort(keys)
        self._keys = keys[order]
        self._targets = targets[order]
        self._weights = weights[order]
        self._failure_targets, self._failure_weights = failure_arcs
        self._n_labels, self._memory = n_labels, memory

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Consume `tokens` from the root and return each token's contribution to the path weight.

        The sequence is split into vectorized lanes that advance one token per step. Each lane is
        warmed up on its preceding context, so its initial state matches a sequential traversal.
        """
        padded = np.pad(tokens, (0, -len(tokens) % _TOKENS_PER_LANE))
        lane_starts = np.arange(0, len(padded), _TOKENS_PER_LANE)
        states = np.full(len(lane_starts), ROOT)
        for lookback in range(self._memory, 0, -1):
            states[1:], _ = self.step(states[1:], padded[lane_starts[1:] - lookback])
        weights = np.empty(len(padded))
        for offset in range(_TOKENS_PER_LANE):
            states, weights[offset::_TOKENS_PER_LANE] = self.step(
                states, padded[offset::_TOKENS_PER_LANE]
            )
        return weights[: len(tokens)]

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each lane by one label and return the next states and summed arc weights."""
        next_states = np.empty_like(states)
        weights = np.zeros(len(states))
        active_lanes = np.arange(len(states))
        while len(active_lanes):
            lookup_keys = states * self._n_labels + labels[active_lanes]
            arc_indices = np.searchsorted(self._keys, lookup_keys).clip(
                max=len(self._keys) - 1
            )
            found = self._keys[arc_indices] == lookup_keys
            weights[active_lanes] += np.where(
                found, self._weights[arc_indices], self._failure_weights[states]
            )
            next_states[active_lanes] = self._targets[arc_indices]
            active_lanes = active_lanes[~found]
            states = self._failure_targets[states[~found]]
        return next_states, weights
