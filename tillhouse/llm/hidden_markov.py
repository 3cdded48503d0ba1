"""A hidden Markov model over integer symbols, vectorized across sequences.

The scaled forward and backward recursions follow Rabiner's tutorial (1989).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillhouse.llm import arrays

# Start with a high self-transition probability so that each state clusters symbols that co-occur in
# texts. With uniform transitions, training would need many more iterations to separate the states.
_INITIAL_SELF_TRANSITION_PROB = 0.995
# Pseudo-counts: for each start and transition, and per symbol for each state's emissions.
_TRANSITION_PRIOR, _EMISSION_PRIOR = 0.1, 0.2
_SYMBOLS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM probabilities: ``start[state]``, ``transitions[from, to]``, ``emissions[symbol, state]``.

    Expected counts are stored in one matrix with a column per state: a row of start counts, then
    the transition rows, then the emission rows. Counts are additive across sequences.
    """

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(cls, frequencies: np.ndarray, num_states: int) -> HiddenMarkovModel:
        """Initialize a model whose states each emit randomly perturbed symbol frequencies."""
        noise = np.random.default_rng(0).lognormal(
            0, 0.5, (len(frequencies), num_states)
        )
        transitions = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(num_states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / num_states
        )
        return cls(
            np.full(num_states, 1 / num_states),
            transitions,
            _normalize(frequencies[:, None] * noise, 0),
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> HiddenMarkovModel:
        """Run the M-step, smoothing each state's emissions towards the overall distribution."""
        transitions, emission_counts = np.split(counts, [counts.shape[1] + 1])
        transitions = _normalize(transitions + _TRANSITION_PRIOR, 1)
        prior = (
            _EMISSION_PRIOR
            * len(emission_counts)
            * _normalize(emission_counts.sum(1, keepdims=True) + 0.5, 0)
        )
        return cls(
            transitions[0], transitions[1:], _normalize(emission_counts + prior, 0)
        )

    def no_counts(self) -> np.ndarray:
        """Return an all-zero matrix of expected counts."""
        return np.zeros((1 + len(self.start) + len(self.emissions), len(self.start)))

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 probability of each sequence, regardless of its length."""
        positions, step_offsets = _time_major_order(offsets)
        scales = np.empty(len(symbols))
        scales[positions] = self._forward(symbols[positions], step_offsets)
        return arrays.sum_segments(np.log10(scales), offsets)

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run the Baum-Welch E-step on the given sequences, which must be non-empty."""
        counts = self.no_counts()
        for batch in arrays.iter_slices(np.diff(offsets), _SYMBOLS_PER_BATCH):
            positions, step_offsets = _time_major_order(
                offsets[batch.start : batch.stop + 1]
            )
            counts += self._forward_backward(
                symbols[positions].astype(np.intp), step_offsets
            )
        return counts

    def _forward(
        self,
        symbols: np.ndarray,
        step_offsets: list[int],
        state_probs: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each symbol's probability given the preceding symbols.

        If provided, ``state_probs`` is filled with the filtered state probabilities.
        """
        scales = np.empty(len(symbols))
        ones = np.ones(len(self.start))
        predicted = self.start[None, :]
        for begin, end in pairwise(step_offsets):
            joint = self.emissions.take(symbols[begin:end], axis=0)
            joint *= predicted[: end - begin]
            joint /= np.dot(joint, ones, out=scales[begin:end])[:, None]
            if state_probs is not None:
                state_probs[begin:end] = joint
            predicted = joint @ self.transitions
        return scales

    def _forward_backward(
        self, symbols: np.ndarray, step_offsets: list[int]
    ) -> np.ndarray:
        num_states = len(self.start)
        state_probs = np.empty((len(symbols), num_states))
        transition_weights = np.zeros((num_states, num_states))
        inverse_scales = 1 / self._forward(symbols, step_offsets, state_probs)
        weighted_backward = np.zeros((0, num_states))
        for end, begin in pairwise(reversed(step_offsets)):
            active_probs = state_probs[begin : begin + len(weighted_backward)]
            transition_weights += active_probs.T @ weighted_backward
            backward = weighted_backward @ self.transitions.T
            active_probs *= backward
            weighted_backward = self.emissions.take(symbols[begin:end], axis=0)
            weighted_backward *= inverse_scales[begin:end, None]
            weighted_backward[: len(backward)] *= backward
        emission_counts = [
            np.bincount(symbols, posterior, len(self.emissions))
            for posterior in state_probs.T
        ]
        return np.vstack(
            [
                state_probs[: step_offsets[1]].sum(0),
                transition_weights * self.transitions,
                np.transpose(emission_counts),
            ]
        )


def _time_major_order(offsets: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return the symbol positions in time-major order, and the offsets of the time steps.

    Sequences are sorted longest first, so those that continue always form a prefix of each step.
    """
    sizes = np.diff(offsets)
    starts = offsets[:-1][np.argsort(-sizes, kind="stable")]
    active_counts = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
    positions = starts[arrays.concat_ranges(0, active_counts)] + arrays.parent_indices(
        active_counts
    )
    return positions, arrays.sizes_to_offsets(active_counts).tolist()


def _normalize(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis, keepdims=True)
