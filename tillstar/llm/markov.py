"""Hidden Markov model algorithms, vectorized over a batch of sequences.

A batch is represented as a flat array of concatenated symbols and an array of sequence lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Weight for interpolating each state's emissions with the overall frequencies, so no symbol has zero probability.
_EMISSION_SMOOTHING = 0.05
# A high initial self-transition probability lets states capture slowly changing features such as language and topic.
_INITIAL_PERSISTENCE = 0.99


@dataclass(frozen=True)
class HiddenMarkovModel:
    start: np.ndarray  # indexed by [state]
    transition: np.ndarray  # indexed by [state, next state]
    emission: np.ndarray  # indexed by [symbol, state]

    @classmethod
    def random(
        cls, frequencies: np.ndarray, states: int, seed: int
    ) -> HiddenMarkovModel:
        emission = frequencies[:, None] * np.random.default_rng(seed).uniform(
            0.5, 1.5, (len(frequencies), states)
        )
        transition = (
            _INITIAL_PERSISTENCE * np.eye(states) + (1 - _INITIAL_PERSISTENCE) / states
        )
        return cls(
            np.full(states, 1 / states), transition, emission / emission.sum(axis=0)
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, frequencies: np.ndarray
    ) -> HiddenMarkovModel:
        """Estimate a model from summed `expected_counts` (the Baum-Welch M-step)."""
        n_states = counts.shape[1]
        transitions = counts[: n_states + 1] + 1 / n_states
        transitions /= transitions.sum(axis=1, keepdims=True)
        emissions = counts[n_states + 1 :] + frequencies[:, None]
        emissions /= emissions.sum(axis=0)
        return cls(
            transitions[0],
            transitions[1:],
            emissions + _EMISSION_SMOOTHING * (frequencies[:, None] - emissions),
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's exact log10 likelihood over all state paths, from the forward scaling factors."""
        totals = np.zeros(len(lengths))
        for active_idx, _, _, scale in self._forward(symbols, lengths):
            totals[active_idx] += np.log10(scale)
        return totals

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute expected counts with the forward-backward algorithm (the Baum-Welch E-step).

        The result has one column per state. Its rows are the start counts, then the transition counts for each
        previous state, then the emission counts for each symbol.
        """
        n_states = len(self.start)
        transitions = np.zeros((n_states, n_states))
        weighted_beta = np.zeros((0, n_states))
        observations = [symbols[:0]]
        posteriors = [weighted_beta]
        for _, observed, alpha, scale in reversed(
            list(self._forward(symbols, lengths))
        ):
            beta = np.ones_like(alpha)
            beta[: len(weighted_beta)] = weighted_beta @ self.transition.T
            transitions += alpha[: len(weighted_beta)].T @ weighted_beta
            weighted_beta = self.emission[observed] * beta / scale[:, None]
            observations.append(observed)
            posteriors.append(alpha * beta)
        observed = np.concatenate(observations, dtype=np.intp)
        emissions = [
            np.bincount(observed, weights, len(self.emission))
            for weights in np.concatenate(posteriors).T
        ]
        return np.vstack(
            [
                posteriors[-1].sum(axis=0),
                transitions * self.transition,
                np.transpose(emissions),
            ]
        )

    def _forward(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run the scaled forward algorithm.

        At each time step, yield the indices of the active sequences (longest first), their observed symbols, their
        normalized forward probabilities and the scaling factors.
        """
        order = np.argsort(-lengths, kind="stable")
        offsets = (np.cumsum(lengths) - lengths)[order]
        active_counts = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        predicted = np.tile(self.start, (len(lengths), 1))
        ones = np.ones(len(self.start))
        for step, n_active in enumerate(active_counts):
            observed = symbols[offsets[:n_active] + step]
            joint = predicted[:n_active] * self.emission.take(observed, axis=0)
            scale = joint @ ones
            alpha = joint / scale[:, None]
            yield order[:n_active], observed, alpha, scale
            predicted = alpha @ self.transition
