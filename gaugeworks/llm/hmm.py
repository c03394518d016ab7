"""The forward-backward algorithm for hidden Markov models, batched over sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gaugeworks.llm.arrays import PackedSequences


@dataclass(frozen=True)
class HiddenMarkovModel:
    """``transition[i, j]`` is P(next state j | state i); ``emission[i, s]`` is P(symbol s | state i)."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @property
    def counts_shape(self) -> tuple[int, int]:
        """Shape of the expected counts: one row of start, transition and emission counts per state."""
        num_states, num_symbols = self.emission.shape
        return num_states, 1 + num_states + num_symbols

    @classmethod
    def random(
        cls, num_states: int, weights: np.ndarray, seed: int
    ) -> HiddenMarkovModel:
        """Initialise a model with likely self-transitions and emissions from perturbed symbol weights."""
        noise = np.random.default_rng(seed).gamma(2.0, size=(num_states, len(weights)))
        transition = 0.9 * np.eye(num_states) + 0.1 / num_states
        return cls(
            np.full(num_states, 1 / num_states), transition, _normalise(weights * noise)
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, weights: np.ndarray) -> HiddenMarkovModel:
        """Run the Baum-Welch M-step, smoothed so that no sequence has zero probability.

        Each symbol's weight is split across states in proportion to their emission counts, with one
        pseudocount per symbol distributed according to overall state usage.
        """
        starts, transitions, emissions = np.split(counts, [1, 1 + len(counts)], axis=1)
        state_prior = _normalise(emissions.sum(axis=1) + 1)
        state_given_symbol = _normalise(emissions + state_prior[:, None], axis=0)
        return cls(
            _normalise(starts[:, 0] + state_prior),
            _normalise(transitions + state_prior),
            _normalise(state_given_symbol * weights),
        )

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths.

        The forward variables are scaled to sum to 1 at each step to prevent underflow on long
        sequences. The likelihood is the product of the scaling factors.
        """
        layout = PackedSequences(offsets)
        symbols = symbols[layout.forwards()]
        scales = np.empty(len(symbols))
        predicted = np.repeat(self.start[:, None], len(offsets) - 1, axis=1)
        for step in layout.steps:
            forward = self.emission.take(symbols[step], axis=1)
            forward *= predicted[:, : forward.shape[1]]
            scales[step] = scale = forward.sum(axis=0)
            predicted = self.transition.T @ (forward / scale)
        return np.bincount(layout.sequences, np.log10(scales), len(offsets) - 1)

    def add_expected_counts(
        self, counts: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Run the Baum-Welch E-step on a batch of sequences, adding to ``counts`` in place."""
        layout = PackedSequences(offsets)
        if not layout.steps:
            return
        symbols = symbols[layout.forwards()]
        first_step = layout.steps[0]
        step_pairs = layout.moves()
        starts, transitions, emissions = np.split(counts, [1, 1 + len(counts)], axis=1)

        # Divide the emission probabilities by each step's scaling factor for use in both passes.
        emission_probs = self.emission.take(symbols, axis=1)
        posterior = np.empty_like(emission_probs)
        for prev_step, step in [(None, first_step), *step_pairs]:
            predicted = (
                self.transition.T @ posterior[:, prev_step]
                if prev_step
                else self.start[:, None]
            )
            emission_probs[:, step] /= (predicted * emission_probs[:, step]).sum(axis=0)
            np.multiply(predicted, emission_probs[:, step], out=posterior[:, step])

        # Backward pass: multiply each step's backward variables into both arrays.
        for prev_step, step in reversed(step_pairs):
            transitions += self.transition * (
                posterior[:, prev_step] @ emission_probs[:, step].T
            )
            backward = self.transition @ emission_probs[:, step]
            emission_probs[:, prev_step] *= backward
            posterior[:, prev_step] *= backward

        starts += posterior[:, first_step].sum(axis=1, keepdims=True)
        for state_emissions, state_posterior in zip(emissions, posterior):
            state_emissions += np.bincount(
                symbols, state_posterior, len(state_emissions)
            )


def _normalise(values: np.ndarray, axis: int = -1) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
