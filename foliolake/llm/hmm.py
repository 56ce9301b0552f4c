"""Scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989), vectorized across sequences."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from foliolake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)


class Hmm(NamedTuple):
    """HMM probabilities or expected counts: ``start[i]``, ``transition[i, j]`` and ``emission[i, symbol]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


class _PackedSequences:
    """Sequences packed in time-major order, longest first, so that each time step is one matrix multiplication."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = lengths_to_offsets(batch_sizes)
        self.sequence = longest_first[
            concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
        ]
        self.symbols = symbols[
            offsets[self.sequence] + offsets_to_row_indices(step_offsets)
        ]
        self.steps = list(pairwise(step_offsets.tolist()))
        # Packed index of the previous token, for every token except the first of each sequence.
        self.predecessors = concat_ranges(step_offsets[:-2], batch_sizes[1:])

    def forward(self, model: Hmm) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass and return emission probabilities, alphas and scaling factors per token and state.

        Alpha is the probability of the state given all tokens so far. The scaling factor is the probability of the
        token given the preceding tokens, and is the same for all states.
        """
        emissions = np.ascontiguousarray(model.emission.T).take(self.symbols, axis=0)
        alphas = np.empty_like(emissions)
        scales = np.empty_like(emissions)
        ones = np.ones_like(model.transition)
        alpha = None
        for start, end in self.steps:
            prior = (
                model.start
                if alpha is None
                else alpha[: end - start].dot(model.transition)
            )
            alpha = np.multiply(prior, emissions[start:end], alphas[start:end])
            alpha /= alpha.dot(ones, scales[start:end])
        return emissions, alphas, scales


def log10_likelihoods(
    model: Hmm, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the exact log10 likelihood of each sequence, marginalized over all state paths.

    The likelihood is the product of the sequence's scaling factors.
    """
    packed = _PackedSequences(symbols, offsets)
    prior = model.start[:, None]
    scales = np.empty(len(symbols))
    # There is no backward pass, so the alphas do not need to be stored.
    for start, end in packed.steps:
        alpha = (
            model.emission.take(packed.symbols[start:end], axis=1)
            * prior[:, : end - start]
        )
        scales[start:end] = alpha.sum(axis=0)
        prior = model.transition.T @ (alpha / scales[start:end])
    return np.bincount(packed.sequence, np.log10(scales), len(offsets) - 1)


def expected_counts(model: Hmm, symbols: np.ndarray, offsets: np.ndarray) -> Hmm:
    """Compute the expected start, transition and emission counts given the sequences (the Baum-Welch E-step)."""
    packed = _PackedSequences(symbols, offsets)
    n_sequences = len(offsets) - 1
    weighted_emissions, alphas, scales = packed.forward(model)
    weighted_emissions /= scales
    betas = np.ones_like(alphas)
    transition_transposed = np.ascontiguousarray(model.transition.T)
    for (start, end), (prev_start, _) in pairwise(reversed(packed.steps)):
        step_emissions = weighted_emissions[start:end]
        step_emissions *= betas[start:end]
        step_emissions.dot(
            transition_transposed, betas[prev_start : prev_start + end - start]
        )
    transition_weights = (
        alphas.take(packed.predecessors, axis=0).T @ weighted_emissions[n_sequences:]
    )
    posteriors = np.multiply(alphas, betas, alphas).T
    emission_counts = np.stack(
        [
            np.bincount(packed.symbols, weights, model.emission.shape[1])
            for weights in posteriors
        ]
    )
    return Hmm(
        posteriors[:, :n_sequences].sum(axis=1, dtype=np.float64),
        transition_weights * model.transition,
        emission_counts,
    )
