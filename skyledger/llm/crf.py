"""Batched inference for a linear-chain conditional random field (CRF)."""

import numpy as np

from skyledger.llm.words import concat_ranges


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the label marginals at each position and the expected count of each transition.

    ``scores`` has one row of label scores per position, for concatenated sequences of the given
    ``lengths``. Rows are packed by timestep, longest sequence first, so that one matrix
    multiplication advances all sequences.
    """
    timesteps = concat_ranges(np.zeros_like(lengths), lengths)
    batch_sizes = np.bincount(timesteps)
    offsets = np.cumsum(batch_sizes) - batch_sizes
    packed_indices = offsets[timesteps] + np.repeat(
        np.argsort(np.argsort(-lengths)), lengths
    )
    step_slices = [
        (slice(prev_start, prev_start + count), slice(start, start + count))
        for prev_start, start, count in zip(
            offsets.tolist(), offsets[1:].tolist(), batch_sizes[1:].tolist()
        )
    ]

    potentials = np.exp(transitions)
    ones = np.ones((len(transitions), 1))
    beliefs = np.empty(scores.shape)
    priors = np.empty(scores.shape)
    beliefs[packed_indices] = np.exp(scores - scores.max(axis=1, keepdims=True))
    beliefs /= beliefs @ ones
    for prev, curr in step_slices:
        priors[curr] = prior = beliefs[prev] @ potentials
        joint = beliefs[curr] * prior
        beliefs[curr] = joint / (joint @ ones)

    pair_weights = np.zeros_like(potentials)
    for prev, curr in reversed(step_slices):
        evidence = beliefs[curr] / priors[curr]
        filtered = beliefs[prev]
        pair_weights += filtered.T @ evidence
        filtered *= evidence @ potentials.T
    return beliefs[packed_indices], pair_weights * potentials
