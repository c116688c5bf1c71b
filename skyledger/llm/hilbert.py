"""Shifted Hilbert curves over random projections of vectors (Liao, Lopez, Leutenegger, 2001)."""

from dataclasses import dataclass

import numpy as np

_AXES = 10
_BITS_PER_AXIS = 6
# Each curve's grid is shifted by up to this fraction of an axis, so cell boundaries differ by curve.
_MAX_SHIFT = 0.25


@dataclass(frozen=True)
class Curves:
    """A set of Hilbert curves, each with a grid shift and a projection scaled to the data's spread."""

    centre: np.ndarray
    projections: list[np.ndarray]
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, seed: int) -> "Curves":
        """Draw random orthogonal axes biased towards the high-variance directions of ``sample``."""
        rng = np.random.default_rng(seed)
        unit_vectors = _normalize_vectors(sample)
        centred = unit_vectors - unit_vectors.mean(axis=0)
        n_axes = min(_AXES, sample.shape[1])
        projections = []
        for _ in range(n_curves):
            basis, _ = np.linalg.qr(centred.T @ rng.normal(size=(len(sample), n_axes)))
            projections.append(basis / ((centred @ basis).std() + 1e-12))
        shifts = rng.uniform(0, _MAX_SHIFT, (n_curves, n_axes))
        return cls(unit_vectors.mean(axis=0), projections, shifts)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row per vector with its Hilbert index on each curve. Magnitude is ignored."""
        centred = _normalize_vectors(vectors) - self.centre
        keys = []
        for projection, shift in zip(self.projections, self.shifts):
            # Approximate the normal CDF to spread the points uniformly.
            quantiles = (1 + np.tanh(0.85 * (centred @ projection))) / 2
            cells = (quantiles + shift) / (1 + _MAX_SHIFT) * (1 << _BITS_PER_AXIS)
            keys.append(hilbert_index(cells.astype(np.int64), _BITS_PER_AXIS))
        return np.column_stack(keys)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of grid coordinates (Skilling, 2004)."""
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1) == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_bit_set, low_bits_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (axis >> level ^ index) & 1
    return index


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
