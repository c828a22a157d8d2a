"""64-bit iterative quantisation (Gong and Lazebnik, 2011) and multi-index hashing (Norouzi et al., 2012)."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from billmill.llm.arrays import expand_ranges

CODE_BITS = 64


@dataclass(frozen=True)
class Quantiser:
    """Encodes a vector as the signs of its coordinates after centring and rotation."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int, steps: int = 30) -> Self:
        """Learn a rotation of the sample's principal components that minimises the binary quantisation error."""
        centre = sample.mean(axis=0)
        axes = np.linalg.svd(sample - centre, full_matrices=False)[2][:CODE_BITS].T
        components = (sample - centre) @ axes
        rotation = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(CODE_BITS, CODE_BITS))
        )[0][: axes.shape[1]]
        for _ in range(steps):
            left, _, right = np.linalg.svd(
                components.T @ np.sign(components @ rotation), full_matrices=False
            )
            rotation = left @ right
        return cls(centre, axes @ rotation)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return the 64-bit code for each row of ``vectors``."""
        return (
            np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)
            .view(np.uint64)
            .ravel()
        )


class MultiIndex:
    """Exact Hamming radius search using one hash table per code substring.

    With m substrings and radius ``m * r + a``, a matching code differs by at most r bits on one of the
    first a + 1 substrings, or by at most r - 1 bits on one of the others. Only those buckets are probed.
    """

    def __init__(self, codes: np.ndarray, radius: int):
        self._codes, self._radius = codes, radius
        # Substrings of about log2(n) bits give roughly one code per bucket.
        num_substrings = -(-CODE_BITS // min(max(len(codes).bit_length(), 4), 22))
        substring_radius, remainder = divmod(radius, num_substrings)
        self._tables = []
        for index in range(num_substrings):
            shift = index * CODE_BITS // num_substrings
            values = np.arange(1 << ((index + 1) * CODE_BITS // num_substrings - shift))
            keys = (codes >> shift).view(np.int64) & values[-1]
            bucket_offsets = np.append(
                0, np.cumsum(np.bincount(keys, minlength=len(values)))
            )
            flip_masks = values[
                np.bitwise_count(values).astype(int)
                <= substring_radius - (index > remainder)
            ]
            self._tables.append(
                (shift, bucket_offsets, np.argsort(keys, kind="stable"), flip_masks)
            )

    def within_radius(self, code: np.uint64) -> np.ndarray:
        """Return the indices of all codes within the Hamming radius of ``code``, in ascending order."""
        if self._radius >= CODE_BITS:
            return np.arange(len(self._codes))
        matches = []
        for shift, bucket_offsets, positions, flip_masks in self._tables:
            buckets = (int(code) >> shift & len(bucket_offsets) - 2) ^ flip_masks
            candidates = positions[
                expand_ranges(bucket_offsets[buckets], bucket_offsets[buckets + 1])[1]
            ]
            matches.append(
                candidates[
                    np.bitwise_count(self._codes[candidates] ^ code) <= self._radius
                ]
            )
        matches = np.sort(np.concatenate(matches))
        return matches[np.diff(matches, prepend=-1) > 0]
