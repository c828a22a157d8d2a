"""NumPy building blocks for code that runs inside tasks."""

from collections.abc import Callable, Iterator

import numpy as np

# An odd multiplier has an inverse modulo 2**64, which lets prefix sums give the hash of any span.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Every position of the half-open ranges, preceded by the index of the range that it lies in."""
    lengths = ends - starts
    owners = np.repeat(np.arange(len(starts)), lengths)
    return owners, np.arange(len(owners)) + (ends - np.cumsum(lengths))[owners]


def make_span_hasher(
    values: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from starts and ends to the 64-bit hash of each ``values[start:end]``, at constant cost per span."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.cumprod(np.full(len(values), _HASH_BASE, np.uint64)), out=sums[1:]
    )
    rewind = np.cumprod(np.full(len(values) + 1, _HASH_BASE_INVERSE, np.uint64))

    def hashes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        polynomial = (sums[ends] - sums[starts]) * rewind[starts]
        return (polynomial ^ (polynomial >> 29)) * np.uint64(_HASH_BASE)

    return hashes


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """A hash of each pair of a hash and a whole number."""
    # The hashes of spans that differ only in their first value lie small multiples of the base apart.
    return hashes + salts.astype(np.uint64) * np.uint64(_HASH_BASE_INVERSE)


class HashIndex:
    """Finds the few known hashes in long arrays. A table of leading bits rules out most others at one read each."""

    def __init__(self, known: np.ndarray):
        self._order = np.argsort(known, kind="stable")
        self._sorted = known[self._order]
        bits = min(len(known).bit_length() + 6, 26)
        self._shift = 64 - bits
        self._leading = np.zeros(1 << bits, bool)
        self._leading[known >> self._shift] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """True for every known hash, and for a few others."""
        return self._leading[(hashes >> self._shift).view(np.int64)]

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a position in ``hashes`` and a position in the known hashes that hold the same value."""
        return next(self.matches_in_steps(hashes, len(hashes) * len(self._sorted) + 1))

    def matches_in_steps(
        self, hashes: np.ndarray, step: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The :meth:`matches`, about ``step`` at a time. Those of one position in ``hashes`` stay together."""
        likely = np.flatnonzero(self.may_hold(hashes))
        first, last = (
            np.searchsorted(self._sorted, hashes[likely], side)
            for side in ("left", "right")
        )
        for part in np.split(
            np.arange(len(likely)),
            np.flatnonzero(np.diff(np.cumsum(last - first) // step)) + 1,
        ):
            owners, places = expand_ranges(first[part], last[part])
            yield likely[part][owners], self._order[places]
