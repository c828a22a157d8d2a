"""String similarity based on matching blocks, with a cheap upper bound."""

from collections.abc import Sequence
from difflib import SequenceMatcher
from itertools import batched

import numpy as np

# Each character of the shorter string uses one bit of a uint64. Pairs over these limits get an upper bound of 100.
MAX_SHORT, MAX_LONG = 64, 256
PAIRS_PER_CHUNK = 256
PADDING_CODE_POINT = 0xFFFFFFFF


def block_ratio(left: str, right: str, partial: bool) -> int:
    """Return the percentage of characters in matching blocks; if ``partial``, use the longer string's best window."""
    if not partial:
        return round(100 * SequenceMatcher(None, left, right).ratio())
    short, long = sorted((left, right), key=len)
    starts = {
        max(block.b - block.a, 0)
        for block in SequenceMatcher(None, short, long).get_matching_blocks()
    }
    return max(
        block_ratio(short, long[start : start + len(short)], False) for start in starts
    )


def ratio_upper_bounds(
    left_strings: Sequence[str | None],
    right_strings: Sequence[str],
    partial_flags: Sequence[bool],
) -> np.ndarray:
    """Return an upper bound on :func:`block_ratio` for each pair, or 100 if the left string is missing.

    Matching blocks form a common subsequence, so the longest common subsequence (LCS) bounds their total length.
    """
    pairs = [
        sorted((left or "", right), key=len)
        for left, right in zip(left_strings, right_strings)
    ]
    eligible_indices = [
        i
        for i, (short, long) in enumerate(pairs)
        if 0 < len(short) <= MAX_SHORT and len(long) <= MAX_LONG
    ]
    eligible_indices.sort(key=lambda i: len(pairs[i][0]))
    upper_bounds = np.full(len(pairs), 100.0)
    for partial in (False, True):
        for chunk in batched(
            (i for i in eligible_indices if partial_flags[i] == partial),
            PAIRS_PER_CHUNK,
        ):
            upper_bounds[list(chunk)] = _subsequence_ratios(
                *zip(*(pairs[i] for i in chunk)), partial
            )
    return upper_bounds


def _subsequence_ratios(
    short_strings: Sequence[str], long_strings: Sequence[str], partial: bool
) -> np.ndarray:
    """Compute LCS percentages for all pairs and windows at once with the bit-vector method of Crochemore et al. (2001)."""
    short_lengths, long_lengths = (
        np.array(list(map(len, strings))) for strings in (short_strings, long_strings)
    )
    width = long_lengths.max()
    short_code_points = _to_code_points(short_strings, MAX_SHORT)
    short_code_points[np.arange(MAX_SHORT) >= short_lengths[:, None]] = (
        PADDING_CODE_POINT
    )
    char_matches = (
        _to_code_points(long_strings, width)[:, :, None]
        == short_code_points[:, None, :]
    )
    match_masks = np.zeros((2 * width, len(short_strings)), np.uint64)
    match_masks[:width] = (
        np.packbits(char_matches, axis=2, bitorder="little").view("<u8")[:, :, 0].T
    )

    num_windows, window_sizes = (width, short_lengths) if partial else (1, long_lengths)
    unmatched_bits = ~np.zeros((num_windows, len(short_strings)), np.uint64)
    lcs_lengths = np.zeros(unmatched_bits.shape, np.uint8)
    for offset in range(window_sizes.max()):
        matched_bits = unmatched_bits & match_masks[offset : offset + num_windows]
        sum_bits = unmatched_bits + matched_bits
        # The addition overflows if and only if the LCS length increases.
        lcs_lengths += (sum_bits < unmatched_bits) & (offset < window_sizes)
        unmatched_bits = sum_bits | (unmatched_bits - matched_bits)
    total_lengths = short_lengths + np.clip(
        long_lengths - np.arange(num_windows)[:, None], 0, window_sizes
    )
    return np.rint(100 * (2.0 * lcs_lengths / total_lengths).max(axis=0))


def _to_code_points(strings: Sequence[str], width: int) -> np.ndarray:
    return np.array(strings, f"U{width}").view(np.uint32).reshape(len(strings), width)
