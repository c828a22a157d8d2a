"""Benchmark decontamination using fuzzy matching that tolerates word substitutions, insertions and deletions.

An item allowed k word edits is split into k + 1 segments. By the pigeonhole principle, every match
contains at least one unchanged segment. Exact segment hits are found by hashing, and the words around
each hit are verified with Myers' bit-parallel edit distance (1999). Words are lowercased alphanumeric
runs, so matching ignores case, punctuation and line breaks.

A segment such as "which of the following" may belong to thousands of items, so a hit is verified only
if all but k of its item's words could occur around it. This prefilter never rejects a true match.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    isnotnull,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from billmill.llm.arrays import HashIndex, expand_ranges, salt_hashes, make_span_hasher
from billmill.llm.texts import ConcatenatedTexts, iter_text_chunks
from billmill.workspace import materialize, ship_code_to_executors

# Target bytes of benchmark text per broadcast. A larger benchmark takes one pass over the corpus per block.
BLOCK_BYTES = 16_000_000

# Prefilter batch size and item length limit. Longer items share most words with any text, so they skip the prefilter.
_HITS_PER_STEP = 2048
_MAX_PREFILTER_LENGTH = 256

_LEAK_FIELDS = ("item_id", "start", "end", "edits", "item_words")


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.25,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``leaks`` column with the best match of each ``benchmark`` item (``item_id``, ``text``) in the text.

    An item matches a span of words if their edit distance is at most ``error_rate`` times the item's
    word count, rounded down, so very short items must match exactly. Each leak holds the ``item_id``,
    ``start`` and ``end`` offsets in code points, edit distance (``edits``) and item word count
    (``item_words``). Ties go to the match that ends first. Leaks are sorted by ``item_id``.

    Null or empty texts have no leaks, and items without words never match. Items are deduplicated,
    duplicate documents each get their own result, and an existing ``leaks`` column is replaced.
    Documents are never shuffled.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = (
        benchmark.select(col("item_id").cast("bigint"), "text")
        .filter(isnotnull("text"))
        .distinct()
    )
    num_blocks = max(
        math.ceil(
            (items.agg(F.sum(octet_length("text") + 16)).first()[0] or 0) / block_bytes
        ),
        1,
    )
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    leak_columns = (
        _find_leaks(items.filter(block_id == block), error_rate)
        for block in range(num_blocks)
    )

    def append_leaks(df: DataFrame, block_leaks: Column) -> DataFrame:
        return materialize(df, "leaks").withColumn(
            "leaks", sort_array(concat("leaks", block_leaks))
        )

    return reduce(
        append_leaks,
        leak_columns,
        docs.withColumn("leaks", sort_array(next(leak_columns))),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs``, unchanged, in which :func:`with_leaks` finds no benchmark item."""
    flagged_df = with_leaks(
        docs.select("text", struct("*").alias("row")), benchmark, **options
    )
    return flagged_df.filter(size("leaks") == 0).select("row.*")


def _find_leaks(items: DataFrame, error_rate: float) -> Column:
    """Broadcast one block of benchmark items and return a column of their matches in ``text``."""
    broadcast_items = items.sparkSession.sparkContext.broadcast(items.toArrow())
    leak_type = pa.list_(pa.struct([(name, pa.int64()) for name in _LEAK_FIELDS]))

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = PieceIndex(broadcast_items.value, error_rate)
        for texts in batches:
            yield pa.array(
                [
                    leaks
                    for chunk in iter_text_chunks(texts)
                    for leaks in index.leaks(chunk)
                ],
                leak_type,
            )

    ship_code_to_executors()
    return arrow_udf(
        search,
        f"array<struct<{', '.join(f'{name}: bigint' for name in _LEAK_FIELDS)}>>",
    )("text")


class PieceIndex:
    """Hash index over the words and segments (pieces) of a block of benchmark items."""

    def __init__(self, items: pa.Table, error_rate: float):
        self._ids = items["item_id"].to_pylist()
        self._words: list[np.ndarray] = []
        self._error_rate = error_rate
        segment_hashes = [np.empty(0, np.uint64)]
        segments = [np.empty((3, 0), np.int64)]
        for chunk in iter_text_chunks(items["text"]):
            concatenated = ConcatenatedTexts(chunk)
            starts, ends, text_indices = concatenated.tokens()
            words, lengths = make_span_hasher(concatenated.codes)(
                starts, ends
            ), np.bincount(text_indices, minlength=len(chunk))
            segment_counts = np.minimum(
                (lengths * error_rate).astype(np.int64) + 1, lengths
            )
            item_idx, segment_idx = expand_ranges(
                np.zeros_like(segment_counts), segment_counts
            )
            segment_starts, segment_ends = (
                i * lengths[item_idx] // segment_counts[item_idx]
                for i in (segment_idx, segment_idx + 1)
            )
            offsets = np.cumsum(lengths) - lengths
            segment_hashes.append(
                make_span_hasher(words)(
                    offsets[item_idx] + segment_starts, offsets[item_idx] + segment_ends
                )
            )
            segments.append(
                np.stack(
                    [
                        len(self._words) + item_idx,
                        segment_starts,
                        segment_ends - segment_starts,
                    ]
                )
            )
            self._words += np.split(words, offsets[1:])
        self._piece_item, self._piece_offset, segment_lengths = np.concatenate(
            segments, axis=1
        )
        self._piece_lengths = np.unique(segment_lengths)
        self._pieces = HashIndex(np.concatenate(segment_hashes))
        self._lengths = np.array([len(words) for words in self._words], np.int64)
        word_to_item = np.repeat(np.arange(len(self._words)), self._lengths)
        self._item_words = HashIndex(
            salt_hashes(
                np.concatenate([np.empty(0, np.uint64), *self._words]), word_to_item
            )
        )

    def leaks(self, texts: list[str]) -> list[list[tuple]]:
        """Return, for each text, the best match of every item found in it."""
        concatenated = ConcatenatedTexts(texts)
        starts, ends, text_indices = concatenated.tokens()
        words = make_span_hasher(concatenated.codes)(starts, ends)
        word_offsets = np.searchsorted(starts, concatenated.bounds).tolist()
        leaks_by_text = [[] for _ in texts]
        for (text_idx, item_idx), candidate_starts in self._piece_hits(
            words, text_indices
        ).items():
            pattern = self._words[item_idx].tolist()
            max_edits = int(len(pattern) * self._error_rate)
            windows = _merge_candidate_windows(
                sorted(candidate_starts),
                len(pattern),
                max_edits,
                word_offsets[text_idx],
                word_offsets[text_idx + 1],
            )
            edits, end = min(
                _shift_match(closest_end(pattern, words[low:high].tolist()), low)
                for low, high in windows
            )
            if edits <= max_edits:
                lookback = words[
                    max(end - len(pattern) - max_edits, word_offsets[text_idx]) : end
                ]
                _, length = closest_end(pattern[::-1], lookback[::-1].tolist())
                span = (
                    starts[end - length] - concatenated.bounds[text_idx],
                    ends[end - 1] - concatenated.bounds[text_idx],
                )
                leaks_by_text[text_idx].append(
                    (self._ids[item_idx], *span, edits, len(pattern))
                )
        return leaks_by_text

    def _piece_hits(
        self, words: np.ndarray, text_indices: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Map each (text, item) pair to the start positions implied by its segment hits, assuming no edits."""
        hits = defaultdict(set)
        hash_spans = make_span_hasher(words)
        for length in self._piece_lengths:
            starts = np.arange(len(words) - length + 1)
            for positions, segment_idx in self._pieces.matches_in_steps(
                hash_spans(starts, starts + length), _HITS_PER_STEP
            ):
                item_indices = self._piece_item[segment_idx]
                candidate_starts = positions - self._piece_offset[segment_idx]
                candidates = np.stack(
                    [text_indices[positions], item_indices, candidate_starts], axis=1
                )
                for text_idx, item_idx, start in candidates[
                    self._are_promising(words, item_indices, candidate_starts)
                ].tolist():
                    hits[text_idx, item_idx].add(start)
        return hits

    def _are_promising(
        self, words: np.ndarray, item_indices: np.ndarray, candidate_starts: np.ndarray
    ) -> np.ndarray:
        """Return a mask that rejects hits whose window shares too few words with the item, ignoring word order."""
        lengths = np.where(
            self._lengths[item_indices] <= _MAX_PREFILTER_LENGTH,
            self._lengths[item_indices],
            0,
        )
        max_edits = (lengths * self._error_rate).astype(np.int64)
        hit_idx, positions = expand_ranges(
            *np.clip(
                [candidate_starts - max_edits, candidate_starts + lengths + max_edits],
                0,
                len(words),
            )
        )
        is_shared = self._item_words.may_hold(
            salt_hashes(words[positions], item_indices[hit_idx])
        )
        return (
            np.bincount(hit_idx[is_shared], minlength=len(item_indices))
            >= lengths - max_edits
        )


def _shift_match(match: tuple[int, int], offset: int) -> tuple[int, int]:
    return match[0], match[1] + offset


def _merge_candidate_windows(
    candidate_starts: list[int], length: int, max_edits: int, first: int, last: int
) -> list[list[int]]:
    """Return windows covering every match near the candidate starts, merged so that no word is checked twice."""
    windows: list[list[int]] = []
    for start in candidate_starts:
        low = max(start - max_edits, first)
        high = min(start + length + max_edits, last)
        if windows and low <= windows[-1][1]:
            windows[-1][1] = high
        else:
            windows.append([low, high])
    return windows


def closest_end(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``text``, and the earliest end of such a span.

    Uses Myers' algorithm: one column of the edit distance matrix is stored as two bit vectors, marking
    the rows with positive and negative vertical deltas.
    """
    word_masks: dict[int, int] = defaultdict(int)
    for row, word in enumerate(pattern):
        word_masks[word] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    best = (distance := len(pattern), 0)
    for end, word in enumerate(text, 1):
        match_mask = word_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best
