"""Restore words obfuscated by leetspeak, spacing or repeated letters.

Obfuscation is modelled as a noisy channel. Each suspicious span is expanded into a lattice of candidate
decodings, and the Viterbi algorithm finds the one that minimizes the sum of the channel cost and the
cost under a character language model. That model is trained on the whole corpus, so it covers the
languages the corpus contains. Costs are negative natural log probabilities.
"""

import heapq
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from string import ascii_lowercase

import numpy as np
from pyspark.sql import DataFrame

from billmill.llm.arrays import expand_ranges
from billmill.llm.texts import (
    DIGIT,
    LETTER,
    SPACE,
    ConcatenatedTexts,
    compute_histogram,
)

# Maps each leetspeak sequence to the letters it can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "<": "c",
    "#": "h",
    "€": "e",
    "£": "l",
    "¡": "i",
    "()": "o",
    "/\\": "a",
    "\\/": "v",
    "|)": "d",
    "|<": "k",
    "|-|": "h",
    "|_|": "u",
    "|\\|": "n",
    "|\\/|": "m",
}
MASK_CHAR = "*"
FILLER_CHARS = ".,-_~^/\\:="

# Channel costs. A homoglyph or mask signals obfuscation, so it is rarely literal in a suspicious span.
# A separator that follows every letter is dropped at no cost, and only occasionally marks a word boundary.
HOMOGLYPH_COST = 1.0
MASK_COST = 3.0
SPACING_COST = 3.0
REPEAT_COST = 1.5
LITERAL_COST = 0.5
SUSPICIOUS_LITERAL_COST = 5.0
SPELLED_BOUNDARY_COST = 2.5

# A space or doubled letter is suspicious if its language model cost exceeds this threshold.
SURPRISAL_THRESHOLD = 7.0

# Maximum number of states kept per step. Only runs of masked letters ever exceed it.
BEAM_WIDTH = 48

# The model predicts one of 32 symbols from the previous three in the same word: 0 is the word
# boundary, 1 to 26 are a to z, and all other letters share the remaining symbols.
SYMBOL_BITS = 5
NGRAM_ORDER = 4
_NUM_SYMBOLS = 1 << SYMBOL_BITS
_NUM_CONTEXTS = _NUM_SYMBOLS ** (NGRAM_ORDER - 1)


def count_ngrams(docs: DataFrame) -> np.ndarray:
    """Count the occurrences of each character 4-gram across all texts."""
    return compute_histogram(docs, _ngram_ids, _NUM_SYMBOLS**NGRAM_ORDER)


def count_word_ngrams(
    docs: DataFrame,
    find_words: Callable[[ConcatenatedTexts], tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Like :func:`count_ngrams`, but restricted to the (starts, ends) spans returned by ``find_words``."""

    def get_word_ngram_ids(texts: ConcatenatedTexts) -> np.ndarray:
        starts, ends = find_words(texts)
        return _ngram_ids(texts)[expand_ranges(starts, ends + 1)[1]]

    return compute_histogram(docs, get_word_ngram_ids, _NUM_SYMBOLS**NGRAM_ORDER)


def character_costs(counts: np.ndarray) -> np.ndarray:
    """Convert character 4-gram counts to costs using Witten-Bell interpolation."""
    counts = np.append(0, counts[1:])
    probabilities = np.full((1, _NUM_SYMBOLS), 1 / _NUM_SYMBOLS)
    for order in range(NGRAM_ORDER):
        order_counts = counts.reshape(-1, _NUM_SYMBOLS**order, _NUM_SYMBOLS).sum(axis=0)
        num_continuations = np.maximum((order_counts > 0).sum(axis=1, keepdims=True), 1)
        backoff_probs = np.tile(
            probabilities, (len(order_counts) // len(probabilities), 1)
        )
        probabilities = (order_counts + num_continuations * backoff_probs) / (
            order_counts.sum(axis=1, keepdims=True) + num_continuations
        )
    costs = -np.log(probabilities).astype(np.float32).ravel()
    # Consecutive spaces and punctuation count as a single boundary.
    costs[0] = 0
    return costs


def _encode_letter(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27 + ord(letter) % 5


_LETTER_SYMBOLS = np.array(
    [_encode_letter(chr(code)) for code in range(0x10000)], np.uint8
)


def _ngram_ids(texts: ConcatenatedTexts) -> np.ndarray:
    """Return the ID of the 4-gram ending at each character."""
    symbols = (
        _LETTER_SYMBOLS.take(texts.codes, mode="clip") * (texts.kinds == LETTER)
    ).astype(np.int32)
    ngram_ids = symbols.copy()
    in_word = symbols[:-1] > 0
    for _ in range(NGRAM_ORDER - 1):
        ngram_ids[1:] = (ngram_ids[:-1] * in_word << SYMBOL_BITS) | symbols[1:]
    return ngram_ids


def _build_char_lookup(characters: str) -> np.ndarray:
    """Build a boolean lookup table for ``characters``, indexed by code point. The last entry is always false."""
    codes = [ord(character) for character in characters]
    return np.isin(np.arange(max(codes) + 2), codes)


_IS_OBFUSCATION_CHAR = _build_char_lookup(
    "".join(HOMOGLYPHS) + MASK_CHAR + FILLER_CHARS
)
_IS_OBFUSCATED_ENDING = _build_char_lookup("0123456789@$€£+|*#")

_SEPARATOR = rf"[\s{re.escape(FILLER_CHARS)}]"
_GAP = re.compile(rf"(?<!{_SEPARATOR}){_SEPARATOR}+|(?!{_SEPARATOR})\W")
_RUN = re.compile(r"(?s)(.)\1*+")


class Deobfuscator:
    """Deobfuscates texts using the character language model returned by :func:`character_costs`."""

    def __init__(self, costs: np.ndarray):
        self._costs = costs
        self._remembered = lru_cache(maxsize=100_000)(self.decode)

    def restore(self, texts: list[str]) -> list[str]:
        """Lowercase the texts and replace each suspicious span with its most likely decoding."""
        concatenated = ConcatenatedTexts(texts)
        starts, ends = self._suspects(concatenated)
        parts_by_text = [[] for _ in texts]
        cursors = concatenated.bounds[:-1].tolist()
        text_ids = np.searchsorted(concatenated.bounds, starts, side="right") - 1
        for text_id, start, end in zip(
            text_ids.tolist(), starts.tolist(), ends.tolist()
        ):
            decode = self._remembered if end - start <= 64 else self.decode
            parts_by_text[text_id] += [
                concatenated.text[cursors[text_id] : start],
                decode(concatenated.text[start:end]),
            ]
            cursors[text_id] = end
        return [
            "".join(parts) + concatenated.text[cursor : end - 1]
            for parts, cursor, end in zip(
                parts_by_text, cursors, concatenated.bounds[1:]
            )
        ]

    def _suspects(self, texts: ConcatenatedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of words, or runs of word fragments, that look obfuscated."""
        ngram_ids = _ngram_ids(texts)
        costs = self._costs[ngram_ids]
        starts, ends = (
            (np.flatnonzero(np.diff(texts.kinds == SPACE)) + 1).reshape(-1, 2).T
        )
        if not len(starts):
            return starts, ends
        is_suspicious = np.zeros(len(starts), bool)
        is_suspicious[
            np.searchsorted(
                ends,
                np.flatnonzero(
                    _flag_obfuscated_chars(texts, costs > SURPRISAL_THRESHOLD)
                ),
            )
        ] = True

        # Adjacent fragments are decoded together if they look like a split word, or if both are short.
        # Short fragments are only suspicious on their own when three in a row are single characters.
        has_next = np.ones(len(starts), bool)
        has_next[np.searchsorted(starts, texts.bounds) - 1] = False
        is_letter = texts.kinds == LETTER
        next_starts = _lookahead(starts, 1)
        is_split = (
            np.maximum(costs[ends], self._saving(ngram_ids, costs, ends, next_starts))
            > SURPRISAL_THRESHOLD
        )
        is_split &= has_next & is_letter[ends - 1] & is_letter[next_starts]
        widths = np.add.reduceat(texts.kinds >= DIGIT, starts, dtype=np.int32)
        widths = np.maximum(widths, _lookahead(widths, 1))
        is_short = has_next & (widths <= 2)
        is_single_char = has_next & (widths <= 1)
        is_spelled_out = (
            is_single_char
            & (_lookahead(is_single_char, 1) | _lookahead(is_single_char, -1))
            & (is_letter[starts] | is_letter[next_starts])
        )

        last_fragments = np.flatnonzero(~(is_split | is_short))
        span_ids = np.unique(
            np.searchsorted(
                last_fragments,
                np.flatnonzero(is_suspicious | is_split | is_spelled_out),
            )
        )
        return (
            starts[np.append(0, last_fragments + 1)[span_ids]],
            ends[last_fragments[span_ids]],
        )

    def _saving(
        self,
        ngram_ids: np.ndarray,
        costs: np.ndarray,
        ends: np.ndarray,
        next_starts: np.ndarray,
    ) -> np.ndarray:
        """Return the language model cost saved by joining each word with the one at ``next_starts``.

        Unjoined character costs are capped at ``SURPRISAL_THRESHOLD`` to avoid joining all words of unknown languages.
        """
        savings = costs[ends]
        joined_ids = ngram_ids[ends - 1]
        in_word = True
        for offset in range(NGRAM_ORDER - 1):
            symbols = ngram_ids.take(next_starts + offset, mode="clip") & (
                _NUM_SYMBOLS - 1
            )
            joined_ids = (joined_ids & (_NUM_CONTEXTS - 1)) << SYMBOL_BITS | symbols
            unjoined_costs = np.minimum(
                costs.take(next_starts + offset, mode="clip"), SURPRISAL_THRESHOLD
            )
            savings = savings + in_word * (unjoined_costs - self._costs[joined_ids])
            in_word &= symbols > 0
        return savings

    def decode(self, text: str) -> str:
        """Return the lowest-cost decoding of a lowercase span. Each Viterbi state is a language model context."""
        get_cost = self._costs.item
        lattice: dict[int, dict[int, tuple]] = {0: {0: (0.0, None)}}
        for position in range(len(text)):
            if position not in lattice:
                continue
            states = lattice.pop(position).items()
            if len(states) > BEAM_WIDTH:
                states = heapq.nsmallest(
                    BEAM_WIDTH, states, key=lambda state: state[1][0]
                )
            for length, decoded, channel_cost in _lattice_arcs(text, position):
                next_states = lattice.setdefault(position + length, {})
                symbols = (
                    list(map(_encode_letter, decoded))
                    if decoded.isalpha()
                    else [0] * bool(decoded)
                )
                for context, (cost, backpointer) in states:
                    cost += channel_cost
                    for symbol in symbols:
                        ngram_id = context << SYMBOL_BITS | symbol
                        context, cost = (
                            ngram_id % _NUM_CONTEXTS if symbol else 0
                        ), cost + get_cost(ngram_id)
                    if context not in next_states or cost < next_states[context][0]:
                        next_states[context] = (cost, (decoded, backpointer))

        final_states = lattice[len(text)]
        _, backpointer = final_states[
            min(
                final_states,
                key=lambda context: final_states[context][0]
                + get_cost(context << SYMBOL_BITS),
            )
        ]
        reversed_parts = []
        while backpointer:
            decoded, backpointer = backpointer
            reversed_parts.append(decoded)
        return "".join(reversed(reversed_parts))


def _lookahead(values: np.ndarray, steps: int) -> np.ndarray:
    return np.roll(values, -steps)


def _flag_obfuscated_chars(
    texts: ConcatenatedTexts, is_high_surprisal: np.ndarray
) -> np.ndarray:
    """Return a mask of obfuscation symbols adjacent to a letter and of unusually repeated letters."""
    is_letter = texts.kinds == LETTER
    is_repeated = texts.codes == _lookahead(texts.codes, 1)
    before_letter = _IS_OBFUSCATION_CHAR.take(texts.codes, mode="clip") & _lookahead(
        is_letter, 1
    )
    after_letter = _IS_OBFUSCATED_ENDING.take(texts.codes, mode="clip") & _lookahead(
        is_letter, -1
    )
    is_doubled = is_repeated & is_letter
    return (
        before_letter
        | after_letter
        | is_doubled
        & (
            _lookahead(is_doubled | is_high_surprisal, 1)
            | _lookahead(is_high_surprisal, 2)
        )
    )


def _lattice_arcs(text: str, position: int) -> Iterator[tuple[int, str, float]]:
    """Yield the lattice arcs leaving ``position`` as (characters consumed, decoded text, channel cost)."""
    character = text[position]
    if character.isalpha():
        yield from _repeated_char_arcs(
            character, len(_RUN.match(text, position)[0]), 0.0
        )
        return

    gap = _GAP.match(text, position)
    is_inner_gap = gap is not None and 0 < position and gap.end() < len(text)
    is_spelled_out = is_inner_gap and _separates_single_characters(gap)
    if is_inner_gap:
        yield len(gap[0]), "", 0.0 if is_spelled_out else SPACING_COST

    if character in HOMOGLYPHS:
        run = _RUN.match(text, position)[0]
        yield len(run), run, SUSPICIOUS_LITERAL_COST
        for letter in HOMOGLYPHS[character]:
            yield from _repeated_char_arcs(letter, len(run), HOMOGLYPH_COST)
    elif character == MASK_CHAR:
        yield 1, MASK_CHAR, (
            0.0 if text.endswith(MASK_CHAR, 0, position) else SUSPICIOUS_LITERAL_COST
        )
        yield from ((1, letter, MASK_COST) for letter in ascii_lowercase)
    else:
        yield 1, character, (
            SPELLED_BOUNDARY_COST if is_spelled_out else LITERAL_COST if gap else 0.0
        )
    for length in range(2, min(4, len(text) - position) + 1):
        for letter in HOMOGLYPHS.get(text[position : position + length], ""):
            yield length, letter, HOMOGLYPH_COST


def _repeated_char_arcs(
    letter: str, length: int, cost: float
) -> Iterator[tuple[int, str, float]]:
    """Yield arcs that consume a whole run of one character and decode it as up to three copies of ``letter``."""
    max_repeats = min(length, 3)
    for repeats in range(1, max_repeats + 1):
        yield length, letter * repeats, cost + REPEAT_COST * (max_repeats - repeats)


def _separates_single_characters(gap: re.Match) -> bool:
    """Return whether the gap separates two single characters and repeats on the other side of either one."""
    text = gap.string
    before = gap.start() - 1
    after = gap.end() + 1
    if text[before - 1 : before].isalnum() or text[after : after + 1].isalnum():
        return False
    return text.endswith(gap[0], 0, before) or text.startswith(gap[0], after)
