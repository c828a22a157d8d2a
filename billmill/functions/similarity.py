"""Edit similarity for names, with cheap lower bounds that avoid most distance computations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bitwise_not,
    call_function,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    split,
    struct,
    substr,
    transform,
    when,
)

from billmill.functions.columns import ColumnOrName

BIGRAM_SIGNATURE_FIELDS = ("low", "high")


def edit_similarity(distance: Column, max_length: Column) -> Column:
    """Convert an edit distance to a score from 0 to 100 (identical), normalized by the longer string's length."""
    return when(max_length > 0, 100 * (1 - distance / max_length)).otherwise(0.0)


def char_signature(text: ColumnOrName) -> Column:
    """Build a 64-bit mask of which of 32 character buckets occur at least once (low bits) or twice (high bits)."""

    def add_char(acc: Column, char: Column) -> Column:
        bucket_bit = call_function(
            "shiftleft", lit(1).cast("bigint"), F.ascii(char) % 32
        )
        return acc.bitwiseOR(bucket_bit).bitwiseOR(
            shiftleft(acc.bitwiseAND(bucket_bit), 32)
        )

    return aggregate(split(text, ""), lit(0).cast("bigint"), add_char)


def edit_distance_lower_bound(
    signature: Column, length: Column, other_signature: Column, other_length: Column
) -> Column:
    """Compute a lower bound on the Levenshtein distance between two non-empty strings.

    Each bit set in only one signature represents a character with no match in the other string.
    The distance is at least the longer length minus the maximum number of matching characters.
    """
    max_matches = least(
        length - bit_count(signature.bitwiseAND(bitwise_not(other_signature))),
        other_length - bit_count(other_signature.bitwiseAND(bitwise_not(signature))),
    )
    return greatest(length, other_length) - max_matches


def bigram_signature(text: ColumnOrName) -> Column:
    """Build a 128-bit mask of hashed character bigrams, stored as a struct of two bigints."""
    starts = sequence(lit(1), greatest(F.length(text) - 1, lit(1)))
    hashes = transform(
        starts, lambda start: pmod(F.hash(substr(text, start, lit(2))), lit(128))
    )

    def build_word(word_index: int) -> Column:
        def set_bit(acc: Column, bit_index: Column) -> Column:
            in_word = (shiftright(bit_index, 6) == word_index).cast("bigint")
            return acc.bitwiseOR(call_function("shiftleft", in_word, bit_index % 64))

        return aggregate(hashes, lit(0).cast("bigint"), set_bit)

    return struct(
        *(
            build_word(word_index).alias(field)
            for word_index, field in enumerate(BIGRAM_SIGNATURE_FIELDS)
        )
    )


def bigram_edit_distance_lower_bound(
    signature: Column, other_signature: Column
) -> Column:
    """Compute an order-sensitive lower bound on edit distance, given that one edit changes at most two bigrams."""

    def count_exclusive_bits(left: Column, right: Column) -> Column:
        low, high = (
            bit_count(left[field].bitwiseAND(bitwise_not(right[field])))
            for field in BIGRAM_SIGNATURE_FIELDS
        )
        return low + high

    return (
        greatest(
            count_exclusive_bits(signature, other_signature),
            count_exclusive_bits(other_signature, signature),
        )
        / 2
    )
