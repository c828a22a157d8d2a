"""Convert text columns to code point arrays for vectorised tokenisation of many documents at once."""

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billmill.workspace import ship_code_to_executors

# Approximate chunk size in characters. A longer text is never split across chunks.
CHUNK_CHARACTERS = 1 << 17

SPACE, SYMBOL, DIGIT, LETTER, IDEOGRAPH = range(5)


def _classify_char(character: str) -> int:
    if character.isspace():
        return SPACE
    if character.isalpha() or unicodedata.category(character).startswith("M"):
        return IDEOGRAPH if "\u3040" <= character <= "\u9fff" else LETTER
    return DIGIT if character.isalnum() else SYMBOL


# Characters outside the Basic Multilingual Plane, notably emoji, are treated as symbols.
_CHAR_CLASSES = np.array(
    [_classify_char(chr(code)) for code in range(0x10000)], np.uint8
)


def iter_text_chunks(column: pa.Array) -> Iterator[list[str]]:
    """Yield the column's texts in chunks, in order. Nulls become empty strings, and invalid UTF-8 is replaced."""
    chunk, size = [], 0
    for value in column.cast(pa.large_binary()):
        chunk.append((value.as_py() or b"").decode(errors="replace"))
        size += len(chunk[-1]) + 1
        if size >= CHUNK_CHARACTERS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


class ConcatenatedTexts:
    """Lowercased texts, concatenated with a newline before and after each."""

    def __init__(self, texts: list[str]):
        # Dotted capital I is the only letter that gets longer when lowercased, which would shift offsets.
        self.text = "\n".join(
            ["", *(text.replace("İ", "i").lower() for text in texts), ""]
        )
        self.codes = np.frombuffer(self.text.encode("utf-32-le"), np.uint32)
        self.kinds = _CHAR_CLASSES.take(self.codes, mode="clip")
        self.bounds = np.cumsum([1, *(len(text) + 1 for text in texts)])

    def tokens(
        self, symbols: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, end offset and text index of each token.

        A token is an alphanumeric run, a single ideograph or, if ``symbols`` is true, a run of symbols.
        """
        char_classes = self.kinds + (self.kinds == DIGIT)
        boundaries = (
            np.flatnonzero(
                (char_classes[1:] != char_classes[:-1])
                | (char_classes[1:] == IDEOGRAPH)
            )
            + 1
        )
        token_indices = np.flatnonzero(
            char_classes[boundaries[:-1]] >= (SYMBOL if symbols else LETTER)
        )
        starts = boundaries[token_indices]
        ends = boundaries[token_indices + 1]
        tokens_per_text = np.diff(np.searchsorted(starts, self.bounds))
        return starts, ends, np.repeat(np.arange(len(tokens_per_text)), tokens_per_text)


def compute_histogram(
    docs: DataFrame,
    extract_bins: Callable[[ConcatenatedTexts], np.ndarray],
    num_bins: int,
) -> np.ndarray:
    """Count how often ``extract_bins`` returns each bin index below ``num_bins`` across all texts.

    Counts are pre-aggregated per partition, and the result size is independent of the corpus size.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_bins, np.int64)
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                np.add.at(counts, extract_bins(ConcatenatedTexts(chunk)), 1)
        nonzero_bins = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_bins, "count": counts[nonzero_bins]})

    ship_code_to_executors()
    partial_counts = docs.select("text").mapInArrow(
        count_partition, "cell bigint, count bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(
        totals["cell"].to_numpy(), totals["count"].to_numpy(), num_bins
    ).astype(float)
