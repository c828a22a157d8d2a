"""Importance resampling to select documents similar to a trusted target corpus (Xie et al., 2023).

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's weight
is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking the top k
samples k documents without replacement, with probability proportional to weight.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, log

from billmill.llm.arrays import make_span_hasher
from billmill.llm.rows import (
    add_global_row_number,
    row_key,
    seeded_uniform,
    replicate_rows,
)
from billmill.llm.texts import ConcatenatedTexts, compute_histogram, iter_text_chunks
from billmill.workspace import materialize, ship_code_to_executors


def fit_log_ratios(
    raw: DataFrame, target: DataFrame, bucket_bits: int = 14
) -> np.ndarray:
    """Compute the log probability ratio of ``target`` to ``raw`` for each n-gram bucket, using all texts.

    The target model is smoothed with an average of one pseudocount per bucket, following the raw
    distribution. This shrinks the log ratios towards zero for a small target; an empty one gives all zeros.
    """
    num_buckets = 1 << bucket_bits
    raw_counts, target_counts = (
        compute_histogram(
            docs, lambda texts: _hash_ngrams(texts, bucket_bits)[0], num_buckets
        )
        for docs in (raw, target)
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    return np.log(
        (target_counts / raw_probs + num_buckets) / (target_counts.sum() + num_buckets)
    )


def log_weight(log_ratios: np.ndarray) -> Column:
    """Return the sum of the log ratios over all n-grams in ``text``, or null if the text is null or blank."""
    bucket_bits = len(log_ratios).bit_length() - 1

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        weights = []
        for chunk in iter_text_chunks(texts):
            buckets, text_indices = _hash_ngrams(ConcatenatedTexts(chunk), bucket_bits)
            sums = np.bincount(text_indices, log_ratios[buckets], len(chunk))
            weights.append(
                pa.array(
                    sums,
                    pa.float64(),
                    mask=np.bincount(text_indices, minlength=len(chunk)) == 0,
                )
            )
        return pa.chunked_array(weights, pa.float64()).combine_chunks()

    ship_code_to_executors()
    return arrow_udf(compute_log_weights, "double")("text")


def sample_documents(
    docs: DataFrame, log_ratios: np.ndarray, share: float, seed: int = 0
) -> DataFrame:
    """Flag a fraction ``share`` of the rows, rounded to a whole number, using Gumbel top-k sampling.

    Returns ``doc_id``, ``log_weight``, ``draw`` (zero-based rank), ``selected`` and ``row_key`` for every row.
    Null and blank texts have a null weight and rank last. Duplicate rows get consecutive ranks, and
    empty input yields an empty DataFrame.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be from 0 to 1")
    weighted = docs.select(
        "doc_id",
        log_weight(log_ratios).alias("log_weight"),
        row_key("text").alias("row_key"),
    )
    gumbel = -log(-log(seeded_uniform(seed, "row_key")))
    order = [
        (col("log_weight") + gumbel).desc_nulls_last(),
        gumbel.desc(),
        col("row_key"),
    ]
    ranked, num_rows = add_global_row_number(
        materialize(weighted, "weights"), order, "draw"
    )
    selected = col("draw") < round(share * num_rows)
    return ranked.select(
        "doc_id", "log_weight", "draw", selected.alias("selected"), "row_key"
    )


def resample(
    docs: DataFrame, target: DataFrame, share: float, seed: int = 0
) -> DataFrame:
    """Return the rows that :func:`sample_documents` selects to resemble ``target``, preserving all columns."""
    ranked = sample_documents(docs, fit_log_ratios(docs, target), share, seed)
    return replicate_rows(
        docs,
        row_key("text"),
        ranked,
        ranked.filter("selected").withColumn("copies", lit(1)),
    )


def _hash_ngrams(
    texts: ConcatenatedTexts, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram. A run of punctuation counts as a token."""
    starts, ends, text_indices = texts.tokens(symbols=True)
    unigrams = make_span_hasher(texts.codes)(starts, ends)
    bigram_starts = np.flatnonzero(text_indices[1:] == text_indices[:-1])
    hashes = np.concatenate(
        [unigrams, make_span_hasher(unigrams)(bigram_starts, bigram_starts + 2)]
    )
    return (hashes >> (64 - bucket_bits)).view(np.int64), np.concatenate(
        [text_indices, text_indices[bigram_starts]]
    )
