"""Tests for importance resampling."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from billmill.llm.importance import (
    sample_documents,
    fit_log_ratios,
    log_weight,
    resample,
)
from billmill.llm.labelled import is_held_out
from billmill.llm.queries import quality_selection
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_documents_df,
    with_clashing_columns,
)
from tests.support import read_rows, values


def reference_ngram_counts(*texts):
    tokenised = [re.findall(r"\w+|[^\w\s]+", text.lower()) for text in texts]
    return Counter(
        ngram for tokens in tokenised for ngram in (*tokens, *zip(tokens, tokens[1:]))
    )


def test_log_weight_matches_reference_ngram_likelihood_ratio(spark):
    raw = ["The cat sat.", "buy now!!! buy now!!!", "the dog sat"]
    target = ["the cat sat on the mat."]
    num_buckets = 2**20
    raw_counts = reference_ngram_counts(*raw)
    target_counts = reference_ngram_counts(*target)

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        return math.log(
            (target_counts[ngram] + num_buckets * raw_prob)
            / (target_counts.total() + num_buckets)
            / raw_prob
        )

    docs = create_documents_df(spark, enumerate(raw))
    result = docs.select(
        "doc_id",
        log_weight(
            fit_log_ratios(docs, create_documents_df(spark, enumerate(target)), 20)
        ),
    )
    expected = [
        sum(map(log_ratio, reference_ngram_counts(text).elements())) for text in raw
    ]
    assert [weight for _, weight in values(result)] == pytest.approx(expected)


def test_samples_documents_in_proportion_to_weight(spark):
    docs = create_documents_df(
        spark, [(n, "one" if n % 2 else "two words") for n in range(20_000)]
    )
    # One word yields one n-gram and two words yield three, so the longer texts get 3x the weight.
    sampled = values(
        sample_documents(docs, np.full(16, math.log(3) / 2), share=0.05).filter(
            "selected"
        ),
        "doc_id",
        "draw",
    )
    assert sorted(rank for _, rank in sampled) == list(range(1000))
    assert sum(doc_id % 2 == 0 for doc_id, _ in sampled) == pytest.approx(750, abs=45)


def test_sampling_ranks_blank_texts_last_and_is_independent_of_partitioning(spark):
    docs = with_clashing_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    log_ratios = fit_log_ratios(docs, create_documents_df(spark, []))
    samples = (sample_documents(df, log_ratios, 0.5) for df in (docs, docs.coalesce(1)))
    baseline, coalesced = (
        values(sample, "draw", "doc_id", "log_weight") for sample in samples
    )
    assert (
        baseline == coalesced
        and [weight for _, _, weight in baseline] == [0.0] * 7 + [None] * 4
    )


def test_resample_preserves_columns_and_samples_duplicate_rows_individually(spark):
    docs = with_clashing_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    sampled = resample(
        docs, create_documents_df(spark, [(1, "the same row twice")]), share=0.1
    )
    assert_columns_preserved(sampled, docs)
    assert values(sampled, "doc_id") == [9004]
    assert resample(create_documents_df(spark, []), docs, share=0.5).collect() == []


def test_selects_high_quality_and_rejects_low_quality_held_out_documents(
    spark, large_dir
):
    quality_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(large_dir, "labels")
    }
    rows = quality_selection(spark, large_dir).filter(is_held_out()).collect()
    selection_rates = [
        np.mean(
            [row.selected for row in rows if quality_labels.get(row.doc_id) == label]
        )
        for label in (0, 1)
    ]
    assert selection_rates[0] < 0.1 and selection_rates[1] > 0.97
