"""Tests for mixing sources according to target weights."""

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from billmill.llm.mixing import fit_budget, mix_sources, plan_mix, assign_cyclic_weights
from billmill.llm.queries import source_mix
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import read_rows, values


def create_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def get_sampled_by_source(plan):
    sampled_sizes = Counter()
    for row in plan:
        sampled_sizes[row.source] += row.size * row.copies
    return sampled_sizes


@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 4), min_size=1, max_size=4),
    st.integers(0, 400),
)
def test_fit_budget_matches_brute_force_for_small_budgets(histogram, budget):
    lengths, counts = np.array(sorted(histogram.items())).T
    budget = min(budget, lengths @ counts)
    quota = fit_budget(lengths, counts, budget)
    min_error = min(
        abs(lengths @ candidate - budget)
        for candidate in product(*(range(count + 1) for count in counts))
    )
    assert ((0 <= quota) & (quota <= counts)).all() and abs(
        lengths @ quota - budget
    ) == min_error


def test_fit_budget_meets_large_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 3001)
    counts = 10**10 // lengths
    quota = fit_budget(lengths, counts, budget := int(lengths @ counts) // 3)
    assert lengths @ quota == budget and np.abs(quota / counts - 1 / 3).max() < 0.001


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    docs = create_documents_df(
        spark,
        [
            (n, "x", source)
            for n, source in enumerate(["b", None, "\U0001f600", "Z", "Ａ", "b"])
        ],
    )
    assert dict(values(assign_cyclic_weights(docs, (5, 2, 1)))) == {
        "Z": 5,
        "b": 2,
        "Ａ": 1,
        "\U0001f600": 5,
        None: 2,
    }


def test_redistributes_shortfall_until_no_source_exceeds_its_cap(spark):
    doc_counts = {"tiny": 1, "small": 12, "large": 87}
    docs = create_documents_df(
        spark,
        [
            (n, "w " * 10, source)
            for n, source in enumerate(Counter(doc_counts).elements())
        ],
    )
    plan = plan_mix(
        docs, create_weights_df(spark, tiny=5.0, small=2.0, large=1.0)
    ).collect()
    assert (
        {row.source: row.target for row in plan}
        == get_sampled_by_source(plan)
        == {"tiny": 30, "small": 360, "large": 610}
    )
    assert {row.copies for row in plan if row.source == "large"} == {0, 1}


def test_sampling_depends_on_seed_not_partitioning(spark):
    rng = Random(1)
    docs = create_documents_df(
        spark, [(n, generate_text(rng, rng.randint(1, 9))) for n in range(300)]
    )

    def get_copy_counts(df, seed):
        return values(
            plan_mix(
                df, create_weights_df(spark, web=1.0), budget_share=0.5, seed=seed
            ),
            "doc_id",
            "copies",
        )

    assert (
        get_copy_counts(docs, 0)
        == get_copy_counts(docs.repartition(7), 0)
        != get_copy_counts(docs, 1)
    )


def test_plan_covers_each_edge_case_row_and_mix_matches_plan(spark):
    docs = with_clashing_columns(
        create_documents_df(
            spark,
            EDGE_CASE_ROWS[:-1] + [(1, "x y", "copies")] * 7 + [(2, "z", "unlisted")],
        )
    )
    weights = create_weights_df(spark, web=1.0, books=1.0, copies=0.5)
    plan = plan_mix(docs, weights).collect()
    assert len(plan) == docs.count()
    assert all(
        row.copies == 0 for row in plan if row.size == 0 or row.source == "unlisted"
    )
    assert get_sampled_by_source(plan)["copies"] == 8

    mixed = mix_sources(docs, weights)
    assert_columns_preserved(mixed, docs)
    assert Counter(values(mixed, "doc_id")) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [])
    assert mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1))).collect() == []


def test_sample_corpus_mix_minimises_deviation_from_source_targets(spark, sample_dir):
    plan = source_mix(spark, sample_dir).collect()
    sizes = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_rows(sample_dir, "documents")
    }
    targets = {row.source: row.target for row in plan}
    assert {row.doc_id: row.size for row in plan} == sizes
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(row.taken <= 3 * row.size for row in plan)
    for source, sampled_size in get_sampled_by_source(plan).items():
        subset_sums = {0}
        for size in (row.size for row in plan if row.source == source):
            subset_sums |= {total + size for total in subset_sums}
        epoch_remainder = round(targets[source]) % max(subset_sums)
        assert abs(sampled_size - round(targets[source])) == min(
            abs(total - epoch_remainder) for total in subset_sums
        )
