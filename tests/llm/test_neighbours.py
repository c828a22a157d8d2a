"""Tests for nearest-neighbour search with multi-index hashing, checked against brute force."""

import math
from dataclasses import replace

import numpy as np
import pytest

from billmill.llm.multi_index import MultiIndex, Quantiser
from billmill.llm.neighbours import build_index, measure_recall, find_nearest_neighbours
from billmill.llm.queries import nearest_vectors
from tests.llm.support import with_clashing_columns
from tests.support import read_rows, values


def create_embeddings_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")


@pytest.mark.parametrize("count", [0, 1, 40, 3000])
@pytest.mark.parametrize("radius", [0, 3, 11, 27, 64])
def test_radius_search_matches_brute_force(count, radius):
    rng = np.random.default_rng(radius)
    bits = rng.random((count + 5, 64)) < rng.random((count + 5, 1)) ** 3
    codes = np.packbits(bits, axis=1).view(np.uint64).ravel()
    index = MultiIndex(codes[5:], radius)
    for code in codes[:20]:
        assert np.array_equal(
            index.within_radius(code),
            np.flatnonzero(np.bitwise_count(codes[5:] ^ code) <= radius),
        )


def test_learned_rotation_is_orthonormal_and_reduces_quantisation_error():
    sample = np.random.default_rng(0).normal(size=(500, 80)) * np.linspace(0.1, 2, 80)
    initial, trained = (Quantiser.fit(sample, seed=0, steps=steps) for steps in (0, 30))
    assert trained.rotation.T @ trained.rotation == pytest.approx(np.eye(64), abs=1e-9)
    assert (
        np.abs(sample @ trained.rotation).sum()
        > 1.05 * np.abs(sample @ initial.rotation).sum()
    )


def test_sample_embeddings_meet_recall_target_with_exact_scores(spark, large_dir):
    rows = sorted(read_rows(large_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    similarities = (
        vectors @ vectors.T / np.outer(*[np.linalg.norm(vectors, axis=1)] * 2)
    )
    query_ids = range(0, len(rows), 50)
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-similarities[query_id])[1:6]
    }
    neighbours = nearest_vectors(spark, large_dir).collect()
    assert [(row.query_id, row.rank) for row in neighbours] == [
        (n, rank) for n in query_ids for rank in range(1, 6)
    ]
    assert (
        max(
            abs(row.score - similarities[row.query_id, row.vec_id])
            for row in neighbours
        )
        < 1e-12
    )
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in neighbours}
    ) >= 0.9 * len(ground_truth)


def test_clustered_vectors_across_blocks_meet_recall_target_with_small_radius(spark):
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(60, 32)), 10, axis=0) + 0.1 * rng.normal(
        size=(600, 32)
    )
    embeddings = create_embeddings_df(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings, block_rows=150)
    assert index.radius < 10 and measure_recall(index, embeddings) >= 0.9


def test_search_skips_invalid_vectors_breaks_ties_by_lowest_id_and_expands_radius(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2e300, 0.0]),
        (2, [3e-300, 0.0]),
        (2, [3e-300, 0.0]),
        (1, [-1.0, 0.0]),
    ]
    embeddings = with_clashing_columns(
        create_embeddings_df(
            spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
        )
    )
    neighbours = find_nearest_neighbours(
        replace(build_index(embeddings), radius=30),
        embeddings.filter("vec_id = 0 OR vec_id >= 10"),
    )
    assert values(neighbours) == [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, -1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    assert (
        find_nearest_neighbours(
            build_index(create_embeddings_df(spark, rows)),
            create_embeddings_df(spark, rows),
        ).collect()
        == []
    )
