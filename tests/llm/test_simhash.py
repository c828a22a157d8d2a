"""Tests for SimHash near-duplicate detection against brute-force reference implementations."""

from random import Random

import numpy as np
import pytest
import xxhash

from billmill.llm import simhash
from billmill.llm.bk_tree import BKTree
from billmill.llm.queries import near_duplicates
from billmill.operators.graphs import find_connected_components
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import read_rows, values


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(fingerprints, radius):
    """Map each key in ``fingerprints`` to the smallest key in its connected component."""
    component_ids = {}
    for root in sorted(fingerprints):
        queue = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        for key in queue:
            for other_key, fingerprint in fingerprints.items():
                if (
                    other_key not in component_ids
                    and ((fingerprints[key] ^ fingerprint) % 2**64).bit_count()
                    <= radius
                ):
                    component_ids[other_key] = root
                    queue.append(other_key)
    return component_ids


def generate_clustered_fingerprints(count, seed):
    """Generate clustered fingerprints, each either random or an earlier one with up to four bits flipped."""
    rng, fingerprints = Random(seed), [0]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(
            rng.getrandbits(64)
            if rng.random() < 0.1
            else rng.choice(fingerprints) ^ flip_mask
        )
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("radius", [0, 2, 7])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = generate_clustered_fingerprints(600, seed=radius)
    tree = BKTree.build(fingerprints[::2])
    probes = fingerprints[::3]
    actual = sorted(
        pair for level in tree.search(probes, radius) for pair in zip(*level)
    )
    assert actual == sorted(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ tree.values) <= radius))
    )


@pytest.mark.parametrize("broadcast_nodes", [0, simhash.BROADCAST_NODES])
def test_oversized_shards_preserve_components_with_broadcast_or_shuffled_trees(
    spark, monkeypatch, broadcast_nodes
):
    monkeypatch.setattr(simhash, "BROADCAST_NODES", broadcast_nodes)
    fingerprints = generate_clustered_fingerprints(500, seed=1).view(np.int64).tolist()
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    component_ids = dict(
        values(
            find_connected_components(
                simhash.build_hamming_edges(
                    df, len(fingerprints), radius=2, tree_size=16
                )
            )
        )
    )
    assert {
        value: component_ids.get(value, value) for value in fingerprints
    } == reference_connected_components(dict(zip(fingerprints, fingerprints)), 2)


def test_reshards_fingerprints_that_all_collide_on_one_mask(spark):
    unmasked_bits = ~simhash._extend_masks(0, 2, shards=1)[0]
    df = spark.range(20_000).selectExpr(
        f"xxhash64(id) & {unmasked_bits} AS fingerprint"
    )
    part_counts = (
        simhash._shard_fingerprints(df, 20_000, radius=2, tree_size=64)
        .groupBy("shard", "part")
        .count()
    )
    max_part, max_tree_size, total_nodes = part_counts.selectExpr(
        "max(part)", "max(count)", "sum(count)"
    ).first()
    assert (
        max_part < simhash.MAX_PARTS
        and max_tree_size < 2 * 64
        and total_nodes == 20_000 * (2 + 3)
    )


def test_larger_corpus_uses_longer_masks_covering_all_two_bit_flips():
    small_corpus_masks, large_corpus_masks = (
        simhash._extend_masks(0, 2, shards) for shards in (1000, 10**8)
    )
    assert (len(small_corpus_masks), len(large_corpus_masks)) == (3, 6)
    assert all(
        any(mask & (1 << a | 1 << b) == 0 for mask in large_corpus_masks)
        for a in range(64)
        for b in range(64)
    )


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    expected = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    component_ids = reference_connected_components(expected, 2)
    assert values(near_duplicates(spark, sample_dir)) == sorted(
        (n, f"{expected[n]:016x}", component_ids[n]) for n in component_ids
    )


def test_edge_case_fingerprints_match_reference_and_blank_texts_form_one_group(spark):
    actual = simhash.find_near_duplicate_groups(
        create_documents_df(spark, EDGE_CASE_ROWS + [(1, "Two\x0bWORDS"), (2, "É")])
    ).collect()
    expected = {
        (row[0], reference_simhash(row[1]))
        for row in EDGE_CASE_ROWS + [(1, "two words"), (2, "É")]
    }
    assert (
        len(actual) == len(EDGE_CASE_ROWS) + 2
        and {(row.doc_id, row.fingerprint % 2**64) for row in actual} == expected
    )
    assert {row.component_id for row in actual if row.fingerprint == 0} == {9001}


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(Random(3), 3000)
    docs = with_clashing_columns(
        create_documents_df(
            spark, [(5, text), (3, text.upper()), (4, text + " more"), *EDGE_CASE_ROWS]
        )
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert_columns_preserved(deduplicated, docs)
    assert values(deduplicated, "doc_id") == [
        None,
        3,
        9001,
        9004,
        9005,
        9005,
        9006,
        9007,
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(create_documents_df(spark, [])).collect() == []
