"""Tests for assigning documents to shards balanced by byte size."""

import zlib
from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq

from billmill.llm import sharding
from billmill.llm.queries import shard_assignment
from billmill.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import read_rows, values


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def skewed_corpus():
    """Build a corpus where a third of the rows share one text, a sixth are empty and the rest are duplicate pairs."""
    rng = Random(4)
    hot_text = generate_text(rng, 40)
    other_texts = [generate_text(rng, 5 + n % 90) for n in range(1500)]
    return list(enumerate([hot_text] * 2000 + [""] * 1000 + other_texts * 2))


def test_splits_hot_key_across_shards_and_colocates_other_duplicates(spark):
    corpus = skewed_corpus()
    rows = assign_shards(create_documents_df(spark, corpus), shards=8).collect()
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in rows:
        shard_sizes[row.shard] += len(row.text) + 1
        shards_by_text[row.text].add(row.shard)
    assert len(rows) == len(corpus) and sorted(shard_sizes) == list(range(8))
    assert all(
        abs(size / (shard_sizes.total() / 8) - 1) <= 0.05
        for size in shard_sizes.values()
    )
    assert {text for text, shards in shards_by_text.items() if len(shards) > 1} - {
        ""
    } == {corpus[0][1]}
    assert_contiguous_slots(rows)


def test_assignments_depend_on_seed_not_partitioning(spark):
    docs = create_documents_df(spark, skewed_corpus()[::10])

    def get_assignments(df, seed):
        return values(assign_shards(df, 4, seed=seed), "doc_id", "shard", "slot")

    assert (
        get_assignments(docs, 0)
        == get_assignments(docs.repartition(5), 0)
        != get_assignments(docs, 1)
    )


def test_assigns_slot_to_each_edge_case_row(spark):
    docs = with_clashing_columns(
        create_documents_df(spark, EDGE_CASE_ROWS + [(1, "repeated")] * 500)
    ).selectExpr("*", "'old' AS shard")
    sharded = assign_shards(docs, 3)
    assert_columns_preserved(sharded, docs)
    assert (
        sharded.columns == [*docs.columns, "slot"]
        and sharded.filter("shard IN (0, 1, 2)").count() == docs.count()
    )
    assert_contiguous_slots(sharded.collect())


def test_handles_single_row_and_empty_input(spark):
    assert values(assign_shards(create_documents_df(spark, [(1, None)])), "slot") == [0]
    assert assign_shards(create_documents_df(spark, [])).collect() == []


def test_writes_shard_rows_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(create_documents_df(spark, skewed_corpus()[::10]), 4),
        str(tmp_path / "shards"),
    )
    files_by_shard = [
        sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        for shard in range(4)
    ]
    slots_by_shard = [
        [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
        for files in files_by_shard
    ]
    assert sum(map(len, slots_by_shard)) == 600 and all(
        slots == list(range(len(slots))) for slots in slots_by_shard
    )


def test_sample_corpus_has_balanced_shards_and_correct_sizes_and_checksums(
    spark, large_dir
):
    rows = shard_assignment(spark, large_dir).collect()
    shard_sizes = Counter()
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_rows(large_dir, "documents")
    }
    for row in rows:
        shard_sizes[row.shard] += row.size
    expected = {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
    assert (
        len(shard_sizes) == 16
        and max(shard_sizes.values()) / min(shard_sizes.values()) < 1.05
    )
    assert_contiguous_slots(rows)


def test_more_shuffle_partitions_shrink_sort_ranges_without_changing_assignments(
    spark, monkeypatch
):
    docs = create_documents_df(
        spark, [(n, "one text" if n % 3 == 0 else f"text {n}") for n in range(6000)]
    )
    fitted_ranges = []
    original_fit_ranges = sharding._fit_ranges

    def fit_ranges_spy(*args):
        fitted_ranges[:] = original_fit_ranges(*args)
        return fitted_ranges

    monkeypatch.setattr(sharding, "_fit_ranges", fit_ranges_spy)
    assignments = values(assign_shards(docs, shards=2, tolerance=0.5))
    assert fitted_ranges[-1].counts.max() > 300
    monkeypatch.setattr(sharding, "shuffle_width", lambda session: 200)
    assert values(assign_shards(docs, shards=2, tolerance=0.5)) == assignments
    assert fitted_ranges[-1].sizes.max() <= fitted_ranges[-1].sizes.sum() / 200
