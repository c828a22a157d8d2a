"""End-to-end tests for the corpus pipeline, from raw documents to shards."""

from collections import Counter

import pytest

import corpus_pipeline
from billmill.llm.decontamination import with_leaks
from billmill.llm.tables import read_corpus_table
from billmill.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_documents_df,
    with_clashing_columns,
)
from tests.support import read_rows, values


def stage_results(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, data_dir), name)
    return results


def test_each_stage_transforms_sample_corpus(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    results = stage_results(spark, docs, sample_dir)
    id_counts = {name: Counter(values(df, "doc_id")) for name, df in results.items()}
    assert all(df.dtypes == docs.dtypes for df in list(results.values())[:-1])

    labels = read_rows(sample_dir, "labels")
    non_toxic_retained, toxic_retained = (
        [row["doc_id"] in id_counts["toxicity"] for row in labels if row["toxic"] == n]
        for n in (0, 1)
    )
    assert sum(non_toxic_retained) > 0.98 * len(non_toxic_retained) and sum(
        toxic_retained
    ) < 0.2 * len(toxic_retained)
    assert (
        id_counts["toxicity"] > id_counts["near_dedup"] > id_counts["decontamination"]
    )
    assert (
        results["near_dedup"].select("text").distinct().count()
        == id_counts["near_dedup"].total()
    )
    leaks = with_leaks(
        results["decontamination"], read_corpus_table(spark, sample_dir, "benchmark")
    )
    assert leaks.filter("size(leaks) > 0").isEmpty()
    assert (
        id_counts["mixing"].keys() < id_counts["decontamination"].keys()
        and 1 < max(id_counts["mixing"].values()) <= 3
    )
    assert id_counts["sharding"] == id_counts["mixing"]

    assignment_cols = ("doc_id", "shard", "slot")
    assert values(corpus_pipeline.run(spark, sample_dir), *assignment_cols) == values(
        results["sharding"], *assignment_cols
    )


def test_each_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, sample_dir
):
    docs = with_clashing_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    for df in stage_results(spark, docs, sample_dir).values():
        assert_columns_preserved(df, docs)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, sample_dir, name, stage):
    assert (
        stage(
            spark, materialize(create_documents_df(spark, []), name), sample_dir
        ).collect()
        == []
    )
