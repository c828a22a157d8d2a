"""Decontamination tests against a reference edit distance. Benchmark items are synthetic and deliberately corrupted."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from billmill.llm import decontamination
from billmill.llm.decontamination import (
    BLOCK_BYTES,
    PieceIndex,
    closest_end,
    drop_contaminated,
    with_leaks,
)
from billmill.llm.queries import benchmark_leaks
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_documents_df,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)
from tests.support import levenshtein, read_rows, values


def create_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id bigint, text string")


def reference_best_match_end(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, word in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_word in enumerate(pattern, 1):
            column.append(
                min(
                    prev_column[row] + 1,
                    column[-1] + 1,
                    prev_column[row - 1] + (pattern_word != word),
                )
            )
        best = min(best, (column[-1], end))
    return best


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert closest_end(pattern, text) == reference_best_match_end(pattern, text)


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 300])
def test_finds_exactly_the_items_within_edit_distance_threshold(spark, block_bytes):
    rng = Random(5)
    items = [rng.choices("abcde", k=rng.randint(1, 16)) for _ in range(25)]
    texts = [rng.choices("abcde", k=rng.randint(0, 60)) for _ in range(120)]
    docs_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    result_rows = with_leaks(
        docs_df,
        create_benchmark_df(spark, enumerate(map(" ".join, items))),
        block_bytes=block_bytes,
    ).collect()
    for row in result_rows:
        distances = [
            reference_best_match_end(item, texts[row.doc_id])[0] for item in items
        ]
        expected = [
            (item_id, edits)
            for item_id, edits in enumerate(distances)
            if edits <= len(items[item_id]) // 4
        ]
        assert [(leak.item_id, leak.edits) for leak in row.leaks] == expected
        for leak in row.leaks:
            assert (
                levenshtein(
                    row.text[leak.start : leak.end].split(), items[leak.item_id]
                )
                == leak.edits
            )
    assert len(result_rows) == len(texts)


def test_detects_leak_at_end_of_long_text_despite_case_punctuation_and_edits(spark):
    item = "Which river flows through the old town of Zarnwick?"
    perturbed_item = "WHICH river,\nflows through THE ancient town Zarnwick"
    docs_df = create_documents_df(
        spark,
        [
            (1, "İ \U0001f600 filler " * 60_000 + perturbed_item),
            (2, "Which river flows through it?"),
        ],
    )
    result_rows = (
        with_leaks(docs_df, create_benchmark_df(spark, [(7, item), (7, item)]))
        .orderBy("doc_id")
        .collect()
    )
    leaks = [
        [(row.text[leak.start : leak.end], leak.edits) for leak in row.leaks]
        for row in result_rows
    ]
    assert leaks == [[(perturbed_item, 2)], []]


def test_shared_ngram_does_not_trigger_distance_check_per_item(monkeypatch):
    rng, distance_calls = Random(8), []
    items = [
        f"which of the following {generate_text(rng, 27)}" for _ in range(5000)
    ] + [generate_text(rng, 700)]
    index = PieceIndex(pa.table({"item_id": range(len(items)), "text": items}), 0.25)
    monkeypatch.setattr(
        decontamination,
        "closest_end",
        lambda *args: distance_calls.append(1) or closest_end(*args),
    )
    texts = [
        f"{generate_text(rng, 20)} which of the following {generate_text(rng, 40)}"
        for _ in range(20)
    ]
    texts += [items[77].replace("following", "next"), " ".join(items[-1].split()[100:])]
    matches = [
        [(item_id, edits) for item_id, _, _, edits, _ in leaks]
        for leaks in index.leaks(texts)
    ]
    assert matches == [[]] * 20 + [[(77, 1)], [(5000, 100)]]
    assert len(distance_calls) < 100


def test_handles_edge_case_documents_and_benchmark_items(spark):
    docs_df = with_clashing_columns(
        create_documents_df(spark, EDGE_CASE_ROWS)
    ).selectExpr("*", "1 AS leaks")
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "The same row, twice"),
        (4, "本語の"),
    ]
    clean_df = drop_contaminated(docs_df, create_benchmark_df(spark, items))
    assert_columns_preserved(clean_df, docs_df)
    assert values(clean_df, "doc_id") == [
        None,
        None,
        9001,
        9002,
        9003,
        9005,
        9005,
        9007,
    ]
    assert drop_contaminated(docs_df, create_benchmark_df(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "item")])
        ).collect()
        == []
    )


def test_finds_sample_corpus_leaks_without_shuffle(spark, sample_dir):
    items = [row["text"].lower() for row in read_rows(sample_dir, "benchmark")]
    docs = read_rows(sample_dir, "documents")
    exact_match_ids = {
        row["doc_id"]
        for row in docs
        if any(item in row["text"].lower() for item in items)
    }
    result_df = benchmark_leaks(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    assert (
        exact_match_ids
        and set(values(result_df.filter("contaminated"), "doc_id")) == exact_match_ids
    )
