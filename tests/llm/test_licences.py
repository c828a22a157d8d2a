"""Tests for licence scanning against brute-force reference implementations."""

import re
from random import Random

import pytest

from billmill.llm.licence_notices import PHRASES
from billmill.llm.licences import containment_join, scan_licences
from billmill.llm.queries import licence_labels
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    get_physical_plan,
    with_clashing_columns,
)
from tests.support import read_rows, values


def reference_tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_mentions(text):
    words = reference_tokenize(text)
    candidates = (
        (offset, label, phrase.split())
        for offset in range(len(words))
        for label, phrase in PHRASES
    )
    return [
        (offset, label)
        for offset, label, phrase in candidates
        if words[offset : offset + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_containment_join_returns_each_matching_pair_exactly_once(spark, threshold):
    rng = Random(6)
    vocabulary = [f"w{n}" for n in range(16)]
    templates = [rng.sample(vocabulary, rng.randint(2, 10)) for _ in range(20)]
    blocks = [rng.sample(vocabulary, rng.randint(0, 14)) for _ in range(200)]
    blocks_df = spark.createDataFrame(
        enumerate(blocks), "block int, words array<string>"
    )
    labelled_templates = [
        (str(label), " ".join(words)) for label, words in enumerate(templates)
    ]
    result = containment_join(blocks_df, labelled_templates, vocabulary, threshold)
    pairs = (
        (block, str(label), len(set(words) & set(template)) / len(template))
        for block, words in enumerate(blocks)
        for label, template in enumerate(templates)
    )
    assert values(result, "block", "label", "containment") == sorted(
        pair for pair in pairs if pair[2] >= threshold
    )


def test_distinguishes_licence_variants_and_matches_notices_across_line_breaks(spark):
    expected = {
        "Intro.\nLicensed under CC BY-NC 4.0.\nMore.": ["cc-by-nc"],
        "Licensed under CC BY 4.0": ["cc-by"],
        "This work is licensed under the GNU Lesser General Public License.": ["lgpl"],
        "# Permission is hereby granted, free of charge, to anyone obtaining\n# a copy of this software and\n"
        "# associated documentation files, to deal in the Software without restriction": [
            "mit"
        ],
        "Released under the Zarnwick License.": [],
        "MIT released the study under an embargo.": [],
        "Released under an MIT-style license.": ["mit"],
        "Licensed under the Apache License, Version 2.0.\nKaffee mit Milch.": [
            "apache"
        ],
        "All good.\r\nHuman rights.\n\nSeats reserved": [],
        "All rights reserved. SPDX-License-Identifier: BSD-3-Clause": [
            "all-rights-reserved",
            "bsd",
        ],
    }
    actual = values(
        scan_licences(create_documents_df(spark, enumerate(expected))),
        "doc_id",
        "notices.label",
    )
    assert (
        dict(zip(expected, (sorted(set(labels)) for _, labels in actual))) == expected
    )


def test_detects_explicit_licence_despite_unrelated_words_and_longer_variants(spark):
    # The notices and garbled lines are synthetic test data.
    expected = {
        "be%%% nd%%% onor.***\nLicensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "Text licensed under CC BY 4.0, photos under CC BY-NC 4.0.": [
            "cc-by",
            "cc-by-nc",
        ],
        "The lesser evil\nThis work is licensed under the GNU General Public License.": [
            "gpl"
        ],
        "This work is licensed under the GNU General or the GNU Lesser General Public License.": [
            "gpl",
            "lgpl",
        ],
        "Licensed under CC BY-NC-\nND 4.0.": ["cc-by-nc-nd"],
        "Licensed under CC BY with the NC and ND terms.": ["cc-by", "cc-by-nc-nd"],
    }
    actual = values(
        scan_licences(create_documents_df(spark, enumerate(expected))),
        "doc_id",
        "notices.label",
    )
    assert (
        dict(zip(expected, (sorted(set(labels)) for _, labels in actual))) == expected
    )


def test_handles_edge_case_rows_and_phrases_spanning_blocks(spark):
    rows = EDGE_CASE_ROWS + [
        (1, "MIT.\n\nLicense; mit license mİt license general public")
    ]
    rows.append((2, EDGE_CASE_ROWS[-1][1] + " Apache-License"))
    actual = scan_licences(
        with_clashing_columns(create_documents_df(spark, rows))
    ).collect()
    expected = [
        (row[0], len(reference_tokenize(row[1])), reference_mentions(row[1]))
        for row in rows
    ]
    actual = [
        (row.doc_id, row.n_words, list(map(tuple, row.mentions))) for row in actual
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_handles_empty_input_and_empty_templates(spark):
    assert scan_licences(create_documents_df(spark, [])).collect() == []
    assert values(
        scan_licences(
            create_documents_df(spark, [(1, "MIT License")]), templates=(), phrases=()
        )
    ) == [(1, 2, [], [])]


def test_labels_sample_corpus_without_python_udfs(spark, sample_dir):
    result = licence_labels(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", get_physical_plan(result))
    actual = {row.doc_id: tuple(row)[1:] for row in result.collect()}
    for row in read_rows(sample_dir, "documents"):
        mentions = dict(reference_mentions(row["text"]))
        mention_labels = set(mentions.values())
        notices = {
            "cc-by-nc": "Licensed under CC BY-NC",
            "all-rights-reserved": "All rights reserved",
        }
        labels = mention_labels | {
            label
            for label, notice in notices.items()
            if notice.lower() in row["text"].lower()
        }
        stats = (
            len(reference_tokenize(row["text"])),
            len(mentions),
            min(mentions, default=None),
            max(mentions, default=None),
        )
        label_strings = ",".join(sorted(mention_labels)), ",".join(sorted(labels))
        assert actual.pop(row["doc_id"]) == (
            *stats,
            *label_strings,
            float(bool(labels)),
        )
    assert not actual
