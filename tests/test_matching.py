"""Tests for fuzzy name matching against brute-force pairwise comparison, using synthetic names and typos."""

import random
from difflib import SequenceMatcher
from itertools import combinations

import pyarrow as pa
import pytest

from billmill.functions.block_ratio import block_ratio, ratio_upper_bounds
from billmill.operators import weighted_match
from billmill.operators.folder_match import BROADCAST_THRESHOLD_BYTES, match_folders
from billmill.operators.similar_names import (
    MAX_BLOCK_SIZE,
    LONG_NAME_THRESHOLD,
    find_similar_name_pairs,
)
from billmill.operators.weighted_match import match_folders_weighted
from tests.support import levenshtein, values

WORDS = [
    "alfa",
    "alfo",
    "beta",
    "gama",
    "obras",
    "ltda",
    "sa",
    "a",
    "engenharia",
    "ti_dados",
    "ω",
    "2",
]


def generate_names(count, seed, most_words=5):
    rng = random.Random(seed)
    names = (
        rng.choice([" ", "  "]).join(rng.choices(WORDS, k=rng.randint(1, most_words)))
        for _ in range(count)
    )
    return sorted(
        {add_typos(name, rng, rng.randint(0, 2)).strip() or "x" for name in names}
    )


def add_typos(name, rng, edits):
    for _ in range(edits):
        pos = rng.randint(0, len(name))
        name = (
            name[:pos]
            + rng.choice(["", "a", "x", "ω"])
            + name[pos + rng.randint(0, 1) :]
        )
    return name


def create_text_df(spark, column, texts):
    return spark.createDataFrame([(text,) for text in texts], f"{column} string")


@pytest.mark.parametrize(
    ("threshold", "broadcast_bytes"),
    [
        (50, BROADCAST_THRESHOLD_BYTES),
        (50, 0),
        (20, BROADCAST_THRESHOLD_BYTES),
        (85, 0),
    ],
)
def test_finds_closest_folder_by_edit_distance(spark, threshold, broadcast_bytes):
    names = generate_names(150, 1)
    folders = generate_names(40, 2)
    expected = []
    for name in names:
        scored = (
            (levenshtein(name, folder), max(len(name), len(folder)), folder)
            for folder in folders
        )
        distance, max_length, folder = min(
            scored, key=lambda score: (score[0] / score[1], score[2])
        )
        expected.append(
            (
                name,
                (
                    folder
                    if 100 * (max_length - distance) >= threshold * max_length
                    else None
                ),
            )
        )
    dfs = create_text_df(spark, "client_name", names), create_text_df(
        spark, "folder_name", folders
    )
    assert (
        values(
            match_folders(*dfs, threshold, broadcast_bytes),
            "client_name",
            "best_folder",
        )
        == expected
    )


def reference_weighted_ratio(a, b):
    def full_ratio(x, y):
        return round(100 * SequenceMatcher(None, x, y).ratio()) if x and y else 0

    def partial_ratio(x, y):
        short, long = sorted((x, y), key=len)
        starts = [
            max(j - i, 0)
            for i, j, _ in SequenceMatcher(None, short, long).get_matching_blocks()
        ]
        return max(full_ratio(short, long[start:][: len(short)]) for start in starts)

    tokens_a = set(a.split())
    tokens_b = set(b.split())
    shared_tokens = sorted(tokens_a & tokens_b)
    texts = [
        " ".join(shared_tokens + sorted(extra))
        for extra in ([], tokens_a - tokens_b, tokens_b - tokens_a)
    ]
    pairs = [
        *combinations(texts, 2),
        [" ".join(sorted(name.split())) for name in (a, b)],
    ]
    length_ratio = max(len(a), len(b)) / min(len(a), len(b))
    scorer, weight = (
        (full_ratio, 1)
        if length_ratio < 1.5
        else (partial_ratio, 0.6 if length_ratio > 8 else 0.9)
    )
    return round(
        max(
            full_ratio(a, b),
            scorer(a, b) * weight,
            *(scorer(*pair) * 0.95 * weight for pair in pairs),
        )
    )


@pytest.mark.parametrize(
    ("a", "b", "score"),
    [
        ("alfa obras", "alfa obras", 100),
        ("alfa obras", "obras alfa", 95),
        ("alfa", "alfa obras ltda", 90),
        ("grupo alfa", "alfa engenharia e obras", 86),
        ("sa", "alfa engenharia e obras sa", 60),
        ("xyz", "abc", 0),
    ],
)
def test_weighted_scores(spark, a, b, score):
    result = match_folders_weighted(
        create_text_df(spark, "client_name", [a]),
        create_text_df(spark, "folder_name", [b]),
        threshold=0,
    )
    assert values(result, "score") == [score]


@pytest.mark.parametrize("match", [match_folders, match_folders_weighted])
def test_target_folder_is_sanitized_with_or_without_match(spark, match):
    result = match(
        create_text_df(spark, "client_name", ["Alfa Ltda", "Q/Z."]),
        create_text_df(spark, "folder_name", ["ALFA LTDA."]),
    )
    assert values(result, "best_folder", "target_folder") == [
        (None, "QZ"),
        ("ALFA LTDA.", "ALFA LTDA"),
    ]


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_THRESHOLD_BYTES, 0])
def test_finds_closest_folder_by_weighted_similarity(spark, broadcast_bytes):
    names = generate_names(150, 3)
    folders = generate_names(25, 4, most_words=3)
    expected = []
    for name in names:
        words = list(dict.fromkeys(name.split()))
        shared_pos = {
            f: next(
                (n for n, word in enumerate(words) if word in f.split()), len(words)
            )
            for f in folders
        }
        neg_score, _, folder = min(
            (-reference_weighted_ratio(name, f), shared_pos[f], f) for f in folders
        )
        expected.append(
            (name, folder, -neg_score) if neg_score <= -50 else (name, None, None)
        )
    dfs = create_text_df(spark, "client_name", names), create_text_df(
        spark, "folder_name", folders
    )
    result = match_folders_weighted(*dfs, broadcast_bytes=broadcast_bytes)
    assert values(result, "client_name", "best_folder", "score") == expected


@pytest.mark.parametrize("best_part", [False, True])
def test_block_ratio_never_exceeds_upper_bound(best_part):
    pairs = list(
        combinations(
            [*generate_names(60, 9), "ab" * 32, "ba" * 32, "ab" * 33, "alfa " * 60], 2
        )
    )
    upper_bounds = ratio_upper_bounds(*zip(*pairs), [best_part] * len(pairs))
    assert all(
        block_ratio(*pair, best_part) <= bound <= 100
        for pair, bound in zip(pairs, upper_bounds)
    )


def test_scoring_prunes_candidates_that_cannot_be_best_match(monkeypatch):
    compared = []
    monkeypatch.setattr(
        weighted_match,
        "block_ratio",
        lambda *args: compared.append(args[1]) or block_ratio(*args),
    )
    folders = ["beta obras ltda", "alfo obras e cia sa", "q"]
    rows = [
        ("alfa obras", "alfa obras", folder, True, 1.0, 0.9, 50.0) for folder in folders
    ]
    assert weighted_match._score_with_pruning(
        *map(pa.array, zip(*rows))
    ).to_pylist() == [0, 81, 0]
    assert compared == ["alfo obras e cia sa"]


@pytest.mark.parametrize("folders", [[], ["?"], ["?", "Ação-Obras", "BETA LTDA"]])
def test_weighted_match_handles_names_without_tokens(spark, folders):
    names = create_text_df(spark, "client_name", ["", "-", "OBRAS AÇÃO", "qqq/x"])
    result = match_folders_weighted(
        names, create_text_df(spark, "folder_name", folders)
    )
    target = "AçãoObras" if len(folders) > 1 else "OBRAS AÇÃO"
    expected = [("", ""), ("-", ""), ("OBRAS AÇÃO", target), ("qqq/x", "qqqx")]
    assert values(result, "client_name", "target_folder") == expected


@pytest.mark.parametrize(
    ("stems", "crowd_size"),
    [
        (generate_names(25, 5, most_words=9), MAX_BLOCK_SIZE),
        (["grupo alfa engenharia"] * 25, 25),
        (["alfa obras"] * 25, 2),
    ],
    ids=["varied", "one crowd", "crowded to the end"],
)
def test_finds_all_similar_pairs(spark, stems, crowd_size):
    rng = random.Random(6)
    names = sorted(
        {
            add_typos(stem, rng, edits % 5).strip()
            for stem in stems
            for edits in range(8)
        }
        - {""}
    )
    expected = [
        (a, b)
        for a, b in combinations(names, 2)
        if 10 * abs(len(a) - len(b)) <= (max_length := max(len(a), len(b)))
        and 10 * levenshtein(a, b) <= max_length
    ]
    result = find_similar_name_pairs(
        create_text_df(spark, "client_name", [*names, None, " ", names[0].upper()]),
        crowd_size,
    )
    assert values(result, "name_a", "name_b") == expected != []


def test_finds_similar_pairs_across_long_name_threshold(spark):
    rng = random.Random(7)
    stem = "".join(rng.choices("abcdefghij", k=2 * LONG_NAME_THRESHOLD))
    lengths = [LONG_NAME_THRESHOLD + offset for offset in (-31, -30, -1, 0, 20)]
    names = sorted(
        {
            add_typos(stem[:length], rng, edits)
            for length in lengths
            for edits in (0, 12)
        }
    )
    expected = [
        (a, b)
        for a, b in combinations(names, 2)
        if 10 * levenshtein(a, b) <= max(len(a), len(b))
    ]
    assert (
        values(
            find_similar_name_pairs(create_text_df(spark, "client_name", names)),
            "name_a",
            "name_b",
        )
        == expected
        != []
    )


def test_very_long_names_are_compared_without_truncation(spark):
    name = "".join(random.Random(8).choices("abcdefghij", k=3000))
    every_tenth_changed = "".join(
        "x" if pos % 10 == 9 else char for pos, char in enumerate(name)
    )
    suffix_changed = name[:2699] + "y" * 301
    result = find_similar_name_pairs(
        create_text_df(
            spark, "client_name", [name, every_tenth_changed, suffix_changed]
        )
    )
    assert values(result) == [(name, every_tenth_changed, 90)]
