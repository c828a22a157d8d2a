"""Tests for text deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic."""

from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from billmill.llm import deobfuscation
from billmill.llm.deobfuscation import Deobfuscator
from billmill.llm.queries import toxicity_scores
from billmill.llm.texts import ConcatenatedTexts
from billmill.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    deobfuscate_text,
    toxicity_score,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import read_rows, values

INSULTS = ("idiot", "stupid", "worthless", "scum", "clown")


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    texts = [
        f"{generate_text(rng, 40)} {' '.join(rng.sample(INSULTS, 2 * (n % 4 == 0)))} good"
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (0, 1),
        (9001, 1),
        (77777, 1),
    ]
    return fit_toxicity(
        create_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS]),
        create_labels_df(spark, labels),
    )


@pytest.mark.parametrize(
    "written, meant",
    [
        ("you 1D10T", "you idiot"),
        ("$cum", "scum"),
        ("worthle$$ c1own!", "worthless clown!"),
        ("s t u p i d", "stupid"),
        ("bade s.t.u.p.i.d bade", "bade stupid bade"),
        ("c-l-0-w-n", "clown"),
        ("stuuuuupid", "stupid"),
        ("iiddiioott", "idiot"),
        ("stu pid", "stupid"),
        ("st up id", "stupid"),
        ("i  d  i  o  t", "idiot"),
        ("i - d - i - o - t", "idiot"),
        ("s\nc\nu\nm", "scum"),
        ("$ c u m bade", "scum bade"),
        ("c l o w n ba", "clown ba"),
        ("111ddi000777", "idiot"),
        ("idiot!!! idiot$$$", "idiot!!! idiot$$$"),
        ("12 34 5 6 7", "12 34 5 6 7"),
        ("st*pid", "stupid"),
        ("stu***", "stupid"),
        ("worthl***", "worthless"),
        ("idio+++", "idiot"),
        ("i|)i()t", "idiot"),
        ("Good bade, 2024.\nbade", "good bade, 2024.\nbade"),
        ("", ""),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_text(model, written, meant):
    assert Deobfuscator(model.character_costs.value).restore(["x", written, "y z"]) == [
        "x",
        meant,
        "y z",
    ]


def test_viterbi_finds_minimum_cost_lattice_path(model):
    costs = model.character_costs.value

    def enumerate_paths(text, offset=0):
        if offset == len(text):
            return [("", 0.0)]
        arcs = deobfuscation._lattice_arcs(text, offset)
        return [
            (head + tail, cost + tail_cost)
            for length, head, cost in arcs
            for tail, tail_cost in enumerate_paths(text, offset + length)
        ]

    def path_cost(path):
        return (
            path[1]
            + costs[deobfuscation._ngram_ids(ConcatenatedTexts([path[0]]))].sum()
        )

    for text in map(
        "".join, product(["1d", "s.t", "$"], ["!0", "uuu", " 3"], ["7", "p1d"])
    ):
        decoded = Deobfuscator(costs).decode(text)
        decoded_cost = min(
            path_cost(path) for path in enumerate_paths(text) if path[0] == decoded
        )
        assert decoded_cost == pytest.approx(
            min(map(path_cost, enumerate_paths(text))), abs=1e-3
        )


def test_decodes_words_ending_in_repeated_symbols(model, monkeypatch):
    monkeypatch.setattr(Deobfuscator, "decode", lambda self, text: f"<{text}>")
    assert Deobfuscator(model.character_costs.value).restore(["bade*** idio777"]) == [
        "<bade***> <idio777>"
    ]


def test_does_not_merge_words_across_documents(model):
    texts = ["", "stu", "pid", " ", "s", "c", "u", "m", ""]
    assert Deobfuscator(model.character_costs.value).restore(texts) == texts


@settings(deadline=None)
@given(st.lists(st.text("sdi01$|/\\()*.- \n\U0001f600", max_size=30), max_size=4))
def test_batch_deobfuscation_matches_per_document_results(model, texts):
    deobfuscator = Deobfuscator(model.character_costs.value)
    assert deobfuscator.restore(texts) == [
        deobfuscator.restore([text])[0] for text in texts
    ]


def test_ambiguous_obfuscation_resolves_to_rare_insult_over_common_word(spark):
    rng = Random(3)
    texts = [
        f"{generate_text(rng, 40)} {'clod' if n % 20 == 0 else 'ciod' * (n % 5 == 1)}"
        for n in range(400)
    ]
    labels_df = create_labels_df(spark, [(n, int(n % 20 == 0)) for n in range(400)])
    fitted_model = fit_toxicity(create_documents_df(spark, enumerate(texts)), labels_df)
    assert Deobfuscator(fitted_model.character_costs.value).restore(
        ["c1od", "ciod"]
    ) == ["clod", "ciod"]


def test_character_probabilities_sum_to_one_per_context(model):
    assert np.exp(-model.character_costs.value).reshape(-1, 32)[1:].sum(
        axis=1
    ) == pytest.approx(1, abs=1e-4)


def test_detects_obfuscated_insults_in_short_and_long_documents(spark, model):
    rng = Random(9)
    texts = [
        generate_text(rng, 30),
        f"{generate_text(rng, 30)} 1d10t s t u p i d",
        f"{generate_text(rng, 50_000)} $cuuum cl0wn idiot",
    ]
    assert values(
        drop_toxic(create_documents_df(spark, enumerate(texts)), model), "doc_id"
    ) == [0]


def test_edge_case_rows_are_scored_and_preserved(spark, model):
    docs_df = with_clashing_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    filtered_df = drop_toxic(docs_df, model)
    assert_columns_preserved(filtered_df, docs_df)
    assert filtered_df.count() == len(EDGE_CASE_ROWS)
    null_row, empty_row = (
        docs_df.filter("doc_id IN (9001, 9002)")
        .select(toxicity_score(model), deobfuscate_text(model))
        .collect()
    )
    assert null_row == empty_row and 0 <= null_row[0] < 0.5 and null_row[1] == ""


@pytest.mark.parametrize("rows, labels", [([], []), ([(1, "idiot")], [(1, 1)])])
def test_score_is_neutral_when_training_data_lacks_a_class(spark, rows, labels):
    docs_df = create_documents_df(spark, rows)
    assert values(
        docs_df.select(
            toxicity_score(fit_toxicity(docs_df, create_labels_df(spark, labels)))
        )
    ) == [0.5] * len(rows)


def test_recall_and_precision_on_held_out_documents(spark, large_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(large_dir, "labels")}
    scores = toxicity_scores(spark, large_dir).filter("held_out").collect()
    outcomes = [
        (labels[row.doc_id], row.predicted) for row in scores if row.doc_id in labels
    ]
    tp, fn, fp = (outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1)))
    assert tp / (tp + fn) > 0.9 and tp / (tp + fp) > 0.95
