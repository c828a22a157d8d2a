"""Tests for detecting and redacting PII and disclosive terms. All names, addresses and numbers are synthetic."""

import hashlib
import math
import re
from collections import defaultdict
from itertools import product
from random import Random

import pytest

from billmill.llm.personal_data import (
    redact_pii,
    compute_term_disclosure,
    with_pii_spans,
)
from billmill.llm.queries import private_spans
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_documents_df,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)
from tests.support import read_rows, values


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(text)))
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def get_pattern_spans(row):
    return [
        (span.kind, span.start, span.end) for span in row.spans if span.kind != "term"
    ]


def make_corpus_with_signature():
    """Build a corpus where 20 texts share a signature. Its surname appears nowhere else; its town is in four other texts."""
    rng = Random(2)
    texts = [f"the {generate_text(rng, 30)}" for _ in range(4000)]
    for n in range(20):
        texts[n] += " the Quorbix of Zarnwick, qx@example.com"
    for n in range(20, 24):
        texts[n] = f"Greetings from Zarnwick number {n}"
    return list(enumerate(texts))


def test_pii_spans_match_reference_regexes(spark):
    fragments = [
        "a",
        "_",
        ".",
        "-",
        " ",
        "@",
        "+",
        "(",
        "0",
        "1",
        "25",
        "256",
        "007",
        "é",
        "\U0001f600",
        "\n",
        "b@c.de",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "1.2.3",
        "+1 (202) 555",
        "10.0.0.255",
        "5500-0000-0000-0004",
    ]
    rng = Random(1)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)
    ] + ["a@b.c_d@e.f"]
    actual = with_pii_spans(create_documents_df(spark, enumerate(texts))).collect()
    assert [
        (row.text, get_pattern_spans(row))
        for row in actual
        if get_pattern_spans(row) != reference_spans(row.text)
    ] == []


def test_long_inputs_and_many_matches_do_not_overflow_or_hang(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + " @",
        "x@" + "a." * 100_000 + "b",
        "1 " * 150_000,
        "é 10.0.0.1;" * 5000,
    ]
    redacted = (
        redact_pii(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [len(row.spans) for row in redacted] == [0, 0, 1, 0, 5000]
    assert redacted[4].text == "é [IP];" * 5000


def test_fully_redacts_long_near_duplicates_with_many_disclosive_terms(spark):
    text = "; ".join(
        f"Name{n} user{n}@example.com" + " and so on" * 10 for n in range(2000)
    )
    redacted = redact_pii(
        create_documents_df(
            spark, [(1, text), (2, text + " too"), (3, "and so on too")]
        )
    )
    assert values(redacted.where("doc_id = 1"), "text") == [
        "; ".join(["[REMOVED] [EMAIL]" + " and so on" * 10] * 2000)
    ]


def test_disclosure_is_pmi_normalised_by_information_content(spark):
    scores = dict(
        values(
            compute_term_disclosure(
                create_documents_df(spark, make_corpus_with_signature())
            )
        )
    )
    assert scores["quorbix"] == pytest.approx(1)
    assert scores["zarnwick"] == pytest.approx(
        math.log((20 / 4000) / (24 / 4000 * 20 / 4000)) / -math.log(20 / 4000)
    )
    assert scores["the"] < 0.001


def test_removes_or_generalises_disclosive_terms_even_when_entity_is_absent(spark):
    rows = make_corpus_with_signature()
    redacted = dict(
        values(redact_pii(create_documents_df(spark, rows)), "doc_id", "text")
    )
    assert redacted[0].endswith(" the [REMOVED] [REMOVED] Z…, [EMAIL]")
    assert redacted[20] == "Greetings from Z… number 20"
    assert all(redacted[n] == text for n, text in rows[24:])


@pytest.mark.parametrize(
    "signature", ["qx@example.com", "room 12, card 4111 1111 1111 1111"]
)
def test_redacts_name_far_from_associated_entity(spark, signature):
    body = "and so on " * 30
    pii_texts = [f"Dear Quorbix, {body} page{n} {signature}" for n in range(20)]
    clean_texts = [f"Dear all, {body} room 12, card page{n}" for n in range(200)]
    redacted = dict(
        values(
            redact_pii(create_documents_df(spark, enumerate(pii_texts + clean_texts))),
            "doc_id",
            "text",
        )
    )
    assert all(
        redacted[n].startswith(f"Dear [REMOVED], {body} page{n} ") for n in range(20)
    )
    assert [redacted[n] for n in range(20, 220)] == clean_texts


@pytest.mark.parametrize(
    ("min_texts", "at_least"), [(1, -math.inf), (2, 0.95), (3, 0.6)]
)
def test_disclosure_with_pruning_matches_brute_force(spark, min_texts, at_least):
    rng, texts = Random(4), []
    for _ in range(300):
        user_ids = [int(rng.expovariate(0.15)) for _ in range(rng.choice([0, 0, 1, 2]))]
        words = [f"name{n}" for n in user_ids] + [
            f"w{int(rng.expovariate(0.02))}" for _ in range(30)
        ]
        texts.append(
            " ".join(words + [f"u{n}@example.com at 10.0.0.{n // 2}" for n in user_ids])
        )
    texts += texts[:40]
    docs_by_term = defaultdict(set)
    docs_by_entity = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for term in re.findall("[a-z0-9]+", text):
            docs_by_term[term].add(doc_id)
        for _, start, end in reference_spans(text):
            docs_by_entity[text[start:end]].add(doc_id)
    expected = {}
    for (term, term_docs), entity_docs in product(
        docs_by_term.items(), docs_by_entity.values()
    ):
        if len({texts[doc_id] for doc_id in term_docs & entity_docs}) >= min_texts:
            pmi = math.log(
                len(term_docs & entity_docs)
                * len(texts)
                / len(term_docs)
                / len(entity_docs)
            )
            expected[term] = max(
                expected.get(term, -math.inf),
                pmi / math.log(len(texts) / len(entity_docs)),
            )
    actual = dict(
        values(
            compute_term_disclosure(
                create_documents_df(spark, enumerate(texts)),
                min_texts=min_texts,
                at_least=at_least,
            )
        )
    )
    assert actual and actual == pytest.approx(
        {term: score for term, score in expected.items() if score >= at_least}
    )


def test_duplicate_texts_do_not_make_terms_disclosive_and_overlapping_spans_are_redacted_once(
    spark,
):
    text = "﻿Quorbix \U0001f600 10.0.0.1@example.com end"
    redacted = redact_pii(
        create_documents_df(
            spark, [(n, text) for n in range(5)] + [(9, "another text")]
        )
    )
    assert set(values(redacted.where("doc_id < 9"), "text")) == {
        "﻿Quorbix \U0001f600 [EMAIL] end"
    }


def test_preserves_edge_case_rows_and_handles_empty_input(spark):
    docs = with_clashing_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    redacted = redact_pii(docs)
    assert_columns_preserved(redacted, docs)
    assert values(redacted, "doc_id", "text", "spans") == [
        (*row, []) for row in values(docs, "doc_id", "text")
    ]
    assert redact_pii(create_documents_df(spark, [])).collect() == []


def test_computes_sample_corpus_counts_and_digests_without_python_udfs(
    spark, sample_dir
):
    result = private_spans(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", get_physical_plan(result))
    actual = {row.doc_id: row for row in result.collect()}
    for document in read_rows(sample_dir, "documents"):
        row, spans = actual.pop(document["doc_id"]), reference_spans(document["text"])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(
            serialised_spans.encode()
        ).hexdigest() and row.spans.startswith(serialised_spans)
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_DETECTORS
        )
    assert not actual
