"""Tests for column functions, using fixed examples and random strings checked against Python references."""

import random
import unicodedata
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import length

from billmill.functions import dates, numbers, paths, tax_ids, text
from billmill.functions.similarity import (
    edit_distance_lower_bound,
    bigram_edit_distance_lower_bound,
    char_signature,
    bigram_signature,
)
from billmill.operators.reshape import (
    format_as_text,
    normalize_column_names,
    nullify_placeholders,
)
from tests.support import levenshtein, reference_parse_amount, reference_parse_date


def evaluate(spark, function, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return dict(df.select("value", function("value")).collect())


def generate_random_texts(alphabet, max_length, count=3000):
    rng = random.Random(5)
    return {
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    }


EXAMPLES = {
    numbers.parse_amount: {
        "10.001.037,16": Decimal("10001037.16"),
        "1,234,56": Decimal("1234.56"),
        "12.50": 1250,
        ",5": Decimal("0.5"),
        "5,": 5,
        " 7,5 ": Decimal("7.5"),
        "-0,125": Decimal("-0.13"),
        "R$ 1,00": None,
        "1e3": None,
        "5d": None,
        "1_000": None,
        "-": None,
        "": None,
        "9999999999999999,995": None,
    },
    numbers.order_number: {
        "00123": 123,
        " 123 ": 123,
        "123.7": 123,
        "0": 0,
        "-1": None,
        "inf": None,
        "1\n": None,
    },
    numbers.parse_count: {
        "3": 3,
        "-3.0": -3,
        "3.00": None,
        " 3": None,
        "1234567890": None,
    },
    dates.parse_date: {
        "01/03/2024": date(2024, 3, 1),
        "31/02/2024": None,
        "01/03/24": None,
        "01/01/0000": None,
    },
    dates.sheet_date: {
        "45352": date(2024, 3, 1),
        "45352.99": date(2024, 3, 1),
        "1E+20": None,
        "NaN": None,
    },
    tax_ids.format_tax_id: {
        "12345678000190": "12.345.678/0001-90",
        "1234567800019": "1234567800019",
    },
    tax_ids.format_tax_ids_within: {
        "x12345678000190123": "x12.345.678/0001-90123",
        "12.345.678/0001-90": "12.345.678/0001-90",
    },
    tax_ids.restore_leading_zeros: {"190": "00000000000190", "1" * 17: "1" * 17},
    tax_ids.tax_id_root: {"12.345.678/0001-90": "12345678", "1234567800019": None},
    text.strict_field_name: {
        "Nome do$Cliente": "nome_do_cliente",
        "Idade do Cliente": "idade_do_cliente",
        "Descrição": "descri__o",
    },
    text.field_name: {
        "Vlr. Total Pedido": "vlr_total_pedido",
        "E-Mail": "email",
        "Cálculo ?": "calculo_?",
    },
    text.file_form: {'A.B/C:D*"E': "A BCDE"},
    text.ascii_form: {"Ação & Cia": "Acao___Cia"},
    text.folder_form: {"São & Cia_1": "São  Cia_1"},
    text.report_form: {"\tA B/C-D.E": "A_B_C_D_E", "é" * 300: "é" * 255},
    text.equipment_id: {" eq1\t": "EQ1", "nan": None, " ": None},
    paths.named_client: {"12_ACME_X.xlsx": "ACME_X", "ACME.xlsx": "ACME"},
    paths.named_client_short: {"12_ACME_X.xlsx": "ACME"},
    paths.named_order: {"012_ACME.xlsx": 12, "12.xlsx": None},
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_examples_and_null_input(spark, function):
    expected = EXAMPLES[function] | {None: None}
    assert evaluate(spark, function, expected) == expected


def test_parse_amount_matches_reference(spark):
    inputs = generate_random_texts("0055199..,,- e", 9)
    assert evaluate(spark, numbers.parse_amount, inputs) == {
        value: reference_parse_amount(value) for value in inputs
    }


def test_amount_formatting_round_trips(spark):
    rng = random.Random(5)
    amounts = [
        Decimal(rng.randint(-(10**digits) + 1, 10**digits - 1)) / 100
        for digits in [*range(1, 19)] * 20
    ]
    parsed = evaluate(
        spark,
        lambda value: numbers.parse_amount(numbers.format_amount(value)),
        amounts,
        "decimal(18,2)",
    )
    assert parsed == {amount: amount for amount in amounts}


def test_format_brl(spark):
    expected = {
        Decimal("1234567.891"): "R$ 1.234.567,89",
        Decimal("-0.005"): "-R$ 0,01",
        None: "R$ 0,00",
    }
    assert evaluate(spark, numbers.format_brl, expected, "decimal(18,3)") == expected


def test_parse_date_matches_reference(spark):
    inputs = [
        f"{d:02}/{m:02}/{y}"
        for d in range(33)
        for m in range(14)
        for y in (1500, 1582, 1900, 2000, 2024)
    ]
    assert evaluate(spark, dates.parse_date, inputs) == {
        value: reference_parse_date(value) for value in inputs
    }


def test_strip_accents_across_unicode_scripts(spark):
    def reference_strip_accents(value):
        return "".join(
            c
            for c in unicodedata.normalize("NFD", value)
            if unicodedata.category(c)[0] != "M"
        )

    inputs = generate_random_texts("aZ çÃệøßй한ά\u0301\u0327\xa0😀ﬁ", 6, 500)
    assert evaluate(spark, text.strip_accents, inputs) == {
        value: reference_strip_accents(value) for value in inputs
    }


def test_char_lower_bound_never_exceeds_edit_distance(spark):
    words = sorted(generate_random_texts("aabcAé1q 😀", 12, 800) - {""})
    pairs = spark.createDataFrame(
        list(zip(words, random.Random(1).sample(words, len(words)))),
        "a string, b string",
    )
    bound_col = edit_distance_lower_bound(
        char_signature("a"), length("a"), char_signature("b"), length("b")
    )
    rows = pairs.select("a", "b", bound_col).collect()
    assert all(bound <= levenshtein(a, b) for a, b, bound in rows)
    assert any(bound > abs(len(a) - len(b)) for a, b, bound in rows)


def test_bigram_lower_bound_never_exceeds_edit_distance(spark):
    rng = random.Random(2)
    words = sorted(generate_random_texts("abcdefé1 😀", 12, 800) - {""})
    edited_words = [
        word[:pos] + rng.choice(["", "x"]) + word[pos + rng.randint(0, 1) :]
        for pos in (0, 3)
        for word in words
    ]
    pairs = list(zip(words * 3, [*edited_words, *rng.sample(words, len(words))]))
    bound_col = bigram_edit_distance_lower_bound(
        bigram_signature("a"), bigram_signature("b")
    )
    rows = (
        spark.createDataFrame(pairs, "a string, b string")
        .select("a", "b", bound_col)
        .collect()
    )
    assert all(bound <= levenshtein(a, b) for a, b, bound in rows)
    assert any(bound == levenshtein(a, b) > 0 for a, b, bound in rows)


def test_normalize_column_names(spark):
    df = spark.createDataFrame([("joao", 20)], ["Nome do$Cliente", "Vlr. Total"])
    assert normalize_column_names(df).columns == ["nome_do$cliente", "vlr_total"]
    assert normalize_column_names(df, strict=True).columns == [
        "nome_do_cliente",
        "vlr__total",
    ]
    with pytest.raises(ValueError, match="obra"):
        normalize_column_names(df.toDF("Obra", "OBRA."))


def test_dataframe_conversions_respect_column_types(spark):
    df = spark.createDataFrame(
        [(" a\n", "NaT", float("nan"), -2, date(2024, 3, 1))],
        ["Vlr. a", "b", "c", "d", "e"],
    )
    assert tuple(format_as_text(nullify_placeholders(df)).first()) == (
        "a",
        None,
        None,
        "-2",
        "01/03/2024",
    )
