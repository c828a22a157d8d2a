"""Brazilian company tax IDs (CNPJ): 14 digits, the first 8 of which identify the company."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lpad,
    regexp_replace,
    substring,
    translate,
    when,
)

from billmill.functions.columns import ColumnOrName, as_column, matches

TAX_ID_LENGTH = 14
ROOT_LENGTH = 8

# Capture groups for the CNPJ display format 00.000.000/0000-00.
DIGIT_GROUPS_PATTERN = "([0-9]{2})([0-9]{3})([0-9]{3})([0-9]{4})([0-9]{2})"


def format_tax_id(text: ColumnOrName, check_separator: str = "-") -> Column:
    """Format a string of exactly 14 digits as a CNPJ, leaving other values unchanged."""
    return regexp_replace(
        text, rf"\A{DIGIT_GROUPS_PATTERN}\z", f"$1.$2.$3/$4{check_separator}$5"
    )


def format_tax_ids_within(text: ColumnOrName) -> Column:
    """Format every 14-digit sequence in the string as a CNPJ, matching from left to right."""
    return regexp_replace(text, DIGIT_GROUPS_PATTERN, "$1.$2.$3/$4-$5")


def restore_leading_zeros(digits: ColumnOrName) -> Column:
    """Left-pad a tax ID with the zeros lost when a spreadsheet stored it as a number."""
    return when(
        length(digits) < TAX_ID_LENGTH, lpad(digits, TAX_ID_LENGTH, "0")
    ).otherwise(as_column(digits))


def tax_id_root(text: ColumnOrName) -> Column:
    """Extract the 8-digit company root from a raw or formatted tax ID, returning null if malformed."""
    digits = translate(text, " ./-", "")
    return when(
        matches(digits, f"[0-9]{{{TAX_ID_LENGTH}}}"), substring(digits, 1, ROOT_LENGTH)
    )
