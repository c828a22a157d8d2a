"""Parsing and formatting for order numbers, counts and Brazilian currency amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    lit,
    regexp_replace,
    substring_index,
    translate,
    trim,
    when,
)

from billmill.functions.columns import ColumnOrName, as_column, matches, replace
from billmill.schema import AMOUNT_TYPE, TOTAL


def is_order_number(text: ColumnOrName) -> Column:
    """Check whether the string is 1 to 18 digits with an optional fractional part, ignoring surrounding spaces."""
    return matches(text, r" *+[0-9]{1,18}+(?:\.[0-9]*+)? *+")


def integer_part(text: ColumnOrName) -> Column:
    """Extract the integer part of a string already known to be numeric."""
    return substring_index(text, ".", 1).try_cast("bigint")


def order_number(text: ColumnOrName) -> Column:
    """Parse an order number such as ``00123`` or ``123.7``, returning null if invalid."""
    return when(is_order_number(text), integer_part(text))


def parse_count(text: ColumnOrName) -> Column:
    """Parse an integer of up to nine digits, allowing a spreadsheet's ``.0`` suffix. Return null if invalid."""
    return when(
        matches(text, r"-?[0-9]{1,9}(?:\.0)?"), integer_part(text).try_cast("int")
    )


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a string such as ``1.234,56`` as a decimal rounded to cents, returning null if invalid.

    Dots are ignored and the last comma is the decimal separator. Half cents round away from zero.
    Most amounts are well formed and take a fast path that skips the regex replacement.
    """
    is_well_formed = matches(text, r"-?[0-9][0-9.]*+,[0-9]*+")
    normalized = regexp_replace(trim(text), r"\.|,(?=[^,]*+,)", "")
    is_parseable = matches(normalized, r"-?(?:[0-9]++,?[0-9]*+|,[0-9]++)")
    digits = when(is_well_formed, replace(text, ".")).when(is_parseable, normalized)
    return replace(digits, ",", ".").try_cast(AMOUNT_TYPE)


def format_amount(amount: ColumnOrName) -> Column:
    """Format an amount as ``1.234,56`` regardless of locale."""
    return translate(format_number(amount, 2), ",.", ".,")


def format_brl(amount: ColumnOrName) -> Column:
    """Format an amount as ``R$ 1.234,56`` or ``-R$ 0,50``, treating null as zero."""
    value = amount_or_zero(amount)
    prefix = when(value < 0, "-R$ ").otherwise("R$ ")
    return concat(prefix, format_amount(F.abs(value)))


def amount_or_zero(amount: ColumnOrName) -> Column:
    """Cast the amount to ``TOTAL``, replacing null with zero."""
    return coalesce(as_column(amount), lit(0)).cast(TOTAL)


def total(amount: ColumnOrName) -> Column:
    """Sum the amounts in a group, returning zero if there are no non-null values."""
    return amount_or_zero(F.sum(amount))
