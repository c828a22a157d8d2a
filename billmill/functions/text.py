"""String normalization for null placeholders, column headers, client names and equipment IDs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    substring,
    translate,
    trim,
    upper,
    when,
)

from billmill.functions.columns import ColumnOrName, as_column, matches

# Placeholders that exports use for missing values.
PLACEHOLDERS = ("-", "nan", "NaT")

# File share naming restrictions: forbidden characters and maximum length.
FORBIDDEN_IN_FILE_NAMES = '\\/:*?"<>|'
MAX_NAME_LENGTH = 255


def placeholder_to_null(text: ColumnOrName) -> Column:
    """Replace placeholders with null, leaving other values unchanged."""
    text = as_column(text)
    return when(~text.isin(*PLACEHOLDERS), text)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the string is null, empty or a placeholder."""
    text = as_column(text)
    return text.isNull() | text.isin("", *PLACEHOLDERS)


def is_digits(text: ColumnOrName) -> Column:
    """Check whether the string consists of one or more ASCII digits."""
    return matches(text, "[0-9]++")


def strip_whitespace(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(" \t\r\n"))


def strip_accents(text: ColumnOrName) -> Column:
    """Apply Unicode NFD decomposition and remove combining marks.

    Spark has no built-in decomposition function, so this calls its bundled ICU library.
    Spark allows such calls in projections and filters, but not in join conditions or aggregates.
    """
    text = as_column(text)
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(False)
    )
    has_non_ascii = octet_length(text) > length(text)
    return when(has_non_ascii, regexp_replace(decomposed, r"\p{M}", "")).otherwise(text)


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize a name for similarity scoring: strip accents, lowercase and trim spaces."""
    return trim(lower(strip_accents(name)))


def field_name(caption: ColumnOrName) -> Column:
    """The ledger's name for a sheet caption: ``Vlr. Total Pedido`` gives ``vlr_total_pedido``."""
    return strip_accents(translate(lower(caption), " .-", "_"))


def strict_field_name(caption: ColumnOrName) -> Column:
    """Lowercase a header and replace every character except ASCII letters and digits with ``_``."""
    return regexp_replace(lower(caption), "[^a-z0-9_]", "_")


def file_form(name: ColumnOrName) -> Column:
    """Sanitize a client name for order report paths: replace dots with spaces and remove forbidden characters."""
    return translate(name, "." + FORBIDDEN_IN_FILE_NAMES, " ")


def ascii_form(name: ColumnOrName) -> Column:
    """Strip accents from a client name and replace every character except ASCII letters and digits with ``_``."""
    return regexp_replace(strip_accents(name), "[^a-zA-Z0-9_]", "_")


def folder_form(name: ColumnOrName) -> Column:
    """Sanitize a client name for the client archive, keeping only letters, digits, spaces and ``_``."""
    return regexp_replace(name, r"[^\p{L}\p{N} _]", "")


def report_form(name: ColumnOrName) -> Column:
    """Replace separators in a client name with ``_``, truncate to ``MAX_NAME_LENGTH`` and trim whitespace."""
    return strip_whitespace(
        substring(translate(name, " /-.", "____"), 1, MAX_NAME_LENGTH)
    )


def equipment_id(text: ColumnOrName) -> Column:
    """Uppercase an equipment ID and trim spaces and tabs, returning null for missing values."""
    cleaned = upper(btrim(text, lit(" \t")))
    return when(~cleaned.isin("", "-", "NAN"), cleaned)
