"""Naming conventions for the inbox and the report share.

New order reports land in ``staging`` as ``{order}_{client}.xlsx``. They are then stored under
``reports/{client}/{MM-yyyy}`` and merged into ``CONSOLIDADO_{client}.xlsx`` in that folder.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    instr,
    lit,
    md5,
    octet_length,
    regexp_replace,
    split_part,
    substr,
    substring,
    substring_index,
    to_json,
    when,
)

from billmill.functions.columns import ColumnOrName, as_column, matches
from billmill.functions.text import report_form

WORKBOOK_SUFFIX = ".xlsx"
LOCK_PREFIX = "~$"
CONSOLIDATION_PREFIX = "CONSOLIDADO"
RESERVED_CLIENT_PREFIX = "01-"
STAGING = "staging"
REPORTS = "reports"
PROCESSED = "processed"
MAX_NAME_BYTES = 255


def is_data_file(file_name: ColumnOrName, suffix: str = WORKBOOK_SUFFIX) -> Column:
    """Check whether the file has the given suffix and is not an Excel lock file."""
    file_name = as_column(file_name)
    return file_name.endswith(suffix) & ~file_name.startswith(LOCK_PREFIX)


def is_consolidation(file_name: ColumnOrName) -> Column:
    """Check whether the file is a consolidated report, which would double-count its source reports if included."""
    return as_column(file_name).startswith(CONSOLIDATION_PREFIX)


def is_order_report(file_name: ColumnOrName) -> Column:
    """Check whether the file is a single-order report."""
    return is_data_file(file_name) & ~is_consolidation(file_name)


def is_valid_file_name(name: ColumnOrName, max_bytes: int = MAX_NAME_BYTES) -> Column:
    """Check whether the string is a valid file or folder name."""
    name = as_column(name)
    return (
        matches(name, r"[^/\x00]++")
        & ~name.isin(".", "..")
        & (octet_length(name) <= max_bytes)
    )


def safe_file_name(name: ColumnOrName, max_bytes: int = MAX_NAME_BYTES) -> Column:
    """Return the name if it passes :func:`is_valid_file_name`, otherwise a sanitized prefix plus a hash of the name."""
    prefix = regexp_replace(substring(name, 1, 40), r"[./\x00]", "_")
    fallback_name = concat_ws("~", prefix, md5(to_json(array(name))))
    return when(is_valid_file_name(name, max_bytes), as_column(name)).otherwise(
        fallback_name
    )


def is_client_month_folder(folder: ColumnOrName) -> Column:
    """Check whether the folder matches ``reports/{client}/{month}`` with a non-reserved client name."""
    folder = as_column(folder)
    return (
        folder.startswith(f"{REPORTS}/")
        & ~folder.startswith(f"{REPORTS}/{RESERVED_CLIENT_PREFIX}")
        & matches(folder, "[^/]*+/[^/]*+/[^/]*+")
    )


def is_within(folder: ColumnOrName, root: str) -> Column:
    """Check whether the folder is ``root`` or one of its descendants."""
    folder = as_column(folder)
    return (folder == root) | folder.startswith(f"{root}/")


def client_month_folder(client: ColumnOrName, month: ColumnOrName) -> Column:
    """Build the report folder path for a client and month."""
    return concat(lit(f"{REPORTS}/"), client, lit("/"), month)


def folder_client(folder: ColumnOrName) -> Column:
    """Extract the client from a path under ``reports/{client}/``, returning null for other paths."""
    return when(
        as_column(folder).like(f"{REPORTS}/%/%"), split_part(folder, lit("/"), lit(2))
    )


def folder_month(folder: ColumnOrName) -> Column:
    """Return the last path segment if it matches ``MM-yyyy``, otherwise null."""
    last_segment = substring_index(folder, "/", -1)
    return when(matches(last_segment, "[0-9]{2}-[0-9]{4}"), last_segment)


def workbook_name(*parts: ColumnOrName) -> Column:
    """Build a workbook file name by joining the parts with ``_``. Return null if any part is null."""
    tokens = [
        token for part in parts for token in (lit("_"), as_column(part).cast("string"))
    ]
    return concat(*tokens[1:], lit(WORKBOOK_SUFFIX))


def consolidation_name(client_name: ColumnOrName) -> Column:
    """Build the file name of a client's consolidated report."""
    return workbook_name(lit(CONSOLIDATION_PREFIX), report_form(client_name))


def named_order(file_name: ColumnOrName) -> Column:
    """Extract the leading order number from a report file name, returning null if absent."""
    starts_with_order = as_column(file_name).rlike(r"\A[0-9]{1,18}_")
    return when(
        starts_with_order, substring_index(file_name, "_", 1).try_cast("bigint")
    )


def named_client(file_name: ColumnOrName) -> Column:
    """Extract the client name: the text after the first ``_`` (or from the start if absent) up to the next dot."""
    return substring_index(substr(file_name, instr(file_name, "_") + 1), ".", 1)


def named_client_short(file_name: ColumnOrName) -> Column:
    """Extract the client name like :func:`named_client`, but also stop at the next ``_``."""
    return substring_index(named_client(file_name), "_", 1)
