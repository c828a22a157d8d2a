"""Argument handling shared by the column functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this does not allow a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def replace(text: ColumnOrName, old: str, new: str = "") -> Column:
    """Replace every occurrence of a literal substring."""
    return F.replace(text, lit(old), lit(new))
