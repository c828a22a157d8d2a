"""Schema-driven transformations that apply to any DataFrame."""

from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, lit, transform, when

from billmill.functions.dates import format_date
from billmill.functions.text import (
    field_name,
    placeholder_to_null,
    strict_field_name,
    strip_whitespace,
)


def _quoted_column(name: str) -> Column:
    """Reference a column by its backtick-quoted name, since names such as captions may contain dots."""
    return col("`" + name.replace("`", "``") + "`")


def normalize_column_names(df: DataFrame, strict: bool = False) -> DataFrame:
    """Rename columns from captions to field names, using the same rules as for sheets. Names must not collide."""
    normalize = strict_field_name if strict else field_name
    names = (
        df.sparkSession.range(1, numPartitions=1)
        .select(transform(lit(df.columns), normalize))
        .first()[0]
    )
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(
            f"several captions give the same name: {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def format_as_text(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Format all columns except ``keep`` as trimmed strings, plain numbers or day-first dates, preserving nulls."""

    def format_column(name: str, data_type: str) -> Column:
        value = _quoted_column(name)
        if name in keep:
            return value
        if data_type == "string":
            return strip_whitespace(value)
        if data_type in ("date", "timestamp", "timestamp_ntz"):
            return format_date(value)
        return value.cast("string")

    return df.select(
        *(format_column(name, data_type).alias(name) for name, data_type in df.dtypes)
    )


def nullify_placeholders(df: DataFrame) -> DataFrame:
    """Replace placeholder strings and floating-point NaNs with null."""

    def clean_column(name: str, data_type: str) -> Column:
        value = _quoted_column(name)
        if data_type == "string":
            return placeholder_to_null(value)
        return when(~isnan(value), value) if data_type in ("float", "double") else value

    return df.select(
        *(clean_column(name, data_type).alias(name) for name, data_type in df.dtypes)
    )


def union_sources_by_name(**sources: DataFrame) -> DataFrame:
    """Union the sources by column name, adding the source name as ``origin`` and filling missing columns with null."""
    labelled = (df.withColumn("origin", lit(origin)) for origin, df in sources.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )
