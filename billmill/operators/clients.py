"""Client name sanitisation, register lookups and grouping of related client codes."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    last,
    lit,
    struct,
    when,
)

from billmill.functions.tax_ids import tax_id_root
from billmill.functions.text import (
    ascii_form,
    file_form,
    folder_form,
    is_blank,
    is_digits,
    report_form,
)
from billmill.operators.graphs import find_connected_components
from billmill.operators.joins import join_lookup
from billmill.operators.latest import keep_latest
from billmill.schema import REPORT_TAX_ID_FIELDS
from billmill.workspace import materialize

BRANCH_KEY = ("codigo_cliente", "loja_cliente")
REGISTERED_FIELDS = ("nome_do_cliente", "cnpj_do_cliente", "email")


def get_client_names(*sources: DataFrame) -> DataFrame:
    """Return the distinct non-null ``client_name`` values across all sources."""
    names = (df.select(col("nome_do_cliente").alias("client_name")) for df in sources)
    return (
        reduce(DataFrame.union, names).filter(col("client_name").isNotNull()).distinct()
    )


def with_sanitized_names(names: DataFrame) -> DataFrame:
    """Add the four sanitised variants of ``client_name`` used in file and folder names."""
    sanitizers = {
        "file_form": file_form,
        "ascii_form": ascii_form,
        "folder_form": folder_form,
        "report_form": report_form,
    }
    return names.withColumns(
        {name: sanitize("client_name") for name, sanitize in sanitizers.items()}
    )


def enrich_client_data(lines: DataFrame, register: DataFrame) -> DataFrame:
    """Fill blank client fields from the branch's latest register entry, and add that entry's ``record_id``."""
    latest_entries = keep_latest(
        register, BRANCH_KEY, ("updated_at", "record_id")
    ).select(*BRANCH_KEY, "record_id", struct(*REGISTERED_FIELDS).alias("_entry"))
    filled_cols = {
        field: when(is_blank(field), col("_entry")[field]).otherwise(col(field))
        for field in REGISTERED_FIELDS
    }
    return (
        join_lookup(lines, latest_entries, BRANCH_KEY, "left")
        .withColumns(filled_cols)
        .drop("_entry")
    )


def join_register_as_of(
    lines: DataFrame, date_col: str, register: DataFrame
) -> DataFrame:
    """Add ``entry``: the register's ``record_id`` and client data as of the end of the day in ``date_col``.

    A version with a null timestamp is valid from the start. The entry is null if the line's date is null
    or precedes its branch's first version. Both sides are first deduplicated to one row per branch and
    date, so window size is bounded by the number of dates, however many lines a branch has.
    """
    join_keys = [*BRANCH_KEY, date_col]
    versions = register.withColumn(date_col, col("updated_at").cast("date"))
    versions = keep_latest(versions, join_keys, ("updated_at", "record_id")).select(
        *join_keys,
        struct("record_id", *REGISTERED_FIELDS).alias("entry"),
        lit(False).alias("asked")
    )
    lookup_dates = (
        lines.select(*join_keys).dropna().distinct().withColumn("asked", lit(True))
    )
    as_of_window = (
        Window.partitionBy(*BRANCH_KEY)
        .orderBy(date_col, "asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    as_of_entries = (
        versions.unionByName(lookup_dates, allowMissingColumns=True)
        .withColumn("entry", last("entry", ignorenulls=True).over(as_of_window))
        .filter("asked")
        .drop("asked")
    )
    return join_lookup(lines, as_of_entries, join_keys, "left")


def find_folder_collisions(lines: DataFrame) -> DataFrame:
    """Find the client codes whose names map to the same folder name as another client's."""
    per_code = (
        lines.groupBy("nome_do_cliente", "codigo_cliente")
        .count()
        .filter(is_digits("codigo_cliente") & ~is_blank("nome_do_cliente"))
        .groupBy(file_form("nome_do_cliente").alias("client_folder"), "codigo_cliente")
        .agg(F.sum("count").alias("line_count"))
    )
    per_code = materialize(per_code, "client-folders")
    collisions = (
        per_code.groupBy("client_folder")
        .agg(count("*").alias("client_count"))
        .filter("client_count > 1")
    )
    return join_lookup(per_code, collisions, ["client_folder"])


def group_clients_by_tax_id(lines: DataFrame) -> DataFrame:
    """Group client codes connected by shared tax id roots. Return each code with its group's smallest code and size.

    Each code is linked only to the smallest code of each of its roots, so a widely shared root
    produces one edge per code instead of one per pair of codes.
    """
    roots = array(*(tax_id_root(field) for field in REPORT_TAX_ID_FIELDS))
    client_roots = (
        lines.select("codigo_cliente", *REPORT_TAX_ID_FIELDS)
        .distinct()
        .filter(is_digits("codigo_cliente"))
        .select(col("codigo_cliente").alias("node"), explode(roots).alias("root"))
    )
    client_roots = materialize(client_roots, "tax-id-roots")
    min_code_per_root = client_roots.groupBy("root").agg(F.min("node").alias("other"))
    leaders = find_connected_components(
        join_lookup(client_roots, min_code_per_root, ["root"])
    )
    members = (
        client_roots.select("node")
        .distinct()
        .join(leaders, "node", "left")
        .select(
            col("node").alias("codigo_cliente"),
            coalesce("leader", "node").alias("group_code"),
        )
    )
    group_sizes = leaders.groupBy(col("leader").alias("group_code")).agg(
        (count("*") + 1).alias("group_size")
    )
    return join_lookup(members, group_sizes, ["group_code"], "left").fillna(
        {"group_size": 1}
    )
