"""Ledger operations: converting extract lines, upserting by natural key, and applying edit requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    md5,
    struct,
    to_json,
    unhex,
    when,
)

from billmill.functions.dates import parse_date
from billmill.functions.numbers import (
    is_order_number,
    order_number,
    parse_amount,
    parse_count,
    total,
)
from billmill.functions.text import is_blank, placeholder_to_null
from billmill.operators.joins import join_lookup
from billmill.operators.numbering import number_stored_rows
from billmill.operators.orders import LINE_KEY, NATURAL_KEY, filter_valid_orders
from billmill.schema import (
    BILLING_FIELDS,
    COUNT_FIELDS,
    DATE_FIELDS,
    EDITABLE_FIELDS,
    LEDGER,
)
from billmill.workspace import materialize, run_concurrently


def to_ledger_rows(
    lines: DataFrame,
    fields: Sequence[str] = BILLING_FIELDS,
    drop_placeholders: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select ``file_id``, ``row_no`` and ``order_number`` from extract lines, plus ``fields`` cast to ledger types.

    Unparseable values become null; no line is dropped. The ``keep`` columns are appended unchanged.
    """
    order_col = order_number("pedido_faturamento").alias("order_number")
    return lines.select(
        *LINE_KEY,
        order_col,
        *(_to_ledger_column(field, drop_placeholders) for field in fields),
        *keep,
    )


def _to_ledger_column(field: str, drop_placeholders: bool = False) -> Column | str:
    if field in DATE_FIELDS:
        return parse_date(field).alias(field)
    if field in COUNT_FIELDS:
        return parse_count(field).alias(field)
    return placeholder_to_null(field).alias(field) if drop_placeholders else field


def order_lines_to_ledger_rows(
    order_lines: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`to_ledger_rows` for lines that already have an ``order_number``, which is stored as plain digits."""
    normalized_lines = order_lines.withColumn(
        "pedido_faturamento", col("order_number").cast("string")
    )
    return normalized_lines.select(
        *LINE_KEY, "order_number", *map(_to_ledger_column, BILLING_FIELDS), *keep
    )


def get_unmapped_fields(lines: DataFrame) -> list[str]:
    """Return the extract fields that are not in the ledger schema."""
    return [name for name in lines.columns if name not in (*LINE_KEY, *LEDGER.names)]


def has_natural_key() -> Column:
    """Return a predicate for rows with a valid order number and an equipment id. Never evaluates to null."""
    return (
        is_order_number("pedido_faturamento").eqNullSafe(True)
        & col("id_equipamento").isNotNull()
    )


def filter_valid_natural_keys(df: DataFrame) -> DataFrame:
    """Keep rows with a valid order number and an equipment id, and add ``order_number``."""
    return filter_valid_orders(df.filter(col("id_equipamento").isNotNull()))


def scan_order_range(
    ledger: DataFrame, lowest: int | None, highest: int | None
) -> DataFrame:
    """Return the ``order_number`` of every ledger row in the given range. May include rows outside it.

    Rows written by the jobs have a numeric ``order_number``, so the scan skips their out-of-range files.
    Only rows from other sources need their order number parsed from text.
    """
    if "order_number" in ledger.columns:
        order_col = col("order_number")
        ledger = ledger.filter(
            order_col.isNull() | order_col.between(lit(lowest), lit(highest))
        )
    return filter_valid_orders(ledger).select("order_number")


def upsert_lines(ledger: DataFrame, lines: DataFrame, highest_id: int) -> DataFrame:
    """Upsert by natural key, leaving one row per key: the latest extract line replaces the latest ledger row.

    Conflicts are resolved on keys and ids alone. Full ledger rows only go through an anti join with the
    superseded ids, which needs no shuffle when those are few. ``outcome`` records whether a row was
    ``inserted`` with a new id above ``highest_id``, ``updated`` under its existing id, or ``kept``.
    """
    merge_keys = list(NATURAL_KEY)
    existing = filter_valid_natural_keys(ledger).select(*merge_keys, "id", "creat_at")
    incoming = filter_valid_natural_keys(lines).select(
        *merge_keys, struct(*LINE_KEY).alias("line")
    )
    grouped = existing.unionByName(incoming, allowMissingColumns=True).groupBy(
        merge_keys
    )
    latest = grouped.agg(
        F.max("line").alias("line"),
        F.max("id").alias("winner_id"),
        max_by("creat_at", "id").alias("creat_at"),
        count("id").alias("stored_rows"),
    )
    latest = materialize(
        latest.filter("line IS NOT NULL OR stored_rows > 1"), "merge-winners"
    )

    superseded = join_lookup(existing.drop("creat_at"), latest, merge_keys).filter(
        "line IS NOT NULL OR id < winner_id"
    )
    superseded, new_lines = run_concurrently(
        ledger.sparkSession,
        lambda: materialize(superseded.select("id"), "merge-losers"),
        lambda: materialize(
            latest.filter("winner_id IS NULL").select("line.*"), "merge-inserts"
        ),
    )
    inserted = number_stored_rows(new_lines, "id", highest_id)[0].withColumn(
        "outcome", lit("inserted")
    )
    updated = latest.dropna(subset=["line", "winner_id"])
    updated = updated.selectExpr(
        "line.*", "winner_id AS id", "creat_at", "'updated' AS outcome"
    )
    upserted = join_lookup(
        to_ledger_rows(lines),
        updated.unionByName(inserted, allowMissingColumns=True),
        LINE_KEY,
    )
    unchanged = (
        filter_valid_natural_keys(ledger)
        .join(superseded, "id", "left_anti")
        .withColumn("outcome", lit("kept"))
    )
    return unchanged.unionByName(upserted, allowMissingColumns=True)


def exclude_ids(ledger: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the ledger rows whose ``id`` is not in ``ids``."""
    return ledger.join(ids.select("id").distinct(), "id", "left_anti")


def get_ids_to_delete(edits: DataFrame) -> DataFrame:
    """Return the ledger ``id`` targeted by each delete request."""
    return edits.filter(col("edit_kind") == "delete").select(
        col("ledger_id").alias("id")
    )


def compute_net_edits(edits: DataFrame) -> DataFrame:
    """Aggregate edit requests per ledger row into a ``deleted`` flag and the latest non-null ``new_{field}`` values.

    Only max-style aggregates are used, so request order and duplicates do not matter. ``edits`` may be a stream.
    """
    is_update = col("edit_kind") == "update"

    def latest_value(field: str) -> Column:
        sort_key = when(
            is_update & col(field).isNotNull(), struct("requested_at", "edit_id")
        )
        return max_by(field, sort_key).alias(f"new_{field}")

    return edits.groupBy(col("ledger_id").alias("id")).agg(
        bool_or(col("edit_kind") == "delete").alias("deleted"),
        *map(latest_value, EDITABLE_FIELDS),
    )


def apply_net_edits(
    ledger: DataFrame, net_edits: DataFrame, only_edited: bool = False
) -> DataFrame:
    """Apply the output of :func:`compute_net_edits` to the ledger, dropping deleted rows and updating edited fields."""
    return (
        ledger.join(net_edits, "id", "inner" if only_edited else "left")
        .filter(~col("deleted").eqNullSafe(True))
        .withColumns(
            {field: coalesce(f"new_{field}", field) for field in EDITABLE_FIELDS}
        )
        .select(*ledger.columns)
    )


def with_update_counts(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """Add ``update_count``, the number of distinct update requests for each row."""
    counts = (
        edits.filter(col("edit_kind") == "update")
        .groupBy(col("ledger_id").alias("id"))
        .agg(count_distinct("edit_id").alias("update_count"))
    )
    return ledger.join(counts, "id", "left").fillna({"update_count": 0})


def filter_by_client(ledger: DataFrame, client_code: str) -> DataFrame:
    """Keep rows that match ``client_code`` exactly. ``ledger`` may be a stream."""
    return ledger.filter(col("codigo_cliente") == client_code)


def find_mismatched_ids(ledger: DataFrame, replica: DataFrame) -> DataFrame:
    """Return each ``id`` that is missing from one side or whose rows differ in a ledger schema column.

    Nulls and empty strings count as different. Rows are hashed before the join to avoid shuffling full
    rows. For rows outside the overlapping id range, such as newly inserted ones, only the id is read.
    """
    id_ranges = ledger.agg(F.min("id"), F.max("id")).union(
        replica.agg(F.min("id"), F.max("id"))
    )
    min_ids, max_ids = zip(*id_ranges.collect())
    in_overlap = (
        lit(False) if None in min_ids else col("id").between(max(min_ids), min(max_ids))
    )
    out_of_range_ids = (
        ledger.select("id")
        .union(replica.select("id"))
        .filter(~in_overlap.eqNullSafe(True))
    )

    ledger = ledger.filter(in_overlap)
    replica = replica.filter(in_overlap)
    row_hash = unhex(md5(to_json(struct(*LEDGER.names))))
    joined = ledger.select("id", row_hash.alias("wanted")).join(
        replica.select("id", row_hash.alias("held")), "id", "full"
    )
    return (
        joined.filter("NOT wanted <=> held")
        .select("id")
        .union(out_of_range_ids)
        .distinct()
    )


def summarize_invoicing_by_order(ledger: DataFrame) -> DataFrame:
    """Return the line count, invoice count, last invoice date and invoiced amount per order.

    Rows with an invalid order number are grouped under a null ``order_number``.
    """
    invoice = when(~is_blank("nf_de_faturamento"), col("nf_de_faturamento"))
    return ledger.groupBy(order_number("pedido_faturamento").alias("order_number")).agg(
        count("*").alias("line_count"),
        count_distinct(invoice).alias("invoice_count"),
        F.max("data_de_faturamento").alias("last_invoiced_on"),
        total(parse_amount("vlr_total_faturamento")).alias("valor_total_faturado"),
    )
