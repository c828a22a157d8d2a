"""Jobs that load and update the ledger. A failed job leaves the ledger unchanged."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from billmill.operators.joins import anti_join_history
from billmill.operators.ledger import (
    apply_net_edits,
    to_ledger_rows,
    find_mismatched_ids,
    get_unmapped_fields,
    has_natural_key,
    upsert_lines,
    compute_net_edits,
    order_lines_to_ledger_rows,
    exclude_ids,
)
from billmill.operators.numbering import number_stored_rows, filter_and_number_rows
from billmill.operators.orders import (
    LINE_KEY,
    get_first_deliveries,
    filter_rows_by_accepted_files,
    get_order_lines,
    get_new_orders,
    filter_valid_orders,
)
from billmill.operators.partitions import ensure_parallelism
from billmill.operators.places import filter_by_position
from billmill.schema import (
    LEDGER,
    LOADED_FIELDS,
    LEDGER_WITH_LINEAGE,
    create_empty_df,
    require_columns,
)
from billmill.sources.database import DatabaseTable
from billmill.sources.tables import Batch, KeyedTable, Table
from billmill.workspace import materialize, materialize_with_metrics, run_concurrently

ID_COUNTER = "highest_id"

log = logging.getLogger(__name__)


def open_ledger(
    spark: SparkSession, path: str, start_from: str | None = None
) -> KeyedTable:
    """Open the ledger at ``path``. A new ledger starts empty, or is seeded from ``start_from`` if given.

    A plain Parquet source is referenced in place and must not be modified afterwards. A source ledger is copied.
    """
    ledger = KeyedTable(spark, path, ["id"], LEDGER_WITH_LINEAGE)
    if start_from is not None and not ledger.exists():
        source_ledger = Table(spark, start_from, LEDGER)
        if source_ledger.exists():
            ledger.append(source_ledger.read())
        else:
            ledger.adopt(start_from)
    return ledger


def copy_missing_rows(rows: DataFrame, target: Table | DatabaseTable) -> None:
    """Idempotently append ledger rows whose id is not in ``target``, creating the table if needed."""
    target.create()
    target.append(rows.join(target.read().select("id"), "id", "left_anti"))


def sync_mirror(ledger: DataFrame, mirror: KeyedTable | DatabaseTable) -> int:
    """Atomically sync ``mirror`` with the ledger and return the number of affected ids.

    Inserts missing rows, updates changed rows and deletes extra rows. Nothing is written if the two already match.
    """
    mirror.create()
    mismatched_ids, metrics = materialize_with_metrics(
        find_mismatched_ids(ledger, mirror.read()), "mirror-changes", ids=count("*")
    )
    if metrics["ids"]:
        changed_rows = filter_by_position(
            ledger.select(*LEDGER.names),
            ["id"],
            lambda df: df.join(mismatched_ids, "id", "left_semi"),
        )
        mirror.put(changed_rows, clearing=mismatched_ids)
    return metrics["ids"]


def get_id_high_water_mark(ledger: Table) -> int:
    """Return the highest id the ledger has ever contained, with a minimum of zero.

    The ledger is scanned only if its latest write did not record that id in the table metadata.
    """
    max_id = ledger.notes().get(ID_COUNTER)
    if max_id is None:
        max_id = ledger.read().agg(F.max("id")).first()[0] or 0
    return max(max_id, ledger.last_batch(ID_COUNTER), 0)


def save_id_high_water_mark(ledger: Table) -> int:
    """Save the id high-water mark before deleting rows, so a stale request can never match a reused id."""
    high_water_mark = get_id_high_water_mark(ledger)
    ledger.mark(Batch(ID_COUNTER, high_water_mark))
    return high_water_mark


def prepare_orders(
    ledger: Table, orders: DataFrame, lines: DataFrame
) -> Callable[[], DataFrame]:
    """Stage the lines of ``orders`` with the next ids, and return a callable that commits them to the ledger."""
    rows, last_id = _assign_order_line_ids(
        orders, lines, get_id_high_water_mark(ledger)
    )
    return ledger.prepare_append(rows, **{ID_COUNTER: last_id})


def prepare_order_lines(
    ledger: Table, materialized_lines: DataFrame
) -> Callable[[], DataFrame]:
    """Stage extract lines that have an ``order_number`` with the next ids, and return a callable that commits them.

    The lines must be an unfiltered file scan, as returned by :func:`materialize` and :meth:`Table.append`.
    """
    return _prepare_append_with_ids(
        ledger, order_lines_to_ledger_rows(materialized_lines)
    )


def _prepare_append_with_ids(
    ledger: Table, materialized_rows: DataFrame
) -> Callable[[], DataFrame]:
    rows, last_id = number_stored_rows(
        materialized_rows, "id", get_id_high_water_mark(ledger)
    )
    return ledger.prepare_append(rows, **{ID_COUNTER: last_id})


def _assign_order_line_ids(
    orders: DataFrame, lines: DataFrame, id_offset: int
) -> tuple[DataFrame, int]:
    """Return the orders' lines as ledger rows with ids starting after ``id_offset``, and the last id assigned."""
    order_lines, last_id = filter_and_number_rows(
        filter_valid_orders(lines),
        ["file_id", "pedido_faturamento"],
        lambda df: get_order_lines(orders, df),
        "id",
        id_offset,
    )
    return order_lines_to_ledger_rows(order_lines, keep=["id"]), last_id


def append_new_orders(ledger: Table, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Idempotently append orders that are not yet in the ledger, and return the appended rows."""
    orders, metrics = materialize_with_metrics(
        get_new_orders(files, lines, ledger.read()), "new-orders", orders=count("*")
    )
    if not metrics["orders"]:
        return create_empty_df(ledger.spark, LEDGER_WITH_LINEAGE)
    return prepare_order_lines(
        ledger, materialize(get_order_lines(orders, lines), "order-lines")
    )()


def bulk_load(ledger: Table, files: DataFrame, lines: DataFrame) -> list[str]:
    """Load all extract lines, replacing placeholders with null, and return the fields with no ledger column.

    Lines whose file id and row number are already in the ledger are skipped, so the load is idempotent.
    """
    require_columns(lines, LOADED_FIELDS)
    rows = to_ledger_rows(
        filter_rows_by_accepted_files(lines, files),
        LOADED_FIELDS,
        drop_placeholders=True,
    )
    if ledger.exists():
        rows = anti_join_history(rows, ledger.read(), LINE_KEY)
    _prepare_append_with_ids(ledger, materialize(rows, "loaded-lines"))()
    unmapped_fields = get_unmapped_fields(lines)
    if unmapped_fields:
        log.warning(
            "the ledger has no column for these extract fields: %s",
            ", ".join(unmapped_fields),
        )
    return unmapped_fields


def rebuild(ledger: Table, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Atomically overwrite the ledger with the inbox's orders, so readers never see it empty mid-rebuild."""
    orders = materialize(get_first_deliveries(files, lines), "delivered-orders")
    rows, last_id = _assign_order_line_ids(
        orders, lines, save_id_high_water_mark(ledger)
    )
    return ledger.replace(rows, **{ID_COUNTER: last_id})


def clear(ledger: Table) -> None:
    """Truncate the ledger, preserving its schema."""
    save_id_high_water_mark(ledger)
    ledger.clear()


def delete_rows(ledger: Table, ids: DataFrame) -> DataFrame:
    """Rewrite the ledger without the rows whose ``id`` is in ``ids``."""
    save_id_high_water_mark(ledger)
    return ledger.rewrite(lambda df: exclude_ids(df, ids))


def delete_rows_in_place(ledger: KeyedTable, ids: Sequence[int]) -> None:
    """Delete individual rows by id, rewriting only the files that contain them."""
    save_id_high_water_mark(ledger)
    rows = ledger.read()
    ledger.put(rows.limit(0), clearing=rows.filter(col("id").isin(list(ids))))


def apply_edits(ledger: Table, edits: DataFrame) -> DataFrame:
    """Apply a backlog of update and delete requests."""
    save_id_high_water_mark(ledger)
    return ledger.rewrite(lambda df: apply_net_edits(df, compute_net_edits(edits)))


def upsert(ledger: Table, lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Upsert extract lines into the ledger on the natural key (order and equipment).

    Rows with a missing key are first appended to ``extract_lines`` and ``ledger_rows`` under ``quarantine_path``.
    """

    def quarantine_keyless_rows(
        table_name: str, df: DataFrame, *dedup_keys: str
    ) -> None:
        Table(ledger.spark, f"{quarantine_path}/{table_name}").append_missing(
            df.filter(~has_natural_key()), dedup_keys
        )

    def merge_lines(existing_rows: DataFrame) -> DataFrame:
        return run_concurrently(
            ledger.spark,
            lambda: upsert_lines(
                ensure_parallelism(existing_rows, "id"),
                lines,
                get_id_high_water_mark(ledger),
            ),
            lambda: quarantine_keyless_rows("extract_lines", lines, *LINE_KEY),
            lambda: quarantine_keyless_rows("ledger_rows", existing_rows, "id"),
        )[0]

    save_id_high_water_mark(ledger)
    return ledger.rewrite(merge_lines)
