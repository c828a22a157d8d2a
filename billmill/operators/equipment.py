"""Equipment history analysis: double billing, billing gaps and replacements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    every,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    stack,
    unix_date,
    when,
)

from billmill.functions.dates import is_period, parse_date, period_bounds
from billmill.functions.text import equipment_id
from billmill.operators.graphs import find_terminal_nodes
from billmill.operators.joins import join_salted
from billmill.operators.orders import filter_valid_orders
from billmill.workspace import materialize, materialize_with_metrics

# Bin sizes, in days, for the range join on billing periods. The largest covers all dates.
BIN_SIZES_DAYS = (32, 1024, 32768, 4194304)

HISTORY_FIELDS = (
    "codigo_cliente",
    "pedido_faturamento",
    "periodo_de_faturamento",
    "id_equipamento",
    "id_equip_substituido",
)


def build_equipment_history(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Union extract lines and ledger rows, keeping only the columns this module's operators need."""
    extract_history = lines.select(
        *HISTORY_FIELDS,
        parse_date("data_da_substituicao").alias("data_da_substituicao")
    )
    return extract_history.unionByName(ledger.select(*extract_history.columns))


def find_billing_gaps(history: DataFrame) -> DataFrame:
    """Return the unbilled date ranges between the billed periods of each equipment id.

    Periods with the same start date are merged first, so each window partition has at most one row per day.
    """
    preceding_window = (
        Window.partitionBy("id_equipamento")
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _get_longest_periods(history)
        .withColumn("covered_to", F.max("last_day").over(preceding_window))
        .select(
            "id_equipamento",
            date_add("covered_to", 1).alias("gap_start"),
            date_sub("first_day", 1).alias("gap_end"),
            (datediff("first_day", "covered_to") - 1).alias("gap_days"),
        )
        .filter("gap_days > 0")
    )


def find_double_billing(history: DataFrame) -> DataFrame:
    """Return pairs of orders that bill the same equipment for the same days, with their longest overlap.

    Uses a binned range join: two periods overlap if and only if one starts within the other. Each
    period is assigned to one or two bins of the smallest size that fits its length, and each start
    date probes only its own bin at every size in use. The cost therefore scales with the number of
    overlaps instead of quadratically with the number of periods per equipment id.
    """
    period_days = datediff("last_day", "first_day") + 1
    smallest_bin_size = coalesce(
        *(when(period_days <= size, size) for size in BIN_SIZES_DAYS)
    )
    periods = _get_longest_periods(
        filter_valid_orders(history), "order_number"
    ).withColumn("grid", smallest_bin_size)
    # Bin sizes are powers of two, so their bitwise OR is a bitmask of the sizes in use.
    periods, metrics = materialize_with_metrics(
        periods, "periods", grids=bit_or("grid")
    )
    used_bin_sizes = [
        size
        for size in BIN_SIZES_DAYS
        if size & (metrics["grids"] or BIN_SIZES_DAYS[0])
    ]

    def bin_index(date_col: str) -> Column:
        return floor(unix_date(date_col) / col("grid"))

    binned_periods = periods.withColumn(
        "cell", explode(sequence(bin_index("first_day"), bin_index("last_day")))
    )
    binned_starts = (
        periods.withColumn("grid", explode(lit(used_bin_sizes)))
        .withColumn("cell", bin_index("first_day"))
        .withColumnsRenamed(
            {
                "order_number": "other_order",
                "first_day": "other_first",
                "last_day": "other_last",
            }
        )
    )
    return (
        join_salted(binned_starts, binned_periods, ["id_equipamento", "grid", "cell"])
        .filter(
            "order_number != other_order AND other_first BETWEEN first_day AND last_day"
        )
        .groupBy(
            "id_equipamento",
            least("order_number", "other_order").alias("order_a"),
            greatest("order_number", "other_order").alias("order_b"),
        )
        .agg(
            F.max(datediff(least("last_day", "other_last"), "other_first") + 1).alias(
                "overlap_days"
            )
        )
    )


def find_billing_after_replacement(history: DataFrame) -> DataFrame:
    """Return orders that bill a client for equipment already replaced at that client, with the days billed.

    Equipment is absent from the day after its replacement until the day before another replacement
    returns it. If it is removed and returned on the same day, it counts as present. Days billed twice
    by one order count once. Replacements and periods are first aggregated to one row per day, which
    bounds the size of each window partition.
    """
    rental_keys = ["codigo_cliente", "id_equipamento"]
    absence_keys = [*rental_keys, "order_number", "replaced_on", "replaced_by"]
    periods = _get_longest_periods(
        filter_valid_orders(history), "codigo_cliente", "order_number"
    )
    last_day = least("last_day", date_sub("back_on", 1))
    preceding_window = (
        Window.partitionBy(*absence_keys)
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_day = greatest(
        "first_day",
        date_add("replaced_on", 1),
        date_add(F.max(last_day).over(preceding_window), 1),
    )
    return (
        join_salted(
            materialize(periods, "periods"),
            materialize(_get_absence_periods(history, rental_keys), "absences"),
            rental_keys,
        )
        .select(
            *absence_keys,
            first_day.alias("billed_from"),
            last_day.alias("billed_until")
        )
        .filter("billed_from <= billed_until")
        .groupBy(*absence_keys)
        .agg(
            F.min("billed_from").alias("billed_from"),
            F.max("billed_until").alias("billed_until"),
            F.sum(datediff("billed_until", "billed_from") + 1).alias("billed_days"),
        )
    )


def _get_absence_periods(history: DataFrame, rental_keys: list[str]) -> DataFrame:
    """Return one row per equipment absence, with ``replaced_on``, ``replaced_by`` and a nullable ``back_on``."""
    installed_id = equipment_id("id_equipamento")
    removed_id = equipment_id("id_equip_substituido")
    replacements = history.filter(
        (installed_id != removed_id) & col("data_da_substituicao").isNotNull()
    )
    events = replacements.select(
        "codigo_cliente",
        col("data_da_substituicao").alias("day"),
        stack(
            lit(2), removed_id, installed_id, installed_id, lit(None).cast("string")
        ).alias("id_equipamento", "replaced_by"),
    )
    daily_status = events.groupBy(*rental_keys, "day").agg(
        every(col("replaced_by").isNotNull()).alias("is_out"),
        F.max("replaced_by").alias("replaced_by"),
    )
    window = Window.partitionBy(*rental_keys).orderBy("day")
    transitions = daily_status.withColumn(
        "was_out", lag("is_out", default=False).over(window)
    ).filter("is_out != was_out")
    transitions = transitions.withColumn("back_on", lead("day").over(window))
    return transitions.filter("is_out").select(
        *rental_keys, col("day").alias("replaced_on"), "replaced_by", "back_on"
    )


def resolve_replacement_chains(history: DataFrame) -> DataFrame:
    """Trace each equipment id back to the original equipment and count the replacements in between.

    Both are null if the chain has a cycle. If there are several predecessors, the smallest id is used.
    """
    node = col("node")
    replaced_id = col("replaced")
    edges = history.select(
        equipment_id("id_equipamento").alias("node"),
        equipment_id("id_equip_substituido").alias("replaced"),
    )
    predecessor = F.min(when(replaced_id != node, replaced_id))
    equipment = materialize(
        edges.filter(node.isNotNull()).groupBy("node").agg(predecessor.alias("target")),
        "pieces",
    )
    is_original = col("target").isNull()
    return equipment.join(
        find_terminal_nodes(equipment.filter(~is_original)), "node", "left"
    ).select(
        node.alias("id_equipamento"),
        when(is_original, node).otherwise(col("end")).alias("original_id"),
        when(is_original, 0).otherwise(col("steps")).cast("int").alias("swaps"),
        (~is_original & col("end").isNull()).alias("in_loop"),
    )


def _get_billed_periods(history: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the normalized equipment id, ``first_day`` and ``last_day``, dropping rows that lack any of them."""
    start, end = period_bounds("periodo_de_faturamento")
    normalized_id = equipment_id("id_equipamento").alias("id_equipamento")
    periods = history.filter(is_period("periodo_de_faturamento"))
    return periods.select(
        normalized_id, start.alias("first_day"), end.alias("last_day"), *extra_cols
    ).dropna(subset="id_equipamento")


def _get_longest_periods(history: DataFrame, *group_cols: str) -> DataFrame:
    """Return the longest period from :func:`_get_billed_periods` per equipment id, ``group_cols`` and start date."""
    periods = _get_billed_periods(history, *group_cols)
    return periods.groupBy("id_equipamento", *group_cols, "first_day").agg(
        F.max("last_day").alias("last_day")
    )
