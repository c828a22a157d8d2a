"""DuckDB SQL equivalents of the exact (non-approximate) queries in :mod:`billmill.plans.quality`."""

from billmill.plans.common_sql import (
    FILED_LINES,
    NEW_ORDER_LINES,
    ORDERED_TOTAL,
    VALID_LEDGER,
    VALID_LINES,
    parse_amount,
    is_blank,
    parse_date,
    sanitize_file_name,
    order_number,
)
from billmill.schema import EXTRACT_FIELDS

_CHECKS = [
    *(
        (field, "missing", f"{field} IS NULL")
        for field in ("pedido_faturamento", "projeto", "obra")
    ),
    (
        "pedido_faturamento",
        "bad_order",
        f"pedido_faturamento IS NOT NULL AND {order_number()} IS NULL",
    ),
    *(
        (
            field,
            "bad_amount",
            f"NOT {is_blank(field)} AND {parse_amount(field)} IS NULL",
        )
        for field in ("vlr_total_pedido", "vlr_total_faturamento")
    ),
    *(
        (field, "bad_date", f"NOT {is_blank(field)} AND {parse_date(field)} IS NULL")
        for field in (
            "data_de_faturamento",
            "data_de_ativacao",
            "data_de_ativacao_legado",
            "data_base_reajuste",
        )
    ),
]

LINE_VALIDATION_ERRORS = " UNION ALL ".join(
    f"""SELECT file_id, row_no, '{field}' AS column_name, {field} AS value, '{reason}' AS reason
    FROM extract_lines WHERE {failure_condition}"""
    for field, reason, failure_condition in _CHECKS
)

FILE_VALIDATION_RESULTS = """
SELECT file_id, count(*) AS line_count, count(*) FILTER (coalesce(pedido_faturamento, '') = '') AS empty_orders,
    if(empty_orders = 0, 'ok', 'empty_orders') AS verdict
FROM extract_lines GROUP BY file_id
"""

COLUMN_PROFILES = " UNION ALL ".join(
    f"""SELECT '{field}' AS column_name, count(*) - count({field}) AS null_count,
        count(*) FILTER ({field} IN ('-', 'nan', 'NaT')) AS placeholder_count,
        count(*) FILTER ({field} = '') AS empty_count, count(DISTINCT {field}) AS distinct_count,
        max(length({field}))::INTEGER AS max_length
    FROM extract_lines""" for field in EXTRACT_FIELDS
)

DRIFTED_ORDERS = f"""
SELECT order_number, file_id, extract_count, ledger_count, extract_total, ledger_total,
    (extract_total - ledger_total)::DECIMAL(28, 2) AS difference
FROM (
    SELECT order_number, file_id, count(*) AS extract_count, {ORDERED_TOTAL} AS extract_total FROM {VALID_LINES}
    GROUP BY order_number, file_id QUALIFY file_id = max(file_id) OVER (PARTITION BY order_number)
) JOIN (
    SELECT order_number, count(*) AS ledger_count, {ORDERED_TOTAL} AS ledger_total FROM {VALID_LEDGER} GROUP BY ALL
) USING (order_number)
WHERE extract_count <> ledger_count OR extract_total <> ledger_total
"""

RESEND_CHANGES = f"""
WITH pairs AS (
    SELECT file_id, lag(file_id) OVER (PARTITION BY file_name ORDER BY file_id) AS previous_file_id FROM extract_files
    QUALIFY previous_file_id IS NOT NULL
), sums AS (
    SELECT file_id AS holder, order_number, id_equipamento, {ORDERED_TOTAL} AS amount FROM {VALID_LINES}
    WHERE id_equipamento IS NOT NULL GROUP BY ALL
)
SELECT file_id, order_number, id_equipamento, previous_file_id,
    CASE WHEN o.amount IS NULL THEN 'added' WHEN n.amount IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    o.amount AS old_amount, n.amount AS new_amount
FROM (FROM pairs JOIN sums ON holder = previous_file_id) o
FULL JOIN (FROM pairs JOIN sums ON holder = file_id) n USING (file_id, previous_file_id, order_number, id_equipamento)
WHERE o.amount IS DISTINCT FROM n.amount
"""

REPORT_COVERAGE = f"""
SELECT *, CASE WHEN file_count = 0 THEN 'no_report' WHEN ledger_count = 0 THEN 'no_ledger'
    WHEN file_count > 1 THEN 'filed_twice' WHEN ledger_count <> report_count THEN 'lines_differ' ELSE 'ok' END AS status
FROM (
    SELECT {order_number()} AS order_number, count(*) - count(share_id) AS ledger_count,
        count(share_id) AS report_count, count(DISTINCT share_id) AS file_count
    FROM (
        SELECT pedido_faturamento, share_id FROM {FILED_LINES}
        UNION ALL SELECT pedido_faturamento, NULL FROM billed_ledger
    ) WHERE order_number IS NOT NULL GROUP BY ALL
)
"""

MISADDRESSED_ORDERS = f"""
WITH lines AS (SELECT *, count(*) OVER (PARTITION BY order_number) AS line_count FROM {NEW_ORDER_LINES})
SELECT order_number, client_folder, {sanitize_file_name("nome_do_cliente")} AS usual_folder, count(*) AS usual_lines, line_count
FROM lines WHERE NOT {is_blank("nome_do_cliente")} GROUP BY order_number, client_folder, usual_folder, line_count
QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY count(*) DESC, min(row_no)) = 1
    AND sum(if(client_folder IS DISTINCT FROM usual_folder, count(*), -count(*))) OVER (PARTITION BY order_number) > 0
"""


def _parse_cents(field: str) -> str:
    return f"(({parse_amount(field)})::DECIMAL(28, 2) * 100)::HUGEINT"


def _parse_count(field: str) -> str:
    return (
        f"try_cast(regexp_extract({field}, '^(-?[0-9]{{1,9}})([.]0)?$', 1) AS HUGEINT)"
    )


# Each expected amount in cents is a (dividend, divisor) pair, because DuckDB divides decimals as floats.
_PRICE_RULES = {
    "valor_unitario": (
        f"{_parse_cents('valor_de_origem')} * ({_parse_cents('indice_aplicado')} + 10000)",
        10000,
    ),
    "valor_bruto": (
        f"{_parse_cents('valor_unitario')} * {_parse_count('quantidade')} * {_parse_count('dias_de_locacao')}",
        30,
    ),
    "vlr_total_pedido": (
        f"{_parse_cents('valor_bruto')} - {_parse_cents('desconto')} + {_parse_cents('acrescimo')}",
        1,
    ),
}

AMOUNT_MISMATCHES = " UNION ALL ".join(
    f"""SELECT file_id, row_no, '{field}' AS column_name, {parse_amount(field)} AS stated,
        try_cast((sign(n) * ((2 * abs(n) + {divisor}) // {2 * divisor}))::DECIMAL(36, 0) * 0.01 AS DECIMAL(18, 2))
            AS expected
    FROM (SELECT *, {dividend} AS n FROM extract_lines) WHERE abs(stated::DECIMAL(28, 2) - expected) > 0.01"""
    for field, (dividend, divisor) in _PRICE_RULES.items()
)
