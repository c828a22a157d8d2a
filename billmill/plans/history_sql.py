"""DuckDB SQL reference queries for :mod:`billmill.plans.history`."""

from billmill.plans.common_sql import (
    ORDERED_AND_INVOICED_TOTALS,
    PERIOD_START,
    HAS_PERIOD_FORMAT,
    PERIOD_END,
    NEW_ORDER_LINES,
    ORDERED_TOTAL,
    VALID_LEDGER,
    parse_amount,
    is_blank,
    parse_date,
    order_number,
    total,
)


def _clean_equipment_id(text: str) -> str:
    return f"nullif(nullif(nullif(upper(trim({text}, ' ' || chr(9))), ''), '-'), 'NAN')"


_HISTORY_FIELDS = (
    "id_equipamento, id_equip_substituido, pedido_faturamento, periodo_de_faturamento"
)
_HISTORY = f"(SELECT {_HISTORY_FIELDS} FROM extract_lines UNION ALL SELECT {_HISTORY_FIELDS} FROM billed_ledger)"
_PERIODS = f"""(
    SELECT {_clean_equipment_id("id_equipamento")} AS piece, {order_number()} AS order_number,
        {PERIOD_START} AS first_day, {PERIOD_END} AS last_day
    FROM {_HISTORY} WHERE piece IS NOT NULL AND {HAS_PERIOD_FORMAT} AND first_day <= last_day
)"""

MONTHLY_STATEMENTS = f"""
SELECT *, (valor_total_gerado - valor_total_faturado)::DECIMAL(28, 2) AS open_amount,
    (sum(valor_total_gerado - valor_total_faturado) OVER (PARTITION BY codigo_cliente ORDER BY order_month))
        ::DECIMAL(28, 2) AS open_to_date
FROM (
    SELECT codigo_cliente, date_trunc('month', emissao_pedido)::DATE AS order_month, count(*) AS line_count,
        {ORDERED_AND_INVOICED_TOTALS}
    FROM billed_ledger WHERE codigo_cliente IS NOT NULL AND emissao_pedido IS NOT NULL GROUP BY ALL
)
"""

TOP_CLIENTS = f"""
SELECT order_month,
    (row_number() OVER (PARTITION BY order_month ORDER BY total_valor_bruto DESC, codigo_cliente))::INTEGER AS place,
    codigo_cliente, total_valor_bruto
FROM (
    SELECT date_trunc('month', emissao_pedido)::DATE AS order_month, codigo_cliente,
        {total(parse_amount("valor_bruto"))} AS total_valor_bruto
    FROM billed_ledger WHERE emissao_pedido IS NOT NULL AND regexp_full_match(codigo_cliente, '[0-9]+') GROUP BY ALL
) QUALIFY place <= 10
"""

UNBILLED_ORDERS = f"""
SELECT order_number, count(*) AS line_count, min(emissao_pedido) AS issued_on,
    (DATE '2024-07-31' - min(emissao_pedido))::INTEGER AS age_days, {ORDERED_TOTAL} AS open_amount
FROM {VALID_LEDGER} GROUP BY ALL HAVING bool_and({is_blank("nf_de_faturamento")})
"""

BILLING_DELAYS = f"""
SELECT date_trunc('month', first_day)::DATE AS service_month, date_trunc('month', issued_on)::DATE AS order_month,
    date_diff('month', first_day, issued_on)::INTEGER AS months_late, count(DISTINCT order_number) AS order_count,
    count(*) AS line_count, {ORDERED_TOTAL} AS valor_total_gerado
FROM (
    SELECT *, {PERIOD_START} AS first_day, {PERIOD_END} AS last_day, {parse_date("emissao_pedido")} AS issued_on
    FROM {NEW_ORDER_LINES} WHERE {HAS_PERIOD_FORMAT}
) WHERE first_day <= last_day AND issued_on IS NOT NULL GROUP BY ALL
"""

OVERLAPPING_ORDERS = f"""
WITH periods AS {_PERIODS}
SELECT piece AS id_equipamento, a.order_number AS order_a, b.order_number AS order_b,
    max(least(a.last_day, b.last_day) - greatest(a.first_day, b.first_day) + 1)::INTEGER AS overlap_days
FROM periods a JOIN periods b USING (piece)
WHERE a.order_number < b.order_number AND a.first_day <= b.last_day AND b.first_day <= a.last_day GROUP BY ALL
"""

BILLING_GAPS = f"""
WITH covered AS (
    SELECT DISTINCT piece, first_day + unnest(range(last_day - first_day + 1))::INTEGER AS day FROM {_PERIODS}
), steps AS (SELECT *, lag(day) OVER (PARTITION BY piece ORDER BY day) AS day_before FROM covered)
SELECT piece AS id_equipamento, day_before + 1 AS gap_start, day - 1 AS gap_end,
    (day - day_before - 1)::INTEGER AS gap_days
FROM steps WHERE gap_days > 0
"""

REPLACEMENT_CHAINS = f"""
WITH RECURSIVE pieces AS (
    SELECT piece, min(replaced) FILTER (replaced <> piece) AS replaced
    FROM (SELECT {_clean_equipment_id("id_equipamento")} AS piece, {_clean_equipment_id("id_equip_substituido")} AS replaced FROM {_HISTORY})
    WHERE piece IS NOT NULL GROUP BY ALL
), walks(piece, visited) AS (
    SELECT piece, [piece] FROM pieces
    UNION ALL
    SELECT walks.piece, list_append(visited, replaced) FROM walks JOIN pieces ON pieces.piece = visited[-1]
    WHERE replaced IS NOT NULL AND NOT list_contains(visited, replaced)
), longest AS (SELECT piece, arg_max(visited, len(visited)) AS visited FROM walks GROUP BY ALL)
SELECT longest.piece AS id_equipamento, if(replaced IS NULL, visited[-1], NULL) AS original_id,
    if(replaced IS NULL, len(visited) - 1, NULL)::INTEGER AS swaps, replaced IS NOT NULL AS in_loop
FROM longest LEFT JOIN pieces ON pieces.piece = visited[-1]
"""

BILLING_BRIDGE = f"""
WITH pieces AS (
    SELECT codigo_cliente, date_trunc('month', emissao_pedido)::DATE AS order_month,
        coalesce({_clean_equipment_id("id_equipamento")}, '') AS piece, {ORDERED_TOTAL} AS ordered
    FROM billed_ledger WHERE codigo_cliente IS NOT NULL AND emissao_pedido IS NOT NULL GROUP BY ALL
), a_month_on AS (SELECT * REPLACE ((order_month + INTERVAL 1 MONTH)::DATE AS order_month) FROM pieces)
SELECT codigo_cliente, order_month, count(n.ordered) AS piece_count, {total("o.ordered")} AS previous_amount,
    {total("if(o.ordered IS NULL, n.ordered, 0)")} AS added, {total("if(n.ordered IS NULL, o.ordered, 0)")} AS removed,
    {total("n.ordered - o.ordered")} AS changed, {total("n.ordered")} AS amount
FROM pieces n FULL JOIN a_month_on o USING (codigo_cliente, order_month, piece)
WHERE order_month <= (SELECT max(emissao_pedido) FROM billed_ledger) GROUP BY ALL
"""

_RENTAL_FIELDS = f"codigo_cliente, {_HISTORY_FIELDS}"
BILLED_AFTER_REPLACEMENT = f"""
WITH history AS (
    SELECT *, {_clean_equipment_id("id_equipamento")} AS piece, {_clean_equipment_id("id_equip_substituido")} AS replaced,
        {order_number()} AS order_number, {PERIOD_START} AS first_day, {PERIOD_END} AS last_day
    FROM (
        SELECT {_RENTAL_FIELDS}, {parse_date("data_da_substituicao")} AS swapped_on FROM extract_lines
        UNION ALL SELECT {_RENTAL_FIELDS}, data_da_substituicao FROM billed_ledger
    )
), swaps AS (
    SELECT DISTINCT codigo_cliente, replaced, piece, swapped_on FROM history
    WHERE replaced <> piece AND swapped_on IS NOT NULL
), removals AS (
    SELECT codigo_cliente, replaced AS piece, swapped_on AS replaced_on, piece AS replaced_by, (
        SELECT min(back.swapped_on) FROM swaps back
        WHERE back.codigo_cliente = s.codigo_cliente AND back.piece = s.replaced AND back.swapped_on >= s.swapped_on
    ) AS back_on
    FROM swaps s
), absences AS (
    FROM removals
    QUALIFY row_number() OVER (PARTITION BY codigo_cliente, piece, back_on ORDER BY replaced_on, replaced_by DESC) = 1
), days AS (
    SELECT codigo_cliente, piece, order_number, replaced_on, replaced_by, replaced_on + unnest(
        generate_series(greatest(first_day - replaced_on, 1), least(last_day, back_on - 1) - replaced_on)
    )::INTEGER AS billed
    FROM history JOIN absences USING (codigo_cliente, piece)
    WHERE order_number IS NOT NULL AND {HAS_PERIOD_FORMAT} AND first_day <= last_day
)
SELECT codigo_cliente, piece AS id_equipamento, order_number, replaced_on, replaced_by,
    min(billed) AS billed_from, max(billed) AS billed_until, count(DISTINCT billed) AS billed_days
FROM days GROUP BY ALL
"""
