"""DuckDB SQL equivalents of the queries in :mod:`billmill.plans.ledger`."""

from billmill.plans.common_sql import (
    ORDERED_AND_INVOICED_TOTALS,
    FIRST_DELIVERED_LINES,
    NEW_ORDER_LINES,
    VALID_LEDGER,
    VALID_LINES,
    parse_amount,
    is_blank,
    parse_date,
    order_number,
    total,
)
from billmill.schema import (
    COUNT_FIELDS,
    DATE_FIELDS,
    EDITABLE_FIELDS,
    LEDGER_LISTING_COLUMNS,
    LOADED_FIELDS,
)


def _placeholder_to_null(field: str) -> str:
    if field in DATE_FIELDS:
        return parse_date(field)
    if field in COUNT_FIELDS:
        return f"try_cast(regexp_extract({field}, '^(-?[0-9]{{1,9}})([.]0)?$', 1) AS INTEGER)"
    return f"CASE WHEN {field} NOT IN ('-', 'nan', 'NaT') THEN {field} END"


def _format_as_text(field: str) -> str:
    if field in (*DATE_FIELDS, "creat_at"):
        return f"strftime({field}, '%d/%m/%Y')"
    return f"trim({field}::VARCHAR, ' ' || chr(9) || chr(10) || chr(13))"


def _edited_value(field: str) -> str:
    return f"""coalesce((
        SELECT e.{field} FROM ledger_edits e WHERE ledger_id = l.id AND edit_kind = 'update' AND e.{field} IS NOT NULL
        ORDER BY requested_at DESC, edit_id DESC LIMIT 1
    ), l.{field}) AS {field}"""


LEDGER_ROWS = f"SELECT {', '.join(LEDGER_LISTING_COLUMNS)} FROM billed_ledger"

LOADED_ROWS = f"""
SELECT file_id, row_no, {", ".join(f"{_placeholder_to_null(field)} AS {field}" for field in LOADED_FIELDS)}
FROM extract_lines JOIN extract_files USING (file_id)
WHERE ends_with(file_name, '.xlsx') AND NOT starts_with(file_name, '~$')
"""

APPENDED_LEDGER = f"""
SELECT 'ledger' AS origin, id AS source_id, 0 AS row_no, pedido_faturamento, codigo_cliente, id_equipamento,
    vlr_total_pedido
FROM billed_ledger
UNION ALL
SELECT 'extract', file_id, row_no, order_number::VARCHAR, codigo_cliente, id_equipamento, vlr_total_pedido
FROM {NEW_ORDER_LINES}
"""

MERGED_LEDGER = f"""
WITH incoming AS (
    SELECT * FROM {VALID_LINES} WHERE id_equipamento IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_number, id_equipamento ORDER BY file_id DESC, row_no DESC) = 1
), held AS (
    SELECT * FROM {VALID_LEDGER} WHERE id_equipamento IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_number, id_equipamento ORDER BY id DESC) = 1
)
SELECT order_number, id_equipamento, CASE WHEN id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome,
    id AS ledger_id, i.codigo_cliente, i.nf_de_faturamento, i.vlr_total_pedido, i.vlr_total_faturamento
FROM incoming i LEFT JOIN held USING (order_number, id_equipamento)
UNION ALL
SELECT order_number, id_equipamento, 'kept', id, codigo_cliente, nf_de_faturamento, vlr_total_pedido,
    vlr_total_faturamento
FROM held ANTI JOIN incoming USING (order_number, id_equipamento)
"""

_NOT_DELETED = (
    "id NOT IN (SELECT ledger_id FROM ledger_edits WHERE edit_kind = 'delete')"
)

UNDELETED_ROWS = f"{LEDGER_ROWS} WHERE {_NOT_DELETED}"

EDITED_ROWS = f"""
SELECT id, pedido_faturamento, {", ".join(map(_edited_value, EDITABLE_FIELDS))},
    (SELECT count(DISTINCT edit_id) FROM ledger_edits WHERE ledger_id = l.id AND edit_kind = 'update') AS update_count
FROM billed_ledger l WHERE {_NOT_DELETED}
"""

REBUILT_ORDERS = f"""
SELECT order_number, coalesce(lines_before, 0) AS lines_before, coalesce(lines_after, 0) AS lines_after, file_id
FROM (SELECT order_number, count(*) AS lines_before FROM {VALID_LEDGER} GROUP BY ALL)
FULL JOIN (SELECT order_number, file_id, count(*) AS lines_after FROM {FIRST_DELIVERED_LINES} GROUP BY ALL)
USING (order_number)
"""

MIRRORED_ORDERS = f"""
SELECT stage, order_number, count(*) AS line_count,
    count(DISTINCT nf_de_faturamento) FILTER (NOT {is_blank("nf_de_faturamento")}) AS invoice_count,
    max(data_de_faturamento) AS last_invoiced_on, {total(parse_amount("vlr_total_faturamento"))} AS valor_total_faturado
FROM (
    SELECT 'edited' AS stage, {order_number()} AS order_number,
        nf_de_faturamento, data_de_faturamento, vlr_total_faturamento
    FROM ({EDITED_ROWS})
    UNION ALL SELECT 'rebuilt', order_number, nf_de_faturamento, {parse_date("data_de_faturamento")}, vlr_total_faturamento
    FROM {FIRST_DELIVERED_LINES}
) GROUP BY ALL
"""

STORED_ORDERS = f"SELECT DISTINCT order_number FROM {VALID_LEDGER}"

YEAR_END_ROWS = f"""
{LEDGER_ROWS} WHERE data_de_faturamento >= '2023-10-01' AND data_de_faturamento <= '2023-12-31'
    AND (quantidade > 1 OR contrato_legado IS NULL)
"""

LEDGER_AS_TEXT = f"""
SELECT id, {", ".join(f"{_format_as_text(field)} AS {field}" for field in LEDGER_LISTING_COLUMNS[1:])} FROM billed_ledger
"""

LEDGER_TOTALS = f"""
WITH sums AS (
    SELECT 'GROUP' AS row_kind, projeto, obra, coalesce(contrato_legado, '0') AS contrato_legado, {ORDERED_AND_INVOICED_TOTALS}
    FROM billed_ledger WHERE projeto IS NOT NULL AND obra IS NOT NULL GROUP BY ALL
)
SELECT * FROM sums
UNION ALL
SELECT 'TOTAL', NULL, NULL, NULL, {total("valor_total_gerado")}, {total("valor_total_faturado")} FROM sums
"""

LINE_HISTORY = """
SELECT origin, source_id, row_no, pedido_faturamento, codigo_cliente, id_equipamento, email, vlr_total_pedido,
    status_de_cobranca, creat_at, valor_total_gerado
FROM (
    SELECT 'extract' AS origin, file_id AS source_id, * FROM extract_lines
    UNION ALL BY NAME SELECT 'ledger' AS origin, id AS source_id, 0 AS row_no, * FROM billed_ledger
    UNION ALL BY NAME SELECT 'report' AS origin, share_id AS source_id, * FROM report_lines
)
"""

MART_IDS = "SELECT id, codigo_cliente FROM billed_ledger WHERE codigo_cliente = '633'"

CLIENT_SLICE_SIZES = f"""
SELECT codigo_cliente, count(*) AS line_count, count(DISTINCT {order_number()}) AS order_count,
    min(id) AS min_id, max(id) AS max_id
FROM billed_ledger WHERE codigo_cliente IS NOT NULL GROUP BY ALL
"""
