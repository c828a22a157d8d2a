"""DuckDB SQL equivalents of the queries in :mod:`billmill.plans.orders`."""

from billmill.plans.common_sql import (
    ORDERED_AND_INVOICED_TOTALS,
    IS_IN_LEDGER,
    IS_WORKBOOK,
    NEW_ORDER_LINES,
    VALID_LEDGER,
    VALID_LINES,
    parse_amount,
    sanitize_ascii_name,
    match_closest_folders,
    parse_date,
    order_number,
    format_brl,
    format_embedded_tax_ids,
    total,
)
from billmill.schema import REPORT_FIELDS, REPORT_SOURCE_FIELDS, sort_in_ledger_order

CONSOLIDATED_NEW_ORDERS = f"""
SELECT client_folder, month_year, projeto, obra, coalesce(contrato_legado, '0') AS contrato_legado,
    count(*) AS line_count, {ORDERED_AND_INVOICED_TOTALS}
FROM {NEW_ORDER_LINES} WHERE projeto IS NOT NULL AND obra IS NOT NULL GROUP BY ALL
"""

NEW_ORDERS = f"""
SELECT order_number, file_id, count(*) AS line_count, client_name, client_folder,
    order_number || '_' || client_folder || '.xlsx' AS output_name
FROM {NEW_ORDER_LINES} GROUP BY ALL
"""

ORDER_DELIVERIES = f"""
WITH delivered AS (
    SELECT order_number, line_count, output_name, regexp_extract(output_name, '_([^_.]*)', 1) AS client_name
    FROM ({NEW_ORDERS})
)
SELECT delivered.*, coalesce(matched, false) AS matched,
    target_folder || '/' || client_name || '/' || output_name AS target_path
FROM delivered
LEFT JOIN {match_closest_folders("(SELECT DISTINCT client_name FROM delivered)")} USING (client_name)
"""

NEW_ORDER_DETAIL = f"""
SELECT file_id, row_no, {", ".join(REPORT_FIELDS)} FROM (
    SELECT * REPLACE (
        order_number AS pedido_faturamento,
        coalesce(contrato_legado, '0') AS contrato_legado,
        {parse_amount("vlr_total_faturamento")} AS vlr_total_faturamento,
        {format_embedded_tax_ids("cnpj_do_cliente")} AS cnpj_do_cliente,
        {format_embedded_tax_ids("cnpj_de_faturamento")} AS cnpj_de_faturamento,
        {parse_date("data_de_ativacao_legado")} AS data_de_ativacao_legado,
        {parse_date("data_de_ativacao")} AS data_de_ativacao,
        {parse_date("data_de_faturamento")} AS data_de_faturamento,
        {parse_date("data_base_reajuste")} AS data_base_reajuste
    ), {parse_amount("vlr_total_pedido")} AS valor_total_gerado
    FROM {NEW_ORDER_LINES}
)
"""

NEW_ORDER_SUMMARIES = f"""
WITH lines AS {NEW_ORDER_LINES}, sums AS (
    SELECT order_number, 'GROUP' AS row_kind, projeto, obra, coalesce(contrato_legado, '0') AS contrato_legado,
        {ORDERED_AND_INVOICED_TOTALS}
    FROM lines WHERE projeto IS NOT NULL AND obra IS NOT NULL GROUP BY ALL
)
SELECT *, {format_brl("valor_total_gerado")} AS gerado_text, {format_brl("valor_total_faturado")} AS faturado_text FROM (
    SELECT * FROM sums
    UNION ALL
    SELECT order_number, 'TOTAL', NULL, NULL, NULL, {total("valor_total_gerado")}, {total("valor_total_faturado")}
    FROM (SELECT DISTINCT order_number FROM lines) LEFT JOIN sums USING (order_number) GROUP BY order_number
)
"""

ORDER_WORKBOOKS = f"""
SELECT * FROM (
    SELECT order_number, client_folder, month_year, 1::BIGINT AS workbooks, count(*) AS detail_rows
    FROM {NEW_ORDER_LINES} GROUP BY ALL
) JOIN (
    SELECT order_number, count(*) - 1 AS summary_rows,
        max(valor_total_gerado) FILTER (row_kind = 'TOTAL') AS valor_total_gerado,
        max(valor_total_faturado) FILTER (row_kind = 'TOTAL') AS valor_total_faturado
    FROM ({NEW_ORDER_SUMMARIES}) GROUP BY ALL
) USING (order_number)
"""

UNREPORTED_TOTALS = f"""
SELECT projeto, obra, coalesce(contrato_legado, '0') AS contrato_legado, {ORDERED_AND_INVOICED_TOTALS}
FROM {VALID_LINES} WHERE NOT {IS_IN_LEDGER} AND projeto IS NOT NULL AND obra IS NOT NULL GROUP BY ALL
"""

LINE_ORDER_NUMBERS = (
    f"SELECT file_id, row_no, pedido_faturamento, order_number FROM {VALID_LINES}"
)

LINES_NOT_IN_LEDGER = f"""
SELECT file_id, row_no, {", ".join(sort_in_ledger_order(REPORT_SOURCE_FIELDS))}, order_number
FROM {VALID_LINES} WHERE NOT {IS_IN_LEDGER}
"""

LINES_IN_LEDGER = f"""
SELECT file_id, row_no, order_number, codigo_cliente, id_equipamento, vlr_total_pedido
FROM {VALID_LINES} WHERE {IS_IN_LEDGER}
"""

ORDERS_NOT_IN_LEDGER = f"SELECT order_number FROM {VALID_LINES} EXCEPT SELECT order_number FROM {VALID_LEDGER}"

ORDERS_PER_FILE = f"""
SELECT *, {IS_IN_LEDGER} AS in_ledger
FROM (SELECT file_id, order_number, count(*) AS line_count FROM {VALID_LINES} GROUP BY ALL)
"""

DEDUPLICATED_LINES = f"""
SELECT file_id, row_no, order_number, id_equipamento, codigo_cliente, vlr_total_pedido, vlr_total_faturamento,
    CASE WHEN id_equipamento IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY order_number, id_equipamento) END AS copies
FROM {VALID_LINES}
QUALIFY id_equipamento IS NULL
    OR row_number() OVER (PARTITION BY order_number, id_equipamento ORDER BY file_id DESC, row_no DESC) = 1
"""

ORDER_OUTPUTS = f"""
SELECT *, 'projeto_' || order_number || '_' || {sanitize_ascii_name("client_name")} || '.xlsx' AS output_name FROM (
    SELECT order_number, first(nome_do_cliente ORDER BY file_id, row_no) AS client_name, count(*) AS line_count
    FROM {VALID_LINES} GROUP BY ALL
) WHERE client_name IS DISTINCT FROM 'teste'
"""

FILE_COUNTS = f"""
SELECT file_id, file_name, count(row_no) AS line_count, count(pedido_faturamento) AS keyed_count,
    count(order_number) AS valid_count, count(DISTINCT order_number) AS order_count,
    count(DISTINCT order_number) FILTER (NOT {IS_IN_LEDGER}) AS new_order_count
FROM extract_files LEFT JOIN (SELECT *, {order_number()} AS order_number FROM extract_lines) USING (file_id)
GROUP BY ALL
"""

LINE_OUTCOMES = f"""
WITH lines AS (
    SELECT file_id, {order_number()} AS order_number, coalesce({IS_WORKBOOK}, false) AS taken
    FROM extract_lines LEFT JOIN extract_files USING (file_id)
), judged AS (
    SELECT file_id, CASE
        WHEN NOT taken THEN 1 WHEN order_number IS NULL THEN 2 WHEN {IS_IN_LEDGER} THEN 3
        WHEN file_id > min(file_id) FILTER (taken) OVER (PARTITION BY order_number) THEN 4 ELSE 5 END AS fate
    FROM lines
)
SELECT file_id, count(*) AS lines_in, count(*) FILTER (fate = 1) AS ignored, count(*) FILTER (fate = 2) AS rejected,
    count(*) FILTER (fate = 3) AS stored, count(*) FILTER (fate = 4) AS resent, count(*) FILTER (fate = 5) AS accepted
FROM judged GROUP BY ALL
"""

ARCHIVE_OUTCOMES = f"""
SELECT file_id, file_name,
    CASE WHEN NOT {IS_WORKBOOK} THEN 'left'
        WHEN file_id < max(file_id) OVER (PARTITION BY file_name) THEN 'replaced' ELSE 'archived' END AS outcome,
    CASE WHEN {IS_WORKBOOK} THEN 'processed/' || file_name END AS archive_path
FROM extract_files
"""
