"""DuckDB SQL equivalents of the plans in :mod:`billmill.plans.share`."""

from billmill.plans.common_sql import (
    FILED_LINES,
    FILED_REPORTS,
    IS_ORDER_REPORT,
    IS_WORKBOOK,
    CLIENT_FROM_FILE_NAME,
    parse_amount,
    sanitize_file_name,
    format_brl,
    format_embedded_tax_ids,
    total,
)

_HAS_KEYS = "(projeto IS NOT NULL AND obra IS NOT NULL AND contrato_legado IS NOT NULL)"

STAGING_INVENTORY = f"""
SELECT share_id, file_name AS filename, folder || '/' || file_name AS full_path_file, size_bytes AS file_size,
    strftime(created_at, '%d/%m/%Y %H:%M:%S') AS create_date,
    strftime(modified_at, '%d/%m/%Y %H:%M:%S') AS modified_date
FROM share_files WHERE (folder = 'staging' OR starts_with(folder, 'staging/')) AND {IS_WORKBOOK}
"""

FILE_NAME_PARTS = f"""
SELECT share_id, file_name, try_cast(regexp_extract(file_name, '^([0-9]{{1,18}})_', 1) AS BIGINT) AS order_number,
    CASE WHEN contains(file_name, '_') THEN regexp_extract(file_name, '_([^.]*)', 1) END AS client_full,
    CASE WHEN contains(file_name, '_') THEN regexp_extract(file_name, '_([^._]*)', 1) END AS client_short
FROM share_files WHERE {IS_WORKBOOK}
"""

GROSS_BY_FOLDER = f"""
SELECT folder, count(DISTINCT share_id) AS file_count, count(row_no) AS line_count,
    count(row_no) - count({parse_amount("valor_bruto")}) AS unread_count, {total(parse_amount("valor_bruto"))} AS total_valor_bruto
FROM share_files LEFT JOIN report_lines USING (share_id) WHERE {IS_ORDER_REPORT} GROUP BY ALL
"""

NUMBERED_STAGED_LINES = f"""
SELECT report_lines.*, row_number() OVER (ORDER BY share_id, row_no) AS position
FROM report_lines JOIN share_files USING (share_id) WHERE folder = 'staging' AND {IS_WORKBOOK}
"""

FILING_TARGETS = f"""
SELECT *, EXISTS (FROM share_files s WHERE s.folder = t.target_folder AND s.file_name = t.file_name) AS replaces,
    (SELECT count(*) FROM report_lines r WHERE r.share_id = t.share_id) AS line_count
FROM (
    SELECT share_id, file_name, {CLIENT_FROM_FILE_NAME} AS client, strftime(modified_at, '%m-%Y') AS month_year,
        'reports/' || client || '/' || month_year AS target_folder
    FROM share_files WHERE folder = 'staging' AND {IS_WORKBOOK}
) t
"""

NEEDED_FOLDERS = f"""
SELECT *, EXISTS (FROM share_files s WHERE starts_with(s.folder, 'reports/' || client_folder || '/')) AS client_exists,
    folder IN (SELECT folder FROM share_files) AS folder_exists
FROM (
    SELECT DISTINCT {sanitize_file_name("nome_do_cliente")} AS client_folder, strftime(received_at, '%m-%Y') AS month_year,
        'reports/' || client_folder || '/' || month_year AS folder
    FROM extract_lines JOIN extract_files USING (file_id) WHERE {IS_WORKBOOK} AND client_folder <> ''
)
"""

CONSOLIDATED_LINES = f"""
SELECT folder,
    'CONSOLIDADO_' || trim(left(regexp_replace(
        first_value(nome_do_cliente) OVER (PARTITION BY folder ORDER BY share_id, row_no), '[ /.-]', '_', 'g'
    ), 255), chr(9) || chr(10) || chr(13)) || '.xlsx' AS report_name,
    report_lines.* REPLACE (
        {format_embedded_tax_ids("cnpj_do_cliente")} AS cnpj_do_cliente,
        {format_embedded_tax_ids("cnpj_de_faturamento")} AS cnpj_de_faturamento
    )
FROM report_lines JOIN {FILED_REPORTS} USING (share_id)
"""

CONSOLIDATED_SUMMARIES = f"""
WITH lines AS {FILED_LINES}, sums AS (
    SELECT folder, 'GROUP' AS row_kind, projeto, obra, contrato_legado,
        {total("valor_total_gerado")} AS valor_total_gerado, {total("vlr_total_faturamento")} AS valor_total_faturado
    FROM lines WHERE {_HAS_KEYS} GROUP BY ALL
)
SELECT * FROM sums
UNION ALL
SELECT folder, 'TOTAL', NULL, NULL, NULL, {total("valor_total_gerado")}, {total("valor_total_faturado")}
FROM (SELECT DISTINCT folder FROM lines) LEFT JOIN sums USING (folder) GROUP BY folder
"""

CONSOLIDATION_STATES = f"""
SELECT folder, report_count,
    CASE WHEN merged_at IS NULL THEN 'missing' WHEN changed_at > merged_at THEN 'stale' ELSE 'current' END AS state,
    CASE WHEN state = 'current' THEN 0 ELSE lines END AS lines_written
FROM (
    SELECT folder, count(DISTINCT share_id) AS report_count, count(row_no) AS lines, max(modified_at) AS changed_at
    FROM {FILED_REPORTS} LEFT JOIN report_lines USING (share_id) GROUP BY ALL
) LEFT JOIN (
    SELECT folder, max(modified_at) AS merged_at FROM share_files WHERE starts_with(file_name, 'CONSOLIDADO')
    GROUP BY ALL
) USING (folder)
"""

CLIENT_WORKBOOKS = f"""
SELECT folder, detail_rows, summary_rows, {format_brl("gerado")} AS gerado_text, {format_brl("faturado")} AS faturado_text FROM (
    SELECT folder, count(*) AS detail_rows,
        count(DISTINCT (projeto, obra, contrato_legado)) FILTER {_HAS_KEYS} AS summary_rows,
        sum(valor_total_gerado) FILTER {_HAS_KEYS} AS gerado, sum(vlr_total_faturamento) FILTER {_HAS_KEYS} AS faturado
    FROM {FILED_LINES} GROUP BY ALL
)
"""

RECONCILIATION = f"""
SELECT folder, count(*) AS line_count, count(*) FILTER (NOT kept) AS dropped_count,
    {total("valor_total_gerado")} AS detail_gerado,
    {total("if(kept, valor_total_gerado, 0)")} AS summary_gerado,
    {total("if(kept, 0, valor_total_gerado)")} AS dropped_gerado,
    {total("vlr_total_faturamento")} AS detail_faturado,
    {total("if(kept, vlr_total_faturamento, 0)")} AS summary_faturado,
    {total("if(kept, 0, vlr_total_faturamento)")} AS dropped_faturado,
    dropped_gerado = 0 AND dropped_faturado = 0 AS balanced
FROM (SELECT *, {_HAS_KEYS} AS kept FROM {FILED_LINES}) GROUP BY folder
"""

MISFILED_REPORTS = f"""
SELECT share_id, folder, file_name, split_part(folder, '/', 2) AS folder_client, {CLIENT_FROM_FILE_NAME} AS name_client,
    count(row_no) AS line_count, {total("valor_total_gerado")} AS valor_total_gerado
FROM {FILED_REPORTS} LEFT JOIN report_lines USING (share_id) WHERE folder_client <> name_client GROUP BY ALL
"""
