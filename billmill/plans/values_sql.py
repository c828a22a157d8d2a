"""DuckDB SQL equivalents of the plans in :mod:`billmill.plans.values`."""

from billmill.plans.common_sql import (
    parse_amount,
    parse_date,
    format_brl,
    format_embedded_tax_ids,
)
from billmill.schema import REPORT_SOURCE_FIELDS

PARSED_AMOUNTS = f"""
SELECT file_id, row_no, {parse_amount("valor_unitario")} AS valor_unitario, {parse_amount("valor_bruto")} AS valor_bruto,
    {parse_amount("vlr_total_pedido")} AS vlr_total_pedido, {parse_amount("vlr_total_faturamento")} AS vlr_total_faturamento
FROM extract_lines
"""

PARSED_DATES = f"""
SELECT *, strftime(emissao_pedido, '%m-%Y') AS month_year FROM (
    SELECT file_id, row_no, {parse_date("emissao_pedido")} AS emissao_pedido,
        {parse_date("data_de_faturamento")} AS data_de_faturamento, {parse_date("data_de_ativacao")} AS data_de_ativacao
    FROM extract_lines
)
"""

FORMATTED_TAX_IDS = f"""
SELECT file_id, row_no, coalesce(stem || '-' || t[13:14], t) AS cnpj_exact,
    coalesce(stem || '.' || t[13:14], t) AS cnpj_dot, {format_embedded_tax_ids("t")} AS cnpj_anywhere
FROM (
    SELECT *, cnpj_do_cliente AS t,
        if(regexp_full_match(t, '[0-9]{{14}}'), t[1:2] || '.' || t[3:5] || '.' || t[6:8] || '/' || t[9:12], NULL)
            AS stem
    FROM extract_lines
)
"""

FORMATTED_AMOUNTS = f"""
SELECT share_id, row_no, {format_brl("valor_total_gerado")} AS gerado_text, {format_brl("vlr_total_faturamento")} AS faturado_text
FROM report_lines
"""

LINES_WITHOUT_PLACEHOLDERS = f"""
SELECT file_id, row_no,
    {", ".join(f"nullif(nullif(nullif({field}, '-'), 'nan'), 'NaT') AS {field}" for field in REPORT_SOURCE_FIELDS)}
FROM extract_lines
"""
