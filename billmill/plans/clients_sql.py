"""DuckDB SQL reference queries for the exact results of :mod:`billmill.plans.clients`."""

from billmill.plans.common_sql import (
    VALID_LINES,
    sanitize_ascii_name,
    is_blank,
    match_closest_folders,
    parse_date,
    sanitize_file_name,
    sanitize_folder_name,
    to_single_byte_chars,
)

_HAS_CODE = "regexp_full_match(codigo_cliente, '[0-9]+')"

SAFE_NAMES = f"""
SELECT client_name, {sanitize_file_name("client_name")} AS file_form, {sanitize_ascii_name("client_name")} AS ascii_form,
    {sanitize_folder_name("client_name")} AS folder_form,
    trim(left(regexp_replace(client_name, '[ /.-]', '_', 'g'), 255), chr(9) || chr(10) || chr(13)) AS report_form
FROM (SELECT nome_do_cliente AS client_name FROM extract_lines UNION SELECT nome_do_cliente FROM report_lines)
WHERE client_name IS NOT NULL
"""

ENRICHED_LINES = f"""
SELECT file_id, row_no, order_number, record_id,
    if({is_blank("l.nome_do_cliente")}, r.nome_do_cliente, l.nome_do_cliente) AS nome_do_cliente,
    if({is_blank("l.cnpj_do_cliente")}, r.cnpj_do_cliente, l.cnpj_do_cliente) AS cnpj_do_cliente,
    if({is_blank("l.email")}, r.email, l.email) AS email
FROM {VALID_LINES} l LEFT JOIN (
    FROM client_register QUALIFY row_number() OVER (
        PARTITION BY codigo_cliente, loja_cliente ORDER BY updated_at DESC NULLS LAST, record_id DESC
    ) = 1
) r USING (codigo_cliente, loja_cliente)
"""

ENTRIES_ON_ORDER_DATE = f"""
SELECT file_id, row_no, order_number, issued_on, record_id, r.nome_do_cliente, r.cnpj_do_cliente, r.email
FROM (SELECT *, {parse_date("emissao_pedido")} AS issued_on FROM {VALID_LINES}) l
LEFT JOIN client_register r ON l.codigo_cliente = r.codigo_cliente AND l.loja_cliente = r.loja_cliente
    AND coalesce(updated_at::DATE, DATE '0001-01-01') <= issued_on
QUALIFY row_number() OVER (PARTITION BY file_id, row_no ORDER BY updated_at DESC NULLS LAST, record_id DESC) = 1
"""

FOLDER_COLLISIONS = f"""
SELECT *, count(*) OVER (PARTITION BY client_folder) AS client_count FROM (
    SELECT {sanitize_file_name("nome_do_cliente")} AS client_folder, codigo_cliente, count(*) AS line_count
    FROM extract_lines WHERE {_HAS_CODE} AND NOT {is_blank("nome_do_cliente")} GROUP BY ALL
) QUALIFY client_count > 1
"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE ties AS (
    SELECT DISTINCT codigo_cliente AS code, if(regexp_full_match(digits, '[0-9]{{14}}'), left(digits, 8), NULL) AS root
    FROM (
        SELECT codigo_cliente,
            regexp_replace(unnest([cnpj_do_cliente, cnpj_de_faturamento]), '[ ./-]', '', 'g') AS digits
        FROM extract_lines WHERE {_HAS_CODE}
    )
), reached(code, other) AS (
    SELECT code, code FROM ties
    UNION
    SELECT reached.code, b.code FROM reached JOIN ties a ON a.code = other JOIN ties b ON a.root = b.root
)
SELECT code AS codigo_cliente, min(other) AS group_code, count(*) AS group_size FROM reached GROUP BY ALL
"""

CLOSEST_FOLDERS = "SELECT * FROM " + match_closest_folders(
    "(SELECT DISTINCT nome_do_cliente AS client_name FROM extract_lines WHERE nome_do_cliente IS NOT NULL)"
)

SIMILAR_NAME_PAIRS = f"""
WITH folded AS (
    SELECT DISTINCT trim(lower(strip_accents(nome_do_cliente)), ' ') AS name
    FROM (SELECT nome_do_cliente FROM extract_lines UNION SELECT nome_do_cliente FROM client_register) WHERE name <> ''
), keyed AS (SELECT name, {to_single_byte_chars("name", "folded")} AS text FROM folded)
SELECT name_a, name_b, 100 * (1 - distance / longer) AS score FROM (
    SELECT a.name AS name_a, b.name AS name_b, levenshtein(a.text, b.text) AS distance,
        greatest(length(a.name), length(b.name)) AS longer
    FROM keyed a JOIN keyed b ON a.name < b.name
) WHERE 10 * distance <= longer
"""
