"""DuckDB SQL equivalents of the uploaded-sheet plans in :mod:`billmill.plans.sheets`."""

from billmill.plans.common_sql import order_number
from billmill.schema import REPORT_SOURCE_FIELDS

_FIELD_NAME = "strip_accents(replace(replace(replace(lower(caption), ' ', '_'), '.', ''), '-', ''))"
_SHEET = "(SELECT * FROM upload_rows WHERE sheet_name = '2-Resultado')"
_HEADERS = f"""(
    SELECT upload_id, row_no AS header_row, cells AS captions, [{_FIELD_NAME} FOR caption IN cells] AS fields
    FROM {_SHEET} WHERE row_no = 2 OR (row_no = 4 AND list_contains(cells, 'Pedido Faturamento'))
    QUALIFY row_no = max(row_no) OVER (PARTITION BY upload_id)
)"""
_DATA_ROWS = f"(SELECT * FROM {_SHEET} JOIN {_HEADERS} USING (upload_id) WHERE row_no > header_row)"


def _map_captions_to_fields(name_expr: str) -> str:
    return f"""
    SELECT *, count(*) OVER (PARTITION BY upload_id, name) > 1 AS collides FROM (
        SELECT *, {name_expr} AS name FROM (
            SELECT upload_id, generate_subscripts(captions, 1)::INTEGER AS col_no, unnest(captions) AS caption
            FROM {_HEADERS}
        ) WHERE caption IS NOT NULL
    )
    """


def _cell(field: str) -> str:
    return f"cells[list_position(fields, '{field}')]"


CAPTIONED_CELLS = f"""
SELECT upload_id, row_no, col_no, header_row, captions[col_no] AS caption, value
FROM (SELECT *, generate_subscripts(cells, 1)::INTEGER AS col_no, unnest(cells) AS value FROM {_DATA_ROWS})
WHERE value IS NOT NULL
"""

FIELD_NAMES = _map_captions_to_fields(_FIELD_NAME)

STRICT_FIELD_NAMES = _map_captions_to_fields(
    "regexp_replace(lower(caption), '[^a-z0-9_]', '_', 'g')"
)

MISSING_FIELDS = f"""
SELECT upload_id, column_name, column_name = 'pedido_faturamento' AS blocks_intake FROM (
    SELECT upload_id, unnest({list(REPORT_SOURCE_FIELDS)}) AS column_name FROM {_SHEET}
    EXCEPT
    SELECT upload_id, unnest(fields) FROM {_HEADERS}
)
"""

UPLOAD_VALIDATION_RESULTS = f"""
WITH sheets AS (
    SELECT upload_id, order_col, count(*) FILTER (row_no > 2) AS data_rows,
        count(*) FILTER (row_no > 2 AND coalesce(cells[order_col], '') = '') AS unfilled
    FROM {_SHEET} LEFT JOIN (
        SELECT upload_id, list_position(cells, 'Pedido Faturamento') AS order_col FROM {_SHEET} WHERE row_no = 2
    ) USING (upload_id) GROUP BY ALL
)
SELECT upload_id,
    CASE WHEN data_rows IS NULL THEN 'no_sheet' WHEN order_col IS NULL THEN 'no_column'
        WHEN unfilled > 0 THEN 'empty_orders' ELSE 'ok' END AS verdict,
    data_rows, CASE WHEN order_col IS NOT NULL THEN unfilled END AS empty_orders,
    coalesce(order_col = 1, false) AS order_first
FROM (SELECT DISTINCT upload_id FROM upload_rows) LEFT JOIN sheets USING (upload_id)
"""

LANDED_UPLOADS = f"""
SELECT upload_id, row_no, {order_number(_cell("pedido_faturamento"))} AS order_number,
    {", ".join(f"{_cell(field)} AS {field}" for field in REPORT_SOURCE_FIELDS if field != "pedido_faturamento")}
FROM {_DATA_ROWS} WHERE order_number IS NOT NULL
"""
