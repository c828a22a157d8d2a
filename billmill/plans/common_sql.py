"""DuckDB expressions and subqueries shared by the ``*_sql`` modules."""


def order_number(text: str = "pedido_faturamento") -> str:
    return f"try_cast(regexp_extract(trim({text}, ' '), '^([0-9]{{1,18}})([.][0-9]*)?$', 1) AS BIGINT)"


def parse_amount(text: str) -> str:
    stripped = f"replace(trim({text}, ' '), '.', '')"
    normalized = f"replace(regexp_replace({stripped}, ',([^,]*)$', '.\\1'), ',', '')"
    is_number = f"regexp_full_match({normalized}, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)')"
    return f"CASE WHEN {is_number} THEN try_cast({normalized} AS DECIMAL(18, 2)) END"


def total(value: str) -> str:
    return f"coalesce(sum({value}), 0)::DECIMAL(28, 2)"


def parse_date(text: str) -> str:
    has_date_format = f"regexp_full_match({text}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND right({text}, 4) <> '0000'"
    return (
        f"CASE WHEN {has_date_format} THEN try_strptime({text}, '%d/%m/%Y')::DATE END"
    )


def format_brl(value: str) -> str:
    digits = f"abs(coalesce({value}, 0))::DECIMAL(28, 2)::VARCHAR"
    integer_part = (
        f"replace(format('{{:,}}', split_part({digits}, '.', 1)::HUGEINT), ',', '.')"
    )
    return f"CASE WHEN {value} < 0 THEN '-' ELSE '' END || 'R$ ' || {integer_part} || ',' || right({digits}, 2)"


def format_embedded_tax_ids(text: str) -> str:
    return rf"regexp_replace({text}, '(\d\d)(\d\d\d)(\d\d\d)(\d\d\d\d)(\d\d)', '\1.\2.\3/\4-\5', 'g')"


def sanitize_file_name(name: str) -> str:
    return rf"""regexp_replace(replace({name}, '.', ' '), '[\\/:*?"<>|]', '', 'g')"""


def sanitize_ascii_name(name: str) -> str:
    return f"regexp_replace(strip_accents({name}), '[^a-zA-Z0-9_]', '_', 'g')"


def sanitize_folder_name(name: str) -> str:
    return rf"regexp_replace({name}, '[^\pL\pN _]', '', 'g')"


def is_blank(text: str) -> str:
    return f"({text} IS NULL OR {text} IN ('', '-', 'nan', 'NaT'))"


def match_closest_folders(names_subquery: str) -> str:
    """Build a subquery that matches each ``client_name`` in ``names_subquery`` to its closest folder.

    DuckDB measures edit distance in bytes, so non-ASCII characters are first mapped to unused single-byte ones.
    """
    return f"""(
        WITH plain AS (
            SELECT client_name AS name, false AS is_folder FROM {names_subquery}
            UNION SELECT folder_name, true FROM client_folders
        ), folded AS (
            SELECT *, trim(lower(strip_accents(name)), ' ') AS text FROM plain
        ), keyed AS (SELECT name, is_folder, {to_single_byte_chars("text", "folded")} AS text FROM folded),
        scored AS (
            SELECT n.name AS client_name, f.name AS best_folder,
                100 * (1 - levenshtein(n.text, f.text) / greatest(length(n.text), length(f.text))) AS score
            FROM keyed n, keyed f WHERE f.is_folder AND NOT n.is_folder AND n.text <> '' AND score >= 50
            QUALIFY row_number() OVER (PARTITION BY n.name ORDER BY score DESC, f.name) = 1
        )
        SELECT client_name, best_folder IS NOT NULL AS matched, best_folder, score,
            {sanitize_folder_name("coalesce(best_folder, client_name)")} AS target_folder
        FROM {names_subquery} LEFT JOIN scored USING (client_name)
    )"""


def to_single_byte_chars(text: str, table: str) -> str:
    multibyte_chars = rf"SELECT DISTINCT unnest(regexp_extract_all({text}, '[^\x00-\x7f]')) AS c FROM {table}"
    return f"translate({text}, (SELECT coalesce(string_agg(c, ''), '') FROM ({multibyte_chars})), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


IS_WORKBOOK = "(ends_with(file_name, '.xlsx') AND NOT starts_with(file_name, '~$'))"
IS_ORDER_REPORT = f"({IS_WORKBOOK} AND NOT starts_with(file_name, 'CONSOLIDADO'))"
IS_CLIENT_MONTH = "(regexp_full_match(folder, 'reports/[^/]*/[^/]*') AND NOT starts_with(folder, 'reports/01-'))"
CLIENT_FROM_FILE_NAME = "regexp_extract(file_name, '^(?:[^_]*_)?([^.]*)', 1)"

HAS_PERIOD_FORMAT = "regexp_full_match(periodo_de_faturamento, '.{10} a .{10}')"
PERIOD_START = parse_date("left(periodo_de_faturamento, 10)")
PERIOD_END = parse_date("right(periodo_de_faturamento, 10)")

ORDERED_TOTAL = total(parse_amount("vlr_total_pedido"))
ORDERED_AND_INVOICED_TOTALS = f"{ORDERED_TOTAL} AS valor_total_gerado, {total(parse_amount('vlr_total_faturamento'))} AS valor_total_faturado"

VALID_LINES = f"(SELECT *, {order_number()} AS order_number FROM extract_lines WHERE order_number IS NOT NULL)"
VALID_LEDGER = f"(SELECT *, {order_number()} AS order_number FROM billed_ledger WHERE order_number IS NOT NULL)"
IS_IN_LEDGER = f"order_number IN (SELECT order_number FROM {VALID_LEDGER})"
FIRST_DELIVERED_LINES = f"""(
    SELECT * FROM {VALID_LINES} JOIN extract_files USING (file_id) WHERE {IS_WORKBOOK}
    QUALIFY file_id = min(file_id) OVER (PARTITION BY order_number)
)"""
NEW_ORDER_LINES = f"""(
    SELECT *, strftime(received_at, '%m-%Y') AS month_year,
        first_value(nome_do_cliente) OVER (PARTITION BY order_number ORDER BY row_no) AS client_name,
        {sanitize_file_name("client_name")} AS client_folder
    FROM {FIRST_DELIVERED_LINES} WHERE NOT {IS_IN_LEDGER}
)"""
FILED_REPORTS = (
    f"(SELECT * FROM share_files WHERE {IS_ORDER_REPORT} AND {IS_CLIENT_MONTH})"
)
FILED_LINES = f"(SELECT * FROM report_lines JOIN {FILED_REPORTS} USING (share_id))"
