"""Small test tables that combine edge cases. All names, ids and malformed values are synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal

from billmill.schema import (
    AMOUNT_FIELDS,
    BILLING_FIELDS,
    COUNT_FIELDS,
    DATE_FIELDS,
    EDITABLE_FIELDS,
    EXTRACT_FIELDS,
    REPORT_AMOUNT_FIELDS,
    REPORT_FIELDS,
    TAX_ID_FIELDS,
)

BLANKS = [None, None, "", "-", "nan", "NaT", " -", "NAN"]
TEXTS = [
    *BLANKS,
    "a",
    "A",
    " a\t",
    "0",
    'say "x", \\ y',
    "two\nlines\r\n",
    "\r",
    "ação",
    "<&>",
    "😀",
    "\x0b",
]
INVALID_ORDERS = [
    *BLANKS,
    "-1",
    "+7",
    "7,0",
    "7\n",
    "\t7",
    "5d",
    "1e3",
    "inf",
    ".5",
    "7.0.0",
    "٧",
    "1" * 19,
]
EDGE_CASE_ORDERS = ["0", "007", " 7 ", "7.", "7.9", "9" * 18, "4294967303"]
AMOUNTS = [
    *BLANKS,
    "1.234,56",
    "10,00",
    "0,10",
    "-3,50",
    "1,234,56",
    "12.50",
    ",5",
    "5,",
    "-0,125",
    "0,005",
    "-,004",
    ",",
    " 7,5 ",
    "\t7,5",
    "7,5\n",
    "R$ 1,00",
    "1e3",
    "+1",
    "1-",
    ",-5",
    ",-1,5",
    ".-5",
    "1,2.3",
    "0," + "9" * 50,
    "9.999.999.999.999.999,99",
    "9.999.999.999.999.999,995",
    "1" * 45,
    "0" * 45 + "1,5",
]
DATE_TEXTS = [
    *BLANKS,
    "01/03/2024",
    "29/02/2024",
    "15/11/2023",
    "04/11/2018",
    "29/02/2023",
    "31/04/2024",
    "00/00/0000",
    "1/3/2024",
    "01/03/24",
    "2024-03-01",
    "01/03/2024 00:00:00",
    " 01/03/2024",
    "01/03/2024\n",
    "29/02/1500",
    "10/10/1582",
    "01/01/0001",
    "31/12/9999",
]
COUNT_TEXTS = [
    *BLANKS,
    "1",
    "-2",
    "3.0",
    "3.00",
    "3.5",
    " 4",
    "007",
    "-0",
    "999999999",
    "9999999999",
]
TAX_IDS = [
    *BLANKS,
    "11111111000100",
    "11.111.111/0002-00",
    "22222222000100",
    " 33333333000100",
    "3333333300010",
    "x11111111222233444",
    "1111111100010022222222000100",
    "11111111000100\n",
]
NAMES = [
    *BLANKS,
    "teste",
    "Teste",
    "ALFA S.A.",
    "ALFA S A ",
    "ALFA S/A",
    "ALFA SA",
    "Ação & Cia",
    "Ac\u0327a\u0303o & Cia",
    "BETA_TI\xa0DADOS",
    'A.B/C:D*"E',
    "..",
    "/",
    " ",
    "\u0301",
    "\tTAB\n",
    "Ærø 😀 ½²",
    "50% a=b",
    "Ç" * 300,
    "GAMA ENGENHARIA E OBRAS LTDA",
    "GAMA ENGENHARIA E OBRAS LTDA.",
    "gama engenharía obras ltda",
    "Ç" * 280 + "x",
]
CODES = [
    *BLANKS,
    "633",
    "633",
    " 633",
    "0633",
    "1002",
    "7",
    "8",
    "9",
    "10",
    "11",
    "12",
    "x/1",
]
PIECES = [*BLANKS, "eq1", " EQ1\t", "EQ1\n", *(f"EQ{number}" for number in range(25))]
PERIODS = [
    None,
    "-",
    "01/01/2024 a 31/01/2024",
    "01/02/2024 a 29/02/2024",
    "31/01/2024 a 31/01/2024",
    "02/03/2024 a 31/03/2024",
    "15/01/2024 a 15/07/2024",
    "01/01/2019 a 01/06/2023",
    "01/09/2024 a 30/09/2024",
    "31/01/2024 a 01/01/2024",
    "01/02/2024 a 30/02/2024",
    "01/01/2024 A 31/01/2024",
    "01/01/2024 a 31/01/2024 ",
]
DATES = [
    None,
    date(2023, 10, 1),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2025, 2, 28),
    date(1, 1, 1),
    date.max,
]
TIMESTAMPS = [
    datetime(2024, 1, 31, 23, 59, 59, 999999),
    datetime(2024, 2, 1),
    datetime(2024, 7, 1, 13, 5),
    datetime(2018, 11, 4, 0, 30),
]
DECIMALS = [
    None,
    *map(
        Decimal,
        ("0.00", "-0.50", "0.50", "1234567.89", "-1000.00", "9999999999999999.99"),
    ),
]
FILE_NAMES = [
    "a.xlsx",
    "a.xlsx",
    "b.xlsx",
    "c.xlsx",
    ".xlsx",
    "~$a.xlsx",
    "a.XLSX",
    "a.xlsx.bak",
    "a.xlsx\n",
]
REPORT_NAMES = [
    "7_ALFA.xlsx",
    "007_ALFA.xlsx",
    "8_BETA_TI.v2.xlsx",
    "x.y_ALFA.xlsx",
    "ALFA.xlsx",
    "9_.xlsx",
    "_.xlsx",
    "1" * 19 + "_ALFA.xlsx",
    "~$7_ALFA.xlsx",
    "CONSOLIDADO_ALFA.xlsx",
    "CONSOLIDADO.pdf",
    "7_ALFA.XLSX",
]
FOLDERS = [
    "staging",
    "staging",
    "staging/x",
    "staging2",
    "Staging",
    "reports",
    "reports/ALFA SA",
    "reports/ALFA/01-2024",
    "reports/ALFA/02-2024",
    "reports/ALFA S A /02-2024",
    "reports/BETA_TI/07-2024",
    "reports/teste/01-2024/old",
    "reports/01-ENTRADA/01-2024",
    "reports//02-2024",
    "reports/../..",
    "reports/ALFA/",
    f"reports/{'Ç' * 300}/x",
]
ARCHIVE_FOLDERS = [
    "",
    " ",
    "ALFA",
    "alfa",
    "alfa",
    "Alfa S.A",
    "acao & cia",
    "BETA",
    "c" * 160,
]
CELLS = [
    None,
    "",
    "Pedido Faturamento",
    "Pedido Faturamento",
    "PEDIDO FATURAMENTO",
    "Pedido Faturamento ",
    "Projeto",
    "OBRA",
    "Obra",
    "Vlr. Total Pedido",
    "Descrição do Produto",
    "Ca\u0301lculo Reajuste",
    "E-Mail",
    "Cobra ?",
    "😀",
    "7",
    "7",
    "8.0",
    " 9",
    "-",
]
IDS = [-(2**40), -1, 0, *range(1, 30), 2**16, 2**21, 2**32, 2**42, 2**48, 2**62]


def generate_edge_case_tables(seed=1):
    """Generate rows for every input table except the workbooks."""
    rng = random.Random(seed)
    choice = rng.choice
    value_pools = {
        **dict.fromkeys(AMOUNT_FIELDS, AMOUNTS),
        **dict.fromkeys(TAX_ID_FIELDS, TAX_IDS + [None] * 150),
        **dict.fromkeys(DATE_FIELDS, DATE_TEXTS),
        **dict.fromkeys(COUNT_FIELDS, COUNT_TEXTS),
        "id_equipamento": PIECES,
        **dict.fromkeys(
            ("projeto", "obra", "contrato_legado", "loja_cliente"),
            [None, "", "-", "0", "a", "a", "A"],
        ),
        "id_equip_substituido": PIECES + [None] * 400,
        "nome_do_cliente": NAMES,
        "codigo_cliente": CODES,
        "periodo_de_faturamento": PERIODS,
    }
    typed_pools = dict.fromkeys(DATE_FIELDS, DATES) | dict.fromkeys(
        COUNT_FIELDS, [None, -1, 0, 1, 2]
    )
    report_pools = typed_pools | dict.fromkeys(REPORT_AMOUNT_FIELDS, DECIMALS)

    def sample_fields(fields, orders=(), **overrides):
        field_pools = (
            value_pools
            | {
                "pedido_faturamento": [
                    *INVALID_ORDERS,
                    *EDGE_CASE_ORDERS,
                    *map(str, orders),
                ]
            }
            | overrides
        )
        return {field: choice(field_pools.get(field, TEXTS)) for field in fields}

    def sample_line_keys(count):
        return rng.sample(
            [
                (file_id, row_no)
                for file_id in IDS
                for row_no in (-1, *range(20), 70_000)
            ],
            count,
        )

    edits = [
        {
            "edit_id": edit_id,
            "ledger_id": choice(range(-3, 30)),
            "requested_at": choice(TIMESTAMPS),
        }
        | {"edit_kind": choice(["update"] * 8 + ["delete", "Delete", "UPDATE"])}
        | sample_fields(EDITABLE_FIELDS, **typed_pools)
        for edit_id in range(80)
    ]
    return {
        "extract_files": [
            {
                "file_id": file_id,
                "file_name": choice(FILE_NAMES),
                "received_at": choice(TIMESTAMPS),
                "size_bytes": 0,
            }
            for file_id in [*IDS[:5], *IDS[8:], 99, 100]
        ],
        "extract_lines": [
            {
                "file_id": file_id,
                "row_no": row_no,
                **sample_fields(EXTRACT_FIELDS, range(90)),
            }
            for file_id, row_no in sample_line_keys(500)
        ],
        "billed_ledger": [
            {
                "id": row_id,
                "creat_at": choice(DATES),
                **sample_fields(BILLING_FIELDS, range(70, 110), **typed_pools),
            }
            for row_id in range(-2, 150)
        ],
        "ledger_edits": edits + edits[:15],
        "upload_rows": [
            {"upload_id": upload_id, "sheet_name": sheet, "row_no": row_no}
            | {"cells": rng.choices(CELLS, k=choice(range(9)))}
            for upload_id in range(60)
            for sheet in rng.sample(["2-Resultado", "2-resultado", "1-Filtros"], 2)
            for row_no in rng.sample(range(1, 10), choice(range(1, 10)))
        ],
        "share_files": [
            {
                "share_id": share_id,
                "folder": choice(FOLDERS),
                "file_name": choice(REPORT_NAMES),
                "size_bytes": 0,
            }
            | {"created_at": choice(TIMESTAMPS), "modified_at": choice(TIMESTAMPS)}
            for share_id in [*IDS[:5], *IDS[7:], *range(100, 200)]
        ],
        "report_lines": [
            {
                "share_id": share_id,
                "row_no": row_no,
                **sample_fields(REPORT_FIELDS, range(60, 100), **report_pools),
            }
            for share_id, row_no in sample_line_keys(300)
        ],
        "client_register": [
            {
                "record_id": record_id,
                "codigo_cliente": choice(CODES[2:]),
                "loja_cliente": choice(["", "a", "0"]),
            }
            | {
                "updated_at": choice([None, *TIMESTAMPS]),
                **sample_fields(("nome_do_cliente", "cnpj_do_cliente", "email")),
            }
            for record_id in range(120)
        ],
        "client_folders": [
            {"folder_id": folder_id, "folder_name": name}
            for folder_id, name in enumerate(ARCHIVE_FOLDERS)
        ],
        "folder_choices": [
            {
                "choice_id": choice_id,
                "client_name": choice(NAMES),
                "filed_at": choice(TIMESTAMPS),
            }
            | {"folder_id": choice([None, 2, 7, 99])}
            for choice_id in range(100)
        ],
    }
