"""Schema definitions for the billing tables and the client report layout."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIME = TimestampNTZType()
AMOUNT_TYPE = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)

# Fields describing one billed piece of equipment, in ledger column order.
BILLING_FIELDS = (
    "codigo_cliente",
    "loja_cliente",
    "nome_do_cliente",
    "cnpj_do_cliente",
    "email",
    "contrato_legado",
    "projeto",
    "obra",
    "nome_da_obra",
    "numero_da_as",
    "pedido_de_remessa",
    "nota_de_remessa",
    "serie_da_nf_remessa",
    "data_de_remessa",
    "cnpj_de_remessa",
    "id_equipamento",
    "id_equip_substituido",
    "data_da_substituicao",
    "equipamento",
    "tipo_de_servico",
    "tipo_de_operacao",
    "produto",
    "descricao_do_produto",
    "quantidade",
    "valor_de_origem",
    "valor_unitario",
    "valor_bruto",
    "desconto",
    "acrescimo",
    "data_de_ativacao_legado",
    "data_de_ativacao",
    "ultimo_faturamento",
    "data_proximo_faturamento",
    "data_fim_locacao",
    "dias_de_locacao",
    "prazo_do_contrato",
    "previsao_retirada",
    "solicitacao_retirada",
    "tipo_do_mes",
    "mes_fixo",
    "data_base_reajuste",
    "indexador",
    "data_do_reajuste",
    "indice_aplicado",
    "calculo_reajuste",
    "franquia",
    "class_faturamento",
    "cobra",
    "data_entrada",
    "centro_de_custo",
    "pedido_faturamento",
    "emissao_pedido",
    "qtde_pedido",
    "vlr_unitario_pedido",
    "vlr_total_pedido",
    "percent_desconto",
    "vlr_desconto",
    "tes",
    "status_pedido",
    "natureza",
    "nf_de_faturamento",
    "serie_de_faturamento",
    "data_de_faturamento",
    "cliente_faturamento",
    "loja_faturamento",
    "nome_cli_faturamento",
    "cnpj_de_faturamento",
    "qtde_faturamento",
    "vlr_unitario_faturamento",
    "vlr_total_faturamento",
    "periodo_de_faturamento",
    "origem_do_dado",
    "serie_do_equipamento",
)

# Billing fields stored as dates and as integers in the ledger; all others are strings.
DATE_FIELDS = (
    "data_de_remessa",
    "data_da_substituicao",
    "data_de_ativacao_legado",
    "data_de_ativacao",
    "ultimo_faturamento",
    "data_proximo_faturamento",
    "data_fim_locacao",
    "previsao_retirada",
    "solicitacao_retirada",
    "data_base_reajuste",
    "data_do_reajuste",
    "data_entrada",
    "emissao_pedido",
    "data_de_faturamento",
)
COUNT_FIELDS = ("quantidade", "dias_de_locacao", "qtde_pedido")

# String fields containing monetary amounts and tax IDs, respectively.
AMOUNT_FIELDS = (
    "valor_de_origem",
    "valor_unitario",
    "valor_bruto",
    "desconto",
    "acrescimo",
    "vlr_unitario_pedido",
    "vlr_total_pedido",
    "vlr_desconto",
    "vlr_unitario_faturamento",
    "vlr_total_faturamento",
)
TAX_ID_FIELDS = ("cnpj_do_cliente", "cnpj_de_remessa", "cnpj_de_faturamento")

# Extract fields with no corresponding ledger column.
EXTRACT_ONLY_FIELDS = (
    "data_do_termo",
    "aniversario",
    "desc_ajuste",
    "status_de_cobranca",
)
EXTRACT_FIELDS = BILLING_FIELDS + EXTRACT_ONLY_FIELDS

# Alternate spellings of billing fields found in ERP headers and legacy databases.
FIELD_ALIASES = {
    "class_faturaento": "class_faturamento",
    "cobra_?": "cobra",
    "cobra?": "cobra",
    "centro_de_custos": "centro_de_custo",
    "loja_faturameto": "loja_faturamento",
}

# Extract fields included in a bulk load, in load order.
LOADED_FIELDS = (
    "codigo_cliente",
    "loja_cliente",
    "nome_do_cliente",
    "cnpj_do_cliente",
    "cnpj_de_faturamento",
    "cnpj_de_remessa",
    "equipamento",
    "nota_de_remessa",
    "data_de_remessa",
    "serie_da_nf_remessa",
    "produto",
    "descricao_do_produto",
    "quantidade",
    "pedido_de_remessa",
    "projeto",
    "obra",
    "prazo_do_contrato",
    "data_de_ativacao_legado",
    "data_de_ativacao",
    "ultimo_faturamento",
    "indice_aplicado",
    "dias_de_locacao",
    "valor_de_origem",
    "valor_unitario",
    "valor_bruto",
    "tipo_do_mes",
    "contrato_legado",
    "acrescimo",
    "franquia",
    "id_equipamento",
    "id_equip_substituido",
    "data_da_substituicao",
    "data_proximo_faturamento",
    "data_fim_locacao",
    "tipo_de_servico",
    "email",
    "calculo_reajuste",
    "nome_da_obra",
    "numero_da_as",
    "pedido_faturamento",
    "nf_de_faturamento",
    "serie_de_faturamento",
    "data_de_faturamento",
    "qtde_faturamento",
    "vlr_unitario_faturamento",
    "vlr_total_faturamento",
    "periodo_de_faturamento",
)

# Client report columns in display order, mapped to their client-facing headers.
REPORT_CAPTIONS = {
    "codigo_cliente": "CÓDIGO CLIENTE",
    "nome_do_cliente": "NOME DO CLIENTE",
    "loja_cliente": "LOJA CLIENTE",
    "cnpj_do_cliente": "CNPJ DO CLIENTE",
    "cnpj_de_faturamento": "CNPJ DE FATURAMENTO",
    "projeto": "PROJETO",
    "obra": "OBRA",
    "id_equipamento": "ID EQUIPAMENTO",
    "equipamento": "EQUIPAMENTO",
    "descricao_do_produto": "DESCRIÇÃO DO PRODUTO",
    "data_de_ativacao_legado": "DATA DE ATIVAÇÃO LEGADO",
    "periodo_de_faturamento": "PERÍODO DE FATURAMENTO",
    "dias_de_locacao": "DIAS DE LOCAÇÃO",
    "valor_unitario": "VALOR UNITÁRIO",
    "valor_bruto": "VALOR BRUTO",
    "data_de_ativacao": "DATA DE ATIVAÇÃO",
    "quantidade": "QUANTIDADE",
    "valor_total_gerado": "VALOR TOTAL GERADO",
    "vlr_total_faturamento": "VLR TOTAL FATURAMENTO",
    "nf_de_faturamento": "NF DE FATURAMENTO",
    "data_de_faturamento": "DATA DE FATURAMENTO",
    "data_base_reajuste": "DATA BASE REAJUSTE",
    "valor_de_origem": "VALOR DE ORIGEM",
    "indexador": "INDEXADOR",
    "calculo_reajuste": "CÁLCULO REAJUSTE",
    "indice_aplicado": "ÍNDICE APLICADO",
    "acrescimo": "ACRÉSCIMO",
    "contrato_legado": "CONTRATO LEGADO",
    "pedido_faturamento": "PEDIDO FATURAMENTO",
}
SUMMARY_CAPTIONS = {
    "projeto": "PROJETO",
    "obra": "OBRA",
    "contrato_legado": "CONTRATO LEGADO",
    "valor_total_gerado": "VALOR TOTAL GERADO",
    "valor_total_faturado": "VALOR TOTAL FATURADO",
}
SUMMARY_KEYS = ("projeto", "obra", "contrato_legado")
SUMMARY_AMOUNT_FIELDS = ("valor_total_gerado", "valor_total_faturado")
REPORT_FIELDS = tuple(REPORT_CAPTIONS)
REPORT_AMOUNT_FIELDS = ("valor_total_gerado", "vlr_total_faturamento")
REPORT_TAX_ID_FIELDS = ("cnpj_do_cliente", "cnpj_de_faturamento")

# Maps each report column to its source field in the extract. Only the ordered amount is renamed.
REPORT_SOURCE_MAPPING = {field: field for field in REPORT_FIELDS} | {
    "valor_total_gerado": "vlr_total_pedido"
}
REPORT_SOURCE_FIELDS = tuple(REPORT_SOURCE_MAPPING.values())

# Ledger fields that an edit request may update.
EDITABLE_FIELDS = ("nf_de_faturamento", "data_de_faturamento", "vlr_total_faturamento")


def sort_in_ledger_order(fields: Iterable[str]) -> tuple[str, ...]:
    """Sort billing fields in ledger column order."""
    return tuple(sorted(fields, key=BILLING_FIELDS.index))


# Ledger listings include the columns populated by every load type.
LEDGER_LISTING_COLUMNS = ("id", "creat_at", *sort_in_ledger_order(LOADED_FIELDS))


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns from their names and types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def get_ledger_types(fields: Iterable[str]) -> dict[str, DataType]:
    """Map each billing field to its data type in the ledger."""
    return {
        field: DATE if field in DATE_FIELDS else INT if field in COUNT_FIELDS else TEXT
        for field in fields
    }


EXTRACT_FILES = build_schema(
    file_id=LONG, file_name=TEXT, received_at=TIME, size_bytes=LONG
)
EXTRACT_LINES = build_schema(
    file_id=LONG, row_no=INT, **dict.fromkeys(EXTRACT_FIELDS, TEXT)
)
LEDGER = build_schema(id=LONG, creat_at=DATE, **get_ledger_types(BILLING_FIELDS))
LEDGER_EDITS = build_schema(
    edit_id=LONG,
    ledger_id=LONG,
    edit_kind=TEXT,
    requested_at=TIME,
    **get_ledger_types(EDITABLE_FIELDS),
)
UPLOAD_ROWS = build_schema(
    upload_id=LONG, sheet_name=TEXT, row_no=INT, cells=ArrayType(TEXT)
)
MAILED_WORKBOOKS = build_schema(
    workbook_id=LONG, file_name=TEXT, received_at=TIME, content=BinaryType()
)
SHARE_FILES = build_schema(
    share_id=LONG,
    folder=TEXT,
    file_name=TEXT,
    size_bytes=LONG,
    created_at=TIME,
    modified_at=TIME,
)
SHARE_WORKBOOKS = build_schema(share_id=LONG, content=BinaryType())
REPORT_LINES = build_schema(
    share_id=LONG,
    row_no=INT,
    **(
        get_ledger_types(REPORT_FIELDS)
        | dict.fromkeys(REPORT_AMOUNT_FIELDS, AMOUNT_TYPE)
    ),
)
CLIENT_REGISTER = build_schema(
    record_id=LONG,
    codigo_cliente=TEXT,
    loja_cliente=TEXT,
    nome_do_cliente=TEXT,
    cnpj_do_cliente=TEXT,
    email=TEXT,
    updated_at=TIME,
)
CLIENT_FOLDERS = build_schema(folder_id=LONG, folder_name=TEXT)
FOLDER_CHOICES = build_schema(
    choice_id=LONG, client_name=TEXT, filed_at=TIME, folder_id=LONG
)

# Ledgers maintained by the jobs also track each row's source extract line and latest merge outcome.
# Rows written by the jobs include a numeric order number to enable file skipping on lookups.
LEDGER_WITH_LINEAGE = StructType(
    LEDGER.fields
    + build_schema(file_id=LONG, row_no=INT, outcome=TEXT, order_number=LONG).fields
)

INPUT_TABLES = {
    "extract_files": EXTRACT_FILES,
    "extract_lines": EXTRACT_LINES,
    "billed_ledger": LEDGER,
    "ledger_edits": LEDGER_EDITS,
    "upload_rows": UPLOAD_ROWS,
    "mailed_workbooks": MAILED_WORKBOOKS,
    "share_files": SHARE_FILES,
    "share_workbooks": SHARE_WORKBOOKS,
    "report_lines": REPORT_LINES,
    "client_register": CLIENT_REGISTER,
    "client_folders": CLIENT_FOLDERS,
    "folder_choices": FOLDER_CHOICES,
}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer see it is empty and eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns; ``missing`` lists all of them."""

    def __init__(self, missing: list[str]):
        super().__init__(f"missing columns: {', '.join(missing)}")
        self.missing = missing


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast with :class:`MissingColumnsError` if ``df`` lacks any of ``columns``."""
    existing_columns = set(df.columns)
    missing = [name for name in columns if name not in existing_columns]
    if missing:
        raise MissingColumnsError(missing)
