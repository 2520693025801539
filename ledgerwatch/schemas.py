"""Column names, data types and schemas for input and published tables."""

from collections.abc import Iterable

MONEY_TYPE = "decimal(18,2)"
DELTA_TYPE = "decimal(19,2)"
TOTAL_TYPE = "decimal(38,2)"

# A snapshot consists of all rows for one creditor and run.
SNAPSHOT_KEY = ("cnpj", "run_id")

# Name prefixes for amount and attachment columns.
MEASURE_PREFIX = "val"
ATTACHMENT_PREFIX = "anexo_"

# Attachment keys that have a column in every commitment snapshot.
DEFAULT_ATTACHMENT_KEYS = ("descricao", "quantidade", "unidade")

# Budget line amount columns, in budget sheet order.
BUDGET_AMOUNTS = (
    "val_orcado_inicial",
    "val_suplementado",
    "val_reduzido",
    "val_orcado_atualizado",
    "val_congelado",
    "val_descongelado",
    "val_disponivel",
    "val_reservado",
    "val_cancelado_reserva",
    "val_reservado_liquido",
    "val_total_empenhado",
    "val_anulado_empenho",
    "val_empenhado_liquido",
    "val_liquidado",
    "val_pago_exercicio",
    "val_pago_restos",
)

# Amount columns used for budget line change detection.
WATCHED_AMOUNTS = (
    "val_disponivel",
    "val_suplementado",
    "val_reduzido",
    "val_congelado",
    "val_descongelado",
)

# Commitment item amount columns.
COMMITMENT_AMOUNTS = (
    "val_total_empenhado",
    "val_anulado_empenho",
    "val_empenhado_liquido",
    "val_liquidado",
    "val_pago_exercicio",
    "val_pago_restos",
)

# Commitment item columns that remain strings even when they contain only digits.
ITEM_IDENTIFIERS = (
    "cod_empenho",
    "dotacao_completa",
    "cod_processo",
    "numero_original_contrato",
)

# Code columns that identify a watched budget line.
WATCHLIST_CODES = (
    "orgao",
    "uo",
    "funcao",
    "subfuncao",
    "programa",
    "proj_ativ",
    "despesa",
    "fonte",
    "referencia",
    "destinacao",
    "vinculacao",
    "categoria",
    "grupo",
    "modalidade",
    "elemento",
)

# Maps each expense request code to its source column in the watchlist.
REQUEST_CODES = {
    "cod_orgao": "orgao",
    "cod_unidade": "uo",
    "cod_funcao": "funcao",
    "cod_sub_funcao": "subfuncao",
    "cod_programa": "programa",
    "cod_projeto_atividade": "proj_ativ",
    "cod_categoria": "categoria",
    "cod_grupo": "grupo",
    "cod_modalidade": "modalidade",
    "cod_elemento": "elemento",
    "cod_fonte_recurso": "fonte",
    "cod_vinculacao_recurso": "vinculacao",
}


def camel_case(name: str) -> str:
    """Convert a column name to the API's camelCase, e.g. `val_pago_restos` to `valPagoRestos`."""
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


def _typed(names: Iterable[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


_RESPONSE_DDL = "fetched_at timestamp, http_status int, body string"
_TIMESTAMPS_DDL = "data_hora_extracao timestamp, stored_at timestamp"
_BUDGET_LINE_DDL = (
    "cnpj string, contrato_gestao string, secretaria string, dotacao string, "
    f"dotacao_exclusiva boolean, {_typed(BUDGET_AMOUNTS, MONEY_TYPE)}"
)
_ITEM_VALUES_DDL = (
    f"{_typed(COMMITMENT_AMOUNTS, MONEY_TYPE)}, "
    f"{_typed([ATTACHMENT_PREFIX + key for key in DEFAULT_ATTACHMENT_KEYS], 'string')}"
)
_REPORT_ROW_DDL = (
    "row_id bigint, cnpj string, sigla_orgao string, dotacao string, campo_alterado string, "
    "valor_anterior string, valor_atualizado string, data_hora_extracao string"
)

# Input table schemas. `row_id` is unique and follows sheet order. `response_id` follows request
# order, and rows with the same `response_id` are duplicates.
TABLE_SCHEMAS = {
    "extraction_runs": "run_id bigint, started_at timestamp",
    "watchlist": (
        "row_id bigint, cnpj string, contrato_gestao string, secretaria string, "
        f"{_typed(WATCHLIST_CODES, 'string')}, dotacao_exclusiva int"
    ),
    "recipients": "row_id bigint, cnpj string, email string, nome string, genero string",
    "expense_responses": (
        "response_id bigint, run_id bigint, ano_dotacao string, mes_dotacao string, "
        f"{_typed(REQUEST_CODES, 'string')}, {_RESPONSE_DDL}"
    ),
    "commitment_pages": (
        "response_id bigint, run_id bigint, cnpj string, ano_empenho string, "
        f"mes_empenho string, num_pagina int, {_RESPONSE_DDL}"
    ),
    "settlement_responses": (
        f"response_id bigint, cod_empenho string, ano_empenho string, cod_empresa string, {_RESPONSE_DDL}"
    ),
    "payable_responses": (
        "response_id bigint, cnpj string, ano_empenho string, nr_nlp string, "
        f"numero_empenho string, nr_processo string, {_RESPONSE_DDL}"
    ),
    "stored_budget": f"row_id bigint, run_id bigint, {_BUDGET_LINE_DDL}, {_TIMESTAMPS_DDL}",
    "stored_commitments": (
        "row_id bigint, run_id bigint, cnpj string, cod_empenho string, dotacao_completa string, "
        f"cod_processo string, numero_original_contrato string, {_ITEM_VALUES_DDL}, {_TIMESTAMPS_DDL}"
    ),
    "budget_report_rows": (
        f"{_REPORT_ROW_DDL}, tipo_mudanca string, dotacao_exclusiva boolean, detalhes string"
    ),
    "commitment_report_rows": (
        f"{_REPORT_ROW_DDL}, processo string, cod_empenho string, numero_contrato string"
    ),
    "workbook_files": (
        "file_id bigint, cnpj string, folder string, file_name string, modified_at timestamp, "
        "content binary"
    ),
}

# Base schemas of the snapshots the monitor publishes. Any extra columns are appended after these.
SNAPSHOT_SCHEMAS = {
    "budget": (
        f"run_id bigint, row_id bigint, position int, {_BUDGET_LINE_DDL}, saldo_dotacao {DELTA_TYPE}, "
        "data_hora_extracao timestamp"
    ),
    "commitments": (
        "run_id bigint, cnpj string, num_pagina int, position int, cod_empenho string, "
        "cod_processo string, numero_original_contrato string, dotacao_completa string, "
        f"{_ITEM_VALUES_DDL}, sigla_orgao string, data_hora_extracao timestamp"
    ),
}
