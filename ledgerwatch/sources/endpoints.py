"""Request parameters and record schemas for the four budget API endpoints."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column

from ledgerwatch.functions.json_values import amount_at, day_at, text_at
from ledgerwatch.schemas import (
    BUDGET_AMOUNTS,
    COMMITMENT_AMOUNTS,
    REQUEST_CODES,
    camel_case,
)

# Takes a record, a JSON path and, optionally, the text already extracted from that path.
FieldReader = Callable[..., Column]


class Field(NamedTuple):
    """A declared record field, defined by its dotted JSON path and reader function."""

    path: str
    read: FieldReader


@dataclass(frozen=True)
class Endpoint:
    """An API endpoint and the landing table for its responses.

    `request` lists the request key columns, and `parameters` maps columns to query parameter
    names. `dropped` lists record fields that are always discarded, and `attachments` names the
    array field whose keys are expanded into columns.
    """

    name: str
    table: str
    list_field: str
    request: tuple[str, ...]
    parameters: Mapping[str, str]
    fields: Mapping[str, Field]
    dropped: tuple[str, ...] = ()
    attachments: str | None = None


def _map_to_camel_case(*names: str) -> dict[str, str]:
    return {name: camel_case(name) for name in names}


def _build_fields(reader: FieldReader, *names: str) -> dict[str, Field]:
    return {name: Field(camel_case(name), reader) for name in names}


# Endpoint, record list, query parameter and field names are defined by the upstream API.
EXPENSES = Endpoint(
    name="despesas",
    table="expense_responses",
    list_field="lstDespesas",
    request=("run_id", *REQUEST_CODES),
    parameters=_map_to_camel_case("ano_dotacao", "mes_dotacao", *REQUEST_CODES),
    fields=_build_fields(amount_at, *BUDGET_AMOUNTS),
    dropped=("modifiedMode", "usuarioOperacao"),
)

COMMITMENTS = Endpoint(
    name="empenhos",
    table="commitment_pages",
    list_field="lstEmpenhos",
    request=("run_id", "cnpj", "num_pagina"),
    parameters={
        **_map_to_camel_case("ano_empenho", "mes_empenho", "num_pagina"),
        "cnpj": "numCpfCnpj",
    },
    fields={
        **_build_fields(
            text_at,
            "cod_empenho",
            "cod_processo",
            "numero_original_contrato",
            "cod_orgao",
            "cod_unidade",
            "cod_funcao",
            "cod_sub_funcao",
            "cod_programa",
            "cod_projeto_atividade",
            "cod_categoria",
            "cod_grupo",
            "cod_modalidade",
            "cod_elemento",
            "cod_fonte_recurso",
        ),
        **_build_fields(amount_at, *COMMITMENT_AMOUNTS),
    },
    attachments="anexos",
)

SETTLEMENTS = Endpoint(
    name="liquidacoes",
    table="settlement_responses",
    list_field="lstLiquidacoes",
    request=("cod_empenho", "ano_empenho", "cod_empresa"),
    parameters=_map_to_camel_case("cod_empenho", "ano_empenho", "cod_empresa"),
    fields={
        "cod_liquidacao": Field("codLiquidacao", text_at),
        "dat_liquidacao": Field("datLiquidacao", day_at),
        "val_liquidacao": Field("valLiquidacao", amount_at),
        "documento_tipo": Field("documento.tipo", text_at),
        "documento_numero": Field("documento.numero", text_at),
    },
)

PAYABLES = Endpoint(
    name="CompromissosPagar",
    table="payable_responses",
    list_field="lstCompromisso",
    request=("cnpj", "ano_empenho", "nr_nlp", "numero_empenho", "nr_processo"),
    parameters={
        "ano_empenho": "anoEmpenho",
        "cnpj": "cnpjCpfCredor",
        "nr_nlp": "nrNLP",
        "numero_empenho": "numeroEmpenho",
        "nr_processo": "nrProcesso",
    },
    fields={
        "id_compromisso": Field("idCompromisso", text_at),
        "nr_nlp": Field("nrNLP", text_at),
        "numero_empenho": Field("numeroEmpenho", text_at),
        "nr_processo": Field("nrProcesso", text_at),
        "dat_vencimento": Field("datVencimento", day_at),
        "situacao": Field("situacao", text_at),
        "val_compromisso": Field("valCompromisso", amount_at),
    },
)

ENDPOINTS = (EXPENSES, COMMITMENTS, SETTLEMENTS, PAYABLES)
