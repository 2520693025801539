"""Generate random tables from small pools of edge-case values to force key collisions.

All data here is synthetic, including the malformed text and email addresses.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from ledgerwatch.schemas import (
    BUDGET_AMOUNTS,
    COMMITMENT_AMOUNTS,
    WATCHED_AMOUNTS,
    camel_case,
)
from tests.tables import add_tables

CREDITORS = ["A", "A", "A", "a", "B/../ %", "", "Ç"]
# Run 7 has rows but is missing from extraction_runs. Runs 8 and 9 are both stored and landed.
RUN_STARTS = {
    -1: "2025-03-10 12:00:00",
    2: "2025-03-18 02:59:59",
    3: "2025-03-18 03:00:00",
    5: "2025-03-21 02:30:00.7",
    8: "2025-03-31 11:00:00",
    9: "2025-04-01 01:30:00",
    11: "2025-04-01 02:45:00",
    2**40: "2025-04-02 11:00:00",
}
STORED_RUNS = [-1, 2, 3, 5, 7, 8, 9]
LANDED_RUNS = [7, 8, 9, 11, 2**40]

MAX_AMOUNT = "9999999999999999.99"
AMOUNTS = [None, 0, 0, 1, 1, 1, 1, "1234.50", "-0.01", MAX_AMOUNT, f"-{MAX_AMOUNT}"]
INVALID_AMOUNTS = ["1e3", "1,5", "", True, [1], 1e22]
JSON_AMOUNTS = [None, 1, 1, 1, 2.665, 2.675, -0.005, "12.5", *INVALID_AMOUNTS, 1e-7]
LABELS = [None, "", " ", "CG 1", "cg 1", "CG 1 ", "<b>Gestão & Cia</b>"]
LINE_KEYS = [
    None,
    "",
    "7",
    "07.1.1.1.1.20",
    "\xa007.1.1.1.1.20\t",
    "30.1.1.1.1.0020.x",
    ".....",
]
WATCHED_KEY = "7.1.1.1.1.20.1.01.1.001.0001"
CODE_SEVEN_VARIANTS = ["7", "7.0", "007", " 7.0 ", "7.0.0"]
CODES = [
    None,
    "",
    " ",
    *CODE_SEVEN_VARIANTS,
    ".0",
    ".5",
    "-5.0",
    "A1",
    "nan",
    "12",
    "13",
]
JSON_CODES = [None, "", 7, "7.0", " 007", "A1", 12, 13, 14, 15]
CASE_NUMBERS = [
    None,
    "",
    "nan",
    " nan ",
    "0000.0000/0000000-0",
    "1111.2222/0000000-1",
    " 1-2 ",
    "3",
    "./-",
]
CASE_DIGITS = ["0" * 16, "1111222200000001", "3", "4", "5", "nan"]
ATTACHMENT_VALUES = [None, "", " ", "nan", " nan ", "<NA>", "text", "1,5", "2 | 3", "."]
ATTACHMENT_NUMBERS = ["2.665", " +007.675 ", "-0.004", ".5", "99.995"]
MONEY_TEXTS = [
    *(
        None,
        "",
        " - ",
        "nan",
        "R$ 1.234,56",
        " R$\xa0-0,01",
        "R$ R$ 1",
        "1234.56",
        "2,665",
        "+,5",
    ),
    *(
        "-0,004",
        "1,2,3",
        "junk",
        "99.999.999.999.999.999,00",
        "9.999.999.999.999.999,995",
    ),
]
TIMESTAMP_STRINGS = [
    *(None, " ", "05/03/2025 08:00:00", "\t5/3/2025", "2025-03-05 23:00", "05/03/2025"),
    *("5/03/2025 x", "2025-3-5", "2025-03-05T08:00", "03/05/2025"),
    *("30/02/2025 10:00", "ontem à noite"),
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "<html>",
    '{"LIST": [{"a"',
    '{"LIST": [{}]} x',
]
EDGE_CASE_LISTS = [None, [], [1, None, []], "text", {"a": 1}]


class _RandomRowBuilder:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        ids = [
            *range(-50, 2000),
            *(self.random.randrange(-(2**62), 2**62) for _ in range(2000)),
        ]
        self.ids = iter(self.random.sample(ids, len(ids)))

    def instant(self) -> datetime:
        start = datetime(2025, 3, 20, 2, 50, tzinfo=timezone.utc)
        return start + timedelta(
            seconds=self.pick([0, 299.999, 300, 600, 601.5, 90_000])
        )

    def draw(self, **pools) -> dict:
        return {name: self.pick(pool) for name, pool in pools.items()}

    def rows(self, count: int, id_column: str = "row_id", **pools) -> list[dict]:
        return [{id_column: next(self.ids), **self.draw(**pools)} for _ in range(count)]

    def stored(self, count: int, **pools) -> list[dict]:
        rows = self.rows(count, cnpj=CREDITORS, run_id=STORED_RUNS, **pools)
        rows += self.rows(4, cnpj=["late", "once"], run_id=[9], **pools)
        skipped_keys = {
            (self.pick(CREDITORS), self.pick(STORED_RUNS)) for _ in range(8)
        }
        return [
            {**row, "data_hora_extracao": self.instant(), "stored_at": self.instant()}
            for row in rows
            if (row["cnpj"], row["run_id"]) not in skipped_keys
        ]

    def record(self, fields: dict) -> dict:
        items = list(self.draw(**fields).items())
        self.random.shuffle(items)
        return {name: value for name, value in items if self.random.random() < 0.93}

    def body(self, list_field: str, fields: dict) -> str | None:
        random_value = self.random.random()
        if random_value < 0.1:
            malformed_body = self.pick(MALFORMED_BODIES)
            return malformed_body and malformed_body.replace("LIST", list_field)
        records = [
            self.pick([self.record(fields)] * 5 + [7])
            for _ in range(self.pick([1, 2, 4]))
        ]
        metadata = self.pick(
            [{}, {"qtdPaginas": -1}, *({"qtdPaginas": n} for n in (1, 2, 2, 3, 3, 5))]
        )
        return json.dumps(
            {
                "metaDados": metadata,
                list_field: (
                    self.pick(EDGE_CASE_LISTS) if random_value < 0.2 else records
                ),
            }
        )

    def responses(self, requests: list[dict], list_field: str, **fields) -> list[dict]:
        rows = [
            {
                **request,
                "response_id": next(self.ids),
                "fetched_at": self.instant(),
                "http_status": self.pick([200] * 12 + [399, 400, None]),
                "body": self.body(list_field, fields),
            }
            for request in requests
        ]
        rows += self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(rows, len(rows))

    def requests(self, count: int, **pools) -> list[dict]:
        return [self.draw(**pools) for _ in range(count)]


def _build_stored_tables(builder: _RandomRowBuilder) -> dict[str, list[dict]]:
    mostly_constant_amounts = [1] * 25 + AMOUNTS
    budget = builder.stored(
        260,
        contrato_gestao=LABELS,
        secretaria=[None, " a\r\nb ", "_x0041_ \x01😀", "=1+1"],
        dotacao=[*LINE_KEYS, WATCHED_KEY],
        dotacao_exclusiva=[True, True, True, False, None],
        **{
            name: mostly_constant_amounts if name in WATCHED_AMOUNTS else AMOUNTS
            for name in BUDGET_AMOUNTS
        },
    )
    commitments = builder.stored(
        420,
        cod_empenho=CODES,
        dotacao_completa=[None, " 07.1.1.1.1.20.111100.1", "07.1.1.1.1.20.111100.1"],
        cod_processo=CASE_NUMBERS,
        numero_original_contrato=[None, None, None, "None", "", "3", " 3", "9/2025"],
        anexo_descricao=ATTACHMENT_VALUES,
        anexo_quantidade=ATTACHMENT_VALUES + ATTACHMENT_NUMBERS,
        anexo_unidade=ATTACHMENT_VALUES * 3 + ["5."],
        **dict.fromkeys(COMMITMENT_AMOUNTS, AMOUNTS),
    )
    for row in commitments:
        if row["run_id"] in (3, 8) and row["cnpj"] in ("A", "Ç"):
            row["val_pago_restos"] = None
    return {"stored_budget": budget, "stored_commitments": commitments}


def _build_response_tables(builder: _RandomRowBuilder) -> dict[str, list[dict]]:
    nested_values = [
        None,
        {},
        "flat",
        {"lote": 1, "revisao": {"a": {"b": {"c": [1, {}]}}, "e": {}}},
    ]
    attachments = [
        *(None, "text", {"descricao": "x"}, [], [{"só nulo": None}]),
        [
            {"descricao": "a", "quantidade": 2},
            7,
            None,
            {"descricao": "a", "quantidade": None},
        ],
        [
            {"Descricao": "B", "obs. `x`": "", "unidade": True},
            {"obs. `x`": "😀", "": " "},
        ],
    ]
    years = ["2025"] * 7 + ["2024"]
    payable_requests = [
        *builder.requests(12, cnpj=CREDITORS, ano_empenho=years),
        *builder.requests(
            40, cnpj=CREDITORS, ano_empenho=years, nr_nlp=["7", "12", "A1", "99"]
        ),
        *builder.requests(
            70, cnpj=CREDITORS, numero_empenho=["7", "0", "12", "14", "15", "007"]
        ),
        *builder.requests(50, cnpj=[*CREDITORS, "stranger"], nr_processo=CASE_DIGITS),
        *builder.requests(
            12, cnpj=CREDITORS, numero_empenho=["7"], nr_processo=CASE_DIGITS
        ),
    ]
    constant_fields = "Unidade Funcao SubFuncao Programa Categoria Grupo Modalidade Elemento FonteRecurso"
    return {
        "expense_responses": builder.responses(
            builder.requests(
                70,
                run_id=LANDED_RUNS,
                cod_orgao=["7", "07", "", "30"],
                cod_projeto_atividade=["20", ""],
            ),
            "lstDespesas",
            origem=nested_values,
            modifiedMode=[0],
            **{camel_case(name): [1] * 20 + JSON_AMOUNTS for name in BUDGET_AMOUNTS},
        ),
        "commitment_pages": builder.responses(
            builder.requests(
                130,
                run_id=LANDED_RUNS,
                cnpj=CREDITORS,
                num_pagina=[0, 1, 1, 1, 2, 2, 3, 4],
            ),
            "lstEmpenhos",
            codEmpenho=JSON_CODES,
            codProcesso=[
                None,
                12,
                "1111.2222/0000000-1",
                11112222000000011,
                "1-1112222000000011",
            ],
            numeroOriginalContrato=[None, " 3", "nan"],
            codOrgao=[7, 7, 7, "07", None],
            codProjetoAtividade=[20, 20, 20, "0020", None],
            historico=nested_values,
            anexos=attachments,
            **{f"cod{name}": ["1"] for name in constant_fields.split()},
            **{camel_case(name): JSON_AMOUNTS for name in COMMITMENT_AMOUNTS},
        ),
        "settlement_responses": builder.responses(
            builder.requests(
                30,
                cod_empenho=["7", "0", "12", "A1", "007", ""],
                ano_empenho=years,
                cod_empresa=["01", "01", "1"],
            ),
            "lstLiquidacoes",
            codLiquidacao=JSON_CODES,
            datLiquidacao=[
                None,
                "28/03/2025",
                "8/3/2025",
                "31/02/2025",
                "2025-03-28",
                5,
            ],
            valLiquidacao=JSON_AMOUNTS,
            documento=[None, "flat", {"tipo": "NF", "numero": 12, "série": "b"}],
        ),
        "payable_responses": builder.responses(
            payable_requests,
            "lstCompromisso",
            idCompromisso=[None, "", " 1", *range(25)],
            nrNLP=[None, 98, 99] * 3 + JSON_CODES,
            numeroEmpenho=[None, 99] * 3 + JSON_CODES,
            nrProcesso=[None, None, None, "", *CASE_DIGITS],
            datVencimento=[
                None,
                "27/03/2025",
                "28/03/2025",
                "29/02/2025",
                " 27/03/2025",
            ],
            situacao=[None, "PAGO", "pago", "A PAGAR", "CANCELADO"],
            valCompromisso=JSON_AMOUNTS,
        ),
    }


def _build_sheet_tables(builder: _RandomRowBuilder) -> dict[str, list[dict]]:
    report_pools = {
        "cnpj": [*CREDITORS, *"DEFGHIJKLMNOPQ"],
        "sigla_orgao": [*LABELS, "a\r\nb 'c' \"d\" &amp;"],
        "dotacao": LINE_KEYS,
        "campo_alterado": [None, "", "valLiquidado"],
        "valor_anterior": MONEY_TEXTS,
        "valor_atualizado": MONEY_TEXTS,
        "data_hora_extracao": TIMESTAMP_STRINGS,
    }
    return {
        "watchlist": builder.rows(
            45,
            cnpj=[*CREDITORS[:-1], "only watching"],
            contrato_gestao=LABELS,
            orgao=["7", "7", "07", "30", None],
            proj_ativ=["20", "20", "20", "0020", None],
            fonte=["1"] * 8 + ["01", "100"],
            destinacao=["1"] * 5 + ["", "x", "٣", "1\n"],
            dotacao_exclusiva=[1, 1, 1, 0, None, 2, -1],
        ),
        "budget_report_rows": builder.rows(90, detalhes=LABELS, **report_pools),
        "commitment_report_rows": builder.rows(
            90, processo=CASE_NUMBERS, **report_pools
        ),
        "recipients": builder.rows(
            45,
            cnpj=[*CREDITORS, *"DEFGHZ"],
            email=[
                None,
                "",
                "nobody",
                "\xa0Ana@Example.test\t",
                "a@x.test; b@x.test",
                "@",
            ],
            nome=[None, "", " ", " Ana ", "<i>R$ 1 & \\1</i>"],
            genero=[None, "", "F", " f ", "M", "Feminino"],
        ),
        "workbook_files": builder.rows(
            45,
            id_column="file_id",
            cnpj=CREDITORS,
            folder=["local", "primary", "mirror", "inputs"],
            file_name=["execucao.xlsx", "empenhos.xlsx", "Execucao.xlsx"],
            modified_at=[builder.instant() for _ in range(3)],
            content=[None, b"", b"one", b"two"],
        ),
    }


def write_edge_case_tables(input_dir, seed: int) -> str:
    """Write all input tables to a directory and return its path."""
    builder = _RandomRowBuilder(seed)
    runs = [
        {"run_id": run_id, "started_at": datetime.fromisoformat(f"{start}Z")}
        for run_id, start in RUN_STARTS.items()
    ]
    tables = {
        **_build_stored_tables(builder),
        **_build_response_tables(builder),
        **_build_sheet_tables(builder),
    }
    add_tables(input_dir, extraction_runs=runs, **tables)
    # Without a completion marker, the latest run would be treated as a partial write.
    marker_dir = Path(input_dir, "stored_budget.parquet", "_finished")
    marker_dir.mkdir()
    (marker_dir / str(max(row["run_id"] for row in tables["stored_budget"]))).touch()
    return str(input_dir)
