"""Check each job against hand-calculated results for a small synthetic dataset.

Runs 1 and 2 are on 5 March, with run 2 starting after midnight UTC; run 3 is on 6 March. Creditor A
has snapshots for all three runs, and creditor B has no snapshot for run 2.
"""

from datetime import date

import pytest

from ledgerwatch.jobs import JOBS
from tests.helpers import rows
from tests.tables import add_tables, body, run

RUNS = [run(1, 0), run(2, 14), run(3, 24)]
CASE = "0000.0000/0000001-2"
CASE_DIGITS = "0000000000000012"
FIFTH, SIXTH = date(2025, 3, 5), date(2025, 3, 6)


def _make_stored_row(run_id: int, amounts: dict, **more) -> dict:
    amount_fields = {f"val_{name}": amount for name, amount in amounts.items()}
    started_at = RUNS[run_id - 1]["started_at"]
    return {"run_id": run_id, "data_hora_extracao": started_at, **amount_fields, **more}


def _line(run_id: int, key: str, **amounts) -> dict:
    return _make_stored_row(run_id, amounts, dotacao=key, contrato_gestao="CG")


def _make_shared_budget_line(run_id: int, key: str, **amounts) -> dict:
    return _make_stored_row(
        run_id, amounts, dotacao=key, cnpj="B", dotacao_exclusiva=False
    )


def _make_commitment_item(
    run_id: int, code: str, case=None, quantity=None, **amounts
) -> dict:
    text_fields = {
        "cod_empenho": code,
        "cod_processo": case,
        "anexo_quantidade": quantity,
    }
    return _make_stored_row(run_id, amounts, dotacao_completa="1.d", **text_fields)


def _make_payables_response(*records: dict, **search_params) -> dict:
    return {"body": body("lstCompromisso", *records), **search_params}


def _make_report_row(
    extracted_at: str | None, old_value: str, new_value: str, **more
) -> dict:
    amounts = {"valor_anterior": old_value, "valor_atualizado": new_value}
    return {
        "data_hora_extracao": extracted_at,
        "campo_alterado": "f",
        **amounts,
        **more,
    }


@pytest.fixture(scope="module")
def story(tmp_path_factory) -> str:
    payable_1 = {
        "idCompromisso": 1,
        "numeroEmpenho": "007",
        "situacao": "A PAGAR",
        "valCompromisso": 3,
    }
    payable_2 = {"idCompromisso": 2, "datVencimento": "01/03/2025", "valCompromisso": 5}
    payable_3 = {
        "idCompromisso": 3,
        "nrNLP": 50,
        "datVencimento": "31/02/2025",
        "valCompromisso": 7,
    }
    settlements = [
        {"codLiquidacao": "50.0", "valLiquidacao": 4},
        {"codLiquidacao": 51, "valLiquidacao": "2"},
    ]
    commitment_with_attachments = {
        "anexos": [{"n": "a"}, 7, {"n": 2, "N": True, "z": None}]
    }
    adjustments = {"suplementado": 30, "descongelado": 5}
    balances = {
        "reservado_liquido": 10,
        "orcado_atualizado": 200,
        "empenhado_liquido": 70,
    }
    return add_tables(
        tmp_path_factory.mktemp("story"),
        extraction_runs=RUNS,
        watchlist=[
            {"contrato_gestao": "old"},
            {"contrato_gestao": "CG"},
            {"contrato_gestao": "CG", "despesa": "2", "dotacao_exclusiva": 0},
            {"cnpj": "B"},
            {
                "cnpj": "B",
                "orgao": "x",
                "uo": None,
                "fonte": "123",
                "dotacao_exclusiva": None,
            },
        ],
        stored_budget=[
            _line(1, "1.a", disponivel=100, congelado=5),
            _line(1, "9.b", disponivel=50),
            _line(2, " 1.a", disponivel=999),
            _line(2, "1.a", disponivel=130, congelado=5, **adjustments),
            _line(
                3,
                "1.a",
                disponivel=100,
                congelado=13,
                reduzido=22,
                **adjustments,
                **balances,
            ),
            _line(3, "9.b", disponivel=50, pago_exercicio=50),
            _make_shared_budget_line(1, "y", disponivel=1),
            _make_shared_budget_line(1, "z", disponivel=7, congelado=3),
            _make_shared_budget_line(3, "z", disponivel=8, congelado=2),
        ],
        stored_commitments=[
            _make_commitment_item(1, "7", empenhado_liquido=10, liquidado=0),
            _make_commitment_item(1, "8", empenhado_liquido=5, liquidado=1),
            _make_commitment_item(
                2, "7.0", empenhado_liquido=10, liquidado=2, pago_restos=4
            ),
            _make_commitment_item(3, "7", None, "2.665", empenhado_liquido=99),
            _make_commitment_item(
                3, "7", CASE, "1,5", empenhado_liquido=10, liquidado=6
            ),
            _make_commitment_item(
                3, "8", CASE, "nan", empenhado_liquido=6, liquidado=3
            ),
            _make_commitment_item(3, "009"),
        ],
        expense_responses=[
            {"body": body("lstDespesas", {})},
            {"run_id": 2, "body": "{"},
        ],
        commitment_pages=[
            {"body": body("lstEmpenhos", commitment_with_attachments, pages=3)},
            {"num_pagina": 2, "http_status": 503},
            {"num_pagina": 5, "body": body("lstEmpenhos")},
        ],
        settlement_responses=[
            {"cod_empenho": "7", "body": body("lstLiquidacoes", *settlements)},
            {"cod_empenho": "7", "http_status": 500},
            {"cod_empenho": "8", "body": body("lstLiquidacoes")},
            *[{"response_id": 4, "cod_empenho": "9", "http_status": None}] * 2,
        ],
        payable_responses=[
            _make_payables_response(payable_1, payable_2),
            _make_payables_response(payable_3, nr_nlp="50"),
            _make_payables_response(
                payable_1 | {"situacao": "PAGO"}, numero_empenho="7"
            ),
            _make_payables_response(
                payable_2 | {"valCompromisso": 6}, nr_processo=CASE_DIGITS
            ),
        ],
        budget_report_rows=[
            _make_report_row(" 5/3/2025 10:00", "1234.56", "R$ 1,00"),
            _make_report_row(None, "-", "2,5"),
            _make_report_row("2025-03-04", "1", "3,005", cnpj="B"),
        ],
        commitment_report_rows=[{"cnpj": "B", "data_hora_extracao": None}],
        recipients=[
            {"email": " a@x.test ", "nome": " Ana", "genero": "f"},
            {"email": "none"},
            {"cnpj": "B", "email": "b@x.test", "genero": "FEMININO"},
            {"cnpj": "C"},
        ],
    )


@pytest.fixture
def result(spark, story):
    def run_job(
        job_name: str, columns: str = "", where: str = "true", **options
    ) -> list[tuple]:
        return rows(
            JOBS[job_name](spark, story, **options).filter(where), *columns.split()
        )

    return run_job


def test_budget_changes(result):
    assert result(
        "budget_change_report", "dotacao sigla_orgao valor_anterior detalhes"
    ) == [
        ("1.a", "CG", "R$ 130,00", "Reduzido (R$ 22,00); Congelado (R$ 8,00)"),
        ("9.b", "", "R$ 0,00", "Nova dotação adicionada à base"),
    ]
    assert result("budget_full_diff", where="dotacao != '1.a'") == [
        ("A", "9.b", "val_disponivel", "added", None, 50, 50),
        ("B", "y", "val_disponivel", "removed", 1, None, -1),
        ("B", "z", "val_congelado", "modified", 3, 2, -1),
        ("B", "z", "val_disponivel", "modified", 7, 8, 1),
    ]
    assert result("net_budget_change", since=FIFTH) == [
        ("A", "1.a", 2, 3, False, -30, 0, 22, 8, 0),
        ("A", "9.b", 2, 3, True, 50, 0, 0, 0, 0),
    ]
    assert result("daily_contract_movements") == [
        ("A", "CG", FIFTH, 1, 30, 30, 0, 0, 5, 30),
        ("A", "CG", SIXTH, 1, -30, 0, 22, 8, 0, 0),
    ]
    assert result("top_budget_moves") == [
        (2, "gain", 1, "A", "1.a", 100, 130, 30),
        (3, "loss", 1, "A", "1.a", 130, 100, -30),
    ]


def test_budget_positions(result):
    assert result(
        "frozen_funds_age", "dotacao frozen since_run_id snapshots peak_frozen"
    ) == [
        ("1.a", 8, 3, 1, 8),
        ("z", 2, 1, 2, 3),
    ]
    version_columns = "dotacao version_no from_run_id until_run_id"
    assert result(
        "budget_line_versions", version_columns, "dotacao IN ('9.b', 'y')"
    ) == [
        ("9.b", 1, 1, 2),
        ("9.b", 2, 3, None),
        ("y", 1, 1, 3),
    ]
    assert result("budget_position_as_of", where="grain != 'creditor'", day=SIXTH) == [
        ("all", "", "", 3, 200, 70, 50, 90, 0.25),
        ("contract", "A", "CG", 2, 200, 70, 50, 90, 0.25),
        ("contract", "B", "", 1, 0, 0, 0, 0, None),
    ]
    assert result("contract_budget_vs_commitments") == [
        ("A", "", 1, 50, 0, 0, 0, 0, 0),
        ("A", "CG", 1, 100, 70, 3, 16, 0, 54),
        ("B", "", 1, 8, 0, 0, 0, 0, 0),
    ]
    assert result("previous_snapshot", where="cnpj = 'B' AND dataset = 'budget'") == [
        (1, "B", "budget", None, 0, None),
        (2, "B", "budget", 1, 2, 14 * 3600),
        (3, "B", "budget", 1, 2, 24 * 3600),
    ]


def test_commitment_changes(result):
    assert result(
        "commitment_change_report", "cod_empenho processo campo_alterado"
    ) == [
        ("009", "", "valEmpenhadoLiquido"),
        ("7", CASE, "valLiquidado"),
        ("8", CASE, "valEmpenhadoLiquido"),
    ]
    assert result("retrace_commitments", "cod_empenho new_items moved_items") == [
        ("7", 0, 1),
        ("8", 1, 0),
        ("9", 1, 0),
    ]
    assert result("false_additions") == [("A", 3, "8", "1.d", 1, 1, 1, 2)]
    assert result("measure_drift") == [
        ("A", 2, "val_pago_restos", 1, "new", 1, 4),
        ("A", 3, "val_pago_restos", 2, "dropped", 1, 4),
    ]


def test_snapshot_quality(result):
    assert result("key_churn", where="run_id > 1") == [
        ("budget", "A", 2, 1, 2, 1, 0, 1, 1),
        ("budget", "A", 3, 2, 2, 2, 1, 1, 0),
        ("budget", "B", 3, 1, 1, 1, 0, 1, 1),
        ("commitments", "A", 2, 1, 1, 1, 0, 1, 1),
        ("commitments", "A", 3, 2, 4, 3, 2, 1, 0),
    ]
    assert result("last_row_per_key", where="hidden_rows > 0") == [
        ("A", 3, "7", "1.d", "7_1.d", 5, 10, 1, 99, True)
    ]
    assert result("numeric_profile", where="is_numeric") == [
        ("A", 3, "anexo_quantidade", 1, 2, 1, True)
    ]
    columns = "cod_empenho val_liquidado anexo_quantidade"
    assert result("normalize_snapshot", columns, "row_id IN (3, 4, 7)") == [
        ("009", 0, "0.00"),
        ("7", 0, "2.66"),
        ("7.0", 2, None),
    ]


def test_tracing(result):
    assert result("probe_keys", "search_key source_rows") == [
        (CASE_DIGITS, 2),
        ("7", 2),
        ("8", 1),
        ("9", 1),
    ]
    assert result("case_clusters") == [
        ("A", "7", "7", 2),
        ("A", "8", "7", 2),
        ("A", "9", "9", 1),
    ]
    assert result("commitment_reconciliation") == [
        ("A", "7", 10, 6, 6, 3, "matched"),
        ("A", "8", 6, 3, 0, None, "different"),
        ("A", "9", 0, 0, None, None, "unanswered"),
    ]
    assert result("unlinked_payables") == [("A", "2", 2, 6)]
    assert result("payable_search_coverage") == [
        ("A", "1", True, False, True, False, 2, ["A PAGAR", "PAGO"]),
        ("A", "2", True, False, False, True, 2, []),
        ("A", "3", False, True, False, False, 1, []),
    ]
    assert result("open_payables_by_due_date") == [
        ("A", "overdue", 1, 6, date(2025, 3, 1)),
        ("A", "undated", 1, 7, None),
    ]


def test_api_responses(result):
    assert result("extract_completeness", where="cnpj = 'A'") == [
        (1, "A", "budget", 1, 1, 0, 0, 1, "complete"),
        (1, "A", "commitments", 3, 1, 1, 1, 1, "partial"),
        (2, "A", "budget", 1, 0, 1, 0, 0, "empty"),
    ]
    assert result("paged_scan", "num_pagina wanted outcome attempts records") == [
        (1, True, "ok", 1, 1),
        (2, True, "failed", 1, 0),
        (3, True, "missing", 0, 0),
        (5, False, "empty", 1, 0),
    ]
    assert result("merge_attachments") == [
        (1, 1, "N", "true", 1),
        (1, 1, "n", "a | 2", 2),
    ]
    assert result("refetch_requests", "endpoint response_id outcome attempts") == [
        ("despesas", 2, "invalid", 1),
        ("empenhos", 2, "failed", 1),
        ("liquidacoes", 4, "failed", 1),
    ]
    settlement_filter = "endpoint = 'liquidacoes'"
    assert result(
        "run_counts", "outcome responses landed_rows records", settlement_filter
    ) == [
        ("empty", 1, 1, 0),
        ("failed", 2, 3, 0),
        ("ok", 1, 1, 2),
    ]
    field_filter = "field IN ('nrNLP', 'valLiquidacao')"
    assert result(
        "response_field_inventory", "field texts numbers absent", field_filter
    ) == [
        ("nrNLP", 0, 1, 4),
        ("valLiquidacao", 1, 1, 0),
    ]


def test_watchlists(result):
    request_columns = "ano_dotacao mes_dotacao cod_fonte_recurso watch_rows creditors"
    assert result("expense_requests", request_columns) == [("2025", "12", "01", 4, 2)]
    assert result("validate_watchlist", "row_id problems", "size(problems) > 0") == [
        (1, ["overridden"]),
        (4, ["missing_label"]),
        (5, ["missing_flag", "missing_code", "bad_code", "long_code", "missing_label"]),
    ]
    assert result(
        "shared_request_lines", "row_id own_lines other_creditors contested"
    ) == [
        (2, 2, 1, True),
        (3, 2, 1, False),
        (4, 1, 1, True),
    ]
    assert result("label_dimensions", where="grain = 'project' AND orgao = '01'") == [
        ("A", "project", "01", "0001", "CG", 3, 3, 2),
        ("B", "project", "01", "0001", "", 4, 1, 0),
    ]
    assert result("label_by_key", "dotacao sigla_orgao matched_by", "cnpj = 'A'") == [
        ("1.a", "CG", "agency"),
        ("1.d", "CG", "agency"),
        ("9.b", "", "none"),
    ]


def test_digests(result):
    skip_reasons = "Execução Orçamentária com data 04/03/2025; Empenhos sem data válida"
    assert result("digest_gate") == [
        ("A", 1, 1, "send", ""),
        ("B", 1, 0, "nothing_fresh", skip_reasons),
        ("C", 0, 0, "no_recipients", ""),
    ]
    assert result("report_status") == [
        ("A", "budget", 2, "05/03/2025", "fresh", "execucao.xlsx"),
        ("B", "budget", 1, "04/03/2025", "stale", None),
        ("B", "commitments", 1, None, "undated", None),
    ]
    assert result("digest_view", "line_no valor_anterior valor_atualizado") == [
        (1, "R$ 123.456,00", "R$ 1,00"),
        (2, "-", "R$ 2,50"),
    ]
    assert result("report_totals") == [
        ("budget", "A", "f", 2, 1, 0, -123455, "R$ -123.455,00"),
        ("budget", "B", "f", 1, 0, 2, 0, "R$ 2,00"),
        ("commitments", "B", "", 1, 1, 0, 0, "R$ 0,00"),
    ]
    assert result("clean_recipients", "email greeting") == [
        ("a@x.test", "Prezada Ana"),
        ("b@x.test", "Prezado Destinatário"),
    ]
