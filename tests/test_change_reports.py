"""Tests for the budget and commitment change reports, using hand-computed expected results."""

from ledgerwatch.plans.budget_changes import budget_change_report
from ledgerwatch.plans.commitment_changes import commitment_change_report
from ledgerwatch.plans.reports import (
    BUDGET_REPORT,
    COMMITMENT_REPORT,
    get_current_reports_table,
)
from tests.helpers import rows
from tests.tables import add_rows, add_tables


def _line(run_id, key, available=100, **more):
    return {"run_id": run_id, "dotacao": key, "val_disponivel": available, **more}


def test_budget_report_lists_changes_with_reasons(spark, input_dir, output_dir):
    add_tables(
        input_dir,
        watchlist=[
            {"orgao": "7", "proj_ativ": "20", "contrato_gestao": "By project"},
            {"orgao": "07", "proj_ativ": "21", "contrato_gestao": "By agency"},
        ],
        stored_budget=[
            _line(1, "07.b.c.d.e.0020"),
            _line(1, "7.frozen", val_congelado=50, val_suplementado=0),
            _line(1, "removed"),
            _line(1, "shared"),
            _line(1, "unwatched move", val_liquidado=1, val_reduzido=None),
            _line(4, "07.b.c.d.e.0020", 5),
            _line(4, " 07.b.c.d.e.0020", -1234.5),
            _line(4, "7.frozen", val_congelado=20, val_suplementado=1000),
            _line(4, "new", None),
            _line(4, "shared", 1, dotacao_exclusiva=False),
            _line(4, "unwatched move", val_liquidado=2, val_reduzido=0),
        ],
    )
    report_df = budget_change_report(spark, input_dir, output_dir)
    columns = [
        "dotacao",
        "sigla_orgao",
        "tipo_mudanca",
        "valor_anterior",
        "valor_atualizado",
    ]
    assert rows(report_df, *columns) == [
        ("07.b.c.d.e.0020", "By project", "MODIFICADA", "R$ 100,00", "R$ -1.234,50"),
        ("7.frozen", "By agency", "MODIFICADA", "R$ 100,00", "R$ 100,00"),
        ("new", "", "ADICIONADA", "R$ 0,00", "R$ 0,00"),
    ]
    assert [detail for _, detail in rows(report_df, "dotacao", "detalhes")] == [
        "Apenas Disponível alterado",
        "Suplementado (R$ 1.000,00); Congelado (R$ 30,00)",
        "Nova dotação adicionada à base",
    ]
    assert set(rows(report_df, "data_hora_extracao")) == {("05/03/2025 08:00:00",)}
    assert ", ".join(
        get_current_reports_table(spark, output_dir, BUDGET_REPORT).read().columns
    ) == (
        "run_id, cnpj, Sigla Órgão, Tipo de Mudança, Dotação, Dotação Exclusiva, Campo Alterado, "
        "Valor Anterior, Valor Atualizado, Detalhes, Data/Hora Extração"
    )


def test_unchanged_creditor_keeps_previous_report(spark, input_dir, output_dir):
    initial_rows = [
        _line(1, "x", cnpj="quiet"),
        _line(1, "x", cnpj="busy"),
        _line(1, "y", cnpj="busy"),
    ]
    add_tables(input_dir, stored_budget=initial_rows)
    budget_change_report(spark, input_dir, output_dir)
    add_rows(
        input_dir,
        "stored_budget",
        [_line(2, "x", cnpj="quiet"), _line(2, "x", 7, cnpj="busy")],
    )

    assert rows(budget_change_report(spark, input_dir, output_dir), "cnpj") == [
        ("busy",)
    ]
    current_df = get_current_reports_table(spark, output_dir, BUDGET_REPORT).read()
    assert rows(current_df, "cnpj", "run_id", "Dotação") == [
        ("busy", 2, "x"),
        ("quiet", 1, "x"),
    ]


def test_commitment_report_lists_new_items_and_each_changed_amount(
    spark, input_dir, output_dir
):
    add_tables(
        input_dir,
        stored_commitments=[
            {
                "run_id": 1,
                "cod_empenho": "123.0",
                "val_liquidado": 1,
                "val_pago_exercicio": 1,
            },
            {
                "run_id": 2,
                "cod_empenho": "123",
                "val_liquidado": 2,
                "val_pago_restos": 9,
            },
            {
                "run_id": 2,
                "cod_empenho": "0123",
                "val_total_empenhado": 100,
                "val_empenhado_liquido": 80,
                "val_pago_exercicio": 0,
            },
        ],
    )
    report_df = commitment_change_report(spark, input_dir, output_dir)
    assert rows(
        report_df, "cod_empenho", "campo_alterado", "valor_anterior", "valor_atualizado"
    ) == [
        ("0123", "valEmpenhadoLiquido", "R$ 0,00", "R$ 100,00"),
        ("123", "valLiquidado", "R$ 1,00", "R$ 2,00"),
        ("123", "valPagoExercicio", "R$ 1,00", "R$ 0,00"),
    ]
    assert ", ".join(
        get_current_reports_table(spark, output_dir, COMMITMENT_REPORT).read().columns
    ) == (
        "run_id, cnpj, Sigla Órgão, Processo SEI, Dotação, Código do Empenho, Número do Contrato, "
        "Campo Alterado, Valor Anterior, Valor Atualizado, Data/Hora Extração"
    )
